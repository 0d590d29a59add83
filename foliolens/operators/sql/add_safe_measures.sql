-- NULL-safe sum, difference and ratio per trade.
select trade_id, coalesce(price, 0) + coalesce(net_amount, 0) as safe_sum,
    coalesce(net_amount, 0) - coalesce(price, 0) as safe_diff,
    net_amount::double / nullif(quantity, 0)::double as safe_ratio
from trades
