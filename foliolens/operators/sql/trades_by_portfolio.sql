-- Per portfolio: trades, sums, average price, largest and smallest trade, mean commission.
with tp as (
    select distinct trade_id, portfolio_id, security_id, broker_id, trade_date, trade_type, quantity, price, net_amount
    from trades where quantity > 0
), tm as (
    select t.trade_id, t.portfolio_id, t.security_id, s.ticker, s.security_name, s.asset_class, s.sector,
           t.broker_id, b.broker_name, t.trade_date, t.trade_type, t.quantity, t.price, t.net_amount as commission,
           round(t.quantity * t.price, 2)::decimal(38,2) as trade_value,
           round(t.quantity * t.price - t.net_amount, 2)::decimal(38,2) as net_trade_value
    from tp t
    join securities s on t.security_id = s.security_id
    join brokers b on t.broker_id = b.broker_id
)
select portfolio_id, count(*)::bigint as trade_count, sum(quantity) as total_quantity, sum(trade_value) as total_volume,
    sum(commission) as total_commission, sum(price)::double / nullif(count(price), 0)::double as avg_price, max(trade_value) as largest_trade,
    min(trade_value) as smallest_trade, round(sum(commission)::double / nullif(count(commission), 0)::double, 2) + 0.0 as avg_commission
from tm group by portfolio_id
