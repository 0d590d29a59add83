-- Trades per portfolio and exact trade type.
select portfolio_id,
    sum(case when trade_type = 'BUY' then 1 else 0 end)::bigint as buy,
    sum(case when trade_type = 'SELL' then 1 else 0 end)::bigint as sell,
    sum(case when trade_type = 'SHORT' then 1 else 0 end)::bigint as short,
    sum(case when trade_type = 'COVER' then 1 else 0 end)::bigint as cover
from trades group by portfolio_id
