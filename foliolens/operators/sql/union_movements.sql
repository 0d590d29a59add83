-- Cashflows and trades over the superset of their columns, tagged by source.
select 'cashflows' as source, cashflow_id, null::bigint as trade_id, portfolio_id, cashflow_type, cashflow_date, amount,
    currency, null::varchar as security_id, null::date as trade_date, null::varchar as trade_type,
    null::decimal(18,2) as quantity, null::decimal(18,2) as price, null::decimal(18,2) as net_amount,
    null::varchar as broker_id, null::timestamptz as created_at
from cashflows
union all
select 'trades', null, trade_id, portfolio_id, null, null, null, null, security_id, trade_date, trade_type, quantity,
    price, net_amount, broker_id, created_at
from trades
