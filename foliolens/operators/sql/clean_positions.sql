-- Daily positions, one row per position id, money as (18,2).
select distinct position_id, portfolio_id, security_id, position_date,
    quantity::decimal(18,2) as quantity, market_value_usd::decimal(18,2) as market_value_usd
from positions_daily
