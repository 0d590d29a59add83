-- Staged positions with security attributes; unknown securities keep NULL attributes.
with pos as (
    select distinct position_id, portfolio_id, security_id, position_date,
        quantity::decimal(18,2) as quantity, market_value_usd::decimal(18,2) as market_value_usd
    from positions_daily
)
select p.position_id, p.portfolio_id, p.security_id, p.position_date, p.quantity, p.market_value_usd,
    s.ticker, s.security_name, s.asset_class, s.sector
from pos p left join securities s on p.security_id = s.security_id
