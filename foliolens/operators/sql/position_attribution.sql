-- Weight of each position in its portfolio-day value and its contribution to return.
with pos as (
    select distinct position_id, portfolio_id, security_id, position_date, quantity, market_value_usd
    from positions_daily
), enr as (
    select p.*, s.ticker, s.security_name, s.asset_class, s.sector
    from pos p left join securities s on p.security_id = s.security_id
), lagged as (
    select *, lag(market_value_usd) over (
        partition by security_id order by position_date, portfolio_id, position_id) as prev_value
    from enr
), pr as (
    select *, (market_value_usd - prev_value)::decimal(19,2) as daily_pnl,
        case when prev_value > 0 then (market_value_usd - prev_value)::double / prev_value::double
             else 0.0 end as daily_return
    from lagged
), v as (select *, sum(market_value_usd) over (partition by portfolio_id, position_date) as tv from pr)
select position_id, portfolio_id, security_id, position_date, sector, market_value_usd, daily_pnl,
    round(market_value_usd::double / nullif(tv, 0)::double, 8) + 0.0 as weight,
    round(100.0 * (market_value_usd::double / nullif(tv, 0)::double), 4) + 0.0 as weight_pct,
    round(daily_pnl::double / nullif(tv, 0)::double, 8) + 0.0 as contribution,
    round(100.0 * (daily_pnl::double / nullif(tv, 0)::double), 4) + 0.0 as contribution_bps
from v
