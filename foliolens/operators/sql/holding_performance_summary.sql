-- Per security: rows held, first and last date, pnl and return statistics.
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
)
select security_id, count(*)::bigint as days_held, min(position_date) as first_date, max(position_date) as last_date,
    round(sum(daily_pnl)::double / nullif(count(daily_pnl), 0)::double, 2) + 0.0 as avg_pnl,
    round(sum(daily_pnl)::double, 2) + 0.0 as total_pnl,
    round(stddev_samp(daily_return), 8) + 0.0 as return_stddev,
    round(max(daily_return), 8) + 0.0 as max_return, round(min(daily_return), 8) + 0.0 as min_return
from pr group by security_id
