-- Weight, marginal contribution, distance from equal weight and a concentration label.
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
), v as (
    select *, sum(market_value_usd) over (partition by portfolio_id, position_date) as tv, count(position_id) over (partition by portfolio_id, position_date) as n from pr
), w as (select *, market_value_usd::double / nullif(tv, 0)::double as wt from v)
select position_id, portfolio_id, position_date, security_id,
    round(wt, 8) + 0.0 as weight, round(100.0 * (wt), 4) + 0.0 as weight_pct,
    round((daily_return * market_value_usd::double) / nullif(tv, 0)::double, 8) + 0.0 as marginal_contribution,
    n::bigint as position_count,
    round(1.0 / n::double, 8) + 0.0 as equal_weight,
    round(wt - 1.0 / n::double, 8) + 0.0 as weight_vs_equal,
    case when wt > 0.10 then 'CONCENTRATED' when wt > 0.05 then 'SIGNIFICANT' when wt > 0.02 then 'MODERATE'
         else 'SMALL' end as concentration
from w
