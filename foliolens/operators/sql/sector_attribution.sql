-- Per portfolio, date and sector: value, pnl, weight, value-weighted return and contributions.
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
), g as (
    select portfolio_id, position_date, sector, count(position_id) as position_count,
        sum(market_value_usd) as value, sum(daily_pnl) as pnl,
        sum(market_value_usd::double * daily_return) as mv_r,
        sum(case when daily_return is not null then market_value_usd end) as mv_with_r
    from pr group by 1, 2, 3
), t as (
    select *, sum(value) over (partition by portfolio_id, position_date) as tv, sum(pnl) over (partition by portfolio_id, position_date) as tp from g
)
select portfolio_id, position_date, sector, position_count::bigint as position_count, value as sector_value,
    pnl as sector_pnl,
    round(value::double / nullif(tv, 0)::double, 8) + 0.0 as sector_weight,
    round(100.0 * (value::double / nullif(tv, 0)::double), 4) + 0.0 as sector_weight_pct,
    round(mv_r / nullif(mv_with_r, 0)::double, 8) + 0.0 as sector_return,
    round(pnl::double / nullif(tv, 0)::double, 8) + 0.0 as return_contribution,
    round(100.0 * (pnl::double / nullif(tp, 0)::double), 4) + 0.0 as pnl_contribution_pct
from t
