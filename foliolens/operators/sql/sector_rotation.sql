-- Sector weight against its previous observed weight, direction, band and sector return.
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
), w as (
    select *, round(value::double / nullif(tv, 0)::double, 8) + 0.0 as weight from t
), l as (
    select *, lag(weight) over (partition by portfolio_id, sector order by position_date) as prev_weight from w
)
select portfolio_id, position_date, sector, weight, prev_weight,
    round(100.0 * (weight), 4) + 0.0 as weight_pct, round(100.0 * (prev_weight), 4) + 0.0 as prev_weight_pct,
    case when prev_weight is not null and prev_weight <> 0 then round(100.0 * (weight - prev_weight), 4) + 0.0 end as weight_change_pct,
    case when weight > prev_weight then 'INCREASED' when weight < prev_weight then 'DECREASED' else 'STABLE' end as direction,
    case when weight > 0.25 then 'OVERWEIGHT' when weight > 0.15 then 'NEUTRAL_HIGH' when weight > 0.08 then 'NEUTRAL'
         when weight > 0.03 then 'NEUTRAL_LOW' else 'UNDERWEIGHT' end as allocation_band,
    round(pnl::double / nullif(tv, 0)::double, 8) + 0.0 as return_contribution,
    round(100.0 * (pnl::double / nullif(value, 0)::double), 4) + 0.0 as sector_return_pct
from l
