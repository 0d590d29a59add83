-- Per portfolio, date and asset class: counts, value, pnl, return statistics, weight and label.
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
    select portfolio_id, position_date, asset_class, count(position_id) as position_count,
        count(distinct security_id) as security_count, sum(market_value_usd) as class_value,
        sum(daily_pnl) as class_pnl, sum(quantity) as class_quantity,
        min(daily_return) as min_return, max(daily_return) as max_return,
        sum(market_value_usd::double * daily_return) as mv_r,
        sum(case when daily_return is not null then market_value_usd end) as mv_with_r,
        stddev_pop(daily_return) as sd
    from pr group by 1, 2, 3
), t as (
    select *, sum(class_value) over (partition by portfolio_id, position_date) as tv, sum(class_pnl) over (partition by portfolio_id, position_date) as tp from g
), w as (select *, round(class_value::double / nullif(tv, 0)::double, 8) + 0.0 as weight from t)
select portfolio_id, position_date, asset_class, position_count::bigint as position_count,
    security_count::bigint as security_count, class_value, class_pnl, class_quantity, min_return, max_return,
    round(mv_r / nullif(mv_with_r, 0)::double, 8) + 0.0 as weighted_return,
    round(sd, 8) + 0.0 as return_stddev,
    weight,
    round(100.0 * (class_value::double / nullif(tv, 0)::double), 4) + 0.0 as weight_pct,
    round(class_pnl::double / nullif(tv, 0)::double, 8) + 0.0 as return_contribution,
    round(100.0 * (class_pnl::double / nullif(tp, 0)::double), 4) + 0.0 as pnl_share_pct,
    case when weight > 0.30 then 'HIGH_CONCENTRATION' when weight > 0.10 then 'MODERATE'
         else 'LOW_CONCENTRATION' end as concentration
from w
