-- 90-row risk profile with a risk class.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), series as (
    select portfolio_id, valuation_date, nav_usd,
           lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav
    from cut where rn = 1
), ret as (
    select *, (nav_usd - prev_nav)::decimal(19,2) as pnl,
           case when prev_nav > 0 then (nav_usd - prev_nav)::double / prev_nav::double else 0.0 end as r
    from series
), s as (
    select portfolio_id, valuation_date, r,
        stddev_pop(r) over w as vol, avg(r) over w as mean, max(r) over w as mx, min(r) over w as mn,
        sum(case when r > 0 then 1 else 0 end) over w as up, sum(case when r < 0 then 1 else 0 end) over w as down
    from ret window w as (partition by portfolio_id order by valuation_date rows between 89 preceding and current row)
)
select portfolio_id, valuation_date, round(100.0 * (r), 4) + 0.0 as daily_return_pct, round(100.0 * (vol), 4) + 0.0 as volatility_pct,
    round(100.0 * (mean), 4) + 0.0 as avg_return_pct, round(100.0 * (mx), 4) + 0.0 as max_return_pct, round(100.0 * (mn), 4) + 0.0 as min_return_pct,
    up::bigint as up_days, down::bigint as down_days,
    round((100.0 * up)::double / nullif(up + down, 0)::double, 4) + 0.0 as win_rate_pct,
    case when vol > 0 then round(mean / vol, 8) + 0.0 else 0.0 end as sharpe_ratio_simple,
    round(mx - mn, 8) + 0.0 as return_range,
    case when vol < 0.005 then 'ULTRA_LOW_RISK' when vol < 0.01 then 'LOW_RISK' when vol < 0.02 then 'MODERATE_RISK'
         when vol < 0.03 then 'HIGH_RISK' else 'VERY_HIGH_RISK' end as risk_class
from s
