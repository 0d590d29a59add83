-- Executive summary per portfolio and date, written as plain SQL over the raw valuations.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), series as (
    select portfolio_id, valuation_date, nav_usd,
           lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav
    from cut where rn = 1
), returns as (
    select *, case when prev_nav > 0 then (nav_usd - prev_nav)::double / prev_nav::double else 0.0 end as r
    from series
), stats as (
    select *,
        sum(r) over (partition by portfolio_id order by valuation_date rows between 29 preceding and current row) as s30,
        sum(r) over (partition by portfolio_id order by valuation_date rows between 89 preceding and current row) as s90,
        stddev_pop(r) over (partition by portfolio_id order by valuation_date rows between 29 preceding and current row) as v30,
        stddev_pop(r) over (partition by portfolio_id order by valuation_date rows between 89 preceding and current row) as v90,
        max(nav_usd) over (partition by portfolio_id order by valuation_date rows between unbounded preceding and current row) as peak
    from returns
)
select portfolio_id, valuation_date,
    round(nav_usd::double, 2) + 0.0 as nav_usd,
    round(100.0 * r, 4) + 0.0 as daily_return_pct,
    round(100.0 * s30, 4) + 0.0 as return_30d_pct,
    round(100.0 * s90, 4) + 0.0 as return_90d_pct,
    round(100.0 * v30, 4) + 0.0 as volatility_30d_pct,
    round(100.0 * v90, 4) + 0.0 as volatility_90d_pct,
    round(100.0 * case when peak > 0 then (nav_usd - peak)::double / peak::double end, 4) + 0.0 as drawdown_pct,
    case when round(v90, 8) < 0.01 then 'VERY_LOW' when round(v90, 8) < 0.02 then 'LOW'
         when round(v90, 8) < 0.03 then 'MODERATE' else 'HIGH' end as risk_level,
    case when r > 0.01 then 'STRONG' when r > 0 then 'POSITIVE' when r < -0.01 then 'WEAK' else 'NEUTRAL' end as trend
from stats
