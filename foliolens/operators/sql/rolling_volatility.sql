-- Trailing population volatility and mean return of daily returns.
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
        stddev_pop(r) over (partition by portfolio_id order by valuation_date rows between 29 preceding and current row) as v30, stddev_pop(r) over (partition by portfolio_id order by valuation_date rows between 89 preceding and current row) as v90, stddev_pop(r) over (partition by portfolio_id order by valuation_date rows between 199 preceding and current row) as v200,
        avg(r) over (partition by portfolio_id order by valuation_date rows between 29 preceding and current row) as a30, avg(r) over (partition by portfolio_id order by valuation_date rows between 89 preceding and current row) as a90
    from ret
)
select portfolio_id, valuation_date, r as daily_return,
    round(v30, 8) + 0.0 as volatility_30d, round(v90, 8) + 0.0 as volatility_90d, round(v200, 8) + 0.0 as volatility_200d,
    round(a30, 8) + 0.0 as avg_return_30d, round(a90, 8) + 0.0 as avg_return_90d,
    round(100.0 * (v30), 4) + 0.0 as volatility_30d_pct, round(100.0 * (v90), 4) + 0.0 as volatility_90d_pct, round(100.0 * (v200), 4) + 0.0 as volatility_200d_pct,
    round(100.0 * (a30), 4) + 0.0 as avg_return_30d_pct, round(100.0 * (a90), 4) + 0.0 as avg_return_90d_pct
from s
