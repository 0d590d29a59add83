-- Running peak NAV, drawdown from it and severity.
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
    select portfolio_id, valuation_date, nav_usd,
        max(nav_usd) over (partition by portfolio_id order by valuation_date rows between unbounded preceding and current row) as peak_nav
    from ret
), d as (
    select *, case when peak_nav > 0 then (nav_usd - peak_nav)::double / peak_nav::double end as dd from s
)
select portfolio_id, valuation_date, nav_usd, peak_nav,
    round(dd, 8) + 0.0 as drawdown_pct, round(100.0 * (dd), 4) + 0.0 as drawdown_pct_display,
    case when dd < -0.10 then 'SEVERE' when dd < -0.05 then 'MODERATE' when dd < 0 then 'MILD'
         else 'NO_DRAWDOWN' end as drawdown_severity
from d
