-- Per portfolio, year and month: return statistics and NAV range, first and last.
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
), p as (
    select portfolio_id, valuation_date, nav_usd, r, 'year' as period_type, strftime(valuation_date, '%Y') as period from ret
    union all
    select portfolio_id, valuation_date, nav_usd, r, 'month', strftime(valuation_date, '%Y-%m') from ret
)
select portfolio_id, period_type, period, count(*)::bigint as days,
    round(sum(r), 8) + 0.0 as return_sum, round(avg(r), 8) + 0.0 as return_mean, round(stddev_samp(r), 8) + 0.0 as return_stddev,
    round(max(nav_usd)::double, 2) + 0.0 as max_nav, round(min(nav_usd)::double, 2) + 0.0 as min_nav,
    round(arg_min(nav_usd, valuation_date)::double, 2) + 0.0 as first_nav,
    round(arg_max(nav_usd, valuation_date)::double, 2) + 0.0 as last_nav
from p group by portfolio_id, period_type, period
