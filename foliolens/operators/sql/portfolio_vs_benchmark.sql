-- Daily return against every mapped benchmark with an outperformance label.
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
), bcut as (
    select benchmark_id, return_date, daily_return, row_number() over (
        partition by benchmark_id, return_date order by created_at desc, daily_return desc) as rn
    from benchmark_returns where daily_return is not null
), bench as (
    select benchmark_id, return_date, daily_return from bcut where rn = 1
), pairs as (
    select portfolio_id, benchmark_id, bool_or(is_primary) as is_primary from portfolio_benchmarks group by 1, 2
), j as (
    select t.portfolio_id, t.valuation_date, p.benchmark_id, p.is_primary, t.r as daily_return,
        b.daily_return::double as benchmark_return
    from ret t left join pairs p on t.portfolio_id = p.portfolio_id
    left join bench b on b.benchmark_id = p.benchmark_id and b.return_date = t.valuation_date
)
select portfolio_id, valuation_date, benchmark_id, is_primary, daily_return, benchmark_return,
    round(daily_return - benchmark_return, 8) + 0.0 as excess_return,
    round(100.0 * (daily_return - benchmark_return), 4) + 0.0 as excess_return_bps,
    case when daily_return - benchmark_return > 0 then 'OUTPERFORM'
         when daily_return - benchmark_return < 0 then 'UNDERPERFORM' else 'IN_LINE' end as performance_label
from j
