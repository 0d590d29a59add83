-- Performance rows with excess return over the primary benchmark and a direction label.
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
), prim as (
    select portfolio_id, min(benchmark_id) as benchmark_id from portfolio_benchmarks where is_primary group by portfolio_id
), rel as (
    select t.portfolio_id, t.valuation_date, t.r as daily_return, p.benchmark_id, b.daily_return::double as benchmark_return,
        t.r - b.daily_return::double as excess_return,
        avg(t.r - b.daily_return::double) over (partition by t.portfolio_id order by t.valuation_date
            rows between 89 preceding and current row) as avg_excess_return_90d
    from ret t left join prim p on t.portfolio_id = p.portfolio_id
    left join bench b on b.benchmark_id = p.benchmark_id and b.return_date = t.valuation_date
), perf as (
    select portfolio_id, valuation_date, nav_usd, r as daily_return,
        stddev_samp(r) over w90 as volatility_90d,
        case when stddev_samp(r) over w90 > 0 then avg(r) over w90 / stddev_samp(r) over w90 else 0.0 end as sharpe_ratio
    from ret window w90 as (partition by portfolio_id order by valuation_date rows between 89 preceding and current row)
)
select p.portfolio_id, p.valuation_date, p.nav_usd, p.daily_return, p.volatility_90d, p.sharpe_ratio,
    r.excess_return, r.avg_excess_return_90d,
    case when p.daily_return > 0 then 'POSITIVE' when p.daily_return < 0 then 'NEGATIVE' else 'NEUTRAL' end as return_direction
from perf p left join rel r on p.portfolio_id = r.portfolio_id and p.valuation_date = r.valuation_date
