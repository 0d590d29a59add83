-- Each portfolio against every benchmark mapped to it, over all common days.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), series as (
    select portfolio_id, valuation_date, nav_usd,
        lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav
    from cut where rn = 1
), ret as (
    select portfolio_id, valuation_date,
        case when prev_nav > 0 then (nav_usd - prev_nav)::double / prev_nav::double else 0.0 end as r
    from series
), bcut as (
    select benchmark_id, return_date, daily_return::double as b, row_number() over (
        partition by benchmark_id, return_date order by created_at desc, daily_return desc) as rn
    from benchmark_returns where daily_return is not null
), pairs as (
    select distinct portfolio_id, benchmark_id from portfolio_benchmarks
), measured as (
    select p.portfolio_id, p.benchmark_id, count(b.b) as days, min(valuation_date) filter (b is not null) as first_date,
        max(valuation_date) filter (b is not null) as last_date, avg(r - b) as mean_excess,
        100.0 * count(*) filter (r - b > 0) / nullif(count(b.b), 0) as outperform_pct,
        stddev_samp(r - b) as tracking_error, covar_pop(r, b) as together, var_pop(b) as market,
        var_pop(r) filter (b is not null) as own
    from pairs p left join ret t using (portfolio_id)
    left join bcut b on b.benchmark_id = p.benchmark_id and b.return_date = t.valuation_date and b.rn = 1
    group by all
)
select portfolio_id, benchmark_id, benchmark_name, days, first_date, last_date, mean_excess, outperform_pct, tracking_error,
    mean_excess / nullif(tracking_error, 0) as information_ratio, together / nullif(market, 0) as beta,
    together / nullif(sqrt(market) * sqrt(own), 0) as correlation
from measured left join benchmarks using (benchmark_id)
