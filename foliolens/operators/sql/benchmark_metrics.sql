-- Per benchmark: mean return over 90 and 365 rows and sample volatility over 90.
with bcut as (
    select benchmark_id, return_date, daily_return, row_number() over (
        partition by benchmark_id, return_date order by created_at desc, daily_return desc) as rn
    from benchmark_returns where daily_return is not null
), bench as (
    select benchmark_id, return_date, daily_return from bcut where rn = 1
)
select benchmark_id, return_date, daily_return,
    sum(daily_return) over (partition by benchmark_id order by return_date rows between 89 preceding and current row)::double / count(daily_return) over (partition by benchmark_id order by return_date rows between 89 preceding and current row)::double as return_90d,
    sum(daily_return) over (partition by benchmark_id order by return_date rows between 364 preceding and current row)::double / count(daily_return) over (partition by benchmark_id order by return_date rows between 364 preceding and current row)::double as return_1y,
    stddev_samp(daily_return) over (partition by benchmark_id order by return_date rows between 89 preceding and current row) as volatility_90d
from bench
