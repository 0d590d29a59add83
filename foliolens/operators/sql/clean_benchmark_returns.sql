-- One return per benchmark and date: latest created_at, then the larger return.
with ranked as (
    select *, row_number() over (
        partition by benchmark_id, return_date order by created_at desc, daily_return desc) as rn
    from benchmark_returns
    where daily_return is not null
)
select benchmark_id, return_date, daily_return
from ranked
where rn = 1
