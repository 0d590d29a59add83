-- Times outside the 1.5 x IQR fences of their run.
with mr as (select distinct on (run_id, model_name) * from model_runs),
cr as (
    select run_id, pipeline, model_name, materialization, status, tags, depends_on, query_id, started_at, output_hash,
        compiled_sql, execution_time_seconds as raw_time, rows_produced as raw_rows, bytes_scanned as raw_bytes,
        (case when execution_time_seconds is null or execution_time_seconds < 0 then 0
              else execution_time_seconds end)::double as execution_time,
        (case when rows_produced is null or rows_produced < 0 then 0 else rows_produced end)::bigint as rows_produced,
        (case when bytes_scanned is null or bytes_scanned < 0 then 0 else bytes_scanned end)::bigint as bytes_scanned,
        coalesce(list_filter(tags, lambda t: t in ('staging', 'intermediate', 'marts', 'report'))[1], 'staging')
            as model_layer
    from mr
), cc as (
    select *, round(bytes_scanned::double / 10737418240.0, 4) + 0.0 as credits,
        round((round(bytes_scanned::double / 10737418240.0, 4) + 0.0) * 2.0, 2) + 0.0 as cost
    from cr
), o as (
    select run_id, model_name, execution_time,
        row_number() over (partition by run_id order by execution_time, model_name) - 1 as idx,
        count(*) over (partition by run_id) as n,
        avg(execution_time) over (partition by run_id) as run_mean,
        stddev_pop(execution_time) over (partition by run_id) as run_stddev
    from cc
), q as (
    select *, max(case when idx = n // 4 then execution_time end) over (partition by run_id) as q1,
        max(case when idx = (3 * n) // 4 then execution_time end) over (partition by run_id) as q3
    from o
)
select run_id, model_name, execution_time, q1, q3, q1 - 1.5 * (q3 - q1) as lower_fence,
    q3 + 1.5 * (q3 - q1) as upper_fence, run_mean, run_stddev,
    n >= 4 and (execution_time < q1 - 1.5 * (q3 - q1) or execution_time > q3 + 1.5 * (q3 - q1)) as is_outlier
from q
