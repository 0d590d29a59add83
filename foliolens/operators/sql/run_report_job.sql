-- Per run: counts, time statistics, rows, bytes, cost and hash coverage.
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
)
select run_id, any_value(pipeline) as pipeline, min(started_at) as started_at, count(*)::bigint as model_count,
    count(*) filter (where status in ('error', 'partial'))::bigint as error_count,
    sum(execution_time::decimal(28,6))::double as total_time, avg(execution_time) as mean_time,
    median(execution_time) as median_time, coalesce(stddev_samp(execution_time), 0.0) as stddev_time,
    min(execution_time) as min_time, max(execution_time) as max_time,
    avg(execution_time) > 0 and coalesce(stddev_samp(execution_time), 0.0) > 0.1 * avg(execution_time) as high_variance,
    sum(rows_produced)::bigint as total_rows, sum(bytes_scanned)::bigint as total_bytes,
    sum(credits::decimal(28,4))::double as total_credits, sum(cost::decimal(28,2))::double as total_cost_usd,
    floor(100 * count(output_hash) / count(*))::bigint as hash_coverage_pct
from cc group by run_id
