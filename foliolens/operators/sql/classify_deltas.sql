-- Each metric delta as improved, regressed or neutral within half a percent.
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
), runs_ as (
    select pipeline, run_id, min(started_at) as s from cc group by pipeline, run_id
), pairs as (
    select * from (
        select pipeline, lag(run_id) over (partition by pipeline order by s, run_id) as baseline_run,
            run_id as candidate_run
        from runs_
    ) where baseline_run is not null
), common as (
    select p.pipeline, p.baseline_run, p.candidate_run, b.model_name,
        b.execution_time as b_time, c.execution_time as c_time, b.cost as b_cost, c.cost as c_cost,
        b.bytes_scanned as b_bytes, c.bytes_scanned as c_bytes, b.rows_produced as b_rows, c.rows_produced as c_rows,
        b.output_hash as b_hash, c.output_hash as c_hash,
        b.output_hash is not null and c.output_hash is not null and b.output_hash <> c.output_hash as drift
    from pairs p join cc b on b.run_id = p.baseline_run
    join cc c on c.run_id = p.candidate_run and c.model_name = b.model_name
), md0 as (
    select baseline_run, candidate_run, model_name, 'execution_time' as metric, b_time::double as b, c_time::double as c,
        true as lower_better, drift from common
    union all select baseline_run, candidate_run, model_name, 'cost', b_cost::double, c_cost::double, true, drift from common
    union all select baseline_run, candidate_run, model_name, 'bytes_scanned', b_bytes::double, c_bytes::double, true, drift from common
    union all select baseline_run, candidate_run, model_name, 'rows_produced', b_rows::double, c_rows::double, false, drift from common
), md as (
    select baseline_run, candidate_run, model_name, metric, b as baseline_value, c as candidate_value,
        round(100.0 * (c - b) / nullif(b, 0), 2) + 0.0 as delta_pct,
        case when b is null or c is null then 'null_value' when b = 0 then 'N/A - baseline zero' else 'success' end as status,
        case when round(100.0 * (c - b) / nullif(b, 0), 2) is null then 'N/A'
             when (lower_better and c < b) or (not lower_better and c > b) then '+' else '-' end as direction,
        drift as output_drift
    from md0
)
select candidate_run, model_name, metric, delta_pct,
    case when delta_pct is null or abs(delta_pct) < 0.5 then 'neutral' when direction = '+' then 'improved'
         else 'regressed' end as classification
from md
