-- The ten highest-impact flagged models per run pair.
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
), reg0 as (
    select pipeline, baseline_run, candidate_run, model_name, round(100.0 * (c_time::double - b_time::double) / nullif(b_time::double, 0), 2) + 0.0 as time_delta_pct,
        round(100.0 * (c_cost::double - b_cost::double) / nullif(b_cost::double, 0), 2) + 0.0 as cost_delta_pct, drift as output_drift
    from common
), reg as (
    select *, coalesce(time_delta_pct > 10, false) as time_regressed, coalesce(cost_delta_pct > 20, false) as cost_regressed,
        round(0.4 * least(greatest(coalesce(time_delta_pct, 0.0), 0.0), 100.0)
              + 0.4 * least(greatest(coalesce(cost_delta_pct, 0.0), 0.0), 100.0)
              + case when output_drift then 20.0 else 0.0 end, 2) + 0.0 as impact_score
    from reg0
), regs as (
    select *, case when output_drift then 'CRITICAL' when time_regressed then 'HIGH' when cost_regressed then 'MEDIUM'
                   else 'LOW' end as severity
    from reg
), c as (
    select *, count(*) over (partition by candidate_run) as models_analysed,
        count(*) filter (where severity = 'CRITICAL') over (partition by candidate_run) as critical_count
    from regs
), f as (
    select *, row_number() over (partition by candidate_run order by impact_score desc, model_name asc) as position
    from c where time_regressed or cost_regressed or output_drift
)
select candidate_run, position::int as position, model_name, impact_score, severity, models_analysed::bigint as models_analysed,
    critical_count::bigint as critical_count
from f where position <= 10
