-- Both sides of time, cost, bytes and rows per common model.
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
), cm as (
    select candidate_run, baseline_run, model_name, b_time as baseline_time, c_time as candidate_time,
        c_time - b_time as time_delta, b_cost as baseline_cost, c_cost as candidate_cost,
        (c_cost::decimal(20,2) - b_cost::decimal(20,2))::double as cost_delta,
        b_bytes as baseline_bytes, c_bytes as candidate_bytes, c_bytes - b_bytes as bytes_delta,
        b_rows as baseline_rows, c_rows as candidate_rows, c_rows - b_rows as rows_delta,
        b_hash is not distinct from c_hash as hash_match
    from common
), cms as (
    select *, case when cost_delta > 0.01 then 'regressed' when cost_delta < -0.01 then 'improved' else 'neutral' end as status
    from cm
)
select * from cms
