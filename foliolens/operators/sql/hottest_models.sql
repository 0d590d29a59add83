-- The ten slowest models per run with run totals.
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
), models as (select distinct pipeline, model_name from model_runs),
edges as (
    select distinct e.pipeline, e.upstream, e.downstream from (
        select pipeline, unnest(depends_on) as upstream, model_name as downstream from model_runs
    ) e
    join models u on u.pipeline = e.pipeline and u.model_name = e.upstream
    join models d on d.pipeline = e.pipeline and d.model_name = e.downstream
), fan as (
    select m.pipeline, m.model_name,
        coalesce((select list_sort(list(distinct e.upstream)) from edges e
                  where e.pipeline = m.pipeline and e.downstream = m.model_name), []::varchar[]) as upstream,
        coalesce((select list_sort(list(distinct e.downstream)) from edges e
                  where e.pipeline = m.pipeline and e.upstream = m.model_name), []::varchar[]) as downstream
    from models m
), mat as (
    select c.run_id, c.model_name, c.execution_time, len(f.downstream)::int as fan_out,
        round(c.execution_time * len(f.downstream), 4) + 0.0 as reevaluation_cost,
        round(c.execution_time * len(f.downstream) - c.execution_time, 4) + 0.0 as saving
    from cc c join fan f on f.pipeline = c.pipeline and f.model_name = c.model_name
    where c.materialization = 'view' and len(f.downstream) > 0
), vc as (
    select run_id, sum(reevaluation_cost::decimal(28,4))::double as run_view_cost from mat group by run_id
), r as (
    select run_id, model_name, execution_time,
        sum(execution_time::decimal(28,6)) over (partition by run_id)::double as run_total_time,
        row_number() over (partition by run_id order by execution_time desc, model_name asc) as position
    from cc
)
select r.run_id, position::int as position, model_name, execution_time, run_total_time,
    coalesce(vc.run_view_cost, 0.0) as run_view_cost
from r left join vc on vc.run_id = r.run_id where position <= 10
