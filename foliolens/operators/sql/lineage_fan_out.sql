-- Per pipeline and model: sorted upstream and downstream models and fan-out.
with models as (select distinct pipeline, model_name from model_runs),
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
)
select pipeline, model_name, upstream, downstream, len(downstream)::int as fan_out from fan
