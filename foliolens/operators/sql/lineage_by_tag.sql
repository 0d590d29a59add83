-- Per pipeline, tag and model: direct neighbours that carry the same tag, and fan-out.
with tagged as (
    select distinct pipeline, tag, model_name from (select pipeline, model_name, unnest(tags) as tag from model_runs)
    where tag is not null
), edges as (
    select distinct e.pipeline, u.tag, e.upstream, e.downstream from (
        select pipeline, unnest(depends_on) as upstream, model_name as downstream from model_runs
    ) e
    join tagged u on u.pipeline = e.pipeline and u.model_name = e.upstream
    join tagged d on d.pipeline = e.pipeline and d.model_name = e.downstream and d.tag = u.tag
), found as (
    select m.*,
        coalesce((select list_sort(list(e.upstream)) from edges e
                  where e.pipeline = m.pipeline and e.tag = m.tag and e.downstream = m.model_name), []::varchar[]) as upstream,
        coalesce((select list_sort(list(e.downstream)) from edges e
                  where e.pipeline = m.pipeline and e.tag = m.tag and e.upstream = m.model_name), []::varchar[]) as downstream
    from tagged m
)
select pipeline, tag, model_name, upstream, downstream, len(downstream)::int as fan_out from found
