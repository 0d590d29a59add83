-- Model runs whose metrics exceed an advice rule's threshold.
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
), cx as (
    select *, regexp_replace(compiled_sql, '(''(?:[^'']|'''')*'')|--[^\n]*|/\*[\s\S]*?(?:\*/|$)', '\1', 'g') as stripped
    from cc
), cxs as (
    select run_id, model_name, execution_time,
        len(regexp_extract_all(stripped, '(?i)\b(?:inner|left|right|full|cross)(?:\s+outer)?\s+join\b'))::double as join_count,
        len(regexp_extract_all(stripped, '(?i)(?:\bwith\b(?:\s+recursive\b)?|,)\s*[a-z_][a-z0-9_]*\s+as\s*\('))::double as cte_count,
        len(regexp_extract_all(stripped, '(?i)\bover\s*\('))::double as window_function_count
    from cx
), rules as (
    select * from (values
        ('join_count', 5.0, 'Many joins: pre-join stable dimensions or split the model.'),
        ('cte_count', 3.0, 'Many common table expressions: materialize shared steps.'),
        ('window_function_count', 2.0, 'Several window functions: share one window specification.'),
        ('execution_time', 10.0, 'Slow model: prune columns and filter early, or build it incrementally.'),
        ('cost', 20.0, 'Cost rose sharply against the previous run: check scanned bytes and filters.')
    ) as t(rule_id, threshold, advice)
), metrics as (
    select x.run_id, x.model_name, x.join_count, x.cte_count, x.window_function_count, x.execution_time,
        r.cost_delta_pct as cost
    from cxs x left join regs r on r.candidate_run = x.run_id and r.model_name = x.model_name
), longm as (
    select run_id, model_name, 'join_count' as rule_id, join_count as metric_value from metrics
    union all select run_id, model_name, 'cte_count', cte_count from metrics
    union all select run_id, model_name, 'window_function_count', window_function_count from metrics
    union all select run_id, model_name, 'execution_time', execution_time from metrics
    union all select run_id, model_name, 'cost', cost from metrics
), matched as (
    select l.run_id, l.model_name, l.rule_id, l.metric_value, r.threshold::double as threshold, r.advice
    from longm l join rules r on l.rule_id = r.rule_id and l.metric_value > r.threshold
), prio0 as (
    select m.run_id, m.model_name, m.rule_id, coalesce(g.impact_score, 0.0) as impact_score, m.metric_value, m.threshold,
        coalesce(g.cost_regressed and g.cost_delta_pct > 20, false) as cost_hit
    from matched m left join regs g on g.candidate_run = m.run_id and g.model_name = m.model_name
), prio as (
    select run_id, model_name, rule_id, impact_score,
        case when threshold <= 0 then 0.0
             else round(least(100.0, impact_score * metric_value / threshold
                        + case when cost_hit then 25.0 else 0.0 end), 2) + 0.0 end as score,
        cost_hit
    from prio0
), prios as (
    select run_id, model_name, rule_id, impact_score, score,
        case when score > 66 or cost_hit then 'HIGH' when score >= 33 then 'MEDIUM' else 'LOW' end as priority
    from prio
)
select run_id, model_name, rule_id, metric_value, threshold, advice from matched
