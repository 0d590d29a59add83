-- Joins, common table expressions and window functions in each model's SQL text.
with d as (select distinct model_name, compiled_sql from model_runs), s as (
    select *, regexp_replace(compiled_sql, '(''(?:[^'']|'''')*'')|--[^\n]*|/\*[\s\S]*?(?:\*/|$)', '\1', 'g') as stripped
    from d
)
select model_name, compiled_sql,
    len(regexp_extract_all(stripped, '(?i)\b(?:inner|left|right|full|cross)(?:\s+outer)?\s+join\b'))::int as join_count,
    len(regexp_extract_all(stripped, '(?i)(?:\bwith\b(?:\s+recursive\b)?|,)\s*[a-z_][a-z0-9_]*\s+as\s*\('))::int as cte_count,
    len(regexp_extract_all(stripped, '(?i)\bover\s*\('))::int as window_function_count
from s
