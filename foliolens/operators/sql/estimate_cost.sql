-- Per run and model: credits for the bytes scanned and their cost at the standard and enterprise prices.
with mr as (select distinct on (run_id, model_name) * from model_runs),
b as (
    select run_id, pipeline, model_name,
        (case when bytes_scanned is null or bytes_scanned < 0 then 0 else bytes_scanned end)::bigint as bytes_scanned
    from mr
), c as (
    select *, round(bytes_scanned::double / 10737418240.0, 4) + 0.0 as credits from b
)
select run_id, pipeline, model_name, bytes_scanned, credits,
    round(credits * 2.0, 2) + 0.0 as cost_standard_usd,
    round(credits * 3.0, 2) + 0.0 as cost_enterprise_usd
from c
