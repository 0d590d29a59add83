-- Per run and model: cleaned time, rows and bytes with the status of each raw value.
with mr as (select distinct on (run_id, model_name) * from model_runs)
select run_id, pipeline, model_name,
    coalesce(list_filter(tags, lambda t: t in ('staging', 'intermediate', 'marts', 'report'))[1], 'staging') as model_layer,
    (case when execution_time_seconds is null or execution_time_seconds < 0 then 0
          else execution_time_seconds end)::double as execution_time,
    case when execution_time_seconds is null then 'null_value' when execution_time_seconds < 0 then 'invalid'
         when execution_time_seconds = 0 then 'zero_time' else 'success' end as time_status,
    (case when rows_produced is null or rows_produced < 0 then 0 else rows_produced end)::bigint as rows_produced,
    case when rows_produced is null then 'null_value' when rows_produced < 0 then 'invalid'
         when rows_produced = 0 then 'zero_rows' else 'success' end as rows_status,
    (case when bytes_scanned is null or bytes_scanned < 0 then 0 else bytes_scanned end)::bigint as bytes_scanned,
    coalesce(execution_time_seconds > 0 and rows_produced >= 0, false) as kpi_data_complete
from mr
