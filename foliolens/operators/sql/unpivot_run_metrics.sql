-- One row per model run and numeric metric.
select run_id, model_name, 'execution_time_seconds' as field_name, execution_time_seconds::double as value from model_runs
union all select run_id, model_name, 'rows_produced', rows_produced::double from model_runs
union all select run_id, model_name, 'bytes_scanned', bytes_scanned::double from model_runs
