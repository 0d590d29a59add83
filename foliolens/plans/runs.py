"""Run-history reports over the model run table, each read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolens.functions.sql_text import complexity_columns
from foliolens.operators import drift_causes as causes
from foliolens.operators import measured, report_chain, rewrites, warehouse
from foliolens.operators import runs as rh
from foliolens.sources import artifacts, reports
from foliolens.sources.tables import read_source_table


def cleaned_runs(spark: SparkSession, location: str, with_sql: bool = False) -> DataFrame:
    """One row per run and model with cleaned metrics, layer, credits and cost."""
    return rh.clean_runs(read_source_table(spark, location, "model_runs"), with_sql=with_sql)


def _common(spark: SparkSession, location: str) -> DataFrame:
    clean = cleaned_runs(spark, location)
    return rh.common_models(clean, rh.run_pairs(clean))


def run_summary(spark: SparkSession, location: str) -> DataFrame:
    return rh.run_summary(cleaned_runs(spark, location))


def layer_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return rh.layer_breakdown(cleaned_runs(spark, location))


def run_quality_flags(spark: SparkSession, location: str) -> DataFrame:
    return rh.run_quality_flags(cleaned_runs(spark, location))


def runtime_outliers(spark: SparkSession, location: str) -> DataFrame:
    return rh.runtime_outliers(cleaned_runs(spark, location))


def estimate_scan_bytes(spark: SparkSession, location: str) -> DataFrame:
    return rh.estimate_scan_bytes(cleaned_runs(spark, location))


def query_log_complexity(spark: SparkSession, location: str) -> DataFrame:
    """Joins, common table expressions and window functions counted in each model's SQL."""
    runs = read_source_table(spark, location, "model_runs").select("model_name", "compiled_sql").distinct()
    counts = complexity_columns(runs["compiled_sql"])
    return runs.select("model_name", "compiled_sql", *[c.alias(n) for n, c in counts.items()])


def model_set_changes(spark: SparkSession, location: str) -> DataFrame:
    clean = cleaned_runs(spark, location)
    return rh.model_set_changes(clean, rh.run_pairs(clean))


def regressions(spark: SparkSession, location: str) -> DataFrame:
    """Each run against the previous run of its pipeline: deltas, drift, flags, impact and severity per model."""
    return rh.detect_regressions(_common(spark, location))


def metric_deltas(spark: SparkSession, location: str) -> DataFrame:
    return rh.metric_deltas(_common(spark, location))


def output_drift(spark: SparkSession, location: str) -> DataFrame:
    return rh.output_drift(_common(spark, location))


def delta_summary(spark: SparkSession, location: str) -> DataFrame:
    return rh.delta_summary(metric_deltas(spark, location))


def classify_deltas(spark: SparkSession, location: str) -> DataFrame:
    return rh.classify_deltas(metric_deltas(spark, location))


def compare_models(spark: SparkSession, location: str) -> DataFrame:
    return rh.compare_models(_common(spark, location))


def comparison_summary(spark: SparkSession, location: str) -> DataFrame:
    return rh.comparison_summary(compare_models(spark, location))


def top_regressions(spark: SparkSession, location: str) -> DataFrame:
    return rh.top_regressions(regressions(spark, location))


def match_rules(spark: SparkSession, location: str) -> DataFrame:
    clean = cleaned_runs(spark, location)
    reg = rh.detect_regressions(rh.common_models(clean, rh.run_pairs(clean)))
    return rh.match_rules(cleaned_runs(spark, location, with_sql=True), reg, rh.rules_frame(spark))


def prioritize_recommendations(spark: SparkSession, location: str) -> DataFrame:
    clean = cleaned_runs(spark, location)
    reg = rh.detect_regressions(rh.common_models(clean, rh.run_pairs(clean)))
    return rh.prioritize_recommendations(rh.match_rules(cleaned_runs(spark, location, with_sql=True), reg, rh.rules_frame(spark)), reg)


def recommendation_summary(spark: SparkSession, location: str) -> DataFrame:
    return rh.recommendation_summary(prioritize_recommendations(spark, location))


def lineage_fan_out(spark: SparkSession, location: str) -> DataFrame:
    return rh.lineage_fan_out(read_source_table(spark, location, "model_runs"))


def critical_path(spark: SparkSession, location: str) -> DataFrame:
    return rh.critical_path(cleaned_runs(spark, location))


def materialization_candidates(spark: SparkSession, location: str) -> DataFrame:
    clean = cleaned_runs(spark, location)
    return rh.materialization_candidates(clean, rh.lineage_fan_out(read_source_table(spark, location, "model_runs")))


def hottest_models(spark: SparkSession, location: str) -> DataFrame:
    clean = cleaned_runs(spark, location)
    fan_out = rh.lineage_fan_out(read_source_table(spark, location, "model_runs"))
    return rh.hottest_models(clean, rh.materialization_candidates(clean, fan_out))


def report_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Valid model rows of the received run reports."""
    return reports.report_ingest(read_source_table(spark, location, "run_reports"))


def report_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Malformed reports and model entries with their error kind."""
    return reports.report_quarantine(read_source_table(spark, location, "run_reports"))


def validate_run_records(spark: SparkSession, location: str) -> DataFrame:
    """Every problem found in the received run reports, one row per finding."""
    return reports.validate_reports(read_source_table(spark, location, "run_reports"))


def clean_run_metrics(spark: SparkSession, location: str) -> DataFrame:
    return rh.clean_run_metrics(cleaned_runs(spark, location))


def estimate_cost(spark: SparkSession, location: str) -> DataFrame:
    return rh.estimate_cost(cleaned_runs(spark, location))


def _newest_artifacts(spark: SparkSession, location: str) -> DataFrame:
    return artifacts.newest_documents(read_source_table(spark, location, "run_artifacts"))


def read_model_artifacts(spark: SparkSession, location: str) -> DataFrame:
    """One row per run and model from the newest model definitions and run results received for each run."""
    newest = _newest_artifacts(spark, location)
    return artifacts.model_runs_from_artifacts(artifacts.declared_models(newest), artifacts.model_results(newest))


def model_row_widths(spark: SparkSession, location: str) -> DataFrame:
    """Each model's columns and the bytes that a row of them takes, by the types declared for the run."""
    return artifacts.declared_models(_newest_artifacts(spark, location)).select("run_id", "unique_id", "model_name", "column_count", "row_width")


def measured_models(spark: SparkSession, location: str) -> DataFrame:
    """Every model of the runs that left both kinds of documents, measured by the warehouse's query log."""
    newest = _newest_artifacts(spark, location)
    with_results = newest.filter("kind = 'run_results'").select("run_id")
    models = artifacts.declared_models(newest).join(with_results, "run_id", "left_semi")
    return measured.measure_models(models, artifacts.model_results(newest), read_source_table(spark, location, "query_history"))


def measure_runs(spark: SparkSession, location: str) -> DataFrame:
    return measured.measured_runs(measured_models(spark, location))


def profile_runs(spark: SparkSession, location: str) -> DataFrame:
    return measured.profile_runs(measured.profile_models(measured_models(spark, location)))


def lineage_by_tag(spark: SparkSession, location: str) -> DataFrame:
    return rh.lineage_by_tag(read_source_table(spark, location, "model_runs"))


def compare_reports(spark: SparkSession, location: str) -> DataFrame:
    """Each received report against the one before it in its pipeline."""
    judged = reports.judge_reports(read_source_table(spark, location, "run_reports"))
    pairs = report_chain.report_pairs(judged)
    return report_chain.compare_reports(pairs, report_chain.compared_models(pairs, reports.judge_models(judged)))


def attach_query_history(spark: SparkSession, location: str) -> DataFrame:
    """Each model run with what the warehouse measured for its query in place of the recorded estimates."""
    found = rh.attach_query_history(cleaned_runs(spark, location), read_source_table(spark, location, "query_history"))
    return found.select(
        "run_id", "model_name", "query_id", "bytes_scanned", "rows_produced", "estimated_credits", "execution_time",
        "self_time", "measured",
    )


def sql_rewrites(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each model's SQL against the one before it."""
    return rewrites.sql_rewrites(read_source_table(spark, location, "model_runs"))


def warehouse_uptime(spark: SparkSession, location: str) -> DataFrame:
    """Busy and idle time, restarts and peaks of each warehouse per day."""
    return warehouse.warehouse_uptime(read_source_table(spark, location, "query_history"))


def compared_sql(spark: SparkSession, location: str) -> DataFrame:
    """Each run's models with what changed in SQL and output since the run before."""
    return causes.compared_sql(read_source_table(spark, location, "model_runs"), rh.run_pairs(cleaned_runs(spark, location)))


def drift_causes(spark: SparkSession, location: str) -> DataFrame:
    """Every output change between consecutive runs with the SQL changes that can explain it."""
    return causes.drift_causes(compared_sql(spark, location))
