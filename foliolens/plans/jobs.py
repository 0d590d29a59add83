"""Batch jobs that materialize results: tables replaced in full, views and JSON exports.

Each job reads the sources of ``location`` with their declared schemas and
writes under ``target``. Tables are written with Spark's job committer and
replaced in full, so a rerun after an interrupted run leaves a complete
table. Later steps of a job read the table just written instead of
recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolens.operators import drift_causes as causes
from foliolens.operators import investor_returns, market_risk, measured, report_chain, restatements
from foliolens.operators import runs as rh
from foliolens.operators import trades as tr
from foliolens.operators.staging import clean_valuations
from foliolens.plans import performance, positions, runs, trading
from foliolens.sources import reports
from foliolens.sources.artifacts import quarantined_documents
from foliolens.sources.tables import export_json, publish_views, read_source_table, read_table, write_table


def _path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def cashflow_job(spark: SparkSession, location: str, target: str) -> dict:
    """Monthly cashflows and portfolio attributes as tables, and the monthly table as ordered JSON."""
    monthly = write_table(trading.monthly_cashflows(spark, location), _path(target, "monthly_cashflows"))
    attributes = write_table(trading.portfolio_attributes(spark, location), _path(target, "portfolio_attributes"))
    export = export_json(
        read_table(spark, monthly),
        _path(target, "monthly_cashflows_json"),
        ["portfolio_id", "cashflow_month", "cashflow_type", "currency"],
        "monthly_cashflows",
    )
    return {"monthly_cashflows": monthly, "portfolio_attributes": attributes, "export": export}


def trade_job(spark: SparkSession, location: str, target: str) -> dict:
    """The trade-metrics table, with execution quality and trade summary queryable by name."""
    metrics = write_table(trading.trade_metrics(spark, location), _path(target, "trade_metrics"))
    written = read_table(spark, metrics)
    views = publish_views(
        {"execution_quality": tr.execution_quality(written), "trade_summary": tr.trade_summary(written)}
    )
    return {"trade_metrics": metrics, "views": views}


def performance_job(spark: SparkSession, location: str, target: str, partition_by_year: bool = True) -> dict:
    """The portfolio performance fact table, optionally partitioned by year, and the executive summary view."""
    table = write_table(
        performance.portfolio_performance(spark, location),
        _path(target, "portfolio_performance"),
        partition_by=["year"] if partition_by_year else None,
        cluster_by=["portfolio_id", "valuation_date"],
    )
    views = publish_views({"executive_summary": performance.executive_summary(spark, location)})
    return {"portfolio_performance": table, "views": views}


def position_job(spark: SparkSession, location: str, target: str) -> dict:
    """The position snapshot table, partitioned by position date."""
    table = write_table(
        positions.position_snapshot(spark, location), _path(target, "position_snapshot"),
        partition_by=["position_date"], cluster_by=["portfolio_id", "position_id"],
    )
    return {"position_snapshot": table}


def run_report_job(spark: SparkSession, location: str, target: str) -> dict:
    """Run summaries, per-layer and per-model side tables, and one JSON report per run.

    Each run's report nests its layers and flags; the per-run lists are
    bounded by the number of models in a run.
    """
    clean = runs.cleaned_runs(spark, location)
    summary = write_table(rh.run_summary(clean), _path(target, "run_summary"))
    layers = write_table(rh.layer_breakdown(clean), _path(target, "layer_breakdown"))
    flags = write_table(rh.run_quality_flags(clean), _path(target, "run_quality_flags"))
    s, lyr, flg = read_table(spark, summary), read_table(spark, layers), read_table(spark, flags)
    per_layer = lyr.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(*[c for c in lyr.columns if c != "run_id"]))).alias("layers"))
    per_flag = flg.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("model_name", "flag", "level"))).alias("flags"))
    report = s.join(per_layer, "run_id", "left").join(per_flag, "run_id", "left").select(
        "run_id",
        F.struct(*[c for c in s.columns if c != "run_id"]).alias("summary"),
        F.coalesce("layers", F.array()).alias("layers"),
        F.coalesce("flags", F.array()).alias("flags"),
    )
    reports = _path(target, "run_reports_json")
    report.write.mode("overwrite").partitionBy("run_id").json(reports)
    return {"run_summary": summary, "layer_breakdown": layers, "run_quality_flags": flags, "reports": reports}


def run_compare_job(spark: SparkSession, location: str, target: str) -> dict:
    """Regressions and recommendations as tables, and one JSON comparison per run pair."""
    clean = runs.cleaned_runs(spark, location)
    common = rh.common_models(clean, rh.run_pairs(clean))
    regressions = write_table(rh.detect_regressions(common), _path(target, "regressions"))
    reg = read_table(spark, regressions)
    recs = rh.prioritize_recommendations(rh.match_rules(runs.cleaned_runs(spark, location, with_sql=True), reg, rh.rules_frame(spark)), reg)
    recommendations = write_table(recs, _path(target, "recommendations"))
    per_pair = reg.groupBy("candidate_run", "baseline_run", "pipeline").agg(
        F.count(F.lit(1)).alias("models_compared"),
        F.sort_array(F.collect_list(F.struct(*[c for c in reg.columns if c not in ("candidate_run", "baseline_run", "pipeline")]))).alias("models"),
    )
    comparisons = _path(target, "comparisons_json")
    per_pair.write.mode("overwrite").partitionBy("candidate_run").json(comparisons)
    return {"regressions": regressions, "recommendations": recommendations, "comparisons": comparisons}


def realized_gains_job(spark: SparkSession, location: str, target: str) -> dict:
    """Every sale's realized gain, and the lots that are still open with their cost."""
    gains = write_table(trading.realized_gains(spark, location), _path(target, "realized_gains"))
    left = write_table(trading.open_lots(spark, location), _path(target, "open_lots"))
    return {"realized_gains": gains, "open_lots": left}


def position_reconciliation_job(spark: SparkSession, location: str, target: str) -> dict:
    """The reconciliation of positions with trades, and the trades that no snapshot interval covers."""
    table = write_table(positions.position_reconciliation(spark, location), _path(target, "position_reconciliation"))
    uncovered = write_table(positions.uncovered_trades(spark, location), _path(target, "uncovered_trades"))
    return {"position_reconciliation": table, "uncovered_trades": uncovered}


def _json_per_key(rows: DataFrame, keys: Sequence[str], order: str, target: str) -> str:
    """One JSON document per value of the first key, holding ``keys`` and the key's rows; these are few per key."""
    values = F.struct(order, *[c for c in rows.columns if c not in (*keys, order)])
    grouped = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(values)).alias("models"))
    grouped.write.mode("overwrite").partitionBy(keys[0]).json(target)
    return target


def measure_runs_job(spark: SparkSession, location: str, target: str) -> dict:
    """The run table measured from the runs' documents, the unreadable documents, and one JSON report per run."""
    received = read_source_table(spark, location, "run_artifacts")
    quarantine = write_table(quarantined_documents(received), _path(target, "document_quarantine"))
    table = write_table(runs.measure_runs(spark, location), _path(target, "measured_runs"))
    reports = _json_per_key(read_table(spark, table), ["run_id"], "unique_id", _path(target, "measured_runs_json"))
    return {"quarantine": quarantine, "measured_runs": table, "reports": reports}


def profile_runs_job(spark: SparkSession, location: str, target: str) -> dict:
    """Every model's profile, the views worth materializing with their saving, the runs' profiles and one JSON profile per run."""
    models = write_table(measured.profile_models(runs.measured_models(spark, location)), _path(target, "model_profiles"))
    profiled = read_table(spark, models)
    candidates = profiled.filter("is_candidate").select(
        "run_id", "unique_id", "model_name", "execution_time_seconds", "fan_out", "view_cost_seconds", "saving_seconds"
    )
    saved = write_table(candidates, _path(target, "materialization_candidates"))
    table = write_table(measured.profile_runs(profiled), _path(target, "run_profiles"))
    profiles = _path(target, "run_profiles_json")
    read_table(spark, table).write.mode("overwrite").partitionBy("run_id").json(profiles)
    return {"model_profiles": models, "materialization_candidates": saved, "run_profiles": table, "profiles": profiles}


def report_compare_job(spark: SparkSession, reports_path: str, target: str) -> dict:
    """Report files compared with the one before them: one row and one JSON document per pair, and a quarantine.

    ``reports_path`` is a folder of JSON files, each named by its report id.
    """
    received = reports.read_report_files(spark, reports_path)
    quarantine = write_table(reports.report_quarantine(received), _path(target, "report_quarantine"))
    judged = reports.judge_reports(received)
    pairs = report_chain.report_pairs(judged)
    compared = write_table(report_chain.compared_models(pairs, reports.judge_models(judged)), _path(target, "compared_models"))
    models = read_table(spark, compared)
    table = write_table(report_chain.compare_reports(pairs, models), _path(target, "report_comparison"))
    per_pair = models.groupBy("candidate_report").agg(F.sort_array(F.collect_list(F.struct("model_name", "baseline", "candidate"))).alias("models"))
    comparisons = _path(target, "report_comparison_json")
    read_table(spark, table).join(per_pair, "candidate_report", "left").write.mode("overwrite").partitionBy("candidate_report").json(comparisons)
    return {"quarantine": quarantine, "compared_models": compared, "report_comparison": table, "comparisons": comparisons}


def time_weighted_returns_job(spark: SparkSession, location: str, target: str) -> dict:
    """Monthly flow-adjusted returns, and the flows that no pair of valuations covers."""
    valuations = clean_valuations(read_source_table(spark, location, "valuations"))
    flows = investor_returns.investor_flows(read_source_table(spark, location, "cashflows"))
    table = write_table(investor_returns.time_weighted_returns(valuations, flows), _path(target, "time_weighted_returns"))
    left_out = write_table(investor_returns.flows_left_out(valuations, flows), _path(target, "flows_left_out"))
    return {"time_weighted_returns": table, "flows_left_out": left_out}


def restatement_impact_job(spark: SparkSession, location: str, target: str) -> dict:
    """Months as reported against today's figures, and the late valuations with their delay."""
    late = restatements.late_valuations(read_source_table(spark, location, "valuations"))
    table = write_table(performance.restatement_impact(spark, location), _path(target, "restatement_impact"))
    return {"restatement_impact": table, "late_valuations": write_table(late, _path(target, "late_valuations"))}


def value_at_risk_job(spark: SparkSession, location: str, target: str) -> dict:
    """The risk table, every portfolio's result in every scenario, and the holdings without a price history."""
    holdings = read_table(spark, write_table(market_risk.latest_holdings(positions.staged_positions(spark, location)), _path(target, "latest_holdings")))
    moves = read_table(spark, write_table(market_risk.price_moves(trading.clean_market_prices(spark, location)), _path(target, "price_moves")))
    results = write_table(market_risk.scenario_results(holdings, moves), _path(target, "scenario_results"))
    table = write_table(market_risk.value_at_risk(holdings, moves, read_table(spark, results)), _path(target, "value_at_risk"))
    unpriced = write_table(market_risk.holdings_without_prices(holdings, moves), _path(target, "holdings_without_prices"))
    return {"value_at_risk": table, "scenario_results": results, "holdings_without_prices": unpriced}


def drift_causes_job(spark: SparkSession, location: str, target: str) -> dict:
    """Causes of changed outputs, SQL changes without effect on the output, and one JSON report per run pair."""
    compared = read_table(spark, write_table(runs.compared_sql(spark, location), _path(target, "compared_sql")))
    table = write_table(causes.drift_causes(compared), _path(target, "drift_causes"))
    harmless = write_table(causes.harmless_rewrites(compared), _path(target, "harmless_rewrites"))
    keys = ["candidate_run", "baseline_run", "pipeline"]
    reports = _json_per_key(read_table(spark, table), keys, "model_name", _path(target, "drift_causes_json"))
    return {"drift_causes": table, "harmless_rewrites": harmless, "reports": reports}


def sql_rewrites_job(spark: SparkSession, location: str, target: str) -> dict:
    """Every SQL version of every model, and one JSON document per pipeline with its models' versions, one per line."""
    table = write_table(runs.sql_rewrites(spark, location), _path(target, "sql_rewrites"))
    reports = _path(target, "sql_rewrites_json")
    read_table(spark, table).repartition("pipeline").sortWithinPartitions("model_name", "version").write.mode("overwrite").partitionBy("pipeline").json(reports)
    return {"sql_rewrites": table, "reports": reports}


def warehouse_uptime_job(spark: SparkSession, location: str, target: str) -> dict:
    """What each warehouse's running time was spent on, per day."""
    return {"warehouse_uptime": write_table(runs.warehouse_uptime(spark, location), _path(target, "warehouse_uptime"))}
