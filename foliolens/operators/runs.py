"""Run-history analytics over a table of model runs.

The input is one row per (run_id, model_name) with the run's pipeline,
status, timings, row and byte counts, output hash, tags, dependencies and
compiled SQL, covering any number of runs. Comparisons pair every run with
the previous run of its pipeline and process all pairs in one job.
Thresholds, prices and rules are arguments; nothing is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliolens.functions.columns import label, ratio, rounded
from foliolens.functions.series import previous_in_series
from foliolens.functions.sql_text import complexity_columns

GIB = 2**30
BYTES_PER_CREDIT = 10 * GIB
STANDARD_PRICE = 2.0
ENTERPRISE_PRICE = 3.0
LAYERS = ("staging", "intermediate", "marts", "report")


def _non_negative(c: str) -> Column:
    x = F.col(c)
    return F.when(x.isNull() | (x < 0), F.lit(0)).otherwise(x)


def credits(bytes_col: Column) -> Column:
    """Credits for a scan: bytes / (10 × 2³⁰), rounded to 4 places."""
    return rounded(bytes_col.cast("double") / F.lit(float(BYTES_PER_CREDIT)), 4)


def cost(credit_col: Column, price: float = STANDARD_PRICE) -> Column:
    """Cost of the rounded credits at ``price`` per credit, rounded to cents."""
    return rounded(credit_col * F.lit(float(price)), 2)


def model_layer(tags: Column) -> Column:
    """The first tag that names a layer, staging when none does."""
    known = F.filter(tags, lambda t: t.isin(*LAYERS))
    return F.coalesce(F.try_element_at(known, F.lit(1)), F.lit("staging"))


def clean_runs(runs: DataFrame, price: float = STANDARD_PRICE, with_sql: bool = False) -> DataFrame:
    """One row per run and model with cleaned metrics, layer, credits and cost.

    Re-ingested copies of a (run, model) row count once; rows sharing a run
    and model are copies, so they are dropped as whole rows by a hash
    aggregate. NULL or negative times, row counts and byte counts become 0;
    ``kpi_data_complete`` tells whether the recorded time and row count
    were usable. The SQL text, by far the longest column, is carried along
    only ``with_sql``.
    """
    deduped = (runs if with_sql else runs.drop("compiled_sql")).distinct()
    t, rows = F.col("execution_time_seconds"), F.col("rows_produced")
    complete = t.isNotNull() & (t > 0) & rows.isNotNull() & (rows >= 0)
    out = deduped.select(
        "run_id", "pipeline", "model_name", "materialization", "status", "tags", "depends_on", "query_id",
        "started_at", "output_hash", *(["compiled_sql"] if with_sql else []),
        F.col("execution_time_seconds").alias("raw_execution_time"),
        F.col("rows_produced").alias("raw_rows_produced"),
        F.col("bytes_scanned").alias("raw_bytes_scanned"),
        _non_negative("execution_time_seconds").cast("double").alias("execution_time"),
        _non_negative("rows_produced").cast("bigint").alias("rows_produced"),
        _non_negative("bytes_scanned").cast("bigint").alias("bytes_scanned"),
        model_layer(F.col("tags")).alias("model_layer"),
        complete.alias("kpi_data_complete"),
    )
    c = credits(F.col("bytes_scanned"))
    return out.withColumn("estimated_credits", c).withColumn("estimated_cost_usd", cost(c, price))


def metric_status(raw: str, zero: str = "zero_time") -> Column:
    """null_value, invalid, ``zero`` or success for a raw numeric metric."""
    x = F.col(raw)
    return label([(x.isNull(), "null_value"), (x < 0, "invalid"), (x == 0, zero)], "success")


def clean_run_metrics(clean: DataFrame) -> DataFrame:
    """Per run and model: the cleaned time, rows and bytes with the status of each raw value.

    A NULL or negative raw value became 0; its status says why: null_value,
    invalid, zero_time or zero_rows, else success. kpi_data_complete is
    true when both time and row count were usable.
    """
    return clean.select(
        "run_id", "pipeline", "model_name", "model_layer",
        "execution_time", metric_status("raw_execution_time").alias("time_status"),
        "rows_produced", metric_status("raw_rows_produced", "zero_rows").alias("rows_status"),
        "bytes_scanned", "kpi_data_complete",
    )


def estimate_cost(clean: DataFrame, standard: float = STANDARD_PRICE, enterprise: float = ENTERPRISE_PRICE) -> DataFrame:
    """Per run and model: credits for the bytes scanned and their cost at the standard and enterprise prices.

    credits = bytes / (10 × 2³⁰) rounded to 4 places; each cost is the
    rounded credits × the price per credit, rounded to cents.
    """
    c = credits(F.col("bytes_scanned"))
    return clean.select(
        "run_id", "pipeline", "model_name", "bytes_scanned",
        c.alias("credits"),
        cost(c, standard).alias("cost_standard_usd"),
        cost(c, enterprise).alias("cost_enterprise_usd"),
    )


def exact_sum(c: str | Column, scale: int = 12) -> Column:
    """The sum of the values at ``scale`` decimal places, so that it does not depend on the order of the rows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(f"decimal(28,{scale})")).cast("double")


def run_summary(clean: DataFrame) -> DataFrame:
    """Per run: model and error counts, time statistics, rows, bytes, cost and hash coverage.

    Errors are models with status error or partial. The median of an even
    count is the mean of the two middle times; the sample stddev is 0 for a
    single model; high_variance flags a stddev above 10% of a positive mean.
    Totals of times, credits and cost are exact decimal sums.
    """
    t = F.col("execution_time")
    agg = clean.groupBy("run_id").agg(
        F.first("pipeline").alias("pipeline"),
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).cast("bigint").alias("model_count"),
        F.count_if(F.col("status").isin("error", "partial")).cast("bigint").alias("error_count"),
        exact_sum(t).alias("total_time"),
        F.avg(t).alias("mean_time"),
        F.median(t).alias("median_time"),
        F.coalesce(F.stddev_samp(t), F.lit(0.0)).alias("stddev_time"),
        F.min(t).alias("min_time"),
        F.max(t).alias("max_time"),
        F.sum("rows_produced").cast("bigint").alias("total_rows"),
        F.sum("bytes_scanned").cast("bigint").alias("total_bytes"),
        exact_sum("estimated_credits", 4).alias("total_credits"),
        exact_sum("estimated_cost_usd", 2).alias("total_cost_usd"),
        F.count("output_hash").alias("_hashed"),
    )
    mean = F.col("mean_time")
    return agg.select(
        "run_id", "pipeline", "started_at", "model_count", "error_count", "total_time", "mean_time", "median_time",
        "stddev_time", "min_time", "max_time",
        ((mean > 0) & (F.col("stddev_time") > F.lit(0.1) * mean)).alias("high_variance"),
        "total_rows", "total_bytes", "total_credits", "total_cost_usd",
        F.floor(F.lit(100) * F.col("_hashed") / F.col("model_count")).cast("bigint").alias("hash_coverage_pct"),
    )


def layer_breakdown(clean: DataFrame) -> DataFrame:
    """Per run and layer: models, total and mean time (4 places) and rows."""
    t = F.col("execution_time")
    agg = clean.groupBy("run_id", F.col("model_layer").alias("layer")).agg(
        F.count(F.lit(1)).cast("bigint").alias("model_count"),
        exact_sum(t).alias("_total"),
        F.sum("rows_produced").cast("bigint").alias("total_rows"),
    )
    return agg.select(
        "run_id", "layer", "model_count",
        rounded("_total", 4).alias("total_time"),
        rounded(F.col("_total") / F.col("model_count"), 4).alias("mean_time"),
        "total_rows",
    )


def run_quality_flags(clean: DataFrame) -> DataFrame:
    """One row per run, model and flag: incomplete_kpi_data, missing_hash, zero_rows.

    Incomplete metrics and a missing hash on anything but a view are
    warnings; zero rows is information.
    """
    t, rows = F.col("raw_execution_time"), F.col("raw_rows_produced")
    incomplete = t.isNull() | (t < 0) | (t == 0) | rows.isNull() | (rows < 0)
    missing_hash = F.col("output_hash").isNull() & (F.col("materialization") != "view")

    def flag(cond: Column, name: str, level: str) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("flag"), F.lit(level).alias("level")))

    flags = F.array_compact(
        F.array(
            flag(incomplete, "incomplete_kpi_data", "warning"),
            flag(missing_hash, "missing_hash", "warning"),
            flag(rows == 0, "zero_rows", "info"),
        )
    )
    return clean.select("run_id", "model_name", F.inline(flags))


def runtime_outliers(clean: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Flag times strictly outside the 1.5 × IQR fences of their run.

    Quartiles are the zero-based sorted elements n//4 and 3n//4, without
    interpolation. Runs of fewer than four models flag nothing. The run's
    mean and population stddev are carried.
    """
    t = F.col("execution_time")
    ordered = Window.partitionBy(*by).orderBy(t, "model_name")
    grp = Window.partitionBy(*by)
    base = clean.select(
        *by, "model_name", t.alias("execution_time"),
        (F.row_number().over(ordered) - 1).alias("_idx"),
        F.count(F.lit(1)).over(grp).alias("_n"),
        F.avg(t).over(grp).alias("run_mean"),
        F.stddev_pop(t).over(grp).alias("run_stddev"),
    )
    n, idx = F.col("_n"), F.col("_idx")
    with_q = base.select(
        "*",
        F.max(F.when(idx == F.floor(n / 4), F.col("execution_time"))).over(grp).alias("q1"),
        F.max(F.when(idx == F.floor(n * 3 / 4), F.col("execution_time"))).over(grp).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - F.lit(1.5) * iqr
    upper = F.col("q3") + F.lit(1.5) * iqr
    x = F.col("execution_time")
    return with_q.select(
        *by, "model_name", "execution_time", "q1", "q3",
        lower.alias("lower_fence"), upper.alias("upper_fence"), "run_mean", "run_stddev",
        ((n >= 4) & ((x < lower) | (x > upper))).alias("is_outlier"),
    )


def run_pairs(clean: DataFrame) -> DataFrame:
    """Each run paired with the previous run of its pipeline by earliest start, then run id.

    Runs are ordered within each pipeline and day, and the first run of a
    day looks up the last run of the pipeline's previous day, so a pipeline
    with a long history is not sorted in one task.
    """
    runs = clean.groupBy("pipeline", "run_id").agg(F.min("started_at").alias("run_started_at"))
    runs = runs.withColumn("_day", F.to_date("run_started_at"))
    with_prev = previous_in_series(runs, ["pipeline"], ["_day"], ["run_started_at", "run_id"], "run_id", "baseline_run")
    return with_prev.filter(F.col("baseline_run").isNotNull()).select(
        "pipeline", "baseline_run", F.col("run_id").alias("candidate_run")
    )


_SIDE_COLUMNS = ("execution_time", "estimated_cost_usd", "bytes_scanned", "rows_produced", "output_hash")


def _sides(clean: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    base = clean.select("run_id", "model_name", *_SIDE_COLUMNS)
    b = base.select(
        F.col("run_id").alias("baseline_run"), "model_name", *[F.col(c).alias(f"b_{c}") for c in _SIDE_COLUMNS]
    )
    c = base.select(
        F.col("run_id").alias("candidate_run"), "model_name", *[F.col(x).alias(f"c_{x}") for x in _SIDE_COLUMNS]
    )
    pb = pairs.join(b, "baseline_run")
    pc = pairs.join(c, "candidate_run")
    return pb.join(pc, ["pipeline", "baseline_run", "candidate_run", "model_name"], how)


def model_set_changes(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair, each model in either run marked new_model, removed_model or common."""
    both = _sides(clean, pairs, "full")
    in_b = F.col("b_execution_time").isNotNull()
    in_c = F.col("c_execution_time").isNotNull()
    change = F.when(in_b & in_c, "common").when(in_c, "new_model").otherwise("removed_model")
    return both.select("pipeline", "baseline_run", "candidate_run", "model_name", change.alias("change"))


def common_models(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair, the models present in both runs with both sides' metrics."""
    return _sides(clean, pairs, "inner")


def percent_change(base: Column, new: Column, digits: int = 2) -> Column:
    """100 (new − base) / base, rounded; NULL when base is 0 or NULL."""
    return rounded(F.try_divide(F.lit(100.0) * (new.cast("double") - base.cast("double")), base.cast("double")), digits)


def _drift() -> Column:
    b, c = F.col("b_output_hash"), F.col("c_output_hash")
    return b.isNotNull() & c.isNotNull() & (b != c)


def detect_regressions(
    common: DataFrame,
    time_threshold: float = 10.0,
    cost_threshold: float = 20.0,
    drift_points: float = 20.0,
) -> DataFrame:
    """Per pair and common model: time and cost deltas, drift, an impact score and severity.

    impact = 0.4 × time delta + 0.4 × cost delta, each clamped to 0-100 with
    NULL as 0, plus ``drift_points`` when the output hash changed. Flags are
    strict: a delta equal to the threshold is not a regression. Severity:
    drift CRITICAL, else time HIGH, else cost MEDIUM, else LOW.
    """
    td = percent_change(F.col("b_execution_time"), F.col("c_execution_time"))
    cd = percent_change(F.col("b_estimated_cost_usd"), F.col("c_estimated_cost_usd"))
    base = common.select(
        "pipeline", "baseline_run", "candidate_run", "model_name",
        td.alias("time_delta_pct"), cd.alias("cost_delta_pct"), _drift().alias("output_drift"),
    )

    def clamp(c: str) -> Column:
        return F.least(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)), F.lit(100.0))

    impact = F.lit(0.4) * clamp("time_delta_pct") + F.lit(0.4) * clamp("cost_delta_pct") + F.when(
        F.col("output_drift"), F.lit(float(drift_points))
    ).otherwise(F.lit(0.0))
    time_flag = F.coalesce(F.col("time_delta_pct") > time_threshold, F.lit(False))
    cost_flag = F.coalesce(F.col("cost_delta_pct") > cost_threshold, F.lit(False))
    return base.select(
        "*",
        time_flag.alias("time_regressed"),
        cost_flag.alias("cost_regressed"),
        rounded(impact, 2).alias("impact_score"),
    ).withColumn(
        "severity",
        label(
            [(F.col("output_drift"), "CRITICAL"), (F.col("time_regressed"), "HIGH"), (F.col("cost_regressed"), "MEDIUM")],
            "LOW",
        ),
    )


# Metric name, column suffix, and whether a lower value is an improvement.
DELTA_METRICS = (
    ("execution_time", "execution_time", True),
    ("cost", "estimated_cost_usd", True),
    ("bytes_scanned", "bytes_scanned", True),
    ("rows_produced", "rows_produced", False),
)


def metric_deltas(common: DataFrame) -> DataFrame:
    """Per pair, common model and metric: both values, percent delta, status and direction.

    direction is '+' for an improvement (lower time, cost and bytes; more
    rows), '-' otherwise including no change, and 'N/A' without a delta.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(f"b_{col}").cast("double").alias("baseline_value"),
                F.col(f"c_{col}").cast("double").alias("candidate_value"),
                F.lit(lower_is_better).alias("_lower_better"),
            )
            for name, col, lower_is_better in DELTA_METRICS
        ]
    )
    rows = common.select(
        "baseline_run", "candidate_run", "model_name", _drift().alias("output_drift"), F.inline(entries)
    )
    b, c = F.col("baseline_value"), F.col("candidate_value")
    delta = percent_change(b, c)
    status = label([(b.isNull() | c.isNull(), "null_value"), (b == 0, "N/A - baseline zero")], "success")
    improved = F.when(F.col("_lower_better"), c < b).otherwise(c > b)
    with_delta = rows.withColumn("delta_pct", delta)
    direction = F.when(F.col("delta_pct").isNull(), "N/A").when(improved, "+").otherwise("-")
    return with_delta.select(
        "baseline_run", "candidate_run", "model_name", "metric", "baseline_value", "candidate_value", "delta_pct",
        status.alias("status"), direction.alias("direction"), "output_drift",
    )


def output_drift(common: DataFrame) -> DataFrame:
    """Common models whose two output hashes are present and differ exactly."""
    return common.filter(_drift()).select(
        "baseline_run", "candidate_run", "model_name",
        F.col("b_output_hash").alias("baseline_hash"), F.col("c_output_hash").alias("candidate_hash"),
    )


def delta_summary(deltas: DataFrame) -> DataFrame:
    """Per pair and metric: improvements, regressions, errors, mean deltas, best and worst.

    Means are exact sums of the two-place deltas divided by the count, so
    the rounding of a mean does not depend on summation order.
    """
    d = F.col("delta_pct")
    up = F.col("direction") == "+"
    down = (F.col("direction") == "-") & d.isNotNull()
    agg = deltas.groupBy("candidate_run", "metric").agg(
        F.count_if(up).cast("bigint").alias("improved"),
        F.count_if(down).cast("bigint").alias("regressed"),
        F.count_if(F.col("status") != "success").cast("bigint").alias("errors"),
        ratio(F.sum(F.when(up, d).cast("decimal(20,2)")), F.count(F.when(up, d))).alias("_mi"),
        ratio(F.sum(F.when(down, d).cast("decimal(20,2)")), F.count(F.when(down, d))).alias("_mr"),
        F.min(F.when(up, d)).alias("best"),
        F.max(F.when(down, d)).alias("worst"),
    )
    return agg.select(
        "candidate_run", "metric", "improved", "regressed", "errors",
        rounded("_mi", 2).alias("mean_improvement"), rounded("_mr", 2).alias("mean_regression"), "best", "worst",
    )


def classify_deltas(deltas: DataFrame, dead_band: float = 0.5) -> DataFrame:
    """neutral within the dead band or without a delta, else improved or regressed."""
    d = F.col("delta_pct")
    cls = F.when(d.isNull() | (F.abs(d) < dead_band), "neutral").when(F.col("direction") == "+", "improved").otherwise(
        "regressed"
    )
    return deltas.select("candidate_run", "model_name", "metric", "delta_pct", cls.alias("classification"))


def compare_models(common: DataFrame, dead_band: float = 0.01) -> DataFrame:
    """Both sides of time, cost, bytes and rows per common model, with deltas and a cost status.

    The cost delta is exact in cents, so a change of exactly ``dead_band``
    stays neutral. hash_match is true when both hashes are NULL.
    """
    cost_b = F.col("b_estimated_cost_usd").cast("decimal(20,2)")
    cost_c = F.col("c_estimated_cost_usd").cast("decimal(20,2)")
    cost_delta = (cost_c - cost_b).cast("double")
    out = common.select(
        "candidate_run", "baseline_run", "model_name",
        F.col("b_execution_time").alias("baseline_time"),
        F.col("c_execution_time").alias("candidate_time"),
        (F.col("c_execution_time") - F.col("b_execution_time")).alias("time_delta"),
        F.col("b_estimated_cost_usd").alias("baseline_cost"),
        F.col("c_estimated_cost_usd").alias("candidate_cost"),
        cost_delta.alias("cost_delta"),
        F.col("b_bytes_scanned").alias("baseline_bytes"),
        F.col("c_bytes_scanned").alias("candidate_bytes"),
        (F.col("c_bytes_scanned") - F.col("b_bytes_scanned")).alias("bytes_delta"),
        F.col("b_rows_produced").alias("baseline_rows"),
        F.col("c_rows_produced").alias("candidate_rows"),
        (F.col("c_rows_produced") - F.col("b_rows_produced")).alias("rows_delta"),
        F.col("b_output_hash").eqNullSafe(F.col("c_output_hash")).alias("hash_match"),
    )
    status = label([(F.col("cost_delta") > dead_band, "regressed"), (F.col("cost_delta") < -dead_band, "improved")], "neutral")
    return out.withColumn("status", status)


def comparison_summary(compared: DataFrame) -> DataFrame:
    """Per pair: counts and shares by cost status, total time and cost change, mean cost deltas.

    Total changes use only models whose two values are both non-zero.
    """
    bt, ct = F.col("baseline_time"), F.col("candidate_time")
    bc, cc = F.col("baseline_cost"), F.col("candidate_cost")
    both_t = (bt != 0) & (ct != 0)
    both_c = (bc != 0) & (cc != 0)
    agg = compared.groupBy("candidate_run").agg(
        F.count(F.lit(1)).cast("bigint").alias("model_count"),
        F.count_if(F.col("status") == "improved").cast("bigint").alias("improved"),
        F.count_if(F.col("status") == "regressed").cast("bigint").alias("regressed"),
        F.count_if(F.col("status") == "neutral").cast("bigint").alias("neutral"),
        exact_sum(F.when(both_t, bt)).alias("_bt"),
        exact_sum(F.when(both_t, ct)).alias("_ct"),
        exact_sum(F.when(both_c, bc), 2).alias("_bc"),
        exact_sum(F.when(both_c, cc), 2).alias("_cc"),
        F.avg("cost_delta").alias("_mcd"),
        F.avg(F.abs("cost_delta")).alias("_macd"),
    )
    n = F.col("model_count")
    return agg.select(
        "candidate_run", "model_count", "improved", "regressed", "neutral",
        rounded(ratio(F.lit(100.0) * F.col("improved"), n), 2).alias("improved_pct"),
        rounded(ratio(F.lit(100.0) * F.col("regressed"), n), 2).alias("regressed_pct"),
        rounded(ratio(F.lit(100.0) * F.col("neutral"), n), 2).alias("neutral_pct"),
        percent_change(F.col("_bt"), F.col("_ct")).alias("total_time_change_pct"),
        percent_change(F.col("_bc"), F.col("_cc")).alias("total_cost_change_pct"),
        rounded("_mcd", 4).alias("mean_cost_delta"),
        rounded("_macd", 4).alias("mean_abs_cost_delta"),
    )


def top_regressions(regressions: DataFrame, n: int = 10) -> DataFrame:
    """Per pair, the ``n`` flagged models with the highest impact, with pair-level counts.

    Counts cover all common models of the pair; only models with a time,
    cost or drift flag are ranked.
    """
    pair = Window.partitionBy("candidate_run")
    counted = regressions.select(
        "*",
        F.count(F.lit(1)).over(pair).cast("bigint").alias("models_analysed"),
        F.count_if(F.col("severity") == "CRITICAL").over(pair).cast("bigint").alias("critical_count"),
    )
    flagged = counted.filter(F.col("time_regressed") | F.col("cost_regressed") | F.col("output_drift"))
    ranked = flagged.withColumn(
        "position", F.row_number().over(pair.orderBy(F.col("impact_score").desc(), F.col("model_name").asc()))
    )
    return ranked.filter(F.col("position") <= n).select(
        "candidate_run", F.col("position").cast("int").alias("position"), "model_name", "impact_score", "severity",
        "models_analysed", "critical_count",
    )


# Default advice rules: metric, threshold the metric must exceed, advice text.
DEFAULT_RULES = (
    ("join_count", 5.0, "Many joins: pre-join stable dimensions or split the model."),
    ("cte_count", 3.0, "Many common table expressions: materialize shared steps."),
    ("window_function_count", 2.0, "Several window functions: share one window specification."),
    ("execution_time", 10.0, "Slow model: prune columns and filter early, or build it incrementally."),
    ("cost", 20.0, "Cost rose sharply against the previous run: check scanned bytes and filters."),
)


def rules_frame(spark: SparkSession, rules: Sequence[tuple[str, float, str]] = DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule_id string, threshold double, advice string")


def match_rules(clean: DataFrame, regressions: DataFrame, rules: DataFrame) -> DataFrame:
    """Per run, model and rule: the metric value where it strictly exceeds the rule's threshold.

    Metrics are the SQL complexity counts, the execution time and the
    percent cost change against the previous run. The rule table is small
    and broadcast; metrics are unpivoted so the match is one equi-join with
    a ``>`` condition.
    """
    sql = complexity_columns(F.col("compiled_sql"))
    base = clean.select("run_id", "model_name", "execution_time", *[c.alias(n) for n, c in sql.items()])
    cost_delta = regressions.select(
        F.col("candidate_run").alias("run_id"), "model_name", F.col("cost_delta_pct").alias("cost")
    )
    metrics = base.join(cost_delta, ["run_id", "model_name"], "left")
    names = ["join_count", "cte_count", "window_function_count", "execution_time", "cost"]
    long = metrics.select(
        "run_id", "model_name", *[F.col(n).cast("double").alias(n) for n in names]
    ).unpivot(["run_id", "model_name"], names, "rule_id", "metric_value")
    r = F.broadcast(rules)
    joined = long.join(r, (long["rule_id"] == r["rule_id"]) & (long["metric_value"] > r["threshold"]), "inner")
    return joined.select("run_id", "model_name", long["rule_id"], "metric_value", "threshold", "advice")


def prioritize_recommendations(matches: DataFrame, regressions: DataFrame, cost_threshold: float = 20.0) -> DataFrame:
    """Score each matched rule by regression impact and how far the metric exceeds its threshold.

    score = min(100, impact × value / threshold, plus 25 when the cost
    regression flag is set with a cost change above ``cost_threshold``),
    0 for a non-positive threshold. HIGH above 66 or with that cost
    condition, MEDIUM from 33, else LOW.
    """
    reg = regressions.select(
        F.col("candidate_run").alias("run_id"), "model_name", "impact_score", "cost_regressed", "cost_delta_pct"
    )
    joined = matches.join(reg, ["run_id", "model_name"], "left")
    impact = F.coalesce(F.col("impact_score"), F.lit(0.0))
    cost_hit = F.coalesce(F.col("cost_regressed") & (F.col("cost_delta_pct") > cost_threshold), F.lit(False))
    raw = F.try_divide(impact * F.col("metric_value"), F.col("threshold")) + F.when(cost_hit, F.lit(25.0)).otherwise(
        F.lit(0.0)
    )
    score = F.when(F.col("threshold") <= 0, F.lit(0.0)).otherwise(rounded(F.least(F.lit(100.0), raw), 2))
    scored = joined.select("run_id", "model_name", "rule_id", impact.alias("impact_score"), score.alias("score"), cost_hit.alias("_cost_hit"))
    priority = F.when((F.col("score") > 66) | F.col("_cost_hit"), "HIGH").when(F.col("score") >= 33, "MEDIUM").otherwise("LOW")
    return scored.select("run_id", "model_name", "rule_id", "impact_score", "score", priority.alias("priority"))


def recommendation_summary(prioritized: DataFrame, n: int = 5) -> DataFrame:
    """Per run: the top ``n`` recommendations with counts by priority and distinct models."""
    run = Window.partitionBy("run_id")
    counted = prioritized.select(
        "*",
        F.count_if(F.col("priority") == "HIGH").over(run).cast("bigint").alias("high_count"),
        F.count_if(F.col("priority") == "MEDIUM").over(run).cast("bigint").alias("medium_count"),
        F.count_if(F.col("priority") == "LOW").over(run).cast("bigint").alias("low_count"),
        F.size(F.collect_set("model_name").over(run)).cast("bigint").alias("distinct_models"),
    )
    order = [F.col("score").desc(), F.col("rule_id").desc(), F.col("model_name").asc()]
    ranked = counted.withColumn("position", F.row_number().over(run.orderBy(*order)))
    return ranked.filter(F.col("position") <= n).select(
        "run_id", F.col("position").cast("int").alias("position"), "model_name", "rule_id", "score",
        "high_count", "medium_count", "low_count", "distinct_models",
    )


def lineage_edges(runs: DataFrame) -> DataFrame:
    """Distinct (pipeline, upstream, downstream) edges over all runs, both ends known models."""
    models = runs.select("pipeline", "model_name").distinct()
    edges = runs.select(
        "pipeline", F.explode("depends_on").alias("upstream"), F.col("model_name").alias("downstream")
    ).distinct()
    ups = models.select("pipeline", F.col("model_name").alias("upstream"))
    downs = models.select("pipeline", F.col("model_name").alias("downstream"))
    return edges.join(ups, ["pipeline", "upstream"], "left_semi").join(downs, ["pipeline", "downstream"], "left_semi")


def lineage_fan_out(runs: DataFrame) -> DataFrame:
    """Per pipeline and model: sorted direct upstream and downstream models and fan-out."""
    models = runs.select("pipeline", "model_name").distinct()
    edges = lineage_edges(runs)
    up = edges.groupBy("pipeline", F.col("downstream").alias("model_name")).agg(
        F.sort_array(F.collect_set("upstream")).alias("upstream")
    )
    down = edges.groupBy("pipeline", F.col("upstream").alias("model_name")).agg(
        F.sort_array(F.collect_set("downstream")).alias("downstream")
    )
    empty = F.array().cast("array<string>")
    out = models.join(up, ["pipeline", "model_name"], "left").join(down, ["pipeline", "model_name"], "left")
    return out.select(
        "pipeline", "model_name",
        F.coalesce("upstream", empty).alias("upstream"),
        F.coalesce("downstream", empty).alias("downstream"),
    ).withColumn("fan_out", F.size("downstream").cast("int"))


def lineage_by_tag(runs: DataFrame) -> DataFrame:
    """Per pipeline, tag and model carrying it: direct neighbours that carry it too, and fan-out.

    A model carries a tag if any of its rows in the pipeline lists it. An
    edge counts for every tag that both of its ends carry; a chain through a
    model without the tag gives none.
    """
    tagged = runs.select("pipeline", F.explode("tags").alias("tag"), "model_name").filter("tag IS NOT NULL").distinct()
    edges = lineage_edges(runs)
    ups, downs = (tagged.select("pipeline", "tag", F.col("model_name").alias(end)) for end in ("upstream", "downstream"))
    shared = edges.join(ups, ["pipeline", "upstream"]).join(downs, ["pipeline", "tag", "downstream"])
    # Every edge stands at both of its ends, so one aggregation gives both lists.
    ends = shared.select(
        "pipeline", "tag",
        F.inline(F.array(
            F.struct(F.col("downstream").alias("model_name"), F.col("upstream").alias("above"), F.lit(None).cast("string").alias("below")),
            F.struct(F.col("upstream").alias("model_name"), F.lit(None).cast("string").alias("above"), F.col("downstream").alias("below")),
        )),
    )
    alone = tagged.select("*", F.lit(None).cast("string").alias("above"), F.lit(None).cast("string").alias("below"))
    return alone.unionByName(ends).groupBy("pipeline", "tag", "model_name").agg(
        F.sort_array(F.collect_set("above")).alias("upstream"), F.sort_array(F.collect_set("below")).alias("downstream")
    ).withColumn("fan_out", F.size("downstream").cast("int"))


def _path_times(own: dict[str, float], upstream: dict[str, set[str]]) -> dict[str, float]:
    """Each model's own time plus the longest chain of times above it; models on or below a cycle are left out."""
    waits = {model: len(above) for model, above in upstream.items()}
    below: dict[str, list[str]] = {model: [] for model in own}
    for model, above in upstream.items():
        for other in above:
            below[other].append(model)
    done, ready = {}, [model for model, n in waits.items() if not n]
    while ready:
        model = ready.pop()
        done[model] = own[model] + max((done[x] for x in upstream[model]), default=0.0)
        for other in below[model]:
            waits[other] -= 1
            if not waits[other]:
                ready.append(other)
    return done


def critical_path(clean: DataFrame) -> DataFrame:
    """Per run and model: own time plus the longest chain of upstream times.

    A run's models and their dependencies form one small graph, so the runs
    are dealt out to the tasks and each graph is resolved in one pass.
    Models on or below a cycle get NULL.
    """

    def resolve(run: pd.DataFrame) -> pd.DataFrame:
        own = dict(zip(run["model_name"], run["own_time"], strict=True))
        upstream = {m: {x for x in (() if d is None else d) if x in own} for m, d in zip(run["model_name"], run["depends_on"], strict=True)}
        done = _path_times(own, upstream)
        return run[["run_id", "model_name", "own_time"]].assign(path_time=[done.get(m) for m in run["model_name"]])

    models = clean.select("run_id", "model_name", F.col("execution_time").alias("own_time"), "depends_on")
    paths = models.groupBy("run_id").applyInPandas(resolve, "run_id string, model_name string, own_time double, path_time double")
    return paths.withColumn("path_time", rounded("path_time", 4))


def materialization_candidates(clean: DataFrame, fan_out: DataFrame) -> DataFrame:
    """Views read by other models, with re-evaluation cost (time × fan-out) and the saving."""
    views = clean.filter(F.col("materialization") == "view").select("run_id", "pipeline", "model_name", "execution_time")
    fo = fan_out.select("pipeline", "model_name", "fan_out")
    joined = views.join(fo, ["pipeline", "model_name"]).filter(F.col("fan_out") > 0)
    product = F.col("execution_time") * F.col("fan_out")
    return joined.select(
        "run_id", "model_name", "execution_time", "fan_out",
        rounded(product, 4).alias("reevaluation_cost"),
        rounded(product - F.col("execution_time"), 4).alias("saving"),
    )


def hottest_models(clean: DataFrame, candidates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slowest models per run, with the run's total time and view re-evaluation cost."""
    run = Window.partitionBy("run_id")
    view_cost = candidates.groupBy("run_id").agg(exact_sum("reevaluation_cost", 4).alias("run_view_cost"))
    ranked = clean.select(
        "run_id", "model_name", "execution_time",
        F.sum(F.col("execution_time").cast("decimal(28,12)")).over(run).cast("double").alias("run_total_time"),
        F.row_number().over(run.orderBy(F.col("execution_time").desc(), F.col("model_name").asc())).alias("position"),
    ).filter(F.col("position") <= n)
    return ranked.join(view_cost, "run_id", "left").select(
        "run_id", F.col("position").cast("int").alias("position"), "model_name", "execution_time", "run_total_time",
        F.coalesce("run_view_cost", F.lit(0.0)).alias("run_view_cost"),
    )


def estimate_scan_bytes(clean: DataFrame, row_width: int = 500, widths: DataFrame | None = None) -> DataFrame:
    """Bytes scanned per run and model, estimated as rows × row width where none was measured.

    ``widths`` may give a row width per model (model_name, row_width), for
    example summed from a column catalog; other models use ``row_width``.
    It is joined without a hint: Spark broadcasts it when its measured size
    allows and shuffles otherwise.
    """
    base = clean.select("run_id", "model_name", "raw_bytes_scanned", "rows_produced")
    width = F.lit(row_width)
    if widths is not None:
        base = base.join(widths.select("model_name", "row_width"), "model_name", "left")
        width = F.coalesce(F.col("row_width"), width)
    measured = F.col("raw_bytes_scanned")
    return base.select(
        "run_id", "model_name",
        F.coalesce(measured, F.col("rows_produced") * width).cast("bigint").alias("estimated_bytes"),
        measured.isNull().alias("estimated"),
    )


def attach_query_history(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Replace estimated metrics with those a warehouse measured, matched on query id.

    Measured bytes always win; rows, credits and elapsed time win when
    non-zero. self_time = max(0, elapsed − compilation), in seconds.
    """
    h = history.select(
        "query_id",
        F.col("bytes_scanned").alias("_h_bytes"),
        F.col("rows_produced").alias("_h_rows"),
        F.col("credits_used").alias("_h_credits"),
        (F.col("elapsed_ms") / F.lit(1000.0)).alias("_h_time"),
        (F.col("compilation_ms") / F.lit(1000.0)).alias("_h_compile"),
    )
    joined = clean.join(h, "query_id", "left")

    def nonzero(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0)

    elapsed = F.when(nonzero("_h_time"), F.col("_h_time")).otherwise(F.col("execution_time"))
    out = joined.select(
        *[c for c in clean.columns if c not in ("bytes_scanned", "rows_produced", "estimated_credits", "execution_time")],
        F.coalesce(F.col("_h_bytes"), F.col("bytes_scanned")).cast("bigint").alias("bytes_scanned"),
        F.when(nonzero("_h_rows"), F.col("_h_rows")).otherwise(F.col("rows_produced")).cast("bigint").alias("rows_produced"),
        F.when(nonzero("_h_credits"), F.col("_h_credits")).otherwise(F.col("estimated_credits")).alias("estimated_credits"),
        elapsed.alias("execution_time"),
        F.greatest(F.lit(0.0), elapsed - F.coalesce(F.col("_h_compile"), F.lit(0.0))).alias("self_time"),
        F.col("_h_bytes").isNotNull().alias("measured"),
    )
    return out
