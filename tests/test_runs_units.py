"""Run comparison, scoring and lineage on small hand-built run tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from foliolens.functions.sql_text import complexity_columns
from foliolens.operators import runs as rh
from foliolens.schemas import SOURCES

GIB10 = 10 * 2**30
START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)

# Baseline and candidate time and cost of five models; the expected deltas,
# impact and severity follow from the scoring rules.
FIVE_MODELS = [
    ("m1", 5.2, 4.8, 12.5, 12.0, False, -7.69, -4.0, 0.0, "LOW"),
    ("m2", 8.7, 9.2, 18.3, 20.5, True, 5.75, 12.02, 27.11, "CRITICAL"),
    ("m3", 15.4, 18.2, 35.8, 50.2, False, 18.18, 40.22, 23.36, "HIGH"),
    ("m4", 3.1, 3.25, 7.8, 8.1, False, 4.84, 3.85, 3.48, "LOW"),
    ("m5", 22.5, 27.9, 52.3, 68.5, True, 24.0, 30.98, 41.99, "CRITICAL"),
]


def run_rows(spark, rows):
    full = []
    for run_id, model, t, rows_, bytes_, h, deps, started, mat in rows:
        full.append((run_id, "p", model, mat, "success", ["p", "marts"], deps, f"q-{run_id}-{model}", started, t,
                     rows_, bytes_, h, "select 1"))
    return spark.createDataFrame(full, SOURCES["model_runs"])


def five_model_runs(spark):
    rows = []
    for name, tb, tc, cb, cc, drift, *_ in FIVE_MODELS:
        bb, bc = int(round(cb / 2 * GIB10)), int(round(cc / 2 * GIB10))
        hb = "a" * 32
        hc = ("b" if drift else "a") * 32
        rows.append(("r1", name, tb, 10, bb, hb, [], START, "table"))
        rows.append(("r2", name, tc, 10, bc, hc, [], START + dt.timedelta(days=1), "table"))
    return run_rows(spark, rows)


def test_five_model_comparison(spark):
    clean = rh.clean_runs(five_model_runs(spark))
    reg = {r.model_name: r for r in rh.detect_regressions(rh.common_models(clean, rh.run_pairs(clean))).collect()}
    for name, *_, td, cd, impact, sev in FIVE_MODELS:
        assert (reg[name].time_delta_pct, reg[name].cost_delta_pct) == (td, cd), name
        assert reg[name].impact_score == impact, name
        assert reg[name].severity == sev, name
        assert reg[name].baseline_run == "r1" and reg[name].candidate_run == "r2"


def common_frame(spark, rows):
    schema = ("pipeline string, baseline_run string, candidate_run string, model_name string, "
              "b_execution_time double, c_execution_time double, b_estimated_cost_usd double, "
              "c_estimated_cost_usd double, b_bytes_scanned bigint, c_bytes_scanned bigint, b_rows_produced bigint, "
              "c_rows_produced bigint, b_output_hash string, c_output_hash string")
    full = [("p", "b", "c", m, tb, tc, cb, cc, 1, 1, 1, 1, hb, hc) for m, tb, tc, cb, cc, hb, hc in rows]
    return spark.createDataFrame(full, schema)


def test_impact_scores_and_strict_thresholds(spark):
    h = "a" * 32
    rows = [
        ("t15", 100.0, 115.0, 0.0, 5.0, h, h),       # time +15, no cost delta
        ("c25", 0.0, 3.0, 100.0, 125.0, h, h),       # cost +25 only
        ("both", 100.0, 115.0, 100.0, 125.0, h, "b" * 32),
        ("down", 100.0, 95.0, 100.0, 90.0, h, h),
        ("huge", 100.0, 300.0, 100.0, 300.0, h, h),
        ("edge", 100.0, 110.0, 100.0, 120.0, h, h),  # exactly 10% and 20%: not flagged
    ]
    reg = {r.model_name: r for r in rh.detect_regressions(common_frame(spark, rows)).collect()}
    assert reg["t15"].impact_score == 6.0
    assert reg["c25"].impact_score == 10.0
    assert reg["both"].impact_score == 36.0 and reg["both"].severity == "CRITICAL"
    assert reg["down"].impact_score == 0.0
    assert reg["huge"].impact_score == 80.0
    assert not reg["edge"].time_regressed and not reg["edge"].cost_regressed


def test_metric_deltas(spark):
    rows = [("up", 100.0, 150.0, 100.0, 0.0, None, None), ("zero", 0.0, 5.0, 0.0, 0.0, None, None)]
    deltas = {(r.model_name, r.metric): r for r in rh.metric_deltas(common_frame(spark, rows)).collect()}
    assert deltas[("up", "execution_time")].delta_pct == 50.0
    assert deltas[("up", "execution_time")].direction == "-"
    assert deltas[("up", "cost")].delta_pct == -100.0 and deltas[("up", "cost")].direction == "+"
    assert deltas[("zero", "execution_time")].delta_pct is None
    assert deltas[("zero", "execution_time")].status == "N/A - baseline zero"
    assert deltas[("zero", "execution_time")].direction == "N/A"
    assert deltas[("up", "rows_produced")].direction == "-"  # no change is not an improvement


def test_recommendation_scores(spark):
    matches = spark.createDataFrame(
        [("r", "a", "join_count", 7.0, 5.0, "x"), ("r", "b", "join_count", 2.0, 5.0, "x"),
         ("r", "c", "cte_count", 6.0, 3.0, "x"), ("r", "d", "cte_count", 6.0, 0.0, "x")],
        "run_id string, model_name string, rule_id string, metric_value double, threshold double, advice string",
    )
    reg = spark.createDataFrame(
        [("r", "a", 80.0, False, 0.0), ("r", "b", 80.0, False, 0.0), ("r", "c", 30.0, True, 25.0)],
        "candidate_run string, model_name string, impact_score double, cost_regressed boolean, cost_delta_pct double",
    )
    got = {r.model_name: r for r in rh.prioritize_recommendations(matches, reg).collect()}
    assert got["a"].score == 100.0 and got["a"].priority == "HIGH"
    assert got["b"].score == 32.0 and got["b"].priority == "LOW"
    assert got["c"].score == 85.0 and got["c"].priority == "HIGH"
    assert got["d"].score == 0.0 and got["d"].impact_score == 0.0


def test_credit_and_cost(spark):
    df = spark.createDataFrame([(GIB10,)], "b bigint")
    c = df.select(rh.credits(F.col("b")).alias("c")).collect()[0].c
    assert c == 1.0
    prices = df.select(rh.cost(F.lit(1.0), 2.0).alias("s"), rh.cost(F.lit(1.0), 3.0).alias("e")).collect()[0]
    assert (prices.s, prices.e) == (2.0, 3.0)


def counts(spark, text, mode="structural"):
    df = spark.createDataFrame([(text,)], "sql string")
    return tuple(df.select(*complexity_columns(F.col("sql"), mode).values()).collect()[0])


def test_sql_complexity(spark):
    sql = """
    with a as (select 1 as x), b as (select * from a)
    select a.x, row_number() over (order by a.x), sum(b.x) OVER(partition by a.x)
    from a inner join b on a.x = b.x
    left outer join c on c.x = a.x
    """
    assert counts(spark, sql) == (2, 2, 2)
    assert counts(spark, "select '-- not a comment /*' as s from t left join u on 1=1 -- inner join v") == (1, 0, 0)
    assert counts(spark, "select 1 /* left join b on x over (") == (0, 0, 0)
    assert counts(spark, "select * from a join b on 1 = 1 with over", "keyword") == (1, 1, 1)


def test_critical_path_diamond_and_cycle(spark):
    rows = [
        ("r", "a", 1.0, 1, 1, None, [], START, "table"),
        ("r", "b", 2.0, 1, 1, None, ["a"], START, "table"),
        ("r", "c", 3.0, 1, 1, None, ["a"], START, "table"),
        ("r", "d", 4.0, 1, 1, None, ["b", "c", "not_in_run"], START, "table"),
        ("r", "x", 1.0, 1, 1, None, ["y"], START, "table"),
        ("r", "y", 1.0, 1, 1, None, ["x"], START, "table"),
        ("r", "z", 1.0, 1, 1, None, ["y"], START, "table"),
        ("r", "w", 5.0, 1, 1, None, [], START, "table"),
    ]
    got = {r.model_name: r.path_time for r in rh.critical_path(rh.clean_runs(run_rows(spark, rows))).collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": 4.0, "d": 8.0, "x": None, "y": None, "z": None, "w": 5.0}


def test_lineage_fan_out_keeps_only_known_models(spark):
    rows = [
        ("r1", "a", 1.0, 1, 1, None, [], START, "view"),
        ("r1", "b", 1.0, 1, 1, None, ["a", "ghost"], START, "view"),
        ("r2", "c", 1.0, 1, 1, None, ["a"], START, "view"),
    ]
    got = {r.model_name: r for r in rh.lineage_fan_out(run_rows(spark, rows)).collect()}
    assert got["a"].downstream == ["b", "c"] and got["a"].fan_out == 2
    assert got["b"].upstream == ["a"]
    assert got["c"].fan_out == 0 and got["c"].downstream == []


def test_runtime_outliers_need_four_models(spark):
    three = [("r", f"m{i}", t, 1, 1, None, [], START, "table") for i, t in enumerate([1.0, 1.0, 100.0])]
    assert not any(r.is_outlier for r in rh.runtime_outliers(rh.clean_runs(run_rows(spark, three))).collect())
    five = [("r", f"m{i}", t, 1, 1, None, [], START, "table") for i, t in enumerate([1.0, 1.1, 1.2, 1.3, 100.0])]
    got = {r.model_name: r.is_outlier for r in rh.runtime_outliers(rh.clean_runs(run_rows(spark, five))).collect()}
    assert got == {"m0": False, "m1": False, "m2": False, "m3": False, "m4": True}


def test_cleaning_and_quality_flags(spark):
    rows = [
        ("r", "neg", -1.0, 5, None, None, [], START, "table"),
        ("r", "zero_rows", 2.0, 0, 10, "a" * 32, [], START, "table"),
        ("r", "view_no_hash", 2.0, 3, 10, None, [], START, "view"),
        ("r", "view_no_hash", 2.0, 3, 10, None, [], START, "view"),  # re-ingested copy
    ]
    clean = rh.clean_runs(run_rows(spark, rows))
    assert clean.count() == 3
    neg = clean.filter("model_name = 'neg'").collect()[0]
    assert (neg.execution_time, neg.bytes_scanned, neg.kpi_data_complete) == (0.0, 0, False)
    flags = {(r.model_name, r.flag): r.level for r in rh.run_quality_flags(clean).collect()}
    assert flags == {
        ("neg", "incomplete_kpi_data"): "warning",
        ("neg", "missing_hash"): "warning",
        ("zero_rows", "zero_rows"): "info",
    }
