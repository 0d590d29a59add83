"""Physical plans: one shuffle for the flagship, pruned scans, no Python evaluation, no single-task sorts."""

import re

import pytest
from pyspark.sql import functions as F

from foliolens.operators import quality as dq
from foliolens.plans import performance, positions, quality, trading


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_shuffles_valuations_once(spark, sf001):
    text = plan_text(performance.executive_summary(spark, sf001))
    assert text.count("Exchange") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    df = quality.check_price_range(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<trade_id:bigint,security_id:string,trade_date:date,price:decimal(18,2)>" in text


# An ordered window with no partition columns sorts its whole input in one task. Windows
# ordered by the bucket number alone are exempt: they run over the per-bucket edge tables,
# which hold at most one row per bucket.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((?!_bucket#)[^,()]+ (ASC|DESC)")
# The ranking window of top_values runs after its limit, on at most that many rows.
BOUNDED_BY_LIMIT = {"top_values"}


def test_top_performers_rank_without_sorting_a_date(spark, sf001):
    text = plan_text(positions.top_performers(spark, sf001))
    assert "WindowGroupLimit" in text
    assert "rank(" not in text


def test_execution_quality_aggregates_days_instead_of_windowing(spark, sf001):
    assert "Window" not in plan_text(trading.execution_quality(spark, sf001))


def test_ungrouped_ordered_checks_stay_partitioned(spark):
    df = spark.range(1000).select((F.col("id") * 2).alias("v"), (F.col("id") * 2 + 3).alias("w"))
    for checked in (dq.check_sequence(df, "v", 2), dq.check_disjoint_ranges(df, "v", "w")):
        text = plan_text(checked)
        assert not UNPARTITIONED_WINDOW.search(text)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
