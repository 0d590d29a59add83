"""Whole-table invariants of the reports at sf0.01: shares add up, drawdowns stay at or below zero, totals reconcile."""

from pyspark.sql import functions as F

from foliolens.operators import staging as stg
from foliolens.plans import performance, positions, quality, reshape, trading
from foliolens.sources.tables import read_source_table


def test_position_weights_sum_to_one(spark, sf001):
    df = positions.position_attribution(spark, sf001)
    per_day = df.groupBy("portfolio_id", "position_date").agg(
        F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weight").isNull() | F.col("market_value_usd").isNull()).alias("nulls"),
    ).filter("nulls = 0")
    assert per_day.count() > 0
    assert per_day.filter(F.abs(F.col("total") - 1) > F.col("n") * 1e-8).count() == 0


def test_sector_weights_sum_to_one(spark, sf001):
    df = positions.sector_allocation(spark, sf001)
    per_day = df.groupBy("portfolio_id", "position_date").agg(
        F.sum("sector_weight").alias("total"), F.count_if(F.col("sector_weight").isNull()).alias("nulls")
    ).filter("nulls = 0")
    assert per_day.count() > 0
    assert per_day.filter(F.abs(F.col("total") - 1) > 1e-9).count() == 0


def test_sector_pnl_adds_up_to_portfolio_pnl(spark, sf001):
    sectors = positions.sector_attribution(spark, sf001).groupBy("portfolio_id", "position_date").agg(
        F.sum("sector_pnl").alias("by_sector")
    )
    rows = positions.position_snapshot(spark, sf001).groupBy("portfolio_id", "position_date").agg(
        F.sum("daily_pnl").alias("by_position")
    )
    joined = sectors.join(rows, ["portfolio_id", "position_date"], "full")
    assert joined.filter(~F.col("by_sector").eqNullSafe(F.col("by_position"))).count() == 0


def test_drawdown_never_positive(spark, sf001):
    df = performance.drawdown(spark, sf001)
    assert df.filter((F.col("peak_nav") > 0) & (F.col("drawdown_pct") > 0)).count() == 0
    assert df.filter((F.col("peak_nav") > 0) & (F.col("nav_usd") > F.col("peak_nav"))).count() == 0


def test_month_to_date_starts_with_the_days_return(spark, sf001):
    cal = performance.calendar_performance(spark, sf001)
    returns = performance.daily_returns(spark, sf001).select(
        "portfolio_id", "valuation_date", F.round("daily_return", 8).alias("r")
    )
    month = F.trunc("valuation_date", "month")
    firsts = cal.withColumn("_m", month).groupBy("portfolio_id", "_m").agg(F.min("valuation_date").alias("valuation_date"))
    got = cal.join(firsts, ["portfolio_id", "valuation_date"]).join(returns, ["portfolio_id", "valuation_date"])
    assert got.count() > 0
    assert got.filter(F.abs(F.col("mtd_return") - F.col("r")) > 1e-8).count() == 0


def test_monthly_cashflows_keep_every_nonzero_amount(spark, sf001):
    total = trading.monthly_cashflows(spark, sf001).agg(F.sum("total_amount")).first()[0]
    raw = read_source_table(spark, sf001, "cashflows").filter(F.col("amount") != 0).agg(F.sum("amount")).first()[0]
    assert total == raw


def test_deduplicated_valuations_one_row_per_key(spark, sf001):
    out = reshape.deduplicate_valuations(spark, sf001)
    keys = read_source_table(spark, sf001, "valuations").select("portfolio_id", "valuation_date").distinct()
    assert out.count() == keys.count()


def test_sequence_rows_count_the_broken_steps(spark, sf001):
    listed = quality.check_sequence(spark, sf001).count()
    vals = read_source_table(spark, sf001, "valuations")
    rows, portfolios = vals.count(), vals.select("portfolio_id").distinct().count()
    days = vals.select("portfolio_id", "valuation_date").distinct()
    correct = days.alias("a").join(
        days.alias("b"),
        (F.col("a.portfolio_id") == F.col("b.portfolio_id"))
        & (F.col("b.valuation_date") == F.date_add(F.col("a.valuation_date"), 1)),
    ).count()
    assert listed == rows - portfolios - correct


def test_staged_valuations_are_one_per_portfolio_and_date(spark, sf001):
    staged = stg.clean_valuations(read_source_table(spark, sf001, "valuations"))
    assert staged.groupBy("portfolio_id", "valuation_date").count().filter("count > 1").count() == 0
