"""What portfolios would lose today if past market days came again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import ratio, series

# Each measure's share of the worst scenarios, as one in so many.
ONE_IN = {"95": 20, "99": 100}


def price_moves(closes: DataFrame) -> DataFrame:
    """Each security's relative move against its preceding positive close, however old."""
    moved = closes.filter("close_price > 0").withColumn("_before", F.lag("close_price").over(series(["security_id"], ["price_date"])))
    return moved.filter("_before IS NOT NULL").select("security_id", F.col("price_date").alias("scenario_date"), (ratio("close_price", "_before") - 1).alias("move"))


def latest_holdings(positions: DataFrame) -> DataFrame:
    """What each portfolio holds on its latest position date, one row per security; unknown values count as 0."""
    latest = positions.groupBy("portfolio_id").agg(F.max("position_date").alias("position_date"))
    held = positions.join(latest, ["portfolio_id", "position_date"])
    return held.groupBy("portfolio_id", "position_date", "security_id").agg(F.sum(F.coalesce("market_value_usd", F.lit(0))).alias("value_usd"))


def scenario_results(holdings: DataFrame, moves: DataFrame) -> DataFrame:
    """Each portfolio's gain or loss in every scenario, the days on which any security moved.

    Every portfolio starts with 0 in each scenario, to which its securities
    add value × move. Scenarios are bounded by the calendar.
    """
    all_days = moves.agg(F.collect_set("scenario_date")).scalar()
    untouched = holdings.select("portfolio_id").distinct().select("portfolio_id", F.explode(all_days).alias("scenario_date"), F.lit(0.0).alias("result"))
    moved = holdings.join(moves, "security_id").select("portfolio_id", "scenario_date", (F.col("value_usd").cast("double") * F.col("move")).alias("result"))
    return untouched.unionByName(moved).groupBy("portfolio_id", "scenario_date").agg(F.sum("result").alias("result"))


def value_at_risk(holdings: DataFrame, moves: DataFrame, results: DataFrame) -> DataFrame:
    """Per portfolio: value, value with a price history, value at risk, expected shortfall and the worst day.

    The value at risk is the loss in the last of the worst 5 (or 1) percent
    of scenarios, the expected shortfall the mean loss over these.
    """
    priced = moves.select("security_id", F.lit(True).alias("_priced")).distinct()
    totals = holdings.join(priced, "security_id", "left").groupBy("portfolio_id", "position_date").agg(
        F.sum("value_usd").cast("decimal(28,2)").alias("value_usd"),
        F.coalesce(F.sum(F.when(F.col("_priced"), F.col("value_usd"))), F.lit(0)).cast("decimal(28,2)").alias("priced_value_usd"),
    )
    ordered = results.groupBy("portfolio_id").agg(
        F.array_sort(F.collect_list("result")).alias("_results"), F.min_by("scenario_date", F.struct("result", "scenario_date")).alias("worst_date")
    )
    count = F.coalesce(F.array_size("_results"), F.lit(0))

    def worst(share: str) -> Column:
        return F.ceil(count / ONE_IN[share]).cast("int")

    tail = F.slice("_results", F.lit(1), worst("95"))
    return totals.join(ordered, "portfolio_id", "left").select(
        "portfolio_id", "position_date", "value_usd", "priced_value_usd",
        count.cast("long").alias("scenarios"),
        *[(-F.try_element_at("_results", F.greatest(worst(share), F.lit(1)))).alias(f"var_{share}") for share in ONE_IN],
        (-F.aggregate(tail, F.lit(0.0), lambda x, y: x + y) / F.nullif(worst("95"), F.lit(0))).alias("expected_shortfall_95"),
        "worst_date",
    )


def holdings_without_prices(holdings: DataFrame, moves: DataFrame) -> DataFrame:
    """The holdings whose security has no price history."""
    return holdings.join(moves, "security_id", "left_anti")
