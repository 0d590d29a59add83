"""Do the trades booked between two snapshots explain how a holding's quantity changed?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import label, running, series

HOLDING = ("portfolio_id", "security_id")


def _signed_quantity() -> Column:
    """What a trade adds to its holding: BUY and COVER count up, SELL and SHORT down, other types not at all."""
    kind, quantity = F.col("trade_type"), F.col("quantity")
    return F.when(kind.isin("BUY", "COVER"), quantity).when(kind.isin("SELL", "SHORT"), -quantity).otherwise(F.lit(0).cast("decimal(18,2)"))


def reconcile_positions(positions: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per holding and snapshot date but its first: the change in quantity against the trades since the snapshot before.

    Takes staged positions and staged trades. A holding's quantity is the sum
    over its rows of the date, NULL if any of them is. Trades dated after the
    previous snapshot and up to this one count. ``status`` is MATCHED when nothing is left
    to explain, BREAK when something is, UNKNOWN when a quantity is missing.

    Snapshots and trades first collapse to one row per holding and date. One
    running total of the traded quantities then gives every interval's
    trades as the difference between its ends, so no trade is matched with
    intervals.
    """
    nothing = F.lit(None).cast("decimal(28,2)")
    snapshots = positions.groupBy(*HOLDING, F.col("position_date").alias("date")).agg(
        F.sum("quantity").alias("_sum"), F.count_if(F.col("quantity").isNull()).alias("_unknown")
    )
    held = snapshots.select(
        *HOLDING, "date", F.lit(True).alias("snapshot"), F.when(F.col("_unknown") == 0, F.col("_sum")).alias("quantity"), nothing.alias("traded")
    )
    booked = trades.groupBy(*HOLDING, F.col("trade_date").alias("date")).agg(F.sum(_signed_quantity()).alias("traded"))
    events = held.unionByName(booked.select(*HOLDING, "date", F.lit(False).alias("snapshot"), nothing.alias("quantity"), "traded"))

    # A day's trades stand before its snapshot, which includes them.
    history = series(HOLDING, ["date", "snapshot"])
    totals = events.withColumn("_total", F.coalesce(F.sum("traded").over(running(history)), F.lit(0))).filter("snapshot")
    compared = totals.select(
        *HOLDING,
        F.col("date").alias("position_date"),
        F.lag("date").over(history).alias("previous_date"),
        "quantity",
        F.lag("quantity").over(history).alias("previous_quantity"),
        (F.col("_total") - F.lag("_total").over(history)).cast("decimal(28,2)").alias("traded_quantity"),
    ).filter(F.col("previous_date").isNotNull())
    difference = (F.col("quantity") - F.col("previous_quantity") - F.col("traded_quantity")).cast("decimal(30,2)")
    status = label([(F.col("difference") == 0, "MATCHED"), (F.col("difference") != 0, "BREAK")], "UNKNOWN")
    return compared.withColumn("difference", difference).withColumn("status", status)


def uncovered_trades(positions: DataFrame, trades: DataFrame) -> DataFrame:
    """The trades that lie in no interval between two snapshots of their holding.

    These are dated up to the holding's first snapshot or after its last one,
    or belong to a holding without snapshots.
    """
    spans = positions.groupBy(*HOLDING).agg(F.min("position_date").alias("first_snapshot"), F.max("position_date").alias("last_snapshot"))
    date = F.col("trade_date")
    covered = F.coalesce((date > F.col("first_snapshot")) & (date <= F.col("last_snapshot")), F.lit(False))
    return trades.join(spans, list(HOLDING), "left").filter(~covered).select(
        "trade_id", *HOLDING, "trade_date", "trade_type", "quantity", "first_snapshot", "last_snapshot"
    )
