"""Purchase lots: which purchases each sale uses up, what it gains, and what stays open.

Sales use up the oldest purchases of their holding first. With the running
totals of what a holding bought and of what its sales matched, every unit
has a position in the holding's history: a lot covers the positions from
the total bought before it to the total bought with it, and a sale takes the
positions between two totals matched. The cost of a sale is then the
difference between two values of one running cost curve, so no sale is
paired with its lots and no history is replayed row by row.

Every step is a window over one holding (a portfolio and a security), so the
trades are shuffled once. A task sorts its holdings in memory, so large
inputs are cut into more parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolens.functions.columns import money, running, series

HOLDING = ("portfolio_id", "security_id")

#: Trades that one task should sort at most, unless a single holding has more.
TASK_ROWS = 500_000


def by_holding(trades: DataFrame, rows: int) -> DataFrame:
    """``trades``, of which there are at most ``rows``, in enough parts by holding; as they are if the session's number of parts will do."""
    parts = -(-rows // TASK_ROWS)
    if parts <= int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return trades
    return trades.repartition(parts, *HOLDING)


def lot_ledger(trades: DataFrame) -> DataFrame:
    """Each purchase and sale with the running totals of its holding: ``bought``, ``paid`` and ``matched``.

    Takes raw trades. Only types BUY and SELL count, with a portfolio, a
    price and a positive quantity; rows repeating a trade id are copies and
    count once. ``matched`` is the quantity that sales up to this row have
    taken from lots. A sale of more than is open leaves the excess
    unmatched for good, so the unmatched total is the largest amount by which
    sales ever exceeded purchases. The trades are counted first, which for
    a table in files only reads their footers.
    """
    kept = trades.filter(
        F.col("trade_type").isin("BUY", "SELL") & (F.col("quantity") > 0) & F.col("portfolio_id").isNotNull() & F.col("price").isNotNull()
    ).select(
        "trade_id", *HOLDING, "trade_date", "trade_type", money("quantity").alias("quantity"), money("price").alias("price")
    )
    kept = by_holding(kept, trades.count())
    history = series(HOLDING, ["trade_date", "trade_id"])
    # Copies of a trade are neighbours in this order, so they drop out without a shuffle of their own.
    once = kept.withColumn("_previous", F.lag("trade_id").over(history)).filter(~F.col("_previous").eqNullSafe(F.col("trade_id"))).drop("_previous")
    buy = F.col("trade_type") == "BUY"
    nothing = F.lit(0).cast("decimal(18,2)")
    totals = once.select(
        "*",
        F.sum(F.when(buy, F.col("quantity")).otherwise(nothing)).over(running(history)).alias("bought"),
        F.sum(F.when(buy, nothing).otherwise(F.col("quantity"))).over(running(history)).alias("_sold"),
        F.sum(F.when(buy, F.col("quantity") * F.col("price")).otherwise(nothing)).over(running(history)).alias("paid"),
    )
    excess = F.greatest(F.max(F.col("_sold") - F.col("bought")).over(running(history)), nothing)
    return totals.withColumn("matched", (F.col("_sold") - excess).cast("decimal(28,2)")).drop("_sold")


def realized_gains(ledger: DataFrame) -> DataFrame:
    """One row per sale: matched and unmatched quantity, proceeds, cost, realized gain and what stays open after it.

    Takes :func:`lot_ledger`. Rows are ordered by position, a lot standing
    where it starts and a sale where it ends, so the last lot before a sale
    tells what all units up to there cost. Sales keep their order in time, as
    the matched total never falls, so their costs need no further sorting.
    """
    buy = F.col("trade_type") == "BUY"
    lot = F.struct(
        (F.col("bought") - F.col("quantity")).alias("start"),
        (F.col("paid") - F.col("quantity") * F.col("price")).alias("paid_before"),
        "price",
    )
    position = F.when(buy, F.col("bought") - F.col("quantity")).otherwise(F.col("matched"))
    by_position = series(HOLDING, ["_position", "_sale", "trade_date", "trade_id"])
    reached = F.last(F.when(buy, lot), ignorenulls=True).over(running(by_position))
    placed = ledger.withColumns({"_position": position, "_sale": F.when(buy, 0).otherwise(1)})
    sales = placed.withColumn("_lot", reached).filter(~buy)
    used = F.col("_lot.paid_before") + (F.col("matched") - F.col("_lot.start")) * F.col("_lot.price")
    zero = F.lit(0)
    costed = sales.withColumn("_used", F.coalesce(used, zero).cast("decimal(38,4)")).select(
        "*",
        (F.col("_used") - F.coalesce(F.lag("_used").over(by_position), zero)).cast("decimal(38,4)").alias("cost"),
        (F.col("matched") - F.coalesce(F.lag("matched").over(by_position), zero)).cast("decimal(18,2)").alias("matched_quantity"),
    )
    proceeds = (F.col("matched_quantity") * F.col("price")).cast("decimal(38,4)")
    return costed.select(
        "trade_id", *HOLDING, "trade_date", "quantity", "price", "matched_quantity",
        (F.col("quantity") - F.col("matched_quantity")).cast("decimal(18,2)").alias("unmatched_quantity"),
        proceeds.alias("proceeds"),
        "cost",
        (proceeds - F.col("cost")).cast("decimal(38,4)").alias("realized_gain"),
        (F.col("bought") - F.col("matched")).cast("decimal(28,2)").alias("open_quantity"),
    )


def open_lots(ledger: DataFrame) -> DataFrame:
    """The purchases that no sale has used up, with the quantity left in each and its cost."""
    taken = F.max("matched").over(Window.partitionBy(*HOLDING))
    left = F.least(F.col("bought") - taken, F.col("quantity")).cast("decimal(18,2)")
    lots = ledger.withColumn("open_quantity", left).filter((F.col("trade_type") == "BUY") & (F.col("open_quantity") > 0))
    return lots.select(
        "trade_id", *HOLDING, "trade_date", "quantity", "price", "open_quantity",
        (F.col("open_quantity") * F.col("price")).cast("decimal(38,4)").alias("open_cost"),
    )
