"""What a warehouse's running time is spent on, from its query log.

A few warehouses run all queries, so time is cut into hours first: every
hour of a warehouse is measured on its own, and lengths, starts and peaks
of the hours of a day add up to the day's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND


def warehouse_uptime(history: DataFrame, linger_seconds: int = 60) -> DataFrame:
    """Per warehouse and UTC day: queries started, busy, up and idle time, most queries at once, and restarts.

    A warehouse is busy while a query runs and stays up for
    ``linger_seconds`` after each one. Overlaps count once. A restart is a
    moment at which it goes up after being down; periods that touch are
    one. Queries without a warehouse size share one warehouse.
    """
    start = F.unix_micros("started_at")
    end = start + 1000 * F.greatest(F.coalesce("elapsed_ms", F.lit(0)), F.lit(0))
    queries = history.select("warehouse_size", start.alias("start"), end.alias("end"), (end + linger_seconds * SECOND).alias("down"))
    hours = queries.select("*", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("down") / HOUR))).alias("hour"))
    opens, closes = F.col("hour") * HOUR, (F.col("hour") + 1) * HOUR
    within = hours.select(
        "warehouse_size", "hour",
        (F.col("start") >= opens).alias("starts"),
        F.greatest("start", opens).alias("from"),
        F.least("end", closes).alias("busy_to"),
        F.least("down", closes).alias("up_to"),
    )
    slot = Window.partitionBy("warehouse_size", "hour")
    # A query from an earlier hour stands before one that starts with the hour.
    earlier = slot.orderBy("from", "starts").rowsBetween(Window.unboundedPreceding, -1)
    was_up, was_busy = F.max("up_to").over(earlier), F.max("busy_to").over(earlier)

    def added(to: str, before: F.Column) -> F.Column:
        """How far a query extends the time that those before it cover."""
        return F.greatest(F.col(to) - F.greatest(F.col("from"), F.coalesce(before, F.col("from"))), F.lit(0))

    lengths = within.select(
        "warehouse_size", "hour",
        F.col("starts").cast("long").alias("queries"),
        added("busy_to", was_busy).alias("busy"),
        added("up_to", was_up).alias("up"),
        (F.col("starts") & F.coalesce(was_up < F.col("from"), F.lit(True))).cast("long").alias("restarts"),
        F.lit(0).cast("long").alias("running"),
    )
    changes = within.filter(F.col("busy_to") > F.col("from")).select(
        "warehouse_size", "hour",
        F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("busy_to").alias("at"), F.lit(-1).alias("change")))),
    )
    # A query that ends where another starts does not run beside it.
    running = F.sum("change").over(slot.orderBy("at", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nothing = F.lit(0).cast("long")
    counts = changes.select("warehouse_size", "hour", *[nothing.alias(c) for c in ("queries", "busy", "up", "restarts")], running.alias("running"))
    days = lengths.unionByName(counts).groupBy("warehouse_size", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")).agg(
        F.sum("queries").alias("queries"), F.sum("busy").alias("_busy"), F.sum("up").alias("_up"),
        F.max("running").alias("peak_queries"), F.sum("restarts").alias("restarts"),
    )
    return days.filter("_up > 0").select(
        "warehouse_size", "day", "queries",
        (F.col("_busy") / SECOND).alias("busy_seconds"),
        (F.col("_up") / SECOND).alias("up_seconds"),
        ((F.col("_up") - F.col("_busy")) / SECOND).alias("idle_seconds"),
        "peak_queries", "restarts",
    )
