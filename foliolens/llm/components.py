"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import save


def _lowest(links: DataFrame) -> DataFrame:
    """The lowest neighbour of each node, or itself, as ``a`` and ``low``; saved, so that joins know its size."""
    return save(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))


def connect(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``, in either order and with repeats;
    nodes linked only with themselves may be missing from the result. Each round
    hangs a node's higher neighbours, then its lower ones, on its lowest
    neighbour. That keeps the components and shortens all paths, so their number
    grows with the logarithm of a component's size. A round's links are written
    to the shared folder, and no step needs all neighbours of a node at once.
    """
    down = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        # Done once every node hangs on one other that hangs on none.
        hangs = F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        holds = F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        nodes = down.select(F.inline(F.array(hangs, holds))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if nodes.where("up + down > 1").isEmpty():
            return down.select(F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col("b").alias("root")) for x in ("a", "b")]))).distinct()
        both = down.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        higher = save(both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lower = higher.join(_lowest(higher), "a").select(F.inline(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))))
        down = save(lower.select("a", F.col("low").alias("b")).where("a != b").distinct())
