"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolens.llm.tables import number_rows, pack, save, unpack

#: Sources in order of their names get these weights in turn.
WEIGHTS = (5, 2, 1)

#: The most often that one document may be taken.
MOST_COPIES = 3

#: So many offsets are tried for each source.
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the summed size of all sources among them by weight: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``. No target exceeds ``most`` times its source's
    size; what is over goes to the other sources by weight, until none exceeds
    its limit. A NULL source is a source, the last by name.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    limit = (F.col("source_size") * most).cast("double")
    sources = sources.select("source", "source_size", limit.alias("limit"), weight.alias("weight"))
    # The sources with the lowest limit for their weight reach it first. Each one does if an even share of what
    # those before it leave over exceeds its limit; the rest share what is then left.
    fill = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("share", left / heavy)
    full = F.col("share") * F.col("weight") >= F.col("limit")
    # The first source that stays below its limit sets the share of all that do.
    level = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "share"))).over(everything)["share"]
    return sources.select("source", "source_size", F.when(full, F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def sample(docs: DataFrame, source: Column, size: Column, seed: int = 42) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the ``copies`` that the mix takes.

    All documents of a source are expected equally often. They stand in a row by
    size, and each takes up its expected copies on a line that starts at a
    random offset; it is taken once for every whole number on its stretch. A few
    large documents can still shift a small source, so ``OFFSETS`` evenly spaced
    offsets are tried from a random first one, and the one that comes nearest
    to the target counts. The first offset depends on ``seed`` and the source
    alone, so reruns agree. A NULL size counts as 0. Repeated rows count singly.
    """
    rows = pack(docs, source=source, size=F.coalesce(size, F.lit(0)).cast("long"), tie=F.xxhash64(*docs.columns))
    ranked = number_rows(rows, [F.col("size"), F.col("tie")], F.col("source"))
    targets = save(source_targets(ranked.select("source", "size"))).withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))

    def copies(offset: Column) -> Column:
        expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
        return F.floor(expected * (F.col("rank") + 1) + offset) - F.floor(expected * F.col("rank") + offset)

    # Offsets with few binary places keep whole expectations exact.
    offsets = [F.pmod(F.xxhash64(F.lit(seed), "source") + i * (1024 // OFFSETS), F.lit(1024)) / 1024 for i in range(OFFSETS)]
    taken = ranked.join(targets, same).groupBy("of", "source_size", "target").agg(*[F.sum(F.col("size") * copies(x)).alias(f"taken{i}") for i, x in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{i}") - F.col("target")), F.lit(i).alias("offset")) for i in range(OFFSETS)]))
    chosen = save(taken.select("of", "source_size", "target", nearest["offset"].alias("offset")))
    found = copies(F.get(F.array(*offsets), F.col("offset")))
    return unpack(ranked.join(chosen, same), size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=found)


def mix(docs: DataFrame, source: Column, size: Column, seed: int = 42) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``sample`` takes it, with its own columns only."""
    taken = sample(pack(docs, source=source, size=size), F.col("source"), F.col("size"), seed)
    return unpack(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where("copies > 0"))
