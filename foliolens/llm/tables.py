"""Intermediate tables in the cluster's shared folder, and row numbers over tables of any size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolens.session import shared_folder


def save(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder, with Parquet ``options`` if given, and return that table.

    What is read later no longer depends on executors that may be lost, and Spark
    knows the table's size, so a join broadcasts it only if it is small. The
    tables stay until the shared folder is cleaned.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/foliolens-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack(df: DataFrame, **values: Column) -> DataFrame:
    """``df``'s rows in one column ``row``, so that no column of theirs can clash with ``values`` beside it."""
    return df.select(F.struct("*").alias("row"), *[v.alias(k) for k, v in values.items()])


def unpack(df: DataFrame, **values: Column) -> DataFrame:
    """The columns packed in ``row``, then ``values``, which replace columns of the same name."""
    names = [x for x in df.schema["row"].dataType.names if x not in values]
    return df.select(*[F.col("row").getField(x).alias(x) for x in names], *[v.alias(k) for k, v in values.items()])


def number_rows(df: DataFrame, order: Sequence[Column], group: Column | None = None, name: str = "rank") -> DataFrame:
    """Add a row's position from 0 in the given order, within its ``group`` if there is one, as column ``name``.

    Rows are range-partitioned, so no group is ordered in one task; the parts'
    row counts give each part its start. Tied rows get an arbitrary order, which
    is the same for whatever reads the result. NULLs sort first.
    """
    keys = {f"key{i}": key for i, key in enumerate(order)}
    rows = pack(df, group=F.lit(0) if group is None else group, **keys)
    by = [*(["group"] if group is not None else []), *keys]
    rows = save(
        rows.repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .select("row", "group", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    )
    ahead = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = save(
        rows.groupBy("part", "group")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select("part", "group", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) - F.col("first")).alias("start"))
    )
    same = (rows["part"] == starts["part"]) & rows["group"].eqNullSafe(starts["group"])
    return unpack(rows.join(starts, same), **{name: F.col("start") + F.col("at")})
