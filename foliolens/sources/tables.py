"""Reading sources and writing results.

Sources are read with their declared schema, so a changed or mistyped file
fails at the scan instead of silently changing column types. Results are
replaced in full with Spark's file committer: task output stays in a
temporary folder until the job commits, and a rerun overwrites whatever an
interrupted run left behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foliolens.schemas import SOURCES


def source_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan ``{location}/{table}.parquet`` and conform it to the declared columns.

    Only declared columns are kept, in declared order, cast to declared types,
    so later projections prune the Parquet scan to what they use. A source that
    lacks a declared column raises an error that names it.
    """
    schema = SOURCES[table]
    df = spark.read.parquet(source_path(location, table))
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"{source_path(location, table)} lacks the columns {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, location: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    return {t: read_source_table(spark, location, t) for t in tables}


def read_source_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a headered CSV export of a source; empty fields become NULL.

    Malformed rows stop the read instead of being dropped. Blanks around
    values are kept: codes such as ``'Sell '`` or ``' EUR'`` are data.
    """
    return (
        spark.read.schema(SOURCES[table])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", None)
        .option("nullValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


def write_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    cluster_by: Sequence[str] = (),
) -> str:
    """Replace the table at ``target`` with ``df`` in full and return ``target``.

    Output is committed by Spark's job committer, so readers never see the
    files of unfinished tasks; a ``_SUCCESS`` marker shows a finished write.

    With ``partition_by``, rows are first range-partitioned on the partition
    columns and then ``cluster_by``, so each task writes a narrow slice of
    partitions: files stay near the number of tasks plus partitions instead
    of tasks × partitions, and a partition holding many rows is split across
    tasks by the ``cluster_by`` columns.
    """
    if partition_by:
        df = df.repartitionByRange(*[F.col(c) for c in (*partition_by, *cluster_by)])
    # Static mode also removes partitions that the new rows do not touch, whatever the session's setting.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    return spark.read.format(fmt).load(target)


def publish_views(frames: Mapping[str, DataFrame]) -> list[str]:
    """Register each result under its name so SQL can query it."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return sorted(frames)


def export_json(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    table_name: str,
) -> dict:
    """Write ``df`` as JSON lines in key order, with a manifest of name and row count.

    The global sort range-partitions the rows, so the part files read in
    name order give the rows in key order. The row count is observed during
    the same write instead of by a second pass. The manifest lies in
    ``_manifest`` under ``path``; Spark readers skip folders starting with ``_``.
    """
    obs = Observation(f"export_{table_name}")
    # Observed above the sort, so the sort's sampling pass is not counted.
    ordered = df.orderBy(*order_by).observe(obs, F.count(F.lit(1)).alias("row_count"))
    ordered.write.mode("overwrite").json(path)
    row_count = int(obs.get["row_count"])
    spark = df.sparkSession
    manifest = spark.createDataFrame(
        [(table_name, row_count, list(order_by))],
        "table_name string, row_count bigint, order_by array<string>",
    )
    manifest.coalesce(1).write.mode("overwrite").json(f"{path.rstrip('/')}/_manifest")
    return {"table_name": table_name, "row_count": row_count, "path": path}
