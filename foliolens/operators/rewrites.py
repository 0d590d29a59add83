"""Every version of a model's SQL over all runs that used it: same output, and faster or slower?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import label, ratio, series

HASH = "^[0-9a-f]{32}$"


def sql_rewrites(runs: DataFrame, noise_seconds: float = 0.5) -> DataFrame:
    """One row per pipeline, model and distinct SQL text, numbered by first use, against the version before.

    Only successful runs with a measured time count. A text that returns
    later is the same version. ``output_kept`` is true if both versions
    produced the same output at least once, NULL if either has no valid hash.
    Median times closer than ``noise_seconds`` are NOISE.
    """
    columns = ["pipeline", "model_name", "run_id", "compiled_sql", "started_at", "execution_time_seconds", "bytes_scanned", "output_hash"]
    measured = runs.filter((F.col("status") == "success") & (F.col("execution_time_seconds") > 0)).select(columns).distinct()
    digest = F.lower("output_hash")
    versions = measured.groupBy("pipeline", "model_name", "compiled_sql").agg(
        F.min("started_at").alias("first_run_at"),
        F.count(F.lit(1)).alias("run_count"),
        F.median("execution_time_seconds").alias("median_time_seconds"),
        F.median("bytes_scanned").alias("median_bytes"),
        F.collect_set(F.when(digest.rlike(HASH), digest)).alias("_hashes"),
    )
    history = series(["pipeline", "model_name"], ["first_run_at", "compiled_sql"])
    numbered = versions.select(
        "*", F.row_number().over(history).alias("version"), F.lag("median_time_seconds").over(history).alias("_time"), F.lag("_hashes").over(history).alias("_earlier")
    )
    change = F.col("median_time_seconds") - F.col("_time")
    shared = F.when((F.size("_hashes") > 0) & (F.size("_earlier") > 0), F.arrays_overlap("_hashes", "_earlier"))
    return numbered.select(
        "pipeline", "model_name", "version", "compiled_sql", "first_run_at", "run_count", "median_time_seconds", "median_bytes",
        ratio(100 * change, "_time").alias("time_change_pct"),
        shared.alias("output_kept"),
        label([(F.col("version") == 1, "FIRST"), (F.round(F.abs(change), 6) < noise_seconds, "NOISE"), (change < 0, "FASTER")], "SLOWER").alias("verdict"),
    )
