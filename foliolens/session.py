"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, ANSI arithmetic, adaptive execution
# with skew splitting for the skewed trade keys.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "foliolens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(value)
        return value
    return spark.sparkContext.getCheckpointDir()


@cache
def _local_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix="foliolens-")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which the driver and all executors can reach.

    A session on this machine alone may leave it unset and gets one new
    temporary folder; a cluster session must name one.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local-cluster") or not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _local_folder(spark.sparkContext.applicationId)
