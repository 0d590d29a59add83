"""Why a model's output changed between two runs: its own SQL, changed SQL upstream, or the data alone."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import label


def compared_sql(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each candidate run's models with their upstream models, and whether SQL and output differ from the baseline run.

    A model that is missing from the baseline run has no changes.
    """
    models = runs.select("run_id", "model_name", "compiled_sql", "output_hash", "depends_on").distinct()
    old = models.select(F.col("run_id").alias("baseline_run"), "model_name", F.col("compiled_sql").alias("_sql"), F.col("output_hash").alias("_hash"))
    new = models.withColumnRenamed("run_id", "candidate_run").join(pairs, "candidate_run")
    return new.join(old, ["baseline_run", "model_name"], "left").select(
        "pipeline", "baseline_run", "candidate_run", "model_name", "depends_on",
        F.coalesce(F.col("compiled_sql") != F.col("_sql"), F.lit(False)).alias("sql_changed"),
        F.coalesce(F.col("output_hash") != F.col("_hash"), F.lit(False)).alias("output_changed"),
    )


def _sources(model: str, upstream: dict[str, Iterable[str]]) -> set[str]:
    """All models that ``model`` rests on, directly or through others, without itself."""
    found, ahead = set(), [model]
    while ahead:
        for other in upstream[ahead.pop()]:
            if other in upstream and other not in found:
                found.add(other)
                ahead.append(other)
    return found - {model}


def drift_causes(compared: DataFrame) -> DataFrame:
    """One row per run pair and model with a changed output: which SQL changes can explain it.

    cause is OWN_SQL, UPSTREAM_SQL, BOTH, or DATA where no SQL changed. A run's
    models form one small graph, so the runs are dealt out to the tasks.
    """

    def explain(run: pd.DataFrame) -> pd.DataFrame:
        upstream = {m: (() if d is None else d) for m, d in zip(run["model_name"], run["depends_on"], strict=True)}
        changed = set(run["model_name"][run["sql_changed"]])
        drifted = run[run["output_changed"]]
        found = [sorted(_sources(m, upstream) & changed) for m in drifted["model_name"]] if changed else [[]] * len(drifted)
        return drifted[["pipeline", "baseline_run", "candidate_run", "model_name", "sql_changed"]].assign(changed_sources=pd.Series(found, drifted.index, dtype=object))

    schema = "pipeline string, baseline_run string, candidate_run string, model_name string, sql_changed boolean, changed_sources array<string>"
    found = compared.groupBy("candidate_run").applyInPandas(explain, schema).withColumnRenamed("sql_changed", "own_sql_changed")
    own, upstream = F.col("own_sql_changed"), F.size("changed_sources") > 0
    cause = label([(own & upstream, "BOTH"), (own, "OWN_SQL"), (upstream, "UPSTREAM_SQL")], "DATA")
    return found.select("pipeline", "baseline_run", "candidate_run", "model_name", "own_sql_changed", "changed_sources", cause.alias("cause"))


def harmless_rewrites(compared: DataFrame) -> DataFrame:
    """The SQL changes that left the model's own output as it was."""
    return compared.filter(F.col("sql_changed") & ~F.col("output_changed")).select("pipeline", "baseline_run", "candidate_run", "model_name")
