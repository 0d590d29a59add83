"""Run reports compared with the report before them in their pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import rounded
from foliolens.functions.series import previous_in_series
from foliolens.operators.runs import exact_sum, percent_change

# Percent by which a cost must move to count as better or worse.
DEAD_BAND = 0.01


def report_pairs(judged: DataFrame) -> DataFrame:
    """Each usable report with the one before it in its pipeline, by generated_at and then id.

    Takes :func:`foliolens.sources.reports.judge_reports`. A report takes
    its place in the chain even if none of its models is valid.
    """
    usable = judged.filter("error IS NULL").select("pipeline", "report_id", "generated_at", F.to_date("generated_at").alias("_day"))
    chained = previous_in_series(usable, ["pipeline"], ["_day"], ["generated_at", "report_id"], "report_id", "baseline_report")
    return chained.filter("baseline_report IS NOT NULL").select("pipeline", "baseline_report", F.col("report_id").alias("candidate_report"))


def compared_models(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Per pair and model name, what either report says of it as ``baseline`` and ``candidate``, NULL where it is missing.

    Takes :func:`foliolens.sources.reports.judge_models`. Of valid entries
    repeating a name in one report, the last counts.
    """
    values = F.struct(
        F.col("execution_time_seconds").alias("time"), F.col("estimated_cost_usd").alias("cost"), F.col("output_hash").alias("hash")
    )
    last = models.filter("error IS NULL").groupBy("report_id", "model_name").agg(F.max_by(values, "position").alias("values"))
    missing = F.lit(None).cast(last.schema["values"].dataType)
    ids = pairs.select("baseline_report", "candidate_report")
    old = last.join(ids, last["report_id"] == ids["baseline_report"]).select("candidate_report", "model_name", F.col("values").alias("baseline"), missing.alias("candidate"))
    new = last.join(ids, last["report_id"] == ids["candidate_report"]).select("candidate_report", "model_name", missing.alias("baseline"), F.col("values").alias("candidate"))
    return old.unionByName(new).groupBy("candidate_report", "model_name").agg(F.max("baseline").alias("baseline"), F.max("candidate").alias("candidate"))


def compare_reports(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """One row per pair of reports: models added, removed and in both, changed outputs, and change in cost and time.

    A model's cost is better or worse when it moved by more than
    ``DEAD_BAND`` percent. Time and cost changes add up over models where
    both values are known and not 0.
    """
    b, c = F.col("baseline"), F.col("candidate")
    common = b.isNotNull() & c.isNotNull()
    delta = percent_change(b["cost"], c["cost"])

    def change(name: str, digits: int) -> F.Column:
        both = (b[name] != 0) & (c[name] != 0)
        return rounded(F.coalesce(exact_sum(F.when(both, c[name] - b[name])), F.lit(0.0)), digits)

    per_pair = compared.groupBy("candidate_report").agg(
        F.count_if(common).alias("common_models"),
        F.count_if(b.isNull()).alias("new_models"),
        F.count_if(c.isNull()).alias("removed_models"),
        F.count_if(common & (b["hash"] != c["hash"])).alias("drifted_models"),
        F.count_if(delta < -DEAD_BAND).alias("improved"),
        F.count_if(delta > DEAD_BAND).alias("regressed"),
        F.count_if(F.abs(delta) <= DEAD_BAND).alias("neutral"),
        change("time", 4).alias("time_delta_seconds"),
        change("cost", 2).alias("cost_delta_usd"),
    )
    # A pair of reports without valid models has no rows to count.
    return pairs.join(per_pair, "candidate_report", "left").select(
        *pairs.columns, *[F.coalesce(x, F.lit(0).cast(t)).alias(x) for x, t in per_pair.dtypes if x != "candidate_report"]
    )
