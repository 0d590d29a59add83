"""What late and restated valuations changed after a month was reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import label, ratio, running, series


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def restatement_impact(valuations: DataFrame) -> DataFrame:
    """Each portfolio's month-end value and monthly return as known at month end, against today's.

    What was reported rests on valuations created before the next month
    began, what is current on all. Both take the latest valuation in the month
    and, as base of the return, the latest one before it, however old. status
    is MISSING without a reported value, RESTATED if value or base changed,
    else UNCHANGED.

    A valuation can serve as a reported base from the month it was created
    in, so bases are running maxima over a portfolio's months, and the
    valuations are shuffled once to months and once to portfolios.
    """
    once = valuations.select("valuation_id", "portfolio_id", "valuation_date", "nav_usd", "created_at").distinct()
    dated, created = _month_number("valuation_date"), _month_number("created_at")
    known = F.when(F.col("nav_usd").isNotNull(), F.struct("valuation_date", "created_at", "valuation_id", "nav_usd"))
    rows = once.select("portfolio_id", dated.alias("dated"), created.alias("created"), known.alias("known"))
    none = F.lit(None).cast(rows.schema["known"].dataType)
    late = F.col("created") > F.col("dated")

    def at(month: Column, late_rows: Column = F.lit(0), **values: Column) -> Column:
        names = ("current", "reported", "current_base", "reported_base")
        return F.struct(month.alias("month"), late_rows.cast("long").alias("late_rows"), *[values.get(n, none).alias(n) for n in names])

    uses = F.array(
        at(F.col("dated"), late.cast("long"), current=F.col("known"), reported=F.when(~late, F.col("known"))),
        at(F.col("dated") + 1, current_base=F.col("known")),
        at(F.greatest(F.col("dated") + 1, F.col("created")), reported_base=F.col("known")),
    )
    months = rows.select("portfolio_id", F.inline(uses)).groupBy("portfolio_id", "month").agg(
        F.sum("late_rows").alias("late_rows"), *[F.max(c).alias(c) for c in ("current", "reported", "current_base", "reported_base")]
    )
    upto = running(series(["portfolio_id"], ["month"]))
    based = months.select(
        "portfolio_id", "month", "late_rows",
        F.col("current.nav_usd").alias("current_nav_usd"),
        F.col("reported.nav_usd").alias("reported_nav_usd"),
        F.max("current_base").over(upto)["nav_usd"].alias("_current_base"),
        F.max("reported_base").over(upto)["nav_usd"].alias("_reported_base"),
    ).filter("current_nav_usd IS NOT NULL")

    def monthly_return(view: str) -> Column:
        base = F.col(f"_{view}_base")
        return F.when(base > 0, ratio(f"{view}_nav_usd", base) - 1)

    same = F.col("current_nav_usd").eqNullSafe(F.col("reported_nav_usd")) & F.col("_current_base").eqNullSafe(F.col("_reported_base"))
    return based.select(
        "portfolio_id",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "reported_nav_usd", "current_nav_usd",
        (F.col("current_nav_usd") - F.col("reported_nav_usd")).cast("decimal(19,2)").alias("nav_change_usd"),
        monthly_return("reported").alias("reported_return"),
        monthly_return("current").alias("current_return"),
        "late_rows",
        label([(F.col("reported_nav_usd").isNull(), "MISSING"), (~same, "RESTATED")], "UNCHANGED").alias("status"),
    )


def late_valuations(valuations: DataFrame) -> DataFrame:
    """The valuations created after the month they are dated in, with their delay in days."""
    once = valuations.select("valuation_id", "portfolio_id", "valuation_date", "nav_usd", "created_at").distinct()
    return once.filter(_month_number("created_at") > _month_number("valuation_date")).withColumn(
        "delay_days", F.datediff(F.to_date("created_at"), "valuation_date")
    )
