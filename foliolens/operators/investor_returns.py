"""Returns of portfolios and funds, adjusted for the money paid in and out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import label, ratio, running, series

KINDS = {"CONTRIBUTION": "contributions", "DISTRIBUTION": "distributions"}


def investor_flows(cashflows: DataFrame) -> DataFrame:
    """Contributions and distributions in USD: portfolio, date, type and signed amount."""
    in_usd = F.upper(F.trim("currency")) == "USD"
    return cashflows.filter(F.col("cashflow_type").isin(*KINDS) & in_usd & F.col("portfolio_id").isNotNull()).select(
        "cashflow_id", "portfolio_id", F.col("cashflow_date").alias("date"), "cashflow_type", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount")
    )


def _by_valuation(valuations: DataFrame, flows: DataFrame) -> DataFrame:
    """Each positive valuation with the one before it and the flows in between, by kind.

    Flows and valuations stand in one series per portfolio. Running totals
    give the flows between two valuations as a difference.
    """
    no_money = F.lit(None).cast("decimal(28,2)")
    values = valuations.filter("nav_usd > 0").select(
        "portfolio_id", F.col("valuation_date").alias("date"), F.lit(True).alias("valued"), "nav_usd", *[no_money.alias(k) for k in KINDS.values()]
    )
    paid = flows.groupBy("portfolio_id", "date").agg(
        *[F.sum(F.when(F.col("cashflow_type") == kind, F.col("amount"))).cast("decimal(28,2)").alias(name) for kind, name in KINDS.items()]
    )
    events = values.unionByName(paid.withColumn("valued", F.lit(False)).withColumn("nav_usd", F.lit(None).cast("decimal(18,2)")))
    history = series(["portfolio_id"], ["date", "valued"])
    totals = events.select(
        "portfolio_id", "date", "valued", "nav_usd", *[F.coalesce(F.sum(k).over(running(history)), F.lit(0)).alias(k) for k in KINDS.values()]
    ).filter("valued")
    return totals.select(
        "portfolio_id", "date", "nav_usd", F.lag("nav_usd").over(history).alias("prior"),
        *[(F.col(k) - F.lag(k).over(history)).cast("decimal(28,2)").alias(k) for k in KINDS.values()],
    ).filter("prior IS NOT NULL")


def time_weighted_returns(valuations: DataFrame, flows: DataFrame) -> DataFrame:
    """Per portfolio and month: opening and closing value, flows, investment gain and time-weighted return.

    Takes staged valuations and :func:`investor_flows`. A flow counts with the
    first valuation on or after its date. The month's return chains the
    returns of its valuations; it is NULL if one of them lost everything.
    """
    gain = F.col("nav_usd") - F.col("prior") - F.col("contributions") - F.col("distributions")
    days = _by_valuation(valuations, flows).withColumn("gain", gain.cast("decimal(30,2)")).withColumn("_growth", 1 + ratio("gain", "prior"))
    return days.groupBy("portfolio_id", F.trunc("date", "month").alias("month")).agg(
        F.min_by("prior", "date").alias("opening_nav_usd"),
        F.max_by("nav_usd", "date").alias("closing_nav_usd"),
        *[F.sum(k).cast("decimal(28,2)").alias(k) for k in KINDS.values()],
        F.sum("gain").cast("decimal(30,2)").alias("gain"),
        F.when(F.min("_growth") > 0, F.product("_growth") - 1).alias("month_return"),
    )


def flows_left_out(valuations: DataFrame, flows: DataFrame) -> DataFrame:
    """The flows that no pair of valuations covers, with the reason."""
    spans = valuations.filter("nav_usd > 0").groupBy("portfolio_id").agg(F.min("valuation_date").alias("first_date"), F.max("valuation_date").alias("last_date"))
    date = F.col("date")
    reason: Column = label([(F.col("first_date").isNull(), "no_valuation"), (date <= F.col("first_date"), "before_first_valuation"), (date > F.col("last_date"), "after_last_valuation")], "")
    return flows.join(spans, "portfolio_id", "left").withColumn("reason", reason).filter("reason <> ''")


# The logarithms of 1 + rate between which a rate is looked for, and how many steps apart.
RATE_RANGE, RATE_STEPS = 20.0, 8000


def yearly_rate(years: np.ndarray, cash: np.ndarray) -> float | None:
    """The rate nearest 0 at which all ``cash``, discounted from its time in ``years``, adds up to 0; None without one."""

    def worth(growth: np.ndarray) -> np.ndarray:
        return np.exp(-np.outer(growth, years)) @ cash

    growth = np.linspace(-RATE_RANGE, RATE_RANGE, RATE_STEPS + 1)
    signs = np.sign(worth(growth))
    at = np.flatnonzero((signs[:-1] * signs[1:] < 0) | (signs[:-1] == 0))
    if not len(at) or not np.any(cash):
        return None
    low, high = growth[at], np.where(signs[at] == 0, growth[at], growth[at + 1])
    for _ in range(60):
        middle = (low + high) / 2
        left = np.sign(worth(middle)) == signs[at]
        low, high = np.where(left, middle, low), np.where(left, high, middle)
    rates = np.expm1((low + high) / 2)
    return float(rates[np.argmin(np.abs(rates))])


def fund_irr(valuations: DataFrame, flows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """What each fund earned on the money put into it: internal rate of return and multiple of paid-in capital.

    A portfolio's first value counts as paid in and its last as received;
    between them contributions are paid in and distributions received. Portfolios
    without a fund or not listed form one fund NULL. The rate is yearly, and NULL for
    a history of less than a year. A fund's money is added up by date before one
    task solves its equation, so that grows with the calendar only.
    """
    value = F.struct("valuation_date", "nav_usd")
    ends = valuations.filter("nav_usd > 0").groupBy("portfolio_id").agg(F.min(value).alias("first"), F.max(value).alias("last"))
    ends = ends.join(portfolios.select("portfolio_id", "fund_id"), "portfolio_id", "left")
    covered = flows.join(ends, "portfolio_id").filter((F.col("date") > F.col("first.valuation_date")) & (F.col("date") <= F.col("last.valuation_date")))
    none = F.lit(0).cast("decimal(18,2)")

    def money(date: Column, paid: Column = none, distributed: Column = none, residual: Column = none) -> Column:
        return F.struct(date.alias("date"), *[x.cast("decimal(18,2)").alias(n) for n, x in (("paid", paid), ("distributed", distributed), ("residual", residual))])

    valued = F.array(money(F.col("first.valuation_date"), paid=F.col("first.nav_usd")), money(F.col("last.valuation_date"), residual=F.col("last.nav_usd")))
    is_paid = F.col("cashflow_type") == "CONTRIBUTION"
    flowed = F.array(money(F.col("date"), paid=F.when(is_paid, F.col("amount")).otherwise(none), distributed=F.when(is_paid, none).otherwise(-F.col("amount"))))
    dated = ends.select("fund_id", F.inline(valued)).unionByName(covered.select("fund_id", F.inline(flowed)))
    days = dated.groupBy("fund_id", "date").agg(*[F.sum(c).alias(c) for c in ("paid", "distributed", "residual")])
    # Contributions and distributions never widen a fund's dates, which its valuations bound.
    funds = days.groupBy("fund_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        *[F.sum(c).cast("decimal(28,2)").alias(name) for c, name in (("paid", "paid_in_usd"), ("distributed", "distributed_usd"), ("residual", "residual_usd"))],
        F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), (F.col("distributed") + F.col("residual") - F.col("paid")).cast("double").alias("cash")))).alias("_money"),
    )

    @F.pandas_udf("double")
    def solve(days: pd.Series, cash: pd.Series) -> pd.Series:
        return pd.Series([yearly_rate((d - d[0]) / 365, c) for d, c in zip(days, cash, strict=True)], dtype="float64")

    rate = F.when(F.datediff("last_date", "first_date") >= 365, solve(F.col("_money.day"), F.col("_money.cash")))
    received = F.col("distributed_usd") + F.col("residual_usd")
    return funds.select("fund_id", "first_date", "last_date", "paid_in_usd", "distributed_usd", "residual_usd", ratio(received, "paid_in_usd").alias("multiple"), rate.alias("irr"))
