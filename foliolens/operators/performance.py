"""Portfolio returns, rolling risk, drawdowns and benchmark comparison.

Input is the staged valuation series (one row per portfolio and date, see
:func:`foliolens.operators.staging.clean_valuations`). Every rolling measure
is a window over ``portfolio_id`` ordered by date, so a chain of these
functions shuffles the valuations once: all windows share the partitioning
and the sort of the staging step.

Units: ``daily_return`` is a fraction; ``_pct`` and ``_bps`` columns are
that fraction × 100. "90d" means 90 rows of the series, and trailing
returns add up rather than compound. Frames at the start of a series are
partial, and the first row's zero return counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolens.functions.columns import label, percent, ratio, rounded, running, series, trailing, whole


def by_portfolio():
    """Each portfolio's valuation series in date order."""
    return series(["portfolio_id"], ["valuation_date"])


def portfolio_returns(valuations: DataFrame) -> DataFrame:
    """Daily pnl and return of each portfolio from consecutive NAVs.

    return = pnl / previous NAV when the previous NAV is above 0, else 0
    (also on the first row). Not adjusted for cashflows.
    """
    prev = F.lag("nav_usd").over(by_portfolio())
    out = valuations.select("portfolio_id", "valuation_date", "nav_usd", prev.alias("prev_nav_usd"))
    pnl = (F.col("nav_usd") - F.col("prev_nav_usd")).cast("decimal(19,2)")
    return out.select(
        "portfolio_id",
        "valuation_date",
        "nav_usd",
        "prev_nav_usd",
        pnl.alias("daily_pnl"),
        F.when(F.col("prev_nav_usd") > 0, ratio(pnl, "prev_nav_usd")).otherwise(F.lit(0.0)).alias("daily_return"),
        F.year("valuation_date").alias("year"),
        F.month("valuation_date").alias("month"),
        F.quarter("valuation_date").alias("quarter"),
    )


def risk_metrics(returns: DataFrame) -> DataFrame:
    """Sample volatility over 90 and 365 rows, a plain Sharpe ratio and the worst return.

    ``max_drawdown`` is the smallest single daily return in the last 365
    rows, not a peak-to-trough loss. The Sharpe ratio uses no risk-free
    rate and is not annualized; it is 0 without positive volatility.
    """
    r = F.col("daily_return")
    w90, w365 = trailing(by_portfolio(), 90), trailing(by_portfolio(), 365)
    vol90 = F.stddev_samp(r).over(w90)
    return returns.select(
        "*",
        vol90.alias("volatility_90d"),
        F.stddev_samp(r).over(w365).alias("volatility_365d"),
        F.avg(r).over(w90).alias("_mean_90d"),
        F.min(r).over(w365).alias("max_drawdown"),
    ).select(
        *returns.columns,
        "volatility_90d",
        "volatility_365d",
        F.when(F.col("volatility_90d") > 0, F.col("_mean_90d") / F.col("volatility_90d"))
        .otherwise(F.lit(0.0))
        .alias("sharpe_ratio"),
        "max_drawdown",
    )


def portfolio_performance(returns: DataFrame) -> DataFrame:
    """The portfolio performance fact table: returns with rolling risk."""
    return risk_metrics(returns).select(
        "portfolio_id", "valuation_date", "nav_usd", "prev_nav_usd", "daily_pnl", "daily_return",
        "year", "month", "quarter", "volatility_90d", "volatility_365d", "sharpe_ratio", "max_drawdown",
    )


def rolling_volatility(returns: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Population volatility over 30, 90 and 200 rows and mean return over 30 and 90.

    ``carry`` names further columns of ``returns`` to keep.
    """
    r = F.col("daily_return")
    stats = {
        "volatility_30d": F.stddev_pop(r).over(trailing(by_portfolio(), 30)),
        "volatility_90d": F.stddev_pop(r).over(trailing(by_portfolio(), 90)),
        "volatility_200d": F.stddev_pop(r).over(trailing(by_portfolio(), 200)),
        "avg_return_30d": F.avg(r).over(trailing(by_portfolio(), 30)),
        "avg_return_90d": F.avg(r).over(trailing(by_portfolio(), 90)),
    }
    raw = returns.select("portfolio_id", "valuation_date", "daily_return", *[v.alias(k) for k, v in stats.items()], *carry)
    return raw.select(
        "portfolio_id",
        "valuation_date",
        "daily_return",
        *[rounded(k, 8).alias(k) for k in stats],
        *[percent(k).alias(f"{k}_pct") for k in stats],
        *carry,
    )


def drawdown(returns: DataFrame) -> DataFrame:
    """Running peak NAV, the drawdown from it and a severity label.

    Severity reads the unrounded drawdown: below −10% SEVERE, below −5%
    MODERATE, below 0 MILD, else NO_DRAWDOWN. NULL when the peak is not
    above 0.
    """
    peak = F.max("nav_usd").over(running(by_portfolio()))
    base = returns.select("portfolio_id", "valuation_date", "nav_usd", peak.alias("peak_nav"))
    d = F.when(F.col("peak_nav") > 0, ratio(F.col("nav_usd") - F.col("peak_nav"), "peak_nav"))
    return base.withColumn("_d", d).select(
        "portfolio_id",
        "valuation_date",
        "nav_usd",
        "peak_nav",
        rounded("_d", 8).alias("drawdown_pct"),
        percent("_d").alias("drawdown_pct_display"),
        label(
            [(F.col("_d") < -0.10, "SEVERE"), (F.col("_d") < -0.05, "MODERATE"), (F.col("_d") < 0, "MILD")],
            "NO_DRAWDOWN",
        ).alias("drawdown_severity"),
    )


def risk_profile(returns: DataFrame) -> DataFrame:
    """A 90-row risk profile per portfolio and date with a risk class.

    The class reads the unrounded population volatility: below 0.5%
    ULTRA_LOW_RISK, 1% LOW_RISK, 2% MODERATE_RISK, 3% HIGH_RISK, else
    VERY_HIGH_RISK.
    """
    r = F.col("daily_return")
    w = trailing(by_portfolio(), 90)
    base = returns.select(
        "portfolio_id",
        "valuation_date",
        "daily_return",
        F.stddev_pop(r).over(w).alias("_vol"),
        F.avg(r).over(w).alias("_mean"),
        F.max(r).over(w).alias("_max"),
        F.min(r).over(w).alias("_min"),
        F.count(F.when(r > 0, 1)).over(w).alias("up_days"),
        F.count(F.when(r < 0, 1)).over(w).alias("down_days"),
    )
    vol = F.col("_vol")
    return base.select(
        "portfolio_id",
        "valuation_date",
        percent("daily_return").alias("daily_return_pct"),
        percent("_vol").alias("volatility_pct"),
        percent("_mean").alias("avg_return_pct"),
        percent("_max").alias("max_return_pct"),
        percent("_min").alias("min_return_pct"),
        F.col("up_days").cast("bigint").alias("up_days"),
        F.col("down_days").cast("bigint").alias("down_days"),
        rounded(ratio(F.lit(100.0) * F.col("up_days"), F.col("up_days") + F.col("down_days")), 4).alias(
            "win_rate_pct"
        ),
        F.when(vol > 0, rounded(F.col("_mean") / vol, 8)).otherwise(F.lit(0.0)).alias("sharpe_ratio_simple"),
        rounded(F.col("_max") - F.col("_min"), 8).alias("return_range"),
        label(
            [
                (vol < 0.005, "ULTRA_LOW_RISK"),
                (vol < 0.01, "LOW_RISK"),
                (vol < 0.02, "MODERATE_RISK"),
                (vol < 0.03, "HIGH_RISK"),
            ],
            "VERY_HIGH_RISK",
        ).alias("risk_class"),
    )


def executive_summary(returns: DataFrame) -> DataFrame:
    """Per portfolio and date: NAV, trailing returns and volatility, drawdown, risk level and trend.

    ``drawdown_pct`` is the current drawdown from the running peak, in
    percent. risk_level reads the 90-row population volatility rounded to 8
    places: below 1% VERY_LOW, 2% LOW, 3% MODERATE, else HIGH. The trend
    reads the day's return: above 1% STRONG, above 0 POSITIVE, below −1%
    WEAK, else NEUTRAL.
    """
    r = F.col("daily_return")
    peak = F.max("nav_usd").over(running(by_portfolio()))
    base = returns.select(
        "portfolio_id",
        "valuation_date",
        "nav_usd",
        "daily_return",
        F.sum(r).over(trailing(by_portfolio(), 30)).alias("_sum30"),
        F.sum(r).over(trailing(by_portfolio(), 90)).alias("_sum90"),
        F.stddev_pop(r).over(trailing(by_portfolio(), 30)).alias("_vol30"),
        F.stddev_pop(r).over(trailing(by_portfolio(), 90)).alias("_vol90"),
        peak.alias("_peak"),
    )
    d = F.when(F.col("_peak") > 0, ratio(F.col("nav_usd") - F.col("_peak"), "_peak"))
    vol90 = rounded("_vol90", 8)
    return base.select(
        "portfolio_id",
        "valuation_date",
        rounded("nav_usd", 2).alias("nav_usd"),
        percent("daily_return").alias("daily_return_pct"),
        percent("_sum30").alias("return_30d_pct"),
        percent("_sum90").alias("return_90d_pct"),
        percent("_vol30").alias("volatility_30d_pct"),
        percent("_vol90").alias("volatility_90d_pct"),
        percent(d).alias("drawdown_pct"),
        label([(vol90 < 0.01, "VERY_LOW"), (vol90 < 0.02, "LOW"), (vol90 < 0.03, "MODERATE")], "HIGH").alias(
            "risk_level"
        ),
        label([(r > 0.01, "STRONG"), (r > 0, "POSITIVE"), (r < -0.01, "WEAK")], "NEUTRAL").alias("trend"),
    )


def daily_portfolio_metrics(returns: DataFrame) -> DataFrame:
    """Fixed-scale return, return in dollars, neighbouring NAVs and the series length."""
    r = F.col("daily_return")
    return returns.select(
        "portfolio_id",
        "valuation_date",
        "nav_usd",
        rounded(r, 8).cast("decimal(18,8)").alias("daily_return"),
        rounded(r * F.col("nav_usd").cast("double"), 2).cast("decimal(18,2)").alias("daily_return_usd"),
        F.lag("nav_usd").over(by_portfolio()).alias("prev_nav_usd"),
        F.lead("nav_usd").over(by_portfolio()).alias("next_nav_usd"),
        F.count(F.lit(1)).over(whole(by_portfolio())).cast("bigint").alias("trading_days"),
    )


def calendar_performance(returns: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Month-, quarter- and year-to-date summed returns, with ISO week and weekday.

    The period windows are partitioned by portfolio and period, which the
    portfolio partitioning already satisfies, so they add sorts but no
    shuffle. weekday is 0 for Sunday to 6 for Saturday. ``carry`` names
    further columns of ``returns`` to keep.
    """
    r = F.col("daily_return")
    d = F.col("valuation_date")
    periods = {
        "mtd_return": F.trunc(d, "month"),
        "qtd_return": F.trunc(d, "quarter"),
        "ytd_return": F.trunc(d, "year"),
    }
    base = returns.select(
        "portfolio_id",
        "valuation_date",
        "daily_return",
        *[
            F.sum(r).over(running(Window.partitionBy("portfolio_id", start).orderBy("valuation_date"))).alias(name)
            for name, start in periods.items()
        ],
        *carry,
    )
    return base.select(
        "portfolio_id",
        "valuation_date",
        "daily_return",
        *[rounded(name, 8).alias(name) for name in periods],
        *[percent(name).alias(f"{name}_pct") for name in periods],
        F.weekofyear(d).alias("iso_week"),
        (F.dayofweek(d) - 1).alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        *carry,
    )


def calendar_report(returns: DataFrame) -> DataFrame:
    """The calendar report: NAV, the day's return and period-to-date returns in percent, with calendar parts."""
    return calendar_performance(returns, carry=["nav_usd", "year", "month", "quarter"]).select(
        "portfolio_id", "valuation_date", "year", "month", "quarter", "iso_week", "weekday_name", "nav_usd",
        percent("daily_return").alias("daily_return_pct"),
        "mtd_return_pct", "qtd_return_pct", "ytd_return_pct",
    )


def period_returns(returns: DataFrame) -> DataFrame:
    """Per portfolio, year and month: return statistics and NAV range, first and last.

    Each row is expanded to its year and its month period so that a single
    aggregation (one shuffle, with partial aggregation) builds both levels.
    """
    d = F.col("valuation_date")
    periods = F.array(
        F.struct(F.lit("year").alias("period_type"), F.date_format(d, "yyyy").alias("period")),
        F.struct(F.lit("month").alias("period_type"), F.date_format(d, "yyyy-MM").alias("period")),
    )
    expanded = returns.select("portfolio_id", "valuation_date", "nav_usd", "daily_return", F.inline(periods))
    r = F.col("daily_return")
    agg = expanded.groupBy("portfolio_id", "period_type", "period").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(r).alias("_sum"),
        F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_std"),
        F.max("nav_usd").alias("_max"),
        F.min("nav_usd").alias("_min"),
        F.min_by("nav_usd", "valuation_date").alias("_first"),
        F.max_by("nav_usd", "valuation_date").alias("_last"),
    )
    return agg.select(
        "portfolio_id",
        "period_type",
        "period",
        F.col("days").cast("bigint").alias("days"),
        rounded("_sum", 8).alias("return_sum"),
        rounded("_mean", 8).alias("return_mean"),
        rounded("_std", 8).alias("return_stddev"),
        rounded("_max", 2).alias("max_nav"),
        rounded("_min", 2).alias("min_nav"),
        rounded("_first", 2).alias("first_nav"),
        rounded("_last", 2).alias("last_nav"),
    )


def by_benchmark():
    return series(["benchmark_id"], ["return_date"])


def benchmark_metrics(benchmark_returns: DataFrame) -> DataFrame:
    """Per benchmark and date: mean return over 90 and 365 rows, sample volatility over 90.

    Means come from the exact decimal sum divided by the row count.
    """
    r = F.col("daily_return")
    w90, w365 = trailing(by_benchmark(), 90), trailing(by_benchmark(), 365)
    return benchmark_returns.select(
        "benchmark_id",
        "return_date",
        "daily_return",
        ratio(F.sum(r).over(w90), F.count(r).over(w90)).alias("return_90d"),
        ratio(F.sum(r).over(w365), F.count(r).over(w365)).alias("return_1y"),
        F.stddev_samp(r).over(w90).alias("volatility_90d"),
    )


def primary_benchmarks(mapping: DataFrame) -> DataFrame:
    """One primary benchmark per portfolio: the smallest id flagged primary."""
    return (
        mapping.filter(F.col("is_primary"))
        .groupBy("portfolio_id")
        .agg(F.min("benchmark_id").alias("benchmark_id"))
    )


def relative_performance(
    returns: DataFrame, mapping: DataFrame, benchmark_returns: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Daily excess return over the primary benchmark and its 90-row mean.

    Every portfolio-date row stays; without a primary benchmark or a
    benchmark return that day the excess is NULL, and the mean skips NULLs.
    The mapping is filtered to one row per portfolio before the join, so
    the join cannot multiply rows. ``carry`` names further columns of
    ``returns`` to keep.
    """
    primary = primary_benchmarks(mapping)
    bench = benchmark_returns.select(
        "benchmark_id",
        F.col("return_date").alias("valuation_date"),
        F.col("daily_return").cast("double").alias("benchmark_return"),
    )
    joined = returns.select("portfolio_id", "valuation_date", "daily_return", *carry).join(
        primary, "portfolio_id", "left"
    ).join(bench, ["benchmark_id", "valuation_date"], "left")
    excess = F.col("daily_return") - F.col("benchmark_return")
    return joined.select(
        "portfolio_id",
        "valuation_date",
        "daily_return",
        "benchmark_id",
        "benchmark_return",
        excess.alias("excess_return"),
        F.avg(excess).over(trailing(by_portfolio(), 90)).alias("avg_excess_return_90d"),
        *carry,
    )


def portfolio_vs_benchmark(returns: DataFrame, mapping: DataFrame, benchmark_returns: DataFrame) -> DataFrame:
    """Daily return against every benchmark mapped to the portfolio.

    Repeated mapping rows count once; is_primary is true when any of them
    says so. Portfolios without a mapping keep one row with a NULL
    benchmark. The label compares the unrounded returns: OUTPERFORM,
    UNDERPERFORM, else IN_LINE (a missing return included).
    """
    pairs = mapping.groupBy("portfolio_id", "benchmark_id").agg(F.max("is_primary").alias("is_primary"))
    bench = benchmark_returns.select(
        "benchmark_id",
        F.col("return_date").alias("valuation_date"),
        F.col("daily_return").cast("double").alias("benchmark_return"),
    )
    joined = returns.select("portfolio_id", "valuation_date", "daily_return").join(
        pairs, "portfolio_id", "left"
    ).join(bench, ["benchmark_id", "valuation_date"], "left")
    excess = F.col("daily_return") - F.col("benchmark_return")
    return joined.select(
        "portfolio_id",
        "valuation_date",
        "benchmark_id",
        "is_primary",
        "daily_return",
        "benchmark_return",
        rounded(excess, 8).alias("excess_return"),
        percent(excess).alias("excess_return_bps"),
        label([(excess > 0, "OUTPERFORM"), (excess < 0, "UNDERPERFORM")], "IN_LINE").alias("performance_label"),
    )


def portfolio_analytics_report(performance: DataFrame, mapping: DataFrame, benchmark_returns: DataFrame) -> DataFrame:
    """Performance rows with excess return over the primary benchmark and a direction label.

    The benchmark is joined to the performance rows themselves, so the
    valuations are processed once.
    """
    r = F.col("daily_return")
    carry = ["nav_usd", "volatility_90d", "sharpe_ratio"]
    return relative_performance(performance, mapping, benchmark_returns, carry).select(
        "portfolio_id",
        "valuation_date",
        "nav_usd",
        "daily_return",
        "volatility_90d",
        "sharpe_ratio",
        "excess_return",
        "avg_excess_return_90d",
        label([(r > 0, "POSITIVE"), (r < 0, "NEGATIVE")], "NEUTRAL").alias("return_direction"),
    )


def volatility_report(returns: DataFrame) -> DataFrame:
    """The volatility report: NAV and the day's return with rolling volatility and mean return in percent."""
    return rolling_volatility(returns, carry=["nav_usd"]).select(
        "portfolio_id", "valuation_date", "nav_usd", percent("daily_return").alias("daily_return_pct"),
        "volatility_30d", "volatility_90d", "volatility_200d", "volatility_30d_pct", "volatility_90d_pct",
        "volatility_200d_pct", "avg_return_30d_pct", "avg_return_90d_pct",
    )


def sector_covariance(returns: DataFrame, sector_returns: DataFrame) -> DataFrame:
    """Trailing 30-row population covariance of portfolio and sector returns.

    ``sector_returns`` holds (portfolio_id, position_date, sector,
    sector_return). Rows are the inner match on portfolio and date. This is
    a covariance, not a correlation.
    """
    port = returns.select(
        "portfolio_id", F.col("valuation_date").alias("position_date"), F.col("daily_return").alias("portfolio_return")
    )
    joined = sector_returns.join(port, ["portfolio_id", "position_date"], "inner")
    w = trailing(Window.partitionBy("portfolio_id", "sector").orderBy("position_date"), 30)
    cov = F.covar_pop("portfolio_return", "sector_return").over(w)
    return joined.select(
        "portfolio_id", "position_date", "sector", "portfolio_return", "sector_return", cov.alias("covariance")
    ).withColumn("covariance_x100", rounded(F.lit(100.0) * F.col("covariance"), 6))


def fund_performance(returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Daily value, pnl, return and trailing risk of each fund, rolled up from its portfolios.

    A portfolio's first day, or one after a value that is not positive, adds
    to the fund's value but not to its return. Portfolios without a fund or
    not listed form one fund NULL. "90d" means the fund's last 90 rows.
    """
    funds = portfolios.select("portfolio_id", "fund_id")
    carried = F.col("prev_nav_usd") > 0
    days = returns.join(funds, "portfolio_id", "left").groupBy("fund_id", "valuation_date").agg(
        F.count(F.lit(1)).alias("portfolio_count"),
        F.sum("nav_usd").alias("fund_nav_usd"),
        F.coalesce(F.sum(F.when(carried, F.col("daily_pnl"))), F.lit(0)).cast("decimal(29,2)").alias("fund_pnl"),
        F.coalesce(F.sum(F.when(carried, F.col("prev_nav_usd"))), F.lit(0)).cast("decimal(28,2)").alias("opening_nav_usd"),
    )
    rolled = days.withColumn("fund_return", F.coalesce(ratio("fund_pnl", "opening_nav_usd"), F.lit(0.0)))
    last_90 = trailing(series(["fund_id"], ["valuation_date"]), 90)
    return rolled.select(
        "*",
        F.sum("fund_return").over(last_90).alias("return_90d"),
        F.stddev_samp("fund_return").over(last_90).alias("volatility_90d"),
    )


def benchmark_scorecard(returns: DataFrame, mapping: DataFrame, benchmark_returns: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each portfolio against every benchmark mapped to it, over all days that both have.

    Tracking error is the sample deviation of the excess return, the
    information ratio its mean over that, beta the covariance of both returns
    over the benchmark's variance. Nothing is annualized. Pairs without a
    common day stay, with 0 days. All measures come from one aggregation.
    """
    pair = ["portfolio_id", "benchmark_id"]
    pairs = mapping.select(*pair).distinct()
    market = benchmark_returns.select("benchmark_id", F.col("return_date").alias("valuation_date"), F.col("daily_return").cast("double").alias("b"))
    days = returns.select("portfolio_id", "valuation_date", F.col("daily_return").alias("r")).join(pairs, "portfolio_id").join(market, ["benchmark_id", "valuation_date"])
    excess = F.col("r") - F.col("b")
    measured = days.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("valuation_date").alias("first_date"),
        F.max("valuation_date").alias("last_date"),
        F.avg(excess).alias("mean_excess"),
        F.count_if(excess > 0).alias("_ahead"),
        F.stddev_samp(excess).alias("tracking_error"),
        F.covar_pop("r", "b").alias("_together"),
        F.var_pop("b").alias("_market"),
        F.var_pop("r").alias("_own"),
    )
    names = benchmarks.select("benchmark_id", "benchmark_name")
    return pairs.join(names, "benchmark_id", "left").join(measured, pair, "left").select(
        *pair, "benchmark_name",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        "first_date", "last_date", "mean_excess",
        ratio(F.lit(100) * F.col("_ahead"), "days").alias("outperform_pct"),
        "tracking_error",
        ratio("mean_excess", "tracking_error").alias("information_ratio"),
        ratio("_together", "_market").alias("beta"),
        ratio("_together", F.sqrt(F.col("_market")) * F.sqrt(F.col("_own"))).alias("correlation"),
    )
