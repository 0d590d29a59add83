"""Positions, sector allocation and performance attribution.

Input is the staged daily positions (one row per position id, see
:func:`foliolens.operators.staging.clean_positions`). Portfolio totals are
window aggregates over (portfolio, date) joined back to each row in place,
never a separate aggregate joined back to its input.

``V`` and ``P`` below are the sums of market value and pnl per portfolio
and date. Weights and shares are fractions; ``_pct`` and ``_bps`` columns
are × 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolens.functions.columns import label, percent, ratio, rounded, running, series, trailing, whole
from foliolens.functions.series import previous_in_series, rank_counts


def by_portfolio_day():
    return Window.partitionBy("portfolio_id", "position_date")


def by_holding():
    """One holding (portfolio and security) in date order, position id breaking ties."""
    return series(["portfolio_id", "security_id"], ["position_date", "position_id"])


HOLDING = ("portfolio_id", "security_id")

# Portfolio ids that agree in so many characters form one range of a security's day: a thousand of those with
# a letter and seven digits.
RANGE_PREFIX = 5


def enrich_positions(positions: DataFrame, securities: DataFrame) -> DataFrame:
    """Attach security attributes; positions in unknown securities keep NULL attributes.

    The security master grows with the number of instruments, not with the
    position history, so Spark's size check normally broadcasts it.
    """
    dims = securities.select("security_id", "ticker", "security_name", "asset_class", "sector")
    return positions.join(dims, "security_id", "left").select(
        "position_id", "portfolio_id", "security_id", "position_date", "quantity", "market_value_usd",
        "ticker", "security_name", "asset_class", "sector",
    )


def _with_returns(df: DataFrame, prev: str) -> DataFrame:
    mv = F.col("market_value_usd")
    pnl = (mv - F.col(prev)).cast("decimal(19,2)")
    r = F.when(mv.isNull(), F.lit(None).cast("double")).when(F.col(prev) > 0, ratio(pnl, prev)).otherwise(F.lit(0.0))
    return df.withColumn("daily_pnl", pnl).withColumn("daily_return", r)


def position_returns(enriched: DataFrame, series_keys: Sequence[str] = ("security_id",)) -> DataFrame:
    """Daily pnl and return of each position against the previous row of its series.

    By default a series is one security across all portfolios, ordered by
    date, portfolio and position id, so ``prev_value`` may belong to another
    portfolio. As one security may be held by a large share of all
    portfolios, its day is split into the ranges of portfolios whose ids
    begin alike. Pass ``("portfolio_id", "security_id")`` to follow each
    holding instead. return = pnl / prev_value when prev_value > 0, NULL
    if the value itself is then NULL, and 0 otherwise.
    """
    keys = list(series_keys)
    tiebreak = [c for c in ("portfolio_id", "position_id") if c not in keys]
    if "portfolio_id" in keys:
        with_prev = previous_in_series(enriched, keys, ["position_date"], tiebreak, "market_value_usd", "prev_value")
    else:
        ranged = enriched.withColumn("_range", F.substring("portfolio_id", 1, RANGE_PREFIX))
        with_prev = previous_in_series(ranged, keys, ["position_date", "_range"], tiebreak, "market_value_usd", "prev_value").drop("_range")
    # Without a positive value before there is no return, whether or not the value itself is known.
    known = _with_returns(with_prev, "prev_value")
    return known.withColumn("daily_return", F.when(F.coalesce(F.col("prev_value") > 0, F.lit(False)), F.col("daily_return")).otherwise(F.lit(0.0)))


def holding_returns(positions: DataFrame) -> DataFrame:
    """Returns per holding (portfolio and security), ordered by date then position id.

    A holding's series is bounded by the number of dates, so a plain lag
    over the holding suffices.
    """
    with_prev = positions.withColumn("prev_value", F.lag("market_value_usd").over(by_holding()))
    return _with_returns(with_prev, "prev_value")


def position_snapshot(returns: DataFrame) -> DataFrame:
    """The position snapshot fact table: positions with attributes, pnl and return."""
    return returns.select(
        "position_id", "portfolio_id", "security_id", "position_date", "quantity", "market_value_usd",
        "ticker", "security_name", "asset_class", "sector", "daily_pnl", "daily_return",
    )


def position_attribution(returns: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Weight of each position in its portfolio's value and its contribution to return.

    ``carry`` names further columns of ``returns`` to keep.
    """
    v = F.sum("market_value_usd").over(by_portfolio_day())
    w = ratio("market_value_usd", v)
    c = ratio("daily_pnl", v)
    return returns.select(
        "position_id", "portfolio_id", "security_id", "position_date", "sector", "market_value_usd", "daily_pnl",
        rounded(w, 8).alias("weight"),
        percent(w).alias("weight_pct"),
        rounded(c, 8).alias("contribution"),
        percent(c).alias("contribution_bps"),
        *carry,
    )


def _with_portfolio_value(returns: DataFrame) -> DataFrame:
    return returns.withColumn("portfolio_value", F.sum("market_value_usd").over(by_portfolio_day()))


def position_attribution_report(returns: DataFrame) -> DataFrame:
    """Each position with its security's attributes, its share of the portfolio's value and its contribution to the day."""
    carry = ["ticker", "security_name", "asset_class", "portfolio_value", "daily_return"]
    return position_attribution(_with_portfolio_value(returns), carry).select(
        "position_id", "portfolio_id", "security_id", "position_date", "ticker", "security_name", "asset_class", "sector",
        "market_value_usd", "portfolio_value", "weight_pct", "daily_pnl", percent("daily_return").alias("daily_return_pct"),
        "contribution_bps",
    )


def performance_attribution(returns: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Shares of value and pnl, a driver label and the rank by absolute pnl.

    Driver: a gain with return above 0.5% STRONG_GAIN, above 0 POSITIVE,
    else GAIN_LOW_RETURN; a loss with return below −0.5% STRONG_LOSS, else
    LOSS; otherwise NEUTRAL. pnl_rank ranks abs(pnl) descending with NULLs
    last and shared ranks for ties; the running share breaks ties by
    position id. ``carry`` names further columns of ``returns`` to keep.
    """
    pnl, r = F.col("daily_pnl"), F.col("daily_return")
    v = F.sum("market_value_usd").over(by_portfolio_day())
    p = F.sum(pnl).over(by_portfolio_day())
    abs_pnl = F.abs(pnl)
    by_impact = by_portfolio_day().orderBy(abs_pnl.desc_nulls_last())
    cumulative = F.sum(abs_pnl).over(running(by_portfolio_day().orderBy(abs_pnl.desc_nulls_last(), "position_id")))
    total_abs = F.sum(abs_pnl).over(by_portfolio_day())
    base = returns.select(
        "position_id", "portfolio_id", "position_date", "security_id", "daily_pnl", "daily_return",
        ratio("market_value_usd", v).alias("_value_share"),
        ratio(pnl, p).alias("_pnl_share"),
        ratio(pnl, v).alias("_ret_contrib"),
        F.rank().over(by_impact).cast("bigint").alias("pnl_rank"),
        ratio(cumulative, total_abs).alias("_cum_share"),
        *carry,
    )
    return base.select(
        "position_id", "portfolio_id", "position_date", "security_id", "daily_pnl", "daily_return",
        rounded("_value_share", 8).alias("value_share"),
        rounded("_pnl_share", 8).alias("pnl_share"),
        percent("_ret_contrib").alias("return_contribution_pct"),
        rounded(F.col("_value_share") * r, 8).alias("weighted_return"),
        label(
            [
                ((pnl > 0) & (r > 0.005), "STRONG_GAIN"),
                ((pnl > 0) & (r > 0), "POSITIVE"),
                (pnl > 0, "GAIN_LOW_RETURN"),
                ((pnl < 0) & (r < -0.005), "STRONG_LOSS"),
                (pnl < 0, "LOSS"),
            ],
            "NEUTRAL",
        ).alias("driver"),
        "pnl_rank",
        rounded("_cum_share", 8).alias("cumulative_pnl_share"),
        *carry,
    )


def performance_drivers_report(returns: DataFrame) -> DataFrame:
    """What drove each portfolio's day: every position with its security's attributes, share, contribution and rank."""
    carry = ["ticker", "security_name", "sector", "asset_class", "market_value_usd"]
    return performance_attribution(returns, carry).select(
        "position_id", "portfolio_id", "ticker", "security_name", "sector", "asset_class", "position_date",
        "market_value_usd", "daily_pnl", percent("daily_return").alias("daily_return_pct"), "value_share",
        "return_contribution_pct", "weighted_return", "driver", "pnl_rank", "cumulative_pnl_share",
    )


def position_concentration(returns: DataFrame) -> DataFrame:
    """Weight, marginal return contribution and distance from equal weight.

    Label from the unrounded weight: above 10% CONCENTRATED, 5% SIGNIFICANT,
    2% MODERATE, else SMALL. Positions are unique per id, so the count of
    ids per portfolio-date is the distinct count.
    """
    mv = F.col("market_value_usd")
    v = F.sum(mv).over(by_portfolio_day())
    n = F.count("position_id").over(by_portfolio_day())
    base = returns.select(
        "position_id", "portfolio_id", "position_date", "security_id", "daily_return",
        ratio(mv, v).alias("_w"),
        F.try_divide(F.col("daily_return") * mv.cast("double"), v.cast("double")).alias("_marginal"),
        n.cast("bigint").alias("position_count"),
    )
    w = F.col("_w")
    inv_n = ratio(F.lit(1.0), "position_count")
    return base.select(
        "position_id", "portfolio_id", "position_date", "security_id",
        rounded(w, 8).alias("weight"),
        percent(w).alias("weight_pct"),
        rounded("_marginal", 8).alias("marginal_contribution"),
        "position_count",
        rounded(inv_n, 8).alias("equal_weight"),
        rounded(w - inv_n, 8).alias("weight_vs_equal"),
        label([(w > 0.10, "CONCENTRATED"), (w > 0.05, "SIGNIFICANT"), (w > 0.02, "MODERATE")], "SMALL").alias(
            "concentration"
        ),
    )


def sector_allocation(enriched: DataFrame) -> DataFrame:
    """Per portfolio, date and sector: positions, value, quantity and weight.

    Rows are aggregated to sectors first; the portfolio total is then a
    window over the much smaller sector rows. A NULL sector is a group.
    """
    sectors = enriched.groupBy("portfolio_id", "position_date", "sector").agg(
        F.count(F.lit(1)).cast("bigint").alias("position_count"),
        F.sum("market_value_usd").alias("total_value"),
        F.sum("quantity").alias("total_quantity"),
    )
    v = F.sum("total_value").over(by_portfolio_day())
    return sectors.select(
        "portfolio_id", "position_date", "sector", "position_count", "total_value", "total_quantity",
        ratio("total_value", v).alias("sector_weight"),
    )


def _sector_rows(returns: DataFrame, group: str) -> DataFrame:
    mv = F.col("market_value_usd")
    return returns.groupBy("portfolio_id", "position_date", group).agg(
        F.count("position_id").cast("bigint").alias("position_count"),
        F.sum(mv).alias("value"),
        F.sum("daily_pnl").alias("pnl"),
        F.sum(mv.cast("double") * F.col("daily_return")).alias("_mv_r"),
        F.sum(F.when(F.col("daily_return").isNotNull(), mv)).alias("_mv_with_r"),
    )


def sector_returns(returns: DataFrame) -> DataFrame:
    """Value-weighted return of each sector in each portfolio and date."""
    rows = _sector_rows(returns, "sector")
    return rows.select(
        "portfolio_id", "position_date", "sector", ratio("_mv_r", "_mv_with_r").alias("sector_return")
    )


def sector_attribution(returns: DataFrame) -> DataFrame:
    """Per portfolio, date and sector: value, pnl, weight, return and contributions.

    sector_return = Σ(mv × r) / Σmv over the sector's positions, a fraction.
    """
    rows = _sector_rows(returns, "sector")
    v = F.sum("value").over(by_portfolio_day())
    p = F.sum("pnl").over(by_portfolio_day())
    base = rows.select(
        "portfolio_id", "position_date", "sector", "position_count",
        F.col("value").alias("sector_value"),
        F.col("pnl").alias("sector_pnl"),
        ratio("value", v).alias("_w"),
        ratio("_mv_r", "_mv_with_r").alias("_ret"),
        ratio("pnl", v).alias("_contrib"),
        ratio("pnl", p).alias("_pnl_share"),
    )
    return base.select(
        "portfolio_id", "position_date", "sector", "position_count", "sector_value", "sector_pnl",
        rounded("_w", 8).alias("sector_weight"),
        percent("_w").alias("sector_weight_pct"),
        rounded("_ret", 8).alias("sector_return"),
        rounded("_contrib", 8).alias("return_contribution"),
        percent("_pnl_share").alias("pnl_contribution_pct"),
    )


def sector_report(returns: DataFrame) -> DataFrame:
    """Each portfolio's sectors per date: value, weight, pnl, return and contribution beside the portfolio's value."""
    sectors = sector_attribution(returns)
    return sectors.select(
        "portfolio_id", "position_date", "sector", "position_count", "sector_value",
        F.sum("sector_value").over(by_portfolio_day()).alias("portfolio_value"),
        "sector_weight_pct", "sector_pnl", percent("sector_return").alias("sector_return_pct"),
        "return_contribution", "pnl_contribution_pct",
    )


def sector_rotation(returns: DataFrame) -> DataFrame:
    """Sector weight against its previous observed weight, with direction and band.

    Both weights are rounded to 8 places before comparing, so an unchanged
    weight such as 1/3 is STABLE. Band: above 25% OVERWEIGHT, 15%
    NEUTRAL_HIGH, 8% NEUTRAL, 3% NEUTRAL_LOW, else UNDERWEIGHT.
    """
    rows = _sector_rows(returns, "sector")
    v = F.sum("value").over(by_portfolio_day())
    weighted = rows.select(
        "portfolio_id", "position_date", "sector",
        rounded(ratio("value", v), 8).alias("weight"),
        ratio("pnl", v).alias("_contrib"),
        ratio(F.col("pnl"), F.col("value")).alias("_sector_ret"),
    )
    by_sector = Window.partitionBy("portfolio_id", "sector").orderBy("position_date")
    with_prev = weighted.withColumn("prev_weight", F.lag("weight").over(by_sector))
    w, prev = F.col("weight"), F.col("prev_weight")
    change = F.when(prev.isNotNull() & (prev != 0), percent(w - prev))
    return with_prev.select(
        "portfolio_id", "position_date", "sector", "weight", "prev_weight",
        percent(w).alias("weight_pct"),
        percent(prev).alias("prev_weight_pct"),
        change.alias("weight_change_pct"),
        label([(w > prev, "INCREASED"), (w < prev, "DECREASED")], "STABLE").alias("direction"),
        label(
            [(w > 0.25, "OVERWEIGHT"), (w > 0.15, "NEUTRAL_HIGH"), (w > 0.08, "NEUTRAL"), (w > 0.03, "NEUTRAL_LOW")],
            "UNDERWEIGHT",
        ).alias("allocation_band"),
        rounded("_contrib", 8).alias("return_contribution"),
        percent("_sector_ret").alias("sector_return_pct"),
    )


def sector_weight_changes(allocation: DataFrame) -> DataFrame:
    """Day-on-day change of each sector's weight, in percentage points."""
    by_sector = Window.partitionBy("portfolio_id", "sector").orderBy("position_date")
    base = allocation.select(
        "portfolio_id", "position_date", "sector",
        rounded("sector_weight", 4).alias("weight"),
        rounded(F.lit(100.0) * F.col("sector_weight"), 2).alias("weight_pct"),
    )
    with_prev = base.withColumn("prev_weight", F.lag("weight").over(by_sector))
    return with_prev.select(
        "portfolio_id", "position_date", "sector", "weight", "weight_pct", "prev_weight",
        rounded(F.lit(100.0) * (F.col("weight") - F.col("prev_weight")), 2).alias("weight_change_points"),
    )


def asset_class_allocation(returns: DataFrame) -> DataFrame:
    """Per portfolio, date and asset class: counts, value, pnl, return statistics and weight.

    Label from the weight: above 30% HIGH_CONCENTRATION, above 10% MODERATE,
    else LOW_CONCENTRATION. A NULL asset class is a group.
    """
    mv, r = F.col("market_value_usd"), F.col("daily_return")
    rows = returns.groupBy("portfolio_id", "position_date", "asset_class").agg(
        F.count("position_id").cast("bigint").alias("position_count"),
        F.countDistinct("security_id").cast("bigint").alias("security_count"),
        F.sum(mv).alias("class_value"),
        F.sum("daily_pnl").alias("class_pnl"),
        F.sum("quantity").alias("class_quantity"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
        F.sum(mv.cast("double") * r).alias("_mv_r"),
        F.sum(F.when(r.isNotNull(), mv)).alias("_mv_with_r"),
        F.stddev_pop(r).alias("_std"),
    )
    v = F.sum("class_value").over(by_portfolio_day())
    p = F.sum("class_pnl").over(by_portfolio_day())
    base = rows.select(
        "*",
        ratio("class_value", v).alias("_w"),
        ratio("class_pnl", v).alias("_contrib"),
        ratio("class_pnl", p).alias("_share"),
    )
    w = rounded("_w", 8)
    return base.select(
        "portfolio_id", "position_date", "asset_class", "position_count", "security_count", "class_value",
        "class_pnl", "class_quantity", "min_return", "max_return",
        rounded(ratio("_mv_r", "_mv_with_r"), 8).alias("weighted_return"),
        rounded("_std", 8).alias("return_stddev"),
        w.alias("weight"),
        percent("_w").alias("weight_pct"),
        rounded("_contrib", 8).alias("return_contribution"),
        percent("_share").alias("pnl_share_pct"),
        label([(w > 0.30, "HIGH_CONCENTRATION"), (w > 0.10, "MODERATE")], "LOW_CONCENTRATION").alias(
            "concentration"
        ),
    )


def position_momentum(holdings: DataFrame) -> DataFrame:
    """Summed holding returns over 5, 20 and 90 rows, value change and a momentum label.

    Label from the unrounded 90-row sum: above 10% STRONG_POSITIVE, 5%
    POSITIVE, −5% NEUTRAL, −10% NEGATIVE, else STRONG_NEGATIVE.
    """
    r = F.col("daily_return")
    sums = {f"momentum_{n}d": F.sum(r).over(trailing(by_holding(), n)) for n in (5, 20, 90)}
    prev = F.col("prev_value")
    change = F.when(prev > 0, ratio(F.col("market_value_usd") - prev, prev))
    base = holdings.select(
        "position_id", "portfolio_id", "security_id", "position_date", "daily_return",
        *[v.alias(k) for k, v in sums.items()],
        change.alias("_change"),
    )
    m90 = F.col("momentum_90d")
    return base.select(
        "position_id", "portfolio_id", "security_id", "position_date", "daily_return",
        *[rounded(k, 8).alias(k) for k in sums],
        *[percent(k).alias(f"{k}_pct") for k in sums],
        rounded("_change", 8).alias("value_change"),
        label(
            [(m90 > 0.10, "STRONG_POSITIVE"), (m90 > 0.05, "POSITIVE"), (m90 > -0.05, "NEUTRAL"), (m90 > -0.10, "NEGATIVE")],
            "STRONG_NEGATIVE",
        ).alias("momentum_label"),
    )


def position_lifecycle(positions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Sequence number, age and duration of each holding row, with stage and phase.

    Stage: first row OPENED; last row CLOSED; quantity up INCREASED, down
    DECREASED; else a changed value REVALUED; else HELD. Phase: the first
    five rows EARLY; younger than half the duration GROWTH; rows with a
    successor MATURITY; else EXIT. ``carry`` names input columns passed
    through at the end.
    """
    holding_all = whole(Window.partitionBy(*HOLDING))
    base = positions.select(
        "position_id", "portfolio_id", "security_id", "position_date", "quantity", "market_value_usd", *carry,
        F.row_number().over(by_holding()).cast("bigint").alias("row_number"),
        F.min("position_date").over(holding_all).alias("_first"),
        F.max("position_date").over(holding_all).alias("_last"),
        F.lag("quantity").over(by_holding()).alias("_prev_qty"),
        F.lag("market_value_usd").over(by_holding()).alias("_prev_mv"),
        F.lead("position_id").over(by_holding()).isNotNull().alias("_has_next"),
    )
    days_held = F.datediff("position_date", "_first")
    duration = F.datediff("_last", "_first")
    q, mv = F.col("quantity"), F.col("market_value_usd")
    stage = label(
        [
            (F.col("row_number") == 1, "OPENED"),
            (~F.col("_has_next"), "CLOSED"),
            (q > F.col("_prev_qty"), "INCREASED"),
            (q < F.col("_prev_qty"), "DECREASED"),
            (mv != F.col("_prev_mv"), "REVALUED"),
        ],
        "HELD",
    )
    phase = label(
        [
            (F.col("row_number") <= 5, "EARLY"),
            (days_held.cast("double") < duration.cast("double") / F.lit(2.0), "GROWTH"),
            (F.col("_has_next"), "MATURITY"),
        ],
        "EXIT",
    )
    return base.select(
        "position_id", "portfolio_id", "security_id", "position_date", "quantity", "market_value_usd", "row_number",
        days_held.alias("days_held"),
        duration.alias("duration_days"),
        stage.alias("stage"),
        phase.alias("phase"),
        *carry,
    )


def position_lifecycle_report(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Lifecycle of every holding row with security attributes and the day's return in percent.

    ``holdings`` carries per-holding returns (:func:`holding_returns`);
    unknown securities keep NULL attributes.
    """
    lifecycle = position_lifecycle(holdings, carry=["daily_return"])
    dims = securities.select("security_id", "ticker", "security_name", "asset_class", "sector")
    return lifecycle.join(dims, "security_id", "left").select(
        "position_id", "portfolio_id", "security_id", "ticker", "security_name", "asset_class", "sector",
        "position_date", "quantity", "market_value_usd",
        percent("daily_return").alias("daily_return_pct"),
        "days_held", "duration_days", "stage", "phase",
    )


def holding_performance_summary(returns: DataFrame) -> DataFrame:
    """Per security: rows held, first and last date, pnl and return statistics."""
    r = F.col("daily_return")
    agg = returns.groupBy("security_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days_held"),
        F.min("position_date").alias("first_date"),
        F.max("position_date").alias("last_date"),
        ratio(F.sum("daily_pnl"), F.count("daily_pnl")).alias("_avg_pnl"),
        F.sum("daily_pnl").alias("_total_pnl"),
        F.stddev_samp(r).alias("_std"),
        F.max(r).alias("_max"),
        F.min(r).alias("_min"),
    )
    return agg.select(
        "security_id", "days_held", "first_date", "last_date",
        rounded("_avg_pnl", 2).alias("avg_pnl"),
        rounded("_total_pnl", 2).alias("total_pnl"),
        rounded("_std", 8).alias("return_stddev"),
        rounded("_max", 8).alias("max_return"),
        rounded("_min", 8).alias("min_return"),
    )


def top_performers(holdings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per date across all portfolios: ranks by return and pnl and a performance tier.

    Ranks put NULLs last and share ranks for ties. Tiers use row numbers by
    return with position id as the tie-break: best five TOP_5_PERFORMERS,
    best ten TOP_10_PERFORMERS, worst five BOTTOM_5_PERFORMERS, worst ten
    BOTTOM_10_PERFORMERS, else MIDDLE_PERFORMERS. ``carry`` names input
    columns passed through at the end.

    A date holds every holding of every portfolio, so no step sorts a
    whole date: ranks come from counts of greater and smaller values
    (:func:`foliolens.functions.series.rank_counts`), and the tiers from the
    ten best and worst rows per date, which Spark's window group limit
    keeps per task before the shuffle. The tier table holds at most twenty
    rows per date, so it is broadcast.
    """
    r, pnl = F.col("daily_return"), F.col("daily_pnl")
    by_day = Window.partitionBy("position_date")
    base = holdings.select(
        "position_id", "position_date", "portfolio_id", "security_id", "daily_return", "daily_pnl",
        rounded(F.sum(r).over(trailing(by_holding(), 20)), 8).alias("return_20d"),
        *carry,
    )
    # Each row enters twice, keyed for the best (-r) and the worst (r) ends, so one window with
    # one group limit finds both; NULL returns sort last at either end.
    ends = holdings.select(
        "position_id", "position_date",
        F.explode(F.array(
            F.struct(F.lit("best").alias("_end"), (-r).alias("_key")),
            F.struct(F.lit("worst").alias("_end"), r.alias("_key")),
        )).alias("_e"),
    ).select("position_id", "position_date", "_e.*")
    by_end = Window.partitionBy("position_date", "_end").orderBy(F.col("_key").asc_nulls_last(), "position_id")
    ranked_ends = ends.withColumn("_n", F.row_number().over(by_end)).filter(F.col("_n") <= 10)
    tiers = ranked_ends.groupBy("position_id").agg(
        F.min(F.when(F.col("_end") == "best", F.col("_n"))).alias("_best"),
        F.min(F.when(F.col("_end") == "worst", F.col("_n"))).alias("_worst"),
    )
    by_return = rank_counts(holdings, ["position_date"], "daily_return").select(
        F.col("position_date").alias("_r_date"), F.col("daily_return").alias("_r_value"),
        "greater", "smaller",
    )
    by_pnl = rank_counts(holdings, ["position_date"], "daily_pnl").select(
        F.col("position_date").alias("_p_date"), F.col("daily_pnl").alias("_p_value"), F.col("greater").alias("_p_greater"),
    )
    ranked = (
        base.join(by_return, (F.col("position_date") == F.col("_r_date")) & r.eqNullSafe(F.col("_r_value")), "left")
        .join(by_pnl, (F.col("position_date") == F.col("_p_date")) & pnl.eqNullSafe(F.col("_p_value")), "left")
        .join(F.broadcast(tiers), "position_id", "left")
    )
    tier = label(
        [
            (F.col("_best") <= 5, "TOP_5_PERFORMERS"),
            (F.col("_best") <= 10, "TOP_10_PERFORMERS"),
            (F.col("_worst") <= 5, "BOTTOM_5_PERFORMERS"),
            (F.col("_worst") <= 10, "BOTTOM_10_PERFORMERS"),
        ],
        "MIDDLE_PERFORMERS",
    )
    return ranked.select(
        "position_id", "position_date", "portfolio_id", "security_id", "daily_return", "daily_pnl",
        (F.coalesce("greater", F.lit(0)) + 1).cast("bigint").alias("return_rank_desc"),
        (F.coalesce("smaller", F.lit(0)) + 1).cast("bigint").alias("return_rank_asc"),
        (F.coalesce("_p_greater", F.lit(0)) + 1).cast("bigint").alias("pnl_rank"),
        "return_20d", tier.alias("tier"), *carry,
    )


def top_performers_report(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Every holding row of each date with security attributes, returns in percent and its tier.

    All tiers are kept, the middle included; unknown securities keep NULL
    attributes.
    """
    ranked = top_performers(holdings, carry=["market_value_usd"])
    dims = securities.select("security_id", "ticker", "security_name", "asset_class", "sector")
    return ranked.join(dims, "security_id", "left").select(
        "position_id", "portfolio_id", "security_id", "ticker", "security_name", "asset_class", "sector",
        "position_date", "market_value_usd",
        percent("daily_return").alias("daily_return_pct"),
        percent("return_20d").alias("return_20d_pct"),
        "tier",
    )
