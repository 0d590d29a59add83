"""Staging: narrow, typed, filtered views of the raw sources.

Each function takes a raw source DataFrame (as read with its declared
schema) and returns the staged rows. Filters come first so that Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolens.functions.columns import money


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep the first row of each key by ``order`` (rows with NULL keys form groups)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_in_series(
    df: DataFrame,
    entity: str,
    date: str,
    order: Sequence[Column],
) -> DataFrame:
    """Keep the first row per (entity, date) by ``order``, for time series.

    The window is partitioned by the entity alone and ordered by date first,
    so the later per-entity time-series windows reuse its partitioning and
    sort order: the whole chain needs a single shuffle. ``entity`` and
    ``date`` must not be NULL.
    """
    w = Window.partitionBy(entity).orderBy(F.col(date), *order)
    prev = F.lag(date).over(w)
    return (
        df.withColumn("_prev_date", prev)
        .filter(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col(date)))
        .drop("_prev_date")
    )


def clean_cashflows(raw: DataFrame) -> DataFrame:
    """Drop zero and missing amounts; rebuild the id as portfolio-date-sequence.

    Surviving rows are numbered from 1 per portfolio and date in order of the
    original id. The key is NULL when the portfolio is, so flows without one
    need no common sequence and never meet in one task.
    """
    kept = raw.filter(F.col("amount") != 0)
    unowned = F.when(F.col("portfolio_id").isNull(), F.col("cashflow_id"))
    seq = F.row_number().over(Window.partitionBy("portfolio_id", "cashflow_date", unowned).orderBy("cashflow_id"))
    return kept.select(
        F.col("cashflow_id").alias("source_cashflow_id"),
        F.concat(
            F.col("portfolio_id"), F.lit("-"), F.date_format("cashflow_date", "yyyy-MM-dd"), F.lit("-"),
            seq.cast("string"),
        ).alias("cashflow_key"),
        "portfolio_id",
        "cashflow_type",
        "cashflow_date",
        "amount",
        "currency",
    )


def active_portfolios(raw: DataFrame) -> DataFrame:
    """Portfolios whose status is exactly ACTIVE."""
    return raw.filter(F.col("status") == "ACTIVE").select(
        "portfolio_id", "portfolio_name", "portfolio_type", "fund_id", "status"
    )


def clean_trades(raw: DataFrame, commission_col: str = "net_amount") -> DataFrame:
    """Trades with a positive quantity, one row per trade id.

    ``commission`` is taken from ``commission_col``; by default that is the
    signed settlement amount, as the trade feed carries no separate fee.
    Rows sharing a trade id are re-sent copies of one trade, so repeats are
    dropped as whole staged rows: a hash aggregate that also collapses
    copies before the shuffle.
    """
    kept = raw.filter(F.col("quantity") > 0)
    return kept.select(
        "trade_id",
        "portfolio_id",
        "security_id",
        "broker_id",
        "trade_date",
        "trade_type",
        money("quantity").alias("quantity"),
        money("price").alias("price"),
        money(commission_col).alias("commission"),
    ).distinct()


def clean_securities(raw: DataFrame) -> DataFrame:
    return raw.select("security_id", "ticker", "security_name", "asset_class", "sector")


def clean_brokers(raw: DataFrame) -> DataFrame:
    return raw.select("broker_id", "broker_name")


def clean_market_prices(raw: DataFrame) -> DataFrame:
    """One price per security and date: the latest created_at, then the larger price."""
    latest = latest_per_key(
        raw,
        ["security_id", "price_date"],
        [F.col("created_at").desc(), F.col("close_price").desc_nulls_last()],
    )
    return latest.select("security_id", "price_date", "close_price", "volume")


def clean_positions(raw: DataFrame) -> DataFrame:
    """Daily positions, one row per position id, with money cast to (18,2).

    Rows sharing a position id are re-sent copies, so repeats are dropped as
    whole staged rows, collapsed before the shuffle.
    """
    return raw.select(
        "position_id",
        "portfolio_id",
        "security_id",
        "position_date",
        money("quantity").alias("quantity"),
        money("market_value_usd").alias("market_value_usd"),
    ).distinct()


def clean_valuations(raw: DataFrame) -> DataFrame:
    """One valuation per portfolio and date with a known USD NAV.

    Restatements resolve to the latest created_at, then the larger
    valuation id.
    """
    known = raw.filter(F.col("nav_usd").isNotNull())
    latest = latest_in_series(
        known, "portfolio_id", "valuation_date", [F.col("created_at").desc(), F.col("valuation_id").desc()]
    )
    return latest.select("valuation_id", "portfolio_id", "valuation_date", "nav", "nav_usd")


def clean_benchmarks(raw: DataFrame) -> DataFrame:
    return raw.select("benchmark_id", "benchmark_name", "benchmark_ticker")


def clean_benchmark_returns(raw: DataFrame) -> DataFrame:
    """One return per benchmark and date: latest created_at, then the larger return."""
    known = raw.filter(F.col("daily_return").isNotNull())
    latest = latest_in_series(
        known, "benchmark_id", "return_date", [F.col("created_at").desc(), F.col("daily_return").desc()]
    )
    return latest.select("benchmark_id", "return_date", "daily_return")


def clean_portfolio_benchmarks(raw: DataFrame) -> DataFrame:
    return raw.select("portfolio_id", "benchmark_id", "is_primary")
