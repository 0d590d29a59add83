"""Reshaping jobs over the source tables, each read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolens.operators import reshape as rs
from foliolens.sources.tables import read_source_table

TRADE_TYPES = ("BUY", "SELL", "SHORT", "COVER")
PRICE_BUCKETS = (0.0, 500.0, 10)
TOP_SECURITIES = 20
URL_PARAMETERS = ("utm_source", "id")


def deduplicate_valuations(spark: SparkSession, location: str) -> DataFrame:
    """The newest valuation row per portfolio and date, all columns kept."""
    valuations = read_source_table(spark, location, "valuations")
    return rs.deduplicate(
        valuations, ["portfolio_id", "valuation_date"], [F.col("created_at").desc(), F.col("valuation_id").desc()]
    )


def union_movements(spark: SparkSession, location: str) -> DataFrame:
    """Cashflows and trades in one table, tagged by source."""
    frames = {t: read_source_table(spark, location, t) for t in ("cashflows", "trades")}
    out = rs.union_tables(frames)
    return out.select(
        "source", "cashflow_id", "trade_id", "portfolio_id", "cashflow_type", "cashflow_date", "amount", "currency",
        "security_id", "trade_date", "trade_type", "quantity", "price", "net_amount", "broker_id", "created_at",
    )


def pivot_trade_types(spark: SparkSession, location: str) -> DataFrame:
    """Per portfolio, the number of trades of each trade type as columns."""
    trades = read_source_table(spark, location, "trades")
    out = rs.pivot_values(trades, ["portfolio_id"], "trade_type", TRADE_TYPES, names=[t.lower() for t in TRADE_TYPES])
    return out.select("portfolio_id", *[F.col(t.lower()).cast("bigint").alias(t.lower()) for t in TRADE_TYPES])


def unpivot_run_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Each model run's time, rows and bytes as one row per metric name and value."""
    runs = read_source_table(spark, location, "model_runs")
    return rs.unpivot_columns(
        runs,
        keep=["run_id", "model_name"],
        columns=["execution_time_seconds", "rows_produced", "bytes_scanned"],
        cast_to="double",
    )


def date_spine(spark: SparkSession, location: str) -> DataFrame:
    """One row per day from the first valuation date up to, not including, the last."""
    valuations = read_source_table(spark, location, "valuations")
    bounds = valuations.agg(F.min("valuation_date").alias("start"), F.max("valuation_date").alias("end"))
    return rs.date_spine(bounds, "start", "end", "day")


def date_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Calendar attributes of every date that carries a trade."""
    return rs.date_dimension(read_source_table(spark, location, "trades"), "trade_date")


def add_surrogate_key(spark: SparkSession, location: str) -> DataFrame:
    """Every position row with a hashed key over portfolio, security and date."""
    positions = read_source_table(spark, location, "positions_daily")
    keyed = rs.add_surrogate_key(positions, ["portfolio_id", "security_id", "position_date"], "position_key")
    return keyed.select("position_id", "portfolio_id", "security_id", "position_date", "position_key")


def top_values(spark: SparkSession, location: str) -> DataFrame:
    trades = read_source_table(spark, location, "trades")
    return rs.top_values(trades, "security_id", TOP_SECURITIES, count_name="trade_count")


def blank_to_null(spark: SparkSession, location: str) -> DataFrame:
    return rs.blank_to_null(read_source_table(spark, location, "portfolios"))


def select_except(spark: SparkSession, location: str) -> DataFrame:
    return rs.select_except(read_source_table(spark, location, "trades"), ["created_at"], prefix="trd_")


def add_safe_measures(spark: SparkSession, location: str) -> DataFrame:
    trades = read_source_table(spark, location, "trades")
    out = rs.add_safe_measures(
        trades,
        sums={"safe_sum": ["price", "net_amount"]},
        differences={"safe_diff": ("net_amount", "price")},
        ratios={"safe_ratio": ("net_amount", "quantity")},
    )
    return out.select("trade_id", "safe_sum", "safe_diff", "safe_ratio")


def bucketize(spark: SparkSession, location: str) -> DataFrame:
    lo, hi, n = PRICE_BUCKETS
    trades = read_source_table(spark, location, "trades")
    return rs.bucketize(trades, "price", lo, hi, n).select("trade_id", "price", "bucket")


def add_distance(spark: SparkSession, location: str) -> DataFrame:
    """The distance in kilometres that each order travels from its desk to the venue."""
    routes = read_source_table(spark, location, "order_routes")
    ends = ("desk_latitude", "desk_longitude", "venue_latitude", "venue_longitude")
    return rs.add_distance(routes, *ends, unit="km", name="distance_km").withColumn("distance_km", F.round("distance_km", 6))


def split_urls(spark: SparkSession, location: str) -> DataFrame:
    pages = read_source_table(spark, location, "pages")
    return rs.split_urls(pages, "url", URL_PARAMETERS).select("page_id", "url", "host", "path", *URL_PARAMETERS)
