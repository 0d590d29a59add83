"""Declared schemas of the raw source tables.

Money is decimal(18,2), returns decimal(18,8), timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 8)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SOURCES: dict[str, StructType] = {
    "securities": _s(
        ("security_id", StringType()), ("ticker", StringType()), ("security_name", StringType()),
        ("security_type", StringType()), ("asset_class", StringType()), ("sector", StringType()),
        ("industry", StringType()), ("country", StringType()), ("currency", StringType()),
    ),
    "brokers": _s(("broker_id", StringType()), ("broker_name", StringType()), ("created_at", TimestampType())),
    "market_prices": _s(
        ("security_id", StringType()), ("price_date", DateType()), ("close_price", MONEY),
        ("volume", LongType()), ("created_at", TimestampType()),
    ),
    "benchmark_returns": _s(
        ("benchmark_id", StringType()), ("return_date", DateType()), ("daily_return", RATE),
        ("created_at", TimestampType()),
    ),
    "benchmarks": _s(
        ("benchmark_id", StringType()), ("benchmark_name", StringType()), ("benchmark_ticker", StringType()),
        ("benchmark_type", StringType()), ("currency", StringType()), ("is_active", BooleanType()),
    ),
    "portfolios": _s(
        ("portfolio_id", StringType()), ("portfolio_name", StringType()), ("portfolio_type", StringType()),
        ("fund_id", StringType()), ("inception_date", DateType()), ("status", StringType()),
        ("aum_usd", MONEY),
    ),
    "portfolio_benchmarks": _s(
        ("portfolio_id", StringType()), ("benchmark_id", StringType()), ("is_primary", BooleanType()),
        ("created_at", TimestampType()),
    ),
    "valuations": _s(
        ("valuation_id", LongType()), ("portfolio_id", StringType()), ("valuation_date", DateType()),
        ("nav", MONEY), ("nav_usd", MONEY), ("created_at", TimestampType()),
    ),
    "positions_daily": _s(
        ("position_id", LongType()), ("portfolio_id", StringType()), ("security_id", StringType()),
        ("position_date", DateType()), ("quantity", MONEY), ("market_value_usd", MONEY),
        ("created_at", TimestampType()),
    ),
    "trades": _s(
        ("trade_id", LongType()), ("portfolio_id", StringType()), ("security_id", StringType()),
        ("trade_date", DateType()), ("trade_type", StringType()), ("quantity", MONEY), ("price", MONEY),
        ("net_amount", MONEY), ("broker_id", StringType()), ("created_at", TimestampType()),
    ),
    "cashflows": _s(
        ("cashflow_id", LongType()), ("portfolio_id", StringType()), ("cashflow_type", StringType()),
        ("cashflow_date", DateType()), ("amount", MONEY), ("currency", StringType()),
    ),
    "fund_hierarchy": _s(
        ("entity_id", StringType()), ("entity_name", StringType()), ("entity_type", StringType()),
        ("parent_entity_id", StringType()), ("hierarchy_level", LongType()), ("is_active", BooleanType()),
    ),
    "model_runs": _s(
        ("run_id", StringType()), ("pipeline", StringType()), ("model_name", StringType()),
        ("materialization", StringType()), ("status", StringType()), ("tags", ArrayType(StringType())),
        ("depends_on", ArrayType(StringType())), ("query_id", StringType()), ("started_at", TimestampType()),
        ("execution_time_seconds", DoubleType()), ("rows_produced", LongType()), ("bytes_scanned", LongType()),
        ("output_hash", StringType()), ("compiled_sql", StringType()),
    ),
    "run_artifacts": _s(
        ("artifact_id", LongType()), ("run_id", StringType()), ("kind", StringType()), ("received_at", TimestampType()),
        ("body", StringType()),
    ),
    "run_reports": _s(
        ("report_id", LongType()), ("received_at", TimestampType()), ("file_path", StringType()),
        ("body", StringType()),
    ),
    "query_history": _s(
        ("query_id", StringType()), ("started_at", TimestampType()), ("execution_status", StringType()),
        ("warehouse_size", StringType()), ("elapsed_ms", LongType()), ("compilation_ms", LongType()),
        ("bytes_scanned", LongType()), ("rows_produced", LongType()), ("credits_used", DoubleType()),
    ),
    "order_routes": _s(
        ("route_id", LongType()), ("desk_latitude", DoubleType()), ("desk_longitude", DoubleType()),
        ("venue_latitude", DoubleType()), ("venue_longitude", DoubleType()),
    ),
    "pages": _s(("page_id", LongType()), ("url", StringType()), ("html", StringType())),
}

# Keys declared unique and not null for each source, as the source tests check them.
SOURCE_KEYS: dict[str, str] = {
    "cashflows": "cashflow_id",
    "portfolios": "portfolio_id",
    "trades": "trade_id",
    "securities": "security_id",
    "brokers": "broker_id",
    "positions_daily": "position_id",
    "valuations": "valuation_id",
}
