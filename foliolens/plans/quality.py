"""Data-quality checks on the source tables, each read from a folder of source tables.

Every check returns its violations; an empty result passes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolens.operators import quality as dq
from foliolens.operators import staging as stg
from foliolens.plans.trading import staged_cashflows, trade_metrics
from foliolens.schemas import SOURCE_KEYS
from foliolens.sources.tables import read_source_table, read_sources

FORBIDDEN_TRADE_TYPES = ("TRANSFER", "buy", "Sell ")
PRICE_RANGE = (0.01, 1_000_000.0)
FILL_RATE_MINIMUM = 0.95
RECENCY_AS_OF = date(2023, 12, 29)
RECENCY_MAX_AGE_DAYS = 5


def check_unique_trade_ids(spark: SparkSession, location: str) -> DataFrame:
    """Trade ids that occur in more than one row, with their counts."""
    return dq.check_unique(read_source_table(spark, location, "trades"), "trade_id")


def check_not_null_cashflow_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Cashflow rows without a portfolio id."""
    return dq.check_not_null(read_source_table(spark, location, "cashflows"), "portfolio_id")


def check_unique_valuation_days(spark: SparkSession, location: str) -> DataFrame:
    """Portfolio and date pairs carrying more than one valuation row."""
    return dq.check_unique_combination(read_source_table(spark, location, "valuations"), ["portfolio_id", "valuation_date"])


def check_price_range(spark: SparkSession, location: str) -> DataFrame:
    """Trades whose price lies outside the accepted range."""
    lo, hi = PRICE_RANGE
    trades = read_source_table(spark, location, "trades")
    return dq.check_range(trades, "price", lo, hi).select("trade_id", "security_id", "trade_date", "price")


def check_expression(spark: SparkSession, location: str) -> DataFrame:
    """Positions with a negative market value or quantity."""
    positions = read_source_table(spark, location, "positions_daily").drop("created_at")
    return dq.check_expression(positions, (F.col("market_value_usd") >= 0) & (F.col("quantity") >= 0))


def check_forbidden_trade_types(spark: SparkSession, location: str) -> DataFrame:
    """Distinct trade types that are on the deny list."""
    return dq.check_forbidden_values(read_source_table(spark, location, "trades"), "trade_type", FORBIDDEN_TRADE_TYPES)


def check_not_blank(spark: SparkSession, location: str) -> DataFrame:
    """Portfolios whose name is empty after trimming blanks."""
    portfolios = read_source_table(spark, location, "portfolios")
    return dq.check_not_blank(portfolios, "portfolio_name").select("portfolio_id", "portfolio_name")


def check_has_value(spark: SparkSession, location: str) -> DataFrame:
    """Portfolios whose valuations never carry a USD NAV."""
    return dq.check_has_value(read_source_table(spark, location, "valuations"), "nav_usd", by=["portfolio_id"])


def check_not_constant(spark: SparkSession, location: str) -> DataFrame:
    positions = read_source_table(spark, location, "positions_daily")
    return dq.check_not_constant(positions, "market_value_usd", by=["portfolio_id", "security_id"])


def check_fill_rate(spark: SparkSession, location: str) -> DataFrame:
    securities = read_source_table(spark, location, "securities")
    return dq.check_fill_rate(securities, "sector", FILL_RATE_MINIMUM, 1.0, by=["asset_class"])


def check_recency(spark: SparkSession, location: str) -> DataFrame:
    valuations = read_source_table(spark, location, "valuations")
    return dq.check_recency(
        valuations, "valuation_date", RECENCY_MAX_AGE_DAYS, as_of=RECENCY_AS_OF, by=["portfolio_id"]
    )


def check_references(spark: SparkSession, location: str) -> DataFrame:
    trades = read_source_table(spark, location, "trades")
    securities = read_source_table(spark, location, "securities")
    return dq.check_references(
        trades, "security_id", securities, "security_id", child_where=F.col("quantity") > 0
    ).select("trade_id", "security_id")


def check_sequence(spark: SparkSession, location: str) -> DataFrame:
    valuations = read_source_table(spark, location, "valuations")
    return dq.check_sequence(valuations, "valuation_date", 1, by=["portfolio_id"]).select(
        "portfolio_id", "valuation_date", F.col("previous_valuation_date").alias("previous_date")
    )


def check_disjoint_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Each price row covers its day; two rows of one security covering the same day overlap."""
    prices = read_source_table(spark, location, "market_prices")
    ranges = prices.select(
        "security_id", F.col("price_date").alias("valid_from"), F.date_add("price_date", 1).alias("valid_to")
    )
    return dq.check_disjoint_ranges(ranges, "valid_from", "valid_to", by=["security_id"], gaps="allowed")


def check_equal_rowcount(spark: SparkSession, location: str) -> DataFrame:
    """Per portfolio, raw trades against trades kept after enrichment, with the difference."""
    raw = read_source_table(spark, location, "trades")
    return dq.check_equal_rowcount(raw, trade_metrics(spark, location), by=["portfolio_id"])


def check_fewer_rows(spark: SparkSession, location: str) -> DataFrame:
    """Per portfolio, staged cashflows must be strictly fewer than raw cashflows."""
    raw = read_source_table(spark, location, "cashflows")
    return dq.check_fewer_rows(staged_cashflows(spark, location), raw, by=["portfolio_id"])


def check_same_frequencies(spark: SparkSession, location: str) -> DataFrame:
    """Portfolio ids whose row count differs between raw and de-duplicated valuations."""
    raw = read_source_table(spark, location, "valuations")
    return dq.check_same_frequencies(raw, "portfolio_id", stg.clean_valuations(raw))


def check_tables_equal(spark: SparkSession, location: str) -> DataFrame:
    """Rows of staged and raw market prices found on one side only."""
    raw = read_source_table(spark, location, "market_prices")
    return dq.check_tables_equal(stg.clean_market_prices(raw), raw.drop("created_at"))


def source_audit(spark: SparkSession, location: str) -> DataFrame:
    """Failure counts of the unique and not-null tests on every source key and the cashflow portfolio."""
    sources = read_sources(spark, location, list(SOURCE_KEYS))
    return dq.audit_sources(sources, SOURCE_KEYS, extra_not_null={"cashflows": ["portfolio_id"]})


def table_fingerprint(spark: SparkSession, location: str) -> DataFrame:
    """Order-independent digest of the trades that counts repeated rows and ignores load stamps."""
    return dq.table_fingerprint(read_source_table(spark, location, "trades"))
