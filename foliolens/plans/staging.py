"""Staged sources, each read from a folder of source tables: narrow, typed and de-duplicated.

These are the inputs every report starts from, made queryable on their own
for inspection and for downstream tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolens.operators import staging as stg
from foliolens.sources.tables import read_source_table


def active_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Portfolios whose status is exactly ACTIVE, with name, type and fund."""
    return stg.active_portfolios(read_source_table(spark, location, "portfolios"))


def clean_trades(spark: SparkSession, location: str) -> DataFrame:
    """Trades with a positive quantity, one row per trade id, money as (18,2); the settlement amount is the commission."""
    return stg.clean_trades(read_source_table(spark, location, "trades"))


def clean_securities(spark: SparkSession, location: str) -> DataFrame:
    """Security id, ticker, name, asset class and sector, as the reports use them."""
    return stg.clean_securities(read_source_table(spark, location, "securities"))


def clean_brokers(spark: SparkSession, location: str) -> DataFrame:
    """Broker id and name."""
    return stg.clean_brokers(read_source_table(spark, location, "brokers"))


def clean_positions(spark: SparkSession, location: str) -> DataFrame:
    """Daily positions, one row per position id, money as (18,2)."""
    return stg.clean_positions(read_source_table(spark, location, "positions_daily"))


def clean_valuations(spark: SparkSession, location: str) -> DataFrame:
    """One valuation per portfolio and date with a USD NAV; the latest restatement wins."""
    return stg.clean_valuations(read_source_table(spark, location, "valuations"))


def clean_benchmark_returns(spark: SparkSession, location: str) -> DataFrame:
    """One return per benchmark and date; the latest restatement wins."""
    return stg.clean_benchmark_returns(read_source_table(spark, location, "benchmark_returns"))


def clean_portfolio_benchmarks(spark: SparkSession, location: str) -> DataFrame:
    """The benchmarks mapped to each portfolio, as received."""
    return stg.clean_portfolio_benchmarks(read_source_table(spark, location, "portfolio_benchmarks"))


def clean_benchmarks(spark: SparkSession, location: str) -> DataFrame:
    """The benchmark master's ids, names and tickers as stored, inactive benchmarks included."""
    return stg.clean_benchmarks(read_source_table(spark, location, "benchmarks"))
