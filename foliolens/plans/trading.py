"""Trade and cashflow reports, each read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolens.operators import cashflows as cf
from foliolens.operators import lots
from foliolens.operators import staging as stg
from foliolens.operators import trades as tr
from foliolens.sources.tables import read_source_table


def enriched_trades(spark: SparkSession, location: str) -> DataFrame:
    """Staged trades with security and broker attributes; unknown securities and brokers drop out."""
    return tr.enrich_trades(
        stg.clean_trades(read_source_table(spark, location, "trades")),
        stg.clean_securities(read_source_table(spark, location, "securities")),
        stg.clean_brokers(read_source_table(spark, location, "brokers")),
    )


def trade_metrics(spark: SparkSession, location: str) -> DataFrame:
    return tr.trade_metrics(enriched_trades(spark, location))


def trade_summary(spark: SparkSession, location: str) -> DataFrame:
    return tr.trade_summary(trade_metrics(spark, location))


def security_trading(spark: SparkSession, location: str) -> DataFrame:
    return tr.security_trading(trade_metrics(spark, location))


def execution_quality(spark: SparkSession, location: str) -> DataFrame:
    return tr.execution_quality(trade_metrics(spark, location))


def trade_performance_report(spark: SparkSession, location: str) -> DataFrame:
    return tr.trade_performance_report(tr.execution_quality(trade_metrics(spark, location)))


def trades_by_broker(spark: SparkSession, location: str) -> DataFrame:
    return tr.trades_by_broker(trade_metrics(spark, location))


def trades_by_date(spark: SparkSession, location: str) -> DataFrame:
    return tr.trades_by_date(trade_metrics(spark, location))


def trades_by_portfolio(spark: SparkSession, location: str) -> DataFrame:
    return tr.trades_by_portfolio(trade_metrics(spark, location))


def trades_by_sector(spark: SparkSession, location: str) -> DataFrame:
    return tr.trades_by_sector(trade_metrics(spark, location))


def portfolio_broker_relationships(spark: SparkSession, location: str) -> DataFrame:
    return tr.portfolio_broker_relationships(trade_metrics(spark, location))


def staged_cashflows(spark: SparkSession, location: str) -> DataFrame:
    """Cashflows without zero or missing amounts, re-keyed as portfolio-date-sequence."""
    return stg.clean_cashflows(read_source_table(spark, location, "cashflows"))


def monthly_cashflows(spark: SparkSession, location: str) -> DataFrame:
    return cf.monthly_cashflows(staged_cashflows(spark, location))


def portfolio_attributes(spark: SparkSession, location: str) -> DataFrame:
    return cf.portfolio_attributes(stg.active_portfolios(read_source_table(spark, location, "portfolios")))


def clean_market_prices(spark: SparkSession, location: str) -> DataFrame:
    return stg.clean_market_prices(read_source_table(spark, location, "market_prices"))


def trade_slippage(spark: SparkSession, location: str) -> DataFrame:
    """What each trade cost against its security's last known market close."""
    days = read_source_table(spark, location, "trades").select("security_id", "trade_date").distinct()
    return tr.trade_slippage(enriched_trades(spark, location), tr.last_closes(days, clean_market_prices(spark, location)))


def realized_gains(spark: SparkSession, location: str) -> DataFrame:
    """Each sale matched with the oldest open purchases of its holding."""
    return lots.realized_gains(lots.lot_ledger(read_source_table(spark, location, "trades")))


def open_lots(spark: SparkSession, location: str) -> DataFrame:
    """The purchases that no sale has used up yet."""
    return lots.open_lots(lots.lot_ledger(read_source_table(spark, location, "trades")))
