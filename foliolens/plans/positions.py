"""Position, sector and attribution reports, each read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolens.operators import market_risk
from foliolens.operators import positions as ps
from foliolens.operators import reconciliation
from foliolens.operators import staging as stg
from foliolens.sources.tables import read_source_table


def staged_positions(spark: SparkSession, location: str) -> DataFrame:
    """Daily positions, one row per position id."""
    return stg.clean_positions(read_source_table(spark, location, "positions_daily"))


def staged_securities(spark: SparkSession, location: str) -> DataFrame:
    """Security attributes used to enrich positions."""
    return stg.clean_securities(read_source_table(spark, location, "securities"))


def enriched_positions(spark: SparkSession, location: str) -> DataFrame:
    """Staged positions with security attributes; unknown securities keep NULL attributes."""
    return ps.enrich_positions(staged_positions(spark, location), staged_securities(spark, location))


def position_returns(spark: SparkSession, location: str) -> DataFrame:
    """Position pnl and return per security series across portfolios."""
    return ps.position_returns(enriched_positions(spark, location))


def holding_returns(spark: SparkSession, location: str) -> DataFrame:
    """Position pnl and return per holding (portfolio and security)."""
    return ps.holding_returns(staged_positions(spark, location))


def position_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return ps.position_snapshot(position_returns(spark, location))


def position_attribution(spark: SparkSession, location: str) -> DataFrame:
    return ps.position_attribution(position_returns(spark, location))


def performance_attribution(spark: SparkSession, location: str) -> DataFrame:
    return ps.performance_attribution(position_returns(spark, location))


def position_concentration(spark: SparkSession, location: str) -> DataFrame:
    return ps.position_concentration(position_returns(spark, location))


def sector_allocation(spark: SparkSession, location: str) -> DataFrame:
    return ps.sector_allocation(enriched_positions(spark, location))


def sector_attribution(spark: SparkSession, location: str) -> DataFrame:
    return ps.sector_attribution(position_returns(spark, location))


def sector_report(spark: SparkSession, location: str) -> DataFrame:
    """Per portfolio, date and sector: value, pnl, weight, return and contribution."""
    return ps.sector_report(position_returns(spark, location))


def sector_rotation(spark: SparkSession, location: str) -> DataFrame:
    return ps.sector_rotation(position_returns(spark, location))


def sector_weight_changes(spark: SparkSession, location: str) -> DataFrame:
    return ps.sector_weight_changes(ps.sector_allocation(enriched_positions(spark, location)))


def asset_class_allocation(spark: SparkSession, location: str) -> DataFrame:
    return ps.asset_class_allocation(position_returns(spark, location))


def position_momentum(spark: SparkSession, location: str) -> DataFrame:
    return ps.position_momentum(holding_returns(spark, location))


def position_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    return ps.position_lifecycle(staged_positions(spark, location))


def holding_performance_summary(spark: SparkSession, location: str) -> DataFrame:
    return ps.holding_performance_summary(position_returns(spark, location))


def top_performers(spark: SparkSession, location: str) -> DataFrame:
    return ps.top_performers(holding_returns(spark, location))


def performance_drivers_report(spark: SparkSession, location: str) -> DataFrame:
    """Each position's shares of value and pnl, driver label and rank by absolute pnl."""
    return ps.performance_drivers_report(position_returns(spark, location))


def position_attribution_report(spark: SparkSession, location: str) -> DataFrame:
    """Each position's weight in its portfolio and contribution to the day's return, in percent."""
    return ps.position_attribution_report(position_returns(spark, location))


def position_returns_by_holding(spark: SparkSession, location: str) -> DataFrame:
    """The position snapshot with returns that follow each holding (portfolio and security)."""
    return ps.position_snapshot(
        ps.position_returns(enriched_positions(spark, location), series_keys=("portfolio_id", "security_id"))
    )


def position_lifecycle_report(spark: SparkSession, location: str) -> DataFrame:
    return ps.position_lifecycle_report(holding_returns(spark, location), staged_securities(spark, location))


def top_performers_report(spark: SparkSession, location: str) -> DataFrame:
    return ps.top_performers_report(holding_returns(spark, location), staged_securities(spark, location))


def position_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Each holding's change in quantity between snapshots against the trades booked in between."""
    trades = stg.clean_trades(read_source_table(spark, location, "trades"))
    return reconciliation.reconcile_positions(staged_positions(spark, location), trades)


def uncovered_trades(spark: SparkSession, location: str) -> DataFrame:
    """The trades that no interval between two snapshots covers."""
    trades = stg.clean_trades(read_source_table(spark, location, "trades"))
    return reconciliation.uncovered_trades(staged_positions(spark, location), trades)


def value_at_risk(spark: SparkSession, location: str) -> DataFrame:
    """The losses to expect from each portfolio's latest holdings, judged by all past days' price moves."""
    holdings = market_risk.latest_holdings(staged_positions(spark, location))
    moves = market_risk.price_moves(stg.clean_market_prices(read_source_table(spark, location, "market_prices")))
    return market_risk.value_at_risk(holdings, moves, market_risk.scenario_results(holdings, moves))
