"""Portfolio performance reports, each read from a folder of source tables.

Every function takes a session and the folder that holds the sources
(``{location}/{table}.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolens.operators import investor_returns, restatements
from foliolens.operators import performance as pf
from foliolens.operators import positions as ps
from foliolens.operators import staging as stg
from foliolens.sources.tables import read_source_table


def daily_returns(spark: SparkSession, location: str) -> DataFrame:
    """Daily pnl and return of each portfolio from consecutive USD NAVs, with calendar parts."""
    return pf.portfolio_returns(stg.clean_valuations(read_source_table(spark, location, "valuations")))


def benchmark_series(spark: SparkSession, location: str) -> DataFrame:
    """Staged benchmark returns, one per benchmark and date."""
    return stg.clean_benchmark_returns(read_source_table(spark, location, "benchmark_returns"))


def benchmark_mapping(spark: SparkSession, location: str) -> DataFrame:
    """Staged mapping of portfolios to benchmarks."""
    return stg.clean_portfolio_benchmarks(read_source_table(spark, location, "portfolio_benchmarks"))


def executive_summary(spark: SparkSession, location: str) -> DataFrame:
    return pf.executive_summary(daily_returns(spark, location))


def portfolio_performance(spark: SparkSession, location: str) -> DataFrame:
    return pf.portfolio_performance(daily_returns(spark, location))


def rolling_volatility(spark: SparkSession, location: str) -> DataFrame:
    return pf.rolling_volatility(daily_returns(spark, location))


def drawdown(spark: SparkSession, location: str) -> DataFrame:
    return pf.drawdown(daily_returns(spark, location))


def risk_profile(spark: SparkSession, location: str) -> DataFrame:
    return pf.risk_profile(daily_returns(spark, location))


def daily_portfolio_metrics(spark: SparkSession, location: str) -> DataFrame:
    return pf.daily_portfolio_metrics(daily_returns(spark, location))


def calendar_performance(spark: SparkSession, location: str) -> DataFrame:
    return pf.calendar_performance(daily_returns(spark, location))


def period_returns(spark: SparkSession, location: str) -> DataFrame:
    return pf.period_returns(daily_returns(spark, location))


def benchmark_metrics(spark: SparkSession, location: str) -> DataFrame:
    return pf.benchmark_metrics(benchmark_series(spark, location))


def relative_performance(spark: SparkSession, location: str) -> DataFrame:
    return pf.relative_performance(
        daily_returns(spark, location), benchmark_mapping(spark, location), benchmark_series(spark, location)
    )


def portfolio_vs_benchmark(spark: SparkSession, location: str) -> DataFrame:
    return pf.portfolio_vs_benchmark(
        daily_returns(spark, location), benchmark_mapping(spark, location), benchmark_series(spark, location)
    )


def portfolio_analytics_report(spark: SparkSession, location: str) -> DataFrame:
    returns = daily_returns(spark, location)
    return pf.portfolio_analytics_report(
        pf.portfolio_performance(returns), benchmark_mapping(spark, location), benchmark_series(spark, location)
    )


def sector_covariance(spark: SparkSession, location: str) -> DataFrame:
    positions = ps.position_returns(
        ps.enrich_positions(
            stg.clean_positions(read_source_table(spark, location, "positions_daily")),
            stg.clean_securities(read_source_table(spark, location, "securities")),
        )
    )
    return pf.sector_covariance(daily_returns(spark, location), ps.sector_returns(positions))


def volatility_report(spark: SparkSession, location: str) -> DataFrame:
    return pf.volatility_report(daily_returns(spark, location))


def calendar_report(spark: SparkSession, location: str) -> DataFrame:
    return pf.calendar_report(daily_returns(spark, location))


def fund_performance(spark: SparkSession, location: str) -> DataFrame:
    return pf.fund_performance(daily_returns(spark, location), read_source_table(spark, location, "portfolios"))


def benchmark_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return pf.benchmark_scorecard(
        daily_returns(spark, location), benchmark_mapping(spark, location), benchmark_series(spark, location),
        stg.clean_benchmarks(read_source_table(spark, location, "benchmarks")),
    )


def time_weighted_returns(spark: SparkSession, location: str) -> DataFrame:
    """Monthly returns of each portfolio, adjusted for money paid in and out."""
    valuations = stg.clean_valuations(read_source_table(spark, location, "valuations"))
    return investor_returns.time_weighted_returns(valuations, investor_returns.investor_flows(read_source_table(spark, location, "cashflows")))


def restatement_impact(spark: SparkSession, location: str) -> DataFrame:
    """Month-end values and returns as first reported, against today's."""
    return restatements.restatement_impact(read_source_table(spark, location, "valuations"))


def fund_irr(spark: SparkSession, location: str) -> DataFrame:
    """Internal rate of return and multiple of each fund."""
    valuations = stg.clean_valuations(read_source_table(spark, location, "valuations"))
    flows = investor_returns.investor_flows(read_source_table(spark, location, "cashflows"))
    return investor_returns.fund_irr(valuations, flows, read_source_table(spark, location, "portfolios"))
