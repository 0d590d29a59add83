"""Cashflow aggregation and portfolio attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolens.functions.columns import ratio


def monthly_cashflows(cashflows: DataFrame) -> DataFrame:
    """Per portfolio, month, type and currency: count and total, mean, min and max amount.

    Input is the staged cashflows (zero and missing amounts already
    dropped). Types and currencies are grouped exactly as stored, with no
    currency conversion; a NULL portfolio forms its own group. The mean is
    the exact total divided by the count.
    """
    month = F.trunc("cashflow_date", "month")
    agg = cashflows.groupBy("portfolio_id", month.alias("cashflow_month"), "cashflow_type", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.select(
        "portfolio_id",
        "cashflow_month",
        F.year("cashflow_month").alias("year"),
        F.month("cashflow_month").alias("month"),
        F.quarter("cashflow_month").alias("quarter"),
        "cashflow_type",
        "currency",
        "transaction_count",
        "total_amount",
        ratio("total_amount", "transaction_count").alias("avg_amount"),
        "min_amount",
        "max_amount",
    )


def portfolio_attributes(active: DataFrame) -> DataFrame:
    """Active portfolios with a sort priority by type: EQUITY 1, FIXED_INCOME 2, BALANCED 3, else 4."""
    t = F.col("portfolio_type")
    priority = F.when(t == "EQUITY", 1).when(t == "FIXED_INCOME", 2).when(t == "BALANCED", 3).otherwise(4)
    return active.select(
        "portfolio_id", "portfolio_name", "portfolio_type", "fund_id", "status",
        priority.cast("int").alias("portfolio_type_priority"),
    )
