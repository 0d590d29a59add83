"""Known results for cases that are easy to get wrong; all input here is made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from foliolens.functions.sql_text import complexity_columns
from foliolens.operators.positions import position_returns
from foliolens.operators.reshape import split_urls
from foliolens.operators.runs import critical_path
from foliolens.sources.tables import read_source_table, write_table


def _complexity(spark, sql):
    df = spark.createDataFrame([(sql,)], "sql string")
    return tuple(df.select(*complexity_columns(F.col("sql")).values()).first())


def test_long_quoted_text_is_read(spark):
    quoted = "'" + "it''s -- no comment " * 5000 + "'"
    assert _complexity(spark, f"SELECT {quoted} FROM a LEFT JOIN b -- INNER JOIN c") == (1, 0, 0)


def test_named_windows_are_no_common_table_expressions(spark):
    sql = "WITH x AS (SELECT 1), y AS (SELECT 2) SELECT sum(a) OVER (w1) FROM x WINDOW w1 AS (ORDER BY coalesce(a, 1)), w2 AS (ORDER BY b)"
    assert _complexity(spark, sql) == (0, 2, 1)


HASH = "0" * 32


def _report(models, generated="2023-01-02T03:04:05Z"):
    return f'{{"metadata": {{"pipeline": "p", "run_id": "r", "generated_at": "{generated}"}}, "models": {models}}}'


def test_return_without_a_positive_previous_value_is_zero(spark):
    values = [Decimal(0), None, Decimal(10), None, Decimal(5)]
    rows = [(i, "p", "s", date(2023, 1, i + 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "position_id long, portfolio_id string, security_id string, position_date date, market_value_usd decimal(18,2)")
    got = {r.position_id: r.daily_return for r in position_returns(df).collect()}
    assert got == {0: 0.0, 1: 0.0, 2: 0.0, 3: None, 4: 0.0}


def test_url_parameter_is_cut_at_its_first_name_only(spark):
    df = spark.createDataFrame([("http://h/p?id=1id=2&x=3",), ("http://h/p",)], "url string")
    assert [r.id for r in split_urls(df, "url", ["id"]).collect()] == ["1id=2", None]


def test_longest_chain_and_cycles(spark):
    rows = [("r", "a", 1.0, []), ("r", "b", 2.0, ["a"]), ("r", "c", 4.0, ["a", "b", "gone"]), ("r", "d", 1.0, ["e"]), ("r", "e", 1.0, ["d"]), ("r", "f", 1.0, ["e", "a"])]
    df = spark.createDataFrame(rows, "run_id string, model_name string, execution_time double, depends_on array<string>")
    assert {r.model_name: r.path_time for r in critical_path(df).collect()} == {"a": 1.0, "b": 3.0, "c": 7.0, "d": None, "e": None, "f": None}


def test_a_partitioned_table_is_replaced_in_full(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, k string"), f"{scratch}/t", ["k"])
        write_table(spark.createDataFrame([(3, "a")], "x int, k string"), f"{scratch}/t", ["k"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(3, "a")]


def test_a_missing_source_column_is_named(spark, scratch):
    spark.createDataFrame([("B",)], "broker_id string").write.parquet(f"{scratch}/brokers.parquet")
    with pytest.raises(ValueError, match="broker_name"):
        read_source_table(spark, scratch, "brokers")
