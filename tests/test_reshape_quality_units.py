"""Reshaping helpers, data-quality checks and the table fingerprint on hand-built rows."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foliolens.functions.series import previous_in_series
from foliolens.operators.positions import RANGE_PREFIX, position_returns
from foliolens.operators import quality as dq
from foliolens.operators import reshape as rs


def test_surrogate_key_known_value(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    keys = [r.k for r in rs.add_surrogate_key(df, ["x", "y", "z"], "k").collect()]
    assert keys[0] == "7b193b3d33184464106f41ddf733783b"
    assert keys[1] == hashlib.md5(f"a-{rs.SURROGATE_NULL}-c".encode()).hexdigest()


def test_bucketize_known_values(spark):
    df = spark.createDataFrame([(190000.0,), (290000.0,), (320000.0,), (600000.0,), (None,)], "v double")
    got = [r.bucket for r in rs.bucketize(df, "v", 200000, 600000, 4).collect()]
    assert got == [0, 1, 2, 5, None]


def test_haversine_paris_to_amsterdam(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = rs.add_distance(df, "a", "b", "c", "d", unit="km").collect()[0].distance
    assert km == pytest.approx(430, abs=2)


def test_split_urls(spark):
    urls = [
        (1, "https://blog.example.com/en/12?utm_source=feed&id=7#top"),
        (2, "example.org"),
        (3, "http://m.example.net/a/b.html#frag"),
        (4, "https://x.example.com?paid=3"),
    ]
    df = spark.createDataFrame(urls, "page_id bigint, url string")
    got = {r.page_id: r for r in rs.split_urls(df, "url", ["utm_source", "id"]).collect()}
    assert (got[1].host, got[1].path, got[1].utm_source, got[1].id) == ("blog.example.com", "en/12", "feed", "7#top")
    assert (got[2].host, got[2].path) == ("example.org", None)
    assert (got[3].host, got[3].path) == ("m.example.net", "a/b.html#frag")
    assert got[4].path is None and got[4].id == "3"  # the name matches as a substring of paid=


def test_date_spine_excludes_end(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 1, 30), dt.date(2023, 2, 2))], "s date, e date")
    days = [r.date_day for r in rs.date_spine(bounds, "s", "e").collect()]
    assert days == [dt.date(2023, 1, 30), dt.date(2023, 1, 31), dt.date(2023, 2, 1)]
    same = spark.createDataFrame([(dt.date(2023, 1, 30), dt.date(2023, 1, 30))], "s date, e date")
    assert rs.date_spine(same, "s", "e").count() == 0


def test_date_dimension_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2024, 6, 30),), (dt.date(2024, 6, 30),)], "d date")
    got = {r.full_date: r for r in rs.date_dimension(df, "d").collect()}
    assert len(got) == 2
    end = got[dt.date(2024, 12, 31)]
    assert (end.date_key, end.week, end.day_of_week, end.day_name, end.is_month_end, end.is_quarter_end) == (
        20241231, 53, 2, "Tuesday", 1, 1)
    june = got[dt.date(2024, 6, 30)]
    assert (june.is_weekend, june.day_of_week, june.month_name, june.is_quarter_end) == (1, 0, "June", 1)


def test_union_and_pivot_and_unpivot(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, a string")
    b = spark.createDataFrame([("y", 2.5)], "b string, a_val double")
    u = rs.union_tables({"first": a, "second": b})
    assert u.columns == ["source", "id", "a", "b", "a_val"]
    assert u.count() == 2
    t = spark.createDataFrame([("p", "BUY"), ("p", "buy"), ("p", "SELL"), (None, "BUY")], "pid string, t string")
    got = {r.pid: r for r in rs.pivot_values(t, ["pid"], "t", ["BUY", "SELL", "SHORT"], names=["buy", "sell", "short"]).collect()}
    assert (got["p"].buy, got["p"].sell, got["p"].short) == (1, 1, 0)
    assert got[None].buy == 1
    m = spark.createDataFrame([("r", 1.5, None)], "run string, t double, n bigint")
    rows = rs.unpivot_columns(m, ["run"], columns=["t", "n"], cast_to="double").collect()
    assert [(r.field_name, r.value) for r in rows] == [("t", 1.5), ("n", None)]


def test_previous_in_series_equals_lag(spark):
    rows = [(f"s{i % 3}", dt.date(2023, 1, 1 + (i * 7) % 5), f"p{i % 4}", i, float(i * 3 % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, d date, p string, id bigint, v double")
    fast = previous_in_series(df, ["k"], ["d"], ["p", "id"], "v", "prev")
    slow = df.withColumn("prev", F.lag("v").over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("k").orderBy("d", "p", "id")))
    key = lambda r: r.id
    assert sorted(fast.collect(), key=key) == sorted(slow.collect(), key=key)


def test_fingerprint_ignores_order_and_load_stamps_but_counts_copies(spark):
    base = [(1, "a", dt.datetime(2023, 1, 1)), (2, None, dt.datetime(2023, 1, 2)), (3, "c", dt.datetime(2023, 1, 3))]
    df = spark.createDataFrame(base, "id bigint, name string, created_at timestamp")
    fp = dq.table_fingerprint(df).collect()[0]
    shuffled = spark.createDataFrame(list(reversed(base)), df.schema).repartition(3)
    assert dq.table_fingerprint(shuffled).collect()[0] == fp
    restamped = df.withColumn("created_at", F.current_timestamp())
    assert dq.table_fingerprint(restamped).collect()[0].fingerprint == fp.fingerprint
    doubled = df.unionByName(df.limit(1))
    assert dq.table_fingerprint(doubled).collect()[0].fingerprint != fp.fingerprint
    changed = df.withColumn("name", F.when(F.col("id") == 3, "C").otherwise(F.col("name")))
    assert dq.table_fingerprint(changed).collect()[0].fingerprint != fp.fingerprint


def test_disjoint_ranges_rules(spark):
    df = spark.createDataFrame([("g", 1, 3), ("g", 3, 5), ("g", 7, 9), ("g", 8, 8), ("h", None, 2)], "g string, lo int, hi int")
    allowed = {(r.lo, r.violation) for r in dq.check_disjoint_ranges(df, "lo", "hi", ["g"], "allowed").collect()}
    assert allowed == {(7, "next_range_gap_rule_allowed"), (8, "lower_not_below_upper"), (None, "null_bound")}
    strict = {(r.lo, r.violation) for r in dq.check_disjoint_ranges(df, "lo", "hi", ["g"], "not_allowed", True).collect()}
    assert (3, "next_range_gap_rule_not_allowed") in strict and (8, "lower_not_below_upper") not in strict


def test_row_count_checks_treat_missing_groups_as_zero(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    b = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    eq = {r.k: (r.count_a, r.count_b, r.difference) for r in dq.check_equal_rowcount(a, b, ["k"]).collect()}
    assert eq == {"x": (2, 1, 1), "y": (0, 1, 1)}
    fewer = {r.k: (r.count_a, r.count_b, r.excess) for r in dq.check_fewer_rows(a, b, ["k"]).collect()}
    assert fewer == {"x": (2, 1, 1), None: (1, 1, 1)}


def test_has_value_and_not_constant_and_sequence(spark):
    empty = spark.createDataFrame([], "v int")
    assert dq.check_has_value(empty, "v").count() == 1
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 1), ("c", 2)], "g string, v int")
    assert [r.g for r in dq.check_not_constant(df, "v", ["g"]).collect()] == ["a"]
    seq = spark.createDataFrame([(1,), (2,), (2,), (5,)], "n int")
    assert sorted((r.n, r.previous_n) for r in dq.check_sequence(seq, "n").collect()) == [(2, 2), (5, 2)]


def test_tables_equal_and_frequencies(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "i int, s string")
    b = spark.createDataFrame([(1, None), (3, "z")], "i int, s string")
    diff = sorted((r.which_diff, r.i) for r in dq.check_tables_equal(a, b).collect())
    assert diff == [("a_minus_b", 2), ("b_minus_a", 3)]
    freq = sorted((r.side, r.i, r.row_count) for r in dq.check_same_frequencies(a, "i", b).collect())
    assert freq == [("a", 1, 2), ("a", 2, 1), ("b", 1, 1), ("b", 3, 1)]


def test_row_count_checks_without_groups(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    assert [tuple(r) for r in dq.check_equal_rowcount(a, b).collect()] == [(3, 1, 2)]
    assert dq.check_equal_rowcount(a, a).count() == 0
    assert [tuple(r) for r in dq.check_fewer_rows(a, b).collect()] == [(3, 1, 2)]
    assert [tuple(r) for r in dq.check_fewer_rows(b, b).collect()] == [(1, 1, 1)]
    assert dq.check_fewer_rows(empty, b).count() == 0
    assert [tuple(r) for r in dq.check_equal_rowcount(empty, b).collect()] == [(0, 1, 1)]


def test_one_security_on_one_day_is_split_into_ranges_of_portfolios(spark):
    held = spark.range(4000).select(
        F.lit("S").alias("security_id"), F.lit("2023-01-02").cast("date").alias("position_date"),
        F.format_string("P1%06d", F.pmod(F.hash("id"), F.lit(900_000))).alias("portfolio_id"),
        F.col("id").alias("position_id"), F.col("id").cast("decimal(18,2)").alias("market_value_usd"),
        *[F.lit(None).cast("string").alias(c) for c in ("ticker", "security_name", "asset_class", "sector")],
    )
    ranges = held.groupBy(F.substring("portfolio_id", 1, RANGE_PREFIX)).count()
    assert ranges.count() > 500
    in_order = Window.partitionBy("security_id").orderBy("position_date", "portfolio_id", "position_id")
    want = held.select("position_id", F.lag("market_value_usd").over(in_order))
    got = position_returns(held).select("position_id", "prev_value")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.toDF("position_id", "prev_value").collect()))
