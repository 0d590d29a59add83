"""Ordered checks against a brute-force version over rows with copies, NULLs and a hot group."""

import datetime as dt
import random
from collections import Counter

import pytest

from foliolens.functions.series import magnitude_bucket, neighbour_in_order, rank_counts, repeat_rows
from foliolens.operators import quality as dq


def _rows(seed: int, n: int = 1500):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        g = rng.choice(["hot", "hot", "hot", "hot", "b", "c", None])
        v = None if rng.random() < 0.05 else rng.randint(0, 400)
        out.append((g, v))
    # Many copies of one value in the hot group, and a run of consecutive values.
    out += [("hot", 7)] * 300 + [("b", i) for i in range(1000, 1050)]
    return out


def _brute_sequence(rows, step, grouped):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g if grouped else "", []).append(v)
    out = Counter()
    for g, vals in groups.items():
        vals.sort()
        for prev, cur in zip(vals, vals[1:]):
            if cur != prev + step:
                out[((g,) if grouped else ()) + (cur, prev)] += 1
    return out


@pytest.mark.parametrize("buckets", [1, 4, 64])
@pytest.mark.parametrize("grouped", [True, False])
def test_sequence_matches_brute_force(spark, buckets, grouped):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "g string, v int")
    got = dq.check_sequence(df, "v", 1, by=["g"] if grouped else [], buckets=buckets)
    assert Counter(tuple(r) for r in got.collect()) == _brute_sequence(rows, 1, grouped)


def test_sequence_on_dates_with_copies(spark):
    d = dt.date(2023, 1, 2)
    rows = [("p", d), ("p", d), ("p", d + dt.timedelta(1)), ("p", d + dt.timedelta(3)), ("q", None), ("q", d)]
    df = spark.createDataFrame(rows, "g string, day date")
    got = sorted(tuple(r) for r in dq.check_sequence(df, "day", 1, by=["g"], buckets=2).collect())
    assert got == [("p", d, d), ("p", d + dt.timedelta(3), d + dt.timedelta(1))]


def _brute_ranges(rows, gaps, allow_empty):
    groups = {}
    out = Counter()
    for g, lo, hi in rows:
        if lo is None:
            out[(g, lo, hi, None, "null_bound")] += 1
        else:
            groups.setdefault(g, []).append((lo, hi))
    for g, rs in groups.items():
        rs.sort(key=lambda r: (r[0], -1 if r[1] is None else r[1]))
        for i, (lo, hi) in enumerate(rs):
            nxt = rs[i + 1][0] if i + 1 < len(rs) else None
            if hi is None:
                why = "null_bound"
            elif not (lo <= hi if allow_empty else lo < hi):
                why = "lower_not_below_upper"
            elif nxt is not None and not {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]:
                why = f"next_range_gap_rule_{gaps}"
            else:
                continue
            out[(g, lo, hi, nxt, why)] += 1
    return out


@pytest.mark.parametrize("buckets", [1, 4, 64])
@pytest.mark.parametrize("gaps,allow_empty", [("allowed", False), ("not_allowed", True), ("required", False)])
def test_disjoint_ranges_match_brute_force(spark, buckets, gaps, allow_empty):
    rng = random.Random(2)
    rows = []
    for _ in range(1200):
        g = rng.choice(["hot", "hot", "hot", "x", None])
        lo = None if rng.random() < 0.03 else rng.randint(0, 300)
        hi = None if rng.random() < 0.03 else (lo if lo is not None else 0) + rng.randint(-1, 4)
        rows.append((g, lo, hi))
    rows += [("hot", 10, 12)] * 200 + [("x", 500 + 2 * i, 502 + 2 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, lo int, hi int")
    got = dq.check_disjoint_ranges(df, "lo", "hi", by=["g"], gaps=gaps, allow_empty=allow_empty, buckets=buckets)
    assert Counter(tuple(r) for r in got.collect()) == _brute_ranges(rows, gaps, allow_empty)


def test_neighbour_in_order_equals_lag_and_lead(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    back = {(r.g, r.v): r.p for r in neighbour_in_order(df, ["g"], ["v"], "v", "p", buckets=7).collect()}
    ahead = {(r.g, r.v): r.n for r in neighbour_in_order(df, ["g"], ["v"], "v", "n", forward=True, buckets=7).collect()}
    for g, v in rows:
        assert back[(g, v)] == (v - 3 if v > 0 else None)
        assert ahead[(g, v)] == (v + 3 if v < 297 else None)


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("d", 25)], "k string, n int")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=4).collect())
    assert got == {"a": 3, "d": 25}


def test_magnitude_bucket_keeps_order(spark):
    rng = random.Random(3)
    values = [0.0, 1.0, -1.0, 2.0, 0.5, 1e-300, -1e300, 3.999999999999, 4.0, 4.000000000001]
    values += [2.0**k * (1 - 1e-16) for k in range(-40, 40)] + [2.0**k for k in range(-40, 40)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(500)] + [rng.uniform(-1e-3, 1e-3) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    pairs = sorted((r.v, r.b) for r in df.select("v", magnitude_bucket(df.v).alias("b")).collect())
    assert all(b1 <= b2 for (_, b1), (_, b2) in zip(pairs, pairs[1:]))


def test_rank_counts_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["d1", "d2", None]), rng.choice([None, 0.0, rng.uniform(-0.05, 0.05)])) for _ in range(2000)]
    rows += [("d1", 0.0)] * 500
    df = spark.createDataFrame(rows, "d string, r double")
    got = {(x.d, x.r): (x.greater, x.smaller) for x in rank_counts(df, ["d"], "r").collect()}
    for d in {d for d, _ in rows}:
        vals = [r for g, r in rows if g == d and r is not None]
        for v in set(vals):
            assert got[(d, v)] == (sum(x > v for x in vals), sum(x < v for x in vals))
        if vals:
            assert got[(d, None)] == (len(vals), len(vals))
