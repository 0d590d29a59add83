"""Ordered-series helpers that stay distributed when one series is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_series(
    df: DataFrame,
    keys: Sequence[str],
    steps: Sequence[str],
    tiebreak: Sequence[str],
    value: str,
    alias: str,
) -> DataFrame:
    """Add the previous row's ``value`` within ``keys``, ordered by ``steps`` then ``tiebreak``.

    Equivalent to ``lag(value)`` over ``partitionBy(keys).orderBy(*steps,
    *tiebreak)``, but the rows of one series are never gathered in one task:
    rows are ordered within (keys, steps), and the first row of each step
    takes the last value of the series' previous step from a small table
    with one row per series and step. A series that holds a third of all
    rows is thus spread over its steps, such as its dates.
    """
    within_step = Window.partitionBy(*keys, *steps).orderBy(*tiebreak)
    order_key = F.struct(*[F.col(c) for c in tiebreak])
    last_of_step = df.groupBy(*keys, *steps).agg(F.max_by(F.col(value), order_key).alias("_step_last"))
    carried = last_of_step.select(
        *keys, *steps, F.lag("_step_last").over(Window.partitionBy(*keys).orderBy(*steps)).alias("_carried")
    )
    within = df.select(
        "*",
        F.lag(value).over(within_step).alias("_prev_in_step"),
        (F.row_number().over(within_step) == 1).alias("_first_of_step"),
    )
    joined = within.join(carried, [*keys, *steps], "left")
    prev = F.when(F.col("_first_of_step"), F.col("_carried")).otherwise(F.col("_prev_in_step"))
    return joined.select(*df.columns, prev.alias(alias))


def _orderable_number(c: Column, kind: str) -> Column:
    """A double that never decreases as ``c`` grows, for bucketing by value."""
    if kind == "date":
        return F.unix_date(c).cast("double")
    if kind.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def _count_at_most(x: Column, bounds: Column, lo: int, hi: int) -> Column:
    """How many of the sorted ``bounds[lo:hi]`` are ≤ x, as a balanced tree of comparisons."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(x < bounds[mid], _count_at_most(x, bounds, lo, mid)).otherwise(_count_at_most(x, bounds, mid + 1, hi))


def with_value_buckets(df: DataFrame, group: Sequence[str], value: str, buckets: int = 64) -> DataFrame:
    """Add ``_bucket``: an order-preserving range number of ``value`` within each group.

    The bounds are approximate quantiles of each group's values,
    ``buckets - 1`` numbers per group, computed in the same plan by an
    aggregate that combines partial results, and joined to the rows on the
    group keys (NULL keys included); without groups they are one scalar
    subquery, so no join is needed. Equal values always share a bucket, and
    a larger value never lands in a smaller bucket. ``value`` must be
    numeric, a date or a timestamp.
    """
    x = _orderable_number(F.col(value), dict(df.dtypes)[value])
    n = max(buckets - 1, 0)
    if n == 0:
        return df.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    # Bucket edges need only rough quantiles; a 1% error keeps the per-group state small.
    quantiles = F.percentile_approx(x, fractions, 100)
    if not group:
        # One list of bounds for the whole table, attached as a scalar subquery.
        bounds = df.select(quantiles).scalar()
        return df.select("*", F.coalesce(_count_at_most(x, bounds, 0, n), F.lit(0)).alias("_bucket"))
    bounds = df.groupBy(*group).agg(quantiles.alias("_bounds"))
    bounds = bounds.select(*[F.col(k).alias(f"_q_{k}") for k in group], "_bounds")
    cond = None
    for k in group:
        c = F.col(k).eqNullSafe(F.col(f"_q_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(bounds, cond, "left")
    bucket = F.coalesce(_count_at_most(x, F.col("_bounds"), 0, n), F.lit(0))
    return joined.select(*df.columns, bucket.alias("_bucket"))


def neighbour_in_order(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    alias: str,
    forward: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Add the previous (or with ``forward`` the next) row's ``value`` within ``by``, ordered by ``order``.

    Equivalent to ``lag``/``lead`` over ``partitionBy(by).orderBy(order)``
    (ascending, NULLs first after the first column), but no group is
    sorted in one task. Rows are cut into ``buckets`` ranges of the first
    order column, which must be non-NULL and numeric, a date or a timestamp
    (:func:`with_value_buckets`: per-group approximate quantiles computed in
    the same plan). Each (bucket, group) is ordered on its own; its first
    (or last) row takes its neighbour from the nearest non-empty bucket of
    the same group through a table with at most one row per bucket and
    group. Keys in ``by`` may be NULL.
    """
    bucketed = with_value_buckets(df, by, order[0], buckets)

    cols = [F.col(c) for c in order]
    within = Window.partitionBy("_bucket", *by).orderBy(*cols)
    step = F.lead(value).over(within) if forward else F.lag(value).over(within)
    # The row of each (bucket, group) that faces the neighbouring bucket: its last
    # row when looking back, its first row when looking forward.
    is_edge = (F.lead(F.lit(1)) if forward else F.lag(F.lit(1))).over(within).isNull()
    facing = F.min_by(F.col(value), F.struct(*cols)) if forward else F.max_by(F.col(value), F.struct(*cols))
    edges = bucketed.groupBy("_bucket", *by).agg(facing.alias("_edge"))
    across = Window.partitionBy(*by).orderBy("_bucket")
    carried = edges.select(
        F.col("_bucket").alias("_c_bucket"),
        *[F.col(k).alias(f"_c_{k}") for k in by],
        (F.lead("_edge") if forward else F.lag("_edge")).over(across).alias("_carry"),
    )
    marked = bucketed.select("*", step.alias("_step"), is_edge.alias("_is_edge"))
    cond = F.col("_bucket") == F.col("_c_bucket")
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = marked.join(carried, cond, "left")
    neighbour = F.when(F.col("_is_edge"), F.col("_carry")).otherwise(F.col("_step"))
    return joined.select(*df.columns, neighbour.alias(alias))


def repeat_rows(df: DataFrame, times: str, chunk: int = 100_000) -> DataFrame:
    """Each row repeated ``times`` times (0 or NULL drops it), without building one huge array.

    Counts up to ``chunk`` expand in place. Larger counts are cut into
    chunks of at most ``chunk`` repeats, and the chunk rows are spread over
    partitions by a hash before they expand, so a row repeated a billion
    times is written by many tasks, none of which holds more than one
    chunk's array.
    """
    n = F.coalesce(F.col(times).cast("bigint"), F.lit(0))
    small = df.filter((n > 0) & (n <= chunk)).select(
        *df.columns, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_copy")
    )
    chunks = df.filter(n > chunk).select(
        *df.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)))).alias("_chunk")
    )
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * F.lit(chunk))
    large = chunks.repartition("_chunk", *df.columns).select(
        *df.columns, F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_copy")
    )
    return small.unionByName(large).drop("_copy")


def magnitude_bucket(c: Column, steps_per_octave: int = 16) -> Column:
    """An order-preserving bucket of a number from its sign and binary magnitude.

    Each power-of-two range of the absolute value is cut into
    ``steps_per_octave`` equal parts, so a bucket spans a fixed relative
    width whatever the data; zero has its own bucket, negative numbers
    mirror positive ones. Needs no pass over the data. A value that
    ``log2`` places one power off, next to an exact power of two, lands in
    the same bucket as its true one, so the order still holds.
    """
    x = c.cast("double")
    ax = F.abs(x)
    e = F.floor(F.log2(ax))
    k = F.floor(F.lit(float(steps_per_octave)) * ax / F.pow(F.lit(2.0), e)) + F.lit(steps_per_octave) * (e - 1)
    shifted = k + F.lit(steps_per_octave * 1100)
    return F.when(x > 0, shifted).when(x < 0, -shifted).otherwise(F.lit(0)).cast("bigint")


def rank_counts(df: DataFrame, group: Sequence[str], value: str, steps_per_octave: int = 16) -> DataFrame:
    """Per group and distinct ``value``: how many rows hold a greater and a smaller value.

    ``1 + greater`` is the rank by value descending and ``1 + smaller`` the
    rank ascending, both with NULLs last: the NULL value's row carries the
    group's count of non-NULL rows in both. Join it back on (group, value)
    NULL-safely. ``value`` must be numeric.

    Nothing orders a whole group: rows collapse to distinct values first
    (ties held by many rows become one row), the distinct values are cut
    into magnitude buckets (:func:`magnitude_bucket`, NULL last), and counts
    run within each (group, bucket); a table with one row per bucket and
    group carries the totals of the buckets before it.
    """
    v = F.col(value)
    null_bucket = F.lit(2**62)
    distinct = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_equal"))
    bucketed = distinct.withColumn(
        "_bucket", F.when(v.isNull(), null_bucket).otherwise(magnitude_bucket(v, steps_per_octave))
    )
    in_bucket = Window.partitionBy(*group, "_bucket")
    before_in_bucket = in_bucket.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        *group, value, "_bucket", "_equal",
        F.coalesce(F.sum("_equal").over(before_in_bucket), F.lit(0)).alias("_below_in_bucket"),
        F.sum("_equal").over(in_bucket).alias("_in_bucket"),
    )
    per_bucket = ranked.groupBy(*group, "_bucket").agg(F.max("_in_bucket").alias("_in_bucket"))
    by_group = Window.partitionBy(*group)
    earlier = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_bucket.select(
        *[F.col(k).alias(f"_t_{k}") for k in group],
        F.col("_bucket").alias("_t_bucket"),
        F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_below_bucket"),
        F.coalesce(
            F.sum(F.when(F.col("_bucket") != null_bucket, F.col("_in_bucket"))).over(by_group), F.lit(0)
        ).alias("_non_null"),
    )
    cond = F.col("_bucket") == F.col("_t_bucket")
    for k in group:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    smaller = F.col("_below_bucket") + F.col("_below_in_bucket")
    greater = F.when(v.isNull(), smaller).otherwise(F.col("_non_null") - smaller - F.col("_equal"))
    return ranked.join(totals, cond).select(*group, value, smaller.alias("smaller"), greater.alias("greater"))
