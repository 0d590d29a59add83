"""Data-quality checks and table reconciliation.

Every check returns a DataFrame of violations: an empty result means the
check passes. Checks never stop a run; callers count or store the rows.
``by`` is an optional list of grouping columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolens.functions.columns import ratio
from foliolens.functions.series import neighbour_in_order, repeat_rows


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL (an empty string is not NULL)."""
    return df.filter(F.col(column).isNull())


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys that occur in more than one row; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_range(
    df: DataFrame,
    column: str,
    lo: float | None = None,
    hi: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Rows outside the optional bounds; NULL values pass."""
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    return df.filter(bad)


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is false; rows where it is NULL pass."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~pred)


def check_forbidden_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values of the column found in the deny list; NULL is never listed."""
    return df.select(column).filter(F.col(column).isin(list(values))).distinct()


def check_not_blank(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Rows whose value is the empty string, after trimming spaces by default."""
    c = F.trim(F.col(column)) if trim else F.col(column)
    return df.filter(c == "")


def check_has_value(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups in which the column is NULL on every row, with their row counts.

    Without ``by`` the whole table is one group, so an empty table fails.
    """
    if by:
        agg = df.groupBy(*by).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"), F.count(column).alias("_filled")
        )
    else:
        agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), F.count(column).alias("_filled"))
    return agg.filter("_filled = 0").drop("_filled")


def check_not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups where the column holds exactly one distinct non-NULL value, with that value."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(F.countDistinct(column).alias("_distinct"), F.min(column).alias(column))
    return agg.filter("_distinct = 1").drop("_distinct")


def check_fill_rate(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(ratio(F.count(column), F.count(F.lit(1))).alias("fill_rate"))
    return agg.filter((F.col("fill_rate") < at_least) | (F.col("fill_rate") > at_most))


def check_recency(
    df: DataFrame,
    column: str,
    max_age_days: int,
    as_of: date | datetime | None = None,
    by: Sequence[str] = (),
    dates_only: bool = True,
) -> DataFrame:
    """Groups whose newest value is older than ``as_of`` minus the allowed age.

    ``as_of`` defaults to the current time. With ``dates_only`` both sides
    are compared as dates.
    """
    now = F.lit(as_of) if as_of is not None else F.current_timestamp()
    grouped = df.groupBy(*by) if by else df.groupBy()
    newest = F.max(column)
    if dates_only:
        limit = F.date_sub(now.cast("date"), max_age_days)
        agg = grouped.agg(newest.cast("date").alias("newest_date"))
        return agg.filter(F.col("newest_date") < limit)
    limit = F.timestamp_add("DAY", F.lit(-max_age_days), now.cast("timestamp"))
    agg = grouped.agg(newest.alias("newest"))
    return agg.filter(F.col("newest") < limit)


def check_references(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    key: str,
    child_where: Column | None = None,
    parent_where: Column | None = None,
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row, after a filter on each side."""
    kids = child.filter(F.col(column).isNotNull())
    if child_where is not None:
        kids = kids.filter(child_where)
    keys = parent
    if parent_where is not None:
        keys = keys.filter(parent_where)
    keys = keys.select(F.col(key).alias("_parent_key")).distinct()
    return kids.join(keys, kids[column] == keys["_parent_key"], "left_anti")


def check_sequence(
    df: DataFrame,
    column: str,
    step: int = 1,
    by: Sequence[str] = (),
    unit: str = "DAY",
    buckets: int = 64,
) -> DataFrame:
    """Rows whose value is not the previous value plus ``step``, ordered by value within ``by``.

    Works on numbers and on dates and timestamps (``unit`` names the step's
    unit for those). Repeated values and gaps both show: a value held by n
    rows is listed n − 1 times with itself as the previous value, and once
    more when it does not follow the previous distinct value. NULL values
    are skipped. Copies are counted before anything is ordered, and the
    distinct values are ordered in ``buckets`` value ranges, so neither a
    hot group nor the ungrouped case sorts in one task.
    """
    c = F.col(column)
    prev_name = f"previous_{column}"
    kind = dict(df.dtypes)[column]

    def expected(prev: Column) -> Column:
        if kind == "date" and unit.upper() == "DAY":
            return F.date_add(prev, step)
        if kind in ("date", "timestamp", "timestamp_ntz"):
            return F.timestamp_add(unit.upper(), F.lit(step), prev)
        return prev + F.lit(step)

    counts = df.filter(c.isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("_copies"))
    ordered = neighbour_in_order(counts, by, [column], column, prev_name, buckets=buckets)
    p = F.col(prev_name)
    breaks = ordered.filter(p.isNotNull() & (c != expected(p))).select(*by, column, prev_name)
    repeats = counts.filter((F.col("_copies") > 1) & (c != expected(c))).select(
        *by, column, (F.col("_copies") - 1).alias("_repeats")
    )
    return breaks.unionByName(repeat_rows(repeats, "_repeats").select(*by, column, c.alias(prev_name)))


def check_disjoint_ranges(
    df: DataFrame,
    lo: str,
    hi: str,
    by: Sequence[str] = (),
    gaps: str = "allowed",
    allow_empty: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Ranges that are malformed or overlap (or touch, or leave gaps) the next range.

    Each range needs lo < hi (lo ≤ hi with ``allow_empty``); NULL bounds
    fail. Ordered by (lo, hi) within the group, hi must be ≤ the next lo
    when gaps are "allowed", = it when "not_allowed", and < it when
    "required". Output rows carry the next lo and the failed rule. Rows with
    a NULL lower bound are listed as null_bound and take no part in the
    ordering. Repeated ranges are counted before ordering: of n equal rows,
    n − 1 have the same range next. Distinct ranges are ordered in
    ``buckets`` ranges of lo, so no group is sorted in one task.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    lo_c, hi_c = F.col(lo), F.col(hi)
    next_name = f"next_{lo}"
    well_formed = (lo_c <= hi_c) if allow_empty else (lo_c < hi_c)

    def fits(n: Column) -> Column:
        if gaps == "allowed":
            return hi_c <= n
        if gaps == "not_allowed":
            return hi_c == n
        return hi_c < n

    def violation(n: Column) -> Column:
        return (
            F.when(lo_c.isNull() | hi_c.isNull(), F.lit("null_bound"))
            .when(~well_formed, F.lit("lower_not_below_upper"))
            .when(n.isNotNull() & ~fits(n), F.lit(f"next_range_gap_rule_{gaps}"))
        )

    no_lower = df.filter(lo_c.isNull()).select(*by, lo, hi, F.lit(None).cast(df.schema[lo].dataType).alias(next_name))
    counts = df.filter(lo_c.isNotNull()).groupBy(*by, lo, hi).agg(F.count(F.lit(1)).alias("_copies"))
    ordered = neighbour_in_order(counts, by, [lo, hi], lo, next_name, forward=True, buckets=buckets)
    last_copy = ordered.select(*by, lo, hi, next_name)
    repeats = counts.filter(F.col("_copies") > 1).select(
        *by, lo, hi, lo_c.alias(next_name), (F.col("_copies") - 1).alias("_repeats")
    ).filter(violation(F.col(next_name)).isNotNull())
    rows = no_lower.unionByName(last_copy).unionByName(repeat_rows(repeats, "_repeats").drop("_repeats"))
    return rows.withColumn("violation", violation(F.col(next_name))).filter(F.col("violation").isNotNull())


def _counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Row count per group; without groups, one row keyed by a constant so both sides still join on a key."""
    if not by:
        return df.groupBy(F.lit(0).alias("_all")).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def _null_safe_full_join(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        joined = a.join(b, "_all", "full")
        return joined.select(
            F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
            F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"),
        )
    left = a.select(*[F.col(k).alias(f"_a_{k}") for k in by], "count_a")
    right = b.select(*[F.col(k).alias(f"_b_{k}") for k in by], "count_b")
    cond = None
    for k in by:
        eq = F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}"))
        cond = eq if cond is None else cond & eq
    joined = left.join(right, cond, "full")
    # A key that is NULL on both sides is still matched by the null-safe test;
    # one side missing shows as a NULL count.
    has_a = F.col("count_a").isNotNull()
    return joined.select(
        *[F.when(has_a, F.col(f"_a_{k}")).otherwise(F.col(f"_b_{k}")).alias(k) for k in by],
        F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"),
    )


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ between two tables; a missing group counts 0 rows."""
    joined = _null_safe_full_join(_counts(a, by, "count_a"), _counts(b, by, "count_b"), by)
    return joined.withColumn("difference", F.abs(F.col("count_a") - F.col("count_b"))).filter("difference <> 0")


def check_fewer_rows(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups where ``a`` does not have strictly fewer rows than ``b``.

    excess is a − b when a has more rows and 1 when they are equal.
    """
    joined = _null_safe_full_join(_counts(a, by, "count_a"), _counts(b, by, "count_b"), by)
    excess = F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b")).when(
        F.col("count_a") == F.col("count_b"), F.lit(1)
    )
    return joined.withColumn("excess", excess.cast("bigint")).filter(F.col("excess").isNotNull())


def check_same_frequencies(a: DataFrame, column: str, b: DataFrame, other: str | None = None) -> DataFrame:
    """(value, count) pairs that appear on one side only, tagged ``a`` or ``b``."""
    other = other or column
    fa = a.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    fb = b.groupBy(F.col(other).alias(column)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    only_a = fa.subtract(fb).select(F.lit("a").alias("side"), column, "row_count")
    only_b = fb.subtract(fa).select(F.lit("b").alias("side"), column, "row_count")
    return only_a.unionByName(only_b)


def check_tables_equal(
    a: DataFrame,
    b: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Symmetric set difference of two tables, tagged a_minus_b or b_minus_a.

    Compares the columns of ``a`` (or ``include``, or all but ``exclude``);
    repeated rows count once and NULLs equal NULLs. ``precision`` rounds
    fractional columns first.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot be combined")
    cols = list(include) if include else [c for c in a.columns if c not in set(exclude or ())]
    kinds = dict(a.dtypes)

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            col = F.col(c)
            if precision is not None and (kinds[c] in ("double", "float") or kinds[c].startswith("decimal")):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out)

    pa, pb = prep(a), prep(b)
    return pa.subtract(pb).select(F.lit("a_minus_b").alias("which_diff"), *cols).unionByName(
        pb.subtract(pa).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    )


def audit_sources(sources: Mapping[str, DataFrame], keys: Mapping[str, str], extra_not_null: Mapping[str, Sequence[str]] = None) -> DataFrame:
    """Failure counts of the declared source tests: unique and not-null per key, plus extra not-null columns.

    Each table is read once: one aggregation by its key yields both the
    repeated keys and the NULL keys (and the NULLs of any extra column).
    Failing tests are reported, never raised.
    """
    extra_not_null = extra_not_null or {}
    spark = next(iter(sources.values())).sparkSession
    parts = []
    for table, key in keys.items():
        df = sources[table]
        extras = list(extra_not_null.get(table, ()))
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in extras]
        )
        totals = per_key.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("unique"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
            *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"nn_{c}") for c in extras],
        )
        tests = [
            F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("test_name"), F.col("unique").alias("failures")),
            F.struct(F.lit(key).alias("column_name"), F.lit("not_null").alias("test_name"), F.col("not_null").alias("failures")),
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("test_name"), F.col(f"nn_{c}").alias("failures"))
                for c in extras
            ],
        ]
        parts.append(totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*tests))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del spark
    return out.select(
        "table_name", "column_name", "test_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


# Columns stamped at load time; they change on every load and say nothing
# about content, so fingerprints leave them out (compared in any letter case).
LOAD_STAMP_COLUMNS = ("dbt_loaded_at", "dbt_run_id", "dbt_timestamp", "updated_at", "load_timestamp", "created_at")


def table_fingerprint(
    df: DataFrame,
    exclude: Sequence[str] = LOAD_STAMP_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """An order-independent SHA-256 digest of a table's content, per group if ``by`` is given.

    Each row is serialized from its columns in name order, every value
    length-prefixed and NULL marked, and hashed with SHA-256. Four 60-bit
    slices of each row hash are summed exactly as decimal(38,0); the digest
    is the SHA-256 of the row count and the four sums. Addition ignores
    row order and partitioning and, unlike XOR, keeps repeated rows.
    """
    drop = {c.lower() for c in exclude}
    cols = sorted(c for c in df.columns if c.lower() not in drop and c not in by)
    parts = []
    for c in cols:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    row_text = F.concat_ws("|", F.lit(",".join(cols)), *parts)
    digest = F.sha2(row_text, 256)
    slices = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    hashed = df.select(*by, *[s.alias(f"_s{i}") for i, s in enumerate(slices)])
    grouped = hashed.groupBy(*by) if by else hashed.groupBy()
    sums = grouped.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        *[F.coalesce(F.sum(f"_s{i}"), F.lit(0).cast("decimal(38,0)")).alias(f"_t{i}") for i in range(4)],
    )
    final = F.sha2(
        F.concat_ws(":", F.col("row_count").cast("string"), *[F.col(f"_t{i}").cast("string") for i in range(4)]), 256
    )
    return sums.select(*by, "row_count", final.alias("fingerprint"))
