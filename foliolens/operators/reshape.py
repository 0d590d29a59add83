"""Table reshaping and preparation: dedupe, union, pivot, unpivot, spines and keys.

Whole-table jobs built from Spark expressions; none of them gathers a
table on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foliolens.functions.columns import ratio


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key in ``order_by`` order; rows with NULL keys or values stay."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def union_tables(
    frames: Mapping[str, DataFrame],
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    casts: Mapping[str, str] | None = None,
    source_col: str = "source",
    where: Column | None = None,
) -> DataFrame:
    """Union tables over the superset of their columns, tagging each row with its source name.

    Columns line up by name; a column missing from a table is NULL. Columns
    appear in first-seen order; ``casts`` forces a type per column.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot be combined")
    casts = dict(casts or {})
    order: list[str] = []
    kinds: dict[str, str] = {}
    for df in frames.values():
        for name, kind in df.dtypes:
            if include and name not in include:
                continue
            if exclude and name in exclude:
                continue
            if name not in kinds:
                order.append(name)
                kinds[name] = casts.get(name, kind)
    parts = []
    for source, df in frames.items():
        present = set(df.columns)
        cols = [
            (F.col(c).cast(kinds[c]) if c in present else F.lit(None).cast(kinds[c])).alias(c) for c in order
        ]
        part = df.select(F.lit(source).alias(source_col), *cols)
        if where is not None:
            part = part.filter(where)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_matching_tables(
    spark: SparkSession,
    pattern: str,
    exclude: Sequence[str] = (),
    database: str | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Union every catalog table or view whose name matches ``pattern``, tagged with its name.

    ``pattern`` uses the catalog's wildcard syntax (``*`` for any run of
    characters), so sharded tables such as ``runs_2023_*`` read as one.
    """
    tables = spark.catalog.listTables(dbName=database, pattern=pattern)
    names = sorted(t.name for t in tables if t.name not in set(exclude))
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    prefix = f"{database}." if database else ""
    return union_tables({n: spark.table(prefix + n) for n in names}, source_col=source_col)


def pivot_values(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence,
    names: Sequence[str] | None = None,
    agg: str = "sum",
    then: Column | int = 1,
    otherwise: Column | int = 0,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """One conditional aggregate per listed value, in one pass.

    By default each cell counts the rows whose column equals the value
    exactly, so empty cells are 0. ``names`` overrides the output names.
    """
    fn = getattr(F, agg)
    names = list(names) if names else [str(v) for v in values]
    then_c = then if isinstance(then, Column) else F.lit(then)
    else_c = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    cells = [
        fn(F.when(F.col(column) == F.lit(v), then_c).otherwise(else_c)).alias(f"{prefix}{n}{suffix}")
        for v, n in zip(values, names)
    ]
    return df.groupBy(*by).agg(*cells)


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Turn columns into (field_name, value) rows in one scan; NULL values are kept."""
    drop = set(keep) | set(remove)
    cols = list(columns) if columns else [c for c in df.columns if c not in drop]
    prepared = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return prepared.unpivot(list(keep), cols, field_name, value_name)


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """The numbers 1 to n as ``generated_number``; n must be positive."""
    if n < 1:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR", "hour": "HOUR"}


def date_spine(bounds: DataFrame, start: str, end: str, unit: str = "day", name: str = "date_day") -> DataFrame:
    """One row per period from each bounds row's start up to, not including, its end.

    ``bounds`` holds the start and end columns (dates or timestamps), for
    example the min and max date of a table, or one row per entity for
    per-entity spines.
    """
    step = F.expr(f"INTERVAL 1 {_UNITS[unit.lower()]}")
    s, e = F.col(start), F.col(end)
    last = F.when(e > s, F.timestamp_add(_UNITS[unit.lower()], F.lit(-1), e.cast("timestamp")))
    if dict(bounds.dtypes)[start] == "date" and unit.lower() in ("day", "week", "month", "quarter", "year"):
        last = last.cast("date")
        periods = F.sequence(s, last, step)
    else:
        periods = F.sequence(s.cast("timestamp"), last, step)
    others = [c for c in bounds.columns if c not in (start, end)]
    spine = bounds.select(*others, F.explode(F.when(last.isNotNull(), periods)).alias(name))
    return spine.filter(F.col(name) < e)


def date_dimension(dates: DataFrame, column: str) -> DataFrame:
    """Calendar attributes for every distinct date in ``column``.

    day_of_week is 0 for Sunday to 6 for Saturday; week is the day of the
    year divided by 7, rounded up.
    """
    d = F.col("full_date")
    distinct = dates.select(F.col(column).alias("full_date")).filter(d.isNotNull()).distinct()
    month_end = d == F.last_day(d)
    return distinct.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.ceil(F.dayofyear(d) / F.lit(7.0)).cast("int").alias("week"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.when(month_end, 1).otherwise(0).alias("is_month_end"),
        F.when(month_end & F.month(d).isin(3, 6, 9, 12), 1).otherwise(0).alias("is_quarter_end"),
    )


# Text that stands for NULL inside surrogate keys; it must stay equal to the
# widely used warehouse convention so keys match those built elsewhere.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(columns: Sequence[str], null_as_empty: bool = False) -> Column:
    """MD5 of the values cast to text and joined with '-', NULL as a sentinel."""
    filler = F.lit("") if null_as_empty else F.lit(SURROGATE_NULL)
    parts = [F.coalesce(F.col(c).cast(StringType()), filler) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def add_surrogate_key(
    df: DataFrame, columns: Sequence[str], name: str = "surrogate_key", null_as_empty: bool = False
) -> DataFrame:
    return df.withColumn(name, surrogate_key(columns, null_as_empty))


def top_values(
    df: DataFrame,
    column: str,
    limit: int,
    where: Column | None = None,
    count_name: str = "row_count",
) -> DataFrame:
    """The ``limit`` most frequent values, ties broken by value, ranked from 1.

    Values are counted with partial aggregation; only the top rows reach
    the final ordering.
    """
    src = df if where is None else df.filter(where)
    counts = src.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc_nulls_last()]
    top = counts.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, count_name)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every string value exactly equal to '' becomes NULL; other columns are unchanged."""
    return df.select(
        *[
            (F.nullif(F.col(name), F.lit("")) if kind == "string" else F.col(name)).alias(name)
            for name, kind in df.dtypes
        ]
    )


def select_except(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but ``exclude``, in table order, optionally renamed."""
    drop = set(exclude)
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c not in drop])


def safe_sum(*cols: str | Column) -> Column:
    """Sum with NULL taken as 0."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def safe_subtract(a: str | Column, b: str | Column) -> Column:
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.coalesce(ca, F.lit(0)) - F.coalesce(cb, F.lit(0))


def add_safe_measures(
    df: DataFrame,
    sums: Mapping[str, Sequence[str]] | None = None,
    differences: Mapping[str, tuple[str, str]] | None = None,
    ratios: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add NULL-safe sums and differences (NULL as 0) and ratios (NULL on a zero divisor)."""
    out = df
    for name, cols in (sums or {}).items():
        out = out.withColumn(name, safe_sum(*cols))
    for name, (a, b) in (differences or {}).items():
        out = out.withColumn(name, safe_subtract(a, b))
    for name, (num, den) in (ratios or {}).items():
        out = out.withColumn(name, ratio(num, den))
    return out


def bucketize(df: DataFrame, column: str, lo: float, hi: float, n: int, name: str = "bucket") -> DataFrame:
    """Equal-width bucket of each value: 0 below ``lo``, n + 1 from ``hi`` upward, NULL for NULL."""
    x = F.col(column).cast("double")
    width = (float(hi) - float(lo)) / n
    inner = F.floor((x - F.lit(float(lo))) / F.lit(width)) + F.lit(1)
    bucket = F.when(x < lo, F.lit(0)).when(x >= hi, F.lit(n + 1)).otherwise(inner)
    return df.withColumn(name, bucket.cast("bigint"))


# Earth radius in miles used by the distance formula, and miles to kilometres.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Great-circle distance in miles (``mi``) or kilometres (``km``)."""
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_dlon), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    if unit == "km":
        return miles * F.lit(KM_PER_MILE)
    if unit != "mi":
        raise ValueError("unit must be 'mi' or 'km'")
    return miles


def add_distance(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, unit: str = "mi", name: str = "distance"
) -> DataFrame:
    return df.withColumn(name, haversine(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2), unit))


def split_urls(df: DataFrame, column: str, params: Sequence[str] = ()) -> DataFrame:
    """Host, path and named query parameters of each URL.

    The path is the text after the host's '/' up to '?', without the
    leading slash, NULL when empty; fragments stay in. A parameter's value
    is the text after the first occurrence of ``name=`` (matched as a
    substring) up to '&', NULL when absent or empty.
    """
    u = F.col("_u")
    rest = F.when(F.instr(u, "//") > 0, F.expr("substr(_u, instr(_u, '//') + 2)")).otherwise(u)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    after_host = F.expr("substr(_rest, length(_host) + 1)")
    path = F.when(F.col("_after").startswith("/"), F.split_part(F.expr("substr(_after, 2)"), F.lit("?"), F.lit(1)))
    out = (
        df.withColumn("_u", F.col(column))
        .withColumn("_rest", rest)
        .withColumn("_host", host)
        .withColumn("_after", after_host)
        .withColumn("host", F.col("_host"))
        .withColumn("path", F.nullif(path, F.lit("")))
    )
    for p in params:
        at = F.instr(u, f"{p}=")
        value = F.when(at > 0, F.split_part(F.substr(u, at + len(p) + 1), F.lit("&"), F.lit(1)))
        out = out.withColumn(p, F.nullif(value, F.lit("")))
    return out.drop("_u", "_rest", "_host", "_after")
