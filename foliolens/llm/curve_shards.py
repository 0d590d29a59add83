"""Shards of neighbouring rows: a Hilbert curve through several dimensions orders a table, and runs of it become shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foliolens.llm.tables import number_rows, pack, unpack

#: Each dimension is cut into two to the power of this many steps.
BITS = 6


def hilbert_index(steps: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each row of ``steps``, whole numbers below ``2 ** bits``.

    Points that follow each other on the curve are neighbours in the grid. The
    curve visits the grid's halves recursively; each half is turned and mirrored
    so that its ends meet those of the next.
    """
    x = steps.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            upper = (x[i] >> bit) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _as_number(df: DataFrame, dimension: str) -> Column:
    """A number that orders ``dimension`` like its values; a text gives the six bytes behind what all texts begin with."""
    if not isinstance(df.schema[dimension].dataType, StringType):
        return F.col(dimension).cast("double")
    least, most = df.agg(F.min(dimension), F.max(dimension)).first()
    common = 0
    while least and common < min(len(least), len(most)) and least[common] == most[common]:
        common += 1
    six = F.rpad(F.substring(F.encode(F.substring(F.col(dimension), common + 1, 6), "UTF-8"), 1, 6), 6, F.lit(b"\0"))
    return F.conv(F.hex(six), 16, 10).cast("double")


def shard_along_curve(df: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``shard``, from 0 on, and ``slot``, the row's place in its shard from 0 on.

    Each dimension is cut at its quantiles, so that every step holds about as many
    rows; NULLs are in the first. Rows are ordered by their cell's place on a
    Hilbert curve, then by ``ties``, and cut into runs whose row counts differ by
    one at most. A shard so covers a narrow range in every dimension, and a
    reader that filters on any of them can skip most shards' files. Repeated
    rows get slots of their own; columns of the same names are replaced.
    """
    numbers = {f"d{i}": _as_number(df, x) for i, x in enumerate(dimensions)}
    rows = pack(df, **numbers)
    cuts = [i / 2**BITS for i in range(1, 2**BITS)]
    n, *bounds = rows.agg(F.count("*"), *[F.percentile_approx(x, cuts, 10_000) for x in numbers]).first()

    @F.pandas_udf("long")
    def cell(*values: pd.Series) -> pd.Series:
        steps = [np.searchsorted(b or [], v.fillna(-np.inf)) for b, v in zip(bounds, values, strict=True)]
        return pd.Series(hilbert_index(np.stack(steps, axis=1), BITS), dtype="int64")

    ranked = number_rows(rows.select("row", cell(*numbers).alias("cell")), [F.col("cell"), *[F.col("row").getField(x) for x in ties]])
    shard = F.expr(f"rank * {shards} div {max(n, 1)}")
    return unpack(ranked, shard=shard.cast("int"), slot=F.col("rank") - F.expr(f"((rank * {shards} div {max(n, 1)}) * {n} + {shards - 1}) div {shards}"))
