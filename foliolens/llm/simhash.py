"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from foliolens.llm.components import connect
from foliolens.llm.tables import pack, save, unpack

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE = 4
DISTANCE = 4

#: First bit and width of the segments of a fingerprint. Of three segments, one differs in at most a third of all
#: differing bits. Fewer, wider segments find fewer candidates, but need far more lookups for each fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 for a text without words.

    Each shingle of consecutive words, letters A to Z in lower case, is hashed; a
    bit of the fingerprint is 1 if it is in over half of the hashes. A text
    shorter than a shingle is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[: max(0, len(found) - shingle)].tolist()]
    joined = b" ".join(found)
    hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(found)) - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 100_000):
        part = np.array(hashes[i : i + 100_000], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    """``simhash`` of each text."""
    return pd.Series([simhash(x) for x in text], dtype="int64")


def _segment(first: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))


def link_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs ``a`` and ``b`` of the distinct longs in ``fingerprint`` that differ in at most ``distance`` bits.

    Two such fingerprints differ little in at least one segment. So a table holds
    each fingerprint under its segments, and each looks up all values near its
    own ones; whatever it finds is then compared in full. Of two values that
    differ in a bit, only the one with the 0 looks up the other.
    """
    nearby = distance // len(SEGMENTS)
    if nearby > 1:
        raise ValueError(f"{len(SEGMENTS)} segments find fingerprints that differ in up to {2 * len(SEGMENTS) - 1} bits")
    held = F.array(*[F.struct(F.lit(i).alias("segment"), _segment(*s).alias("value")) for i, s in enumerate(SEGMENTS)])

    def ball(i: int, first: int, width: int) -> Column:
        value = _segment(first, width)
        flips = F.array(*[F.lit(1 << bit) for bit in range(width)]) if nearby else F.array().cast("array<int>")
        flipped = F.transform(F.filter(flips, lambda x: value.bitwiseAND(x) == 0), lambda x: value.bitwiseOR(x))
        return F.transform(F.concat(F.array(value), flipped), lambda x: F.struct(F.lit(i).alias("segment"), x.cast("long").alias("value"), (x == value).alias("same")))

    near = F.concat(*[ball(i, *s) for i, s in enumerate(SEGMENTS)])
    table = fingerprints.select(F.col("fingerprint").alias("b"), F.inline(held))
    lookups = fingerprints.select(F.col("fingerprint").alias("a"), F.inline(near))
    pairs = lookups.join(table, ["segment", "value"]).where((~F.col("same") | (F.col("a") < F.col("b"))) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, columns: list[str] | None = None, distance: int = DISTANCE) -> DataFrame:
    """The given columns of ``docs`` (all by default) with ``fingerprint`` and ``component_id``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id``
    that a document reaches over links of at most ``distance`` bits, itself
    included. Equal fingerprints are compared once, however many documents share
    them. NULL and empty texts have the fingerprint 0, which is linked like any
    other. Columns of the same names are replaced.
    """
    rows = save(docs.select(F.struct(*(columns or docs.columns)).alias("row"), "doc_id", fingerprint("text").alias("fingerprint")))
    distinct = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = save(connect(link_fingerprints(distinct.select("fingerprint"), distance)))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = save(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    groups = save(rooted.join(firsts, "root").select(F.col("fingerprint").alias("of"), "component_id"))
    found = rows.join(groups, F.col("fingerprint") == F.col("of"))
    return unpack(found, fingerprint=F.lower(F.lpad(F.hex("fingerprint"), 16, "0")), component_id=F.col("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """Exactly one row of ``docs`` from each group of near duplicates: the one of smallest ``doc_id``.

    Rows are told apart by a number of their own, so repeated, shared and missing ids
    neither keep a second row of a group nor drop one of another. A row without
    a ``doc_id`` is kept only if its whole group has none.
    """
    rows = save(pack(docs, key=F.monotonically_increasing_id()))
    numbered = rows.select(F.col("row.doc_id").alias("id"), F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    groups = save(group_near_duplicates(numbered, ["id", "doc_id"]).select("id", F.col("doc_id").alias("key"), "component_id"))
    firsts = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key"))["key"].alias("first"))
    dropped = save(groups.join(save(firsts), "component_id").where("key != first").select("key"))
    return rows.join(dropped, "key", "left_anti").select("row.*")
