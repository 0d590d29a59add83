"""Removal of lines that repeat earlier passages of three lines or more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import pack, save, unpack
from foliolens.llm.text import BLANKS

#: Lines in a window.
WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and the hashes of every window of lines in which a line has a word."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.split("text", "\n").alias("lines")).where(F.array_size("lines") >= WINDOW)
    passages = F.transform(F.sequence(F.lit(1), F.array_size("lines") - (WINDOW - 1)), lambda i: F.array_join(F.slice("lines", i, WINDOW), "\n"))
    rows = lines.select("doc_id", F.posexplode(passages).alias("at", "passage")).where(F.btrim("passage", F.lit(BLANKS)) != "")
    # Together the two hashes have 96 bits, so that different passages don't meet in a corpus of any size.
    return rows.select("doc_id", "at", F.xxhash64("passage").alias("hash"), F.hash("passage").alias("check"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from ``text`` each line covered by a window of three lines that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one. Windows overlap and are compared as they stand in the input, so a
    long passage goes as a whole and its first occurrence stays. Adds ``n_lines``
    and ``n_removed_lines``, 0 for a NULL text, which stays NULL. Texts of
    fewer than three lines, windows without a word and documents without a
    ``doc_id`` stay as they are. Rows that share a ``doc_id`` count as one document.
    """
    windows = _windows(docs)
    at = F.struct("doc_id", "at")
    repeated = save(windows.groupBy("hash", "check").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last").drop("last"))
    later = windows.join(repeated, ["hash", "check"]).where(at != F.col("first"))
    starts = save(later.groupBy("doc_id").agg(F.collect_set("at").alias("starts")).withColumnRenamed("doc_id", "of"))
    # The starts grow with the texts, so they are merged at every size and never broadcast.
    rows = pack(docs, doc_id=F.col("doc_id"), text=F.col("text")).join(starts.hint("merge"), F.col("doc_id") == F.col("of"), "left")

    lines = F.split("text", "\n")
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + (WINDOW - 1))))
    rows = rows.select("row", "text", lines.alias("lines"), F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), covered).alias("left"))
    changed = F.col("left").isNotNull()
    cleaned: Column = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    return unpack(
        rows,
        text=F.when(changed, cleaned).otherwise(F.col("text")),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        n_removed_lines=F.when(changed, F.array_size("lines") - F.array_size("left")).otherwise(0).cast("long"),
    )
