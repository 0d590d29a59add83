"""Removal of passages that repeat an earlier one word for word, wherever they begin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolens.llm.tables import save, unpack

#: Words in a window. Its half is the length at which windows are first compared.
WINDOW = 20

#: Odd factors of the two rolling hashes.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _hashes(words: list[bytes], length: int, factor: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` words; that of a doubled window comes from its halves."""
    found, done = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), 1
    total, covered = np.zeros(len(words) + 1, np.uint64), 0
    while covered < length:
        if length & done:
            n = len(words) - covered - done + 1
            if n <= 0:
                return np.empty(0, np.uint64)
            total, covered = total[:n] + np.uint64(pow(factor, covered, 2**64)) * found[covered : covered + n], covered + done
        found, done = found[:-done] + np.uint64(pow(factor, done, 2**64)) * found[done:], 2 * done
    return total ^ (total >> np.uint64(31))


def _anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all half windows, and for each window the start of the half window in it that has the lowest."""
    half = _hashes(words, window // 2, FACTORS[0])
    if len(words) < window:
        return half, np.empty(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(half, window - window // 2 + 1)
    return half, np.arange(len(inside)) + inside.argmin(axis=1)


def _stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each half window that stands for others: its start and hash, and a hash of all words in the windows it stands for."""
    half, anchors = _anchors(words, window)
    if not len(anchors):
        return anchors, *[np.empty(0, np.int64)] * 2
    starts, first, n = np.unique(anchors, return_index=True, return_counts=True)
    full = _hashes(words, window, FACTORS[1])
    # The first and last of these windows and their distance from the half window say what all the words are,
    # as one of them reaches or passes each word.
    place = ((starts - first) * window + n).astype(np.uint64)
    whole = (full[first] * np.uint64(FACTORS[0]) + full[first + n - 1]) * np.uint64(FACTORS[1]) + place
    return starts, half[starts].view(np.int64), whole.view(np.int64)


def _places(parts: list[tuple]) -> pd.DataFrame:
    """One table of ``doc_id``, position ``at``, ``hash`` and ``whole``; of equal hashes, all but the first place are ``later``.

    A later place needs no comparing with others any more. It gets a hash of its
    own, so that not all places of a frequent passage meet in one task.
    """
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in (1, 2, 3)]
    ids = np.repeat(np.array([p[0] for p in parts], dtype=np.int64), [len(p[1]) for p in parts])
    rows = pd.DataFrame(dict(zip(["doc_id", "at", "hash", "whole"], [ids, *columns], strict=True)))
    rows = rows.sort_values(["doc_id", "at"]).drop_duplicates(["doc_id", "at", "hash"])
    rows["later"] = rows.duplicated(["hash", "whole"])
    own = (rows["doc_id"].to_numpy().view(np.uint64) * np.uint64(FACTORS[0]) + rows["at"].to_numpy().astype(np.uint64)) * np.uint64(FACTORS[1])
    return rows.assign(hash=np.where(rows["later"], own.view(np.int64), rows["hash"]))


def _compare(places: DataFrame) -> DataFrame:
    """Mark as ``later`` what has an equal earlier place, and as ``mixed`` what shares its ``hash`` with another ``whole``."""
    sorted_places = places.repartition("hash").sortWithinPartitions("hash", "whole", "doc_id", "at")
    same = Window.partitionBy("hash", "whole").orderBy("doc_id", "at")
    place = F.struct("doc_id", "at")
    marked = sorted_places.select("*", (F.first(place).over(same) != place).alias("repeated"), F.min("whole").over(Window.partitionBy("hash")).alias("least"), F.max("whole").over(Window.partitionBy("hash")).alias("most"))
    return marked.select("doc_id", "at", (F.col("later") | F.col("repeated")).alias("later"), (F.col("least") != F.col("most")).alias("mixed"))


def find_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows repeat earlier ones: ``doc_id``, word positions ``starts`` of windows, and ``anchors`` of half windows.

    A window can repeat only if its halves do. So windows of half the length are
    compared first, and extended to the full length where they repeat. Of the half
    windows in a window, the one with the lowest hash stands for it; equal windows choose
    the same, so nothing is lost and few half windows need comparing. Where all
    the words in the windows that a half window stands for repeat, it is listed
    in ``anchors``, and every one of these windows is a repeat. Only where the same half window
    stands in different surroundings are its windows compared one by one.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, at int, hash long, whole long, later boolean"

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _places([(doc, *_stretches((text or "").encode().split(), window)) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)])

    short = save(_compare(texts.mapInPandas(halves, schema)).where("later OR mixed"))
    places = save(short.where("NOT later").groupBy("doc_id").agg(F.collect_list("at").alias("starts")))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"], strict=True):
                words = (text or "").encode().split()
                at = np.nonzero(np.isin(_anchors(words, window)[1], starts))[0]
                parts.append((doc, at, *[_hashes(words, window, f)[at].view(np.int64) for f in FACTORS]))
            yield _places(parts)

    full = _compare(texts.join(places, "doc_id").mapInPandas(extend, schema)).where("later")
    found = short.where("later").select("doc_id", F.col("at").alias("anchor"), F.lit(None).cast("int").alias("start")).union(full.select("doc_id", F.lit(None).cast("int"), "at"))
    return save(found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("anchor").alias("anchors")))


def drop_repeated_spans(docs: DataFrame, columns: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """The given columns of ``docs`` (all by default), with each word dropped from ``text`` that a repeated window covers.

    A window repeats if the same words also start earlier: in a document with a
    smaller ``doc_id``, or further up in the same one. Windows are compared as they
    stand in the input, so the first occurrence of a passage stays whole. ``text``
    has the kept words joined by one space; ``n_words`` and ``n_removed`` count the
    words before and those dropped. A NULL text counts as empty. Documents without
    a ``doc_id`` lose nothing, and rows that share one count as one document.
    Columns of the same names are replaced.
    """
    starts = find_repeated_windows(docs, window).withColumnRenamed("doc_id", "of")
    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), "doc_id", "text").join(starts, F.col("doc_id") == F.col("of"), "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(text: pd.Series, starts: pd.Series, anchors: pd.Series) -> pd.DataFrame:
        out = []
        for value, begins, halves in zip(text, starts, anchors, strict=True):
            words = (value or "").encode().split()
            kept = words
            if begins is not None:
                if len(halves):
                    begins = np.union1d(begins, np.nonzero(np.isin(_anchors(words, window)[1], halves))[0]).astype(np.int64)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, begins + window, -1)
                kept = [words[i] for i in np.nonzero(np.cumsum(change[:-1]) == 0)[0]]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    found = rows.select("row", keep("text", "starts", "anchors").alias("kept"))
    return unpack(found, **{x: F.col("kept")[x] for x in ("text", "n_words", "n_removed")})
