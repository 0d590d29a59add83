"""Stretches of a text that repeat the same words three times or more, and texts without the repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import unpack
from foliolens.llm.word_codes import Words, blocks, split_words

#: A run has at least this many words, and at least this many times its period.
LEAST_WORDS = 24
LEAST_PERIODS = 3

RUN = "struct<start: long, length: long, period: long>"


def _name(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 1 for the ``keys`` that occur twice or more, with the places ``at`` which they occur."""
    _, names, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = times[names] > 1
    return names[repeated] + 1, at[repeated]


def find_runs(words: Words) -> np.ndarray:
    """All runs as rows of text number, start, length and period, by text, start and period.

    Each stretch of 1, 2, 4, 8... words gets a name, which that of twice the length
    takes from its halves. Within twice its length, a stretch can only occur again at
    one distance, the period. So the places that have their next
    occurrence at the same distance and follow on each other are one run, from the first
    place to the end of the last one's next occurrence. A period is looked for at
    the one length that is less than twice as long, so every run is found once. A
    stretch that occurs once in a text is in no run, nor is any longer one with it.
    """
    of = words.texts()
    names = np.zeros(len(of), np.int64)
    named, at = _name(of * max(len(words.distinct), 1) + words.codes, np.arange(len(of)))
    found, length = [np.empty((0, 3), np.int64)], 1
    while len(at):
        order = np.argsort(named, kind="stable")
        place, name = at[order], named[order]
        gap = np.diff(place)
        near = (name[1:] == name[:-1]) & (gap <= length) & (2 * gap > length)
        starts, periods = place[:-1][near], gap[near]
        order = np.argsort(starts)
        starts, periods = starts[order], periods[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(periods) != 0)])[: len(starts)])
        last = np.concatenate([first[1:], [len(starts)]])[: len(first)] - 1
        found.append(np.stack([starts[first], starts[last] - starts[first] + length + periods[first], periods[first]], axis=1))

        names[:] = 0
        names[at] = named
        both = at[at + length < len(names)]
        both = both[names[both + length] > 0]
        named, at = _name((names[both] << 32) | names[both + length], both)
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = of[runs[:, 0]]
    return np.column_stack([text, runs[:, 0] - words.ends[text], runs[:, 1:]])


def _repeats(words: Words, runs: np.ndarray) -> np.ndarray:
    """Whether each word is in a run, after the run's first period."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    start = words.ends[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    return np.cumsum(change[:-1]) > 0


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _collapse(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    runs, n = find_runs(words), len(texts)
    kept = ~_repeats(words, runs)
    left = words.distinct.take(pa.array(words.codes[kept]))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(_offsets(np.bincount(words.texts()[kept], minlength=n)), left), " ")
    rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
    runs_of = pa.ListArray.from_arrays(_offsets(np.bincount(runs[:, 0], minlength=n)), rows)
    return pa.StructArray.from_arrays([pa.array(np.diff(words.ends)), runs_of, collapsed], ["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The given columns of ``docs`` (all by default) with ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of words that repeats with a smallest period, has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, and cannot be extended to
    either side. ``runs`` lists all of a text's runs with their first word's
    position from 0, in order of start and period; runs may overlap. ``collapsed`` has the text's words
    joined by one space, without those that are in a run after its first period.
    NULL and empty texts have no words. Rows are judged one by one, so repeated rows
    get equal results. Columns of the same names are replaced.
    """

    @F.arrow_udf(f"n_words long, runs array<{RUN}>, collapsed string")
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_collapse(block) for block in blocks(texts)])

    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), collapse("text").alias("found"))
    return unpack(rows, **{x: F.col("found")[x] for x in ("n_words", "runs", "collapsed")})


def strongest(runs: Column) -> Column:
    """The run with the most periods, then the earliest, then the one with the shortest period; NULL without runs.

    Quotients of numbers below 2**26 are equal as doubles only if they are equal.
    """
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r.alias("run")))
    return F.array_max(ranked)["run"]
