"""Texts rearranged so that a language model learns to fill in their middle."""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import unpack

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = r"<[PSM]>"

#: Percent of the texts that stay plain, and percent of the others whose suffix comes first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Units that one match holds. A longer text takes one match for every so many units.
MATCHED = 1_000_000


def unit_ends(text: str, unit: str = ".") -> list[int] | None:
    """Where each unit of a text ends, or None if the text is not made of such units.

    A repeated group keeps the place of every repetition, so one match of the whole
    text gives all the ends.
    """
    if len(text) <= MATCHED:
        whole = regex.fullmatch(f"({unit})*", text, regex.DOTALL)
        return whole.ends(1) if whole else None
    ends: list[int] = []
    while not ends or ends[-1] < len(text):
        some = regex.compile(f"({unit}){{1,{MATCHED}}}+", regex.DOTALL).match(text, ends[-1] if ends else 0)
        if not some or not some.end() > some.start():
            return None
        ends += some.ends(1)
    return ends


def _draws(key: Column) -> list[Column]:
    """Four numbers below 2**32 that ``key`` alone decides."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: Column, columns: list[str] | None = None, unit: str = ".") -> DataFrame:
    """The given columns of ``docs`` (all by default) with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Each text is cut at two of its units, by default characters, that ``key`` decides.
    ``form`` is ``psm`` for prefix, suffix and middle in ``output``, each behind its
    marker, ``spm`` for the suffix first, and ``plain`` for the text as it is. Plain are
    ``PLAIN_PERCENT`` of the texts, empty ones, those that hold a marker and
    those that ``unit``, a regular expression, does not match from end to end (``n_units`` is then
    NULL). A NULL text counts as empty. Rows with equal keys and texts give equal
    results; a NULL key counts as an empty one. Columns of the same names are replaced.
    """

    @F.pandas_udf("n_units long, first long, second long")
    def cut(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, one, other, strict=True):
            ends = unit_ends(text, unit)
            if ends is None:
                out.append((None, None, None))
                continue
            a, b = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
            out.append((len(ends), ends[a - 1] if a else 0, ends[b - 1] if b else 0))
        return pd.DataFrame(out, columns=["n_units", "first", "second"], dtype="Int64")

    one, other, rearranged, suffix_first = _draws(key)
    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"), one.alias("one"), other.alias("other"), rearranged.alias("rearranged"), suffix_first.alias("suffix_first"))
    rows = rows.select("*", cut("text", "one", "other").alias("cut"))
    text, first, second = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    plain = (text == "") | text.rlike(MARKERS) | (F.col("rearranged") % 100 >= 100 - PLAIN_PERCENT) | first.isNull()
    form = F.when(plain, "plain").when(F.col("suffix_first") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    cut_at = {"prefix_chars": F.col("cut.first"), "middle_chars": F.col("cut.second") - F.col("cut.first")}
    return unpack(
        rows.withColumn("form", form),
        n_units=F.col("cut.n_units"),
        form=F.col("form"),
        **{name: F.when(F.col("form") != "plain", value) for name, value in cut_at.items()},
        output=output,
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``; the parts hold no marker, so they part at the markers."""
    parts = F.split(output, MARKERS)
    in_order = F.when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
    return F.when(form == "plain", output).otherwise(in_order.otherwise(F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))))
