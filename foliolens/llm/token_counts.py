"""How many tokens texts have, without encoding each text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foliolens.llm.tables import save, unpack
from foliolens.llm.word_codes import Words, blocks, split_words

#: The vocabulary file in the folder that ``TOKENIZER_DIR`` names.
MODEL = "word_bpe_49k.json"

#: So many words, those in most documents, are known to every task. With keys of up to ``KEY_BYTES`` they take a few MB.
COMMON = 100_000
KEY_BYTES = 64


def load_definition(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    text = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(text)
    parts = [tokenizer.encode(x, add_special_tokens=False).ids for x in ("a b", "a", "b")]
    if parts[0] != parts[1] + parts[2]:
        raise ValueError("only tokenizers that drop white space count each word on its own")
    return text


def _keys(words: pa.Array) -> pa.Array:
    """The words, with the SHA-256 digest in place of each that is longer than ``KEY_BYTES``."""
    long = pc.greater(pc.binary_length(words), KEY_BYTES)
    digests = [hashlib.sha256(w.encode()).hexdigest() for w in words.filter(long).to_pylist()]
    return pc.replace_with_mask(words, long, pa.array(digests, pa.string()))


def _pairs(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, distinct word's number and times, for each text's distinct words among those ``chosen``."""
    width, at = max(len(words.distinct), 1), chosen[words.codes]
    pairs, times = np.unique(words.texts()[at] * width + words.codes[at], return_counts=True)
    return pairs // width, pairs % width, times


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block of texts, with how many of its texts have them."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            words = split_words(block)
            n = len(words.distinct)
            _, word, _ = _pairs(words, np.ones(n, bool))
            yield pa.RecordBatch.from_arrays([words.distinct, pa.array(np.bincount(word, minlength=n))], ["word", "documents"])


def _look_up(texts: pa.Array, common: pa.Table) -> pa.StructArray:
    """Each text's tokens in ``common`` words, and how often it has each other word."""
    words = split_words(texts)
    keys = _keys(words.distinct)
    found = pc.index_in(keys, common["key"].combine_chunks())
    tokens = pc.fill_null(common["tokens"].combine_chunks().take(found), 0).to_numpy(zero_copy_only=False)
    known = np.bincount(words.texts(), tokens[words.codes], len(texts)).astype(np.int64)
    of, word, times = _pairs(words, found.is_null().to_numpy(zero_copy_only=False))
    rest = pa.StructArray.from_arrays([keys.take(pa.array(word)), pa.array(times)], ["key", "times"])
    ends = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(known), pa.ListArray.from_arrays(ends, rest)], ["known", "rest"])


def count_tokens(docs: DataFrame, definition: str, columns: list[str] | None = None) -> DataFrame:
    """The given columns of ``docs`` (all by default) with ``n_tokens``, the number of tokens of the text.

    ``definition`` describes a tokenizer that drops white space, so that no token spans
    two words. Each distinct word of all texts is encoded once; a document's count is
    the sum over how often it has each word. The ``COMMON`` words in most documents are
    looked up where the texts are read, the others are joined by word, so that no task gets
    a word that many documents share. NULL and empty texts have 0 tokens. Special tokens count as
    one where a text spells them. Repeated rows are counted alike; a column
    of the same name is replaced.
    """

    @F.arrow_udf("int")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(definition)
        for words in batches:
            yield pa.array([len(tokenizer.encode(w, add_special_tokens=False)) for w in words.to_pylist()], pa.int32())

    distinct = docs.select("text").mapInArrow(_distinct_words, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    key = F.when(F.octet_length("word") <= KEY_BYTES, F.col("word")).otherwise(F.sha2("word", 256))
    tokens = save(distinct.select(key.alias("key"), "documents", encode("word").alias("tokens")))
    common = tokens.orderBy(F.desc("documents"), "key").limit(COMMON).select("key", "tokens").toArrow()

    @F.arrow_udf("known long, rest array<struct<key: string, times: long>>")
    def look_up(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_look_up(block, common) for block in blocks(texts)])

    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), F.monotonically_increasing_id().alias("id"), look_up("text").alias("found"))
    rows = save(rows.select("row", "id", "found.*"))
    rare = rows.select("id", F.inline("rest")).join(tokens.select("key", "tokens"), "key")
    sums = rare.groupBy("id").agg(F.sum(F.col("times") * F.col("tokens")).alias("others"))
    return unpack(rows.select("id", "row", "known").join(sums, "id", "left"), n_tokens=F.col("known") + F.coalesce("others", F.lit(0)))
