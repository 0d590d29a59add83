"""The corpus operators over the tables in a folder, as digests by id: ``(spark, location)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolens.llm import curve_shards, fill_in_middle, language, language_model, line_dedup, mixing, pieces, quality, simhash, span_dedup, token_counts, vectors
from foliolens.llm.text import count_words


def _read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Each document's measures, whether it fails the base check, and whether the weighed rules keep it."""
    return quality.judge(_read(spark, location, "documents"), ["doc_id"])


def curve_sharding(spark: SparkSession, location: str) -> DataFrame:
    """Sixteen shards of equal row counts along a Hilbert curve through language, source and size.

    ``size`` is the text's length in UTF-8 bytes plus one; ``law`` names what the
    shards keep equal. ``grown_shard`` is NULL, as one more shard moves all cuts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, location, "documents").select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = curve_shards.shard_along_curve(docs, ["lang", "source", "size"], 16, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    return simhash.group_near_duplicates(_read(spark, location, "documents"), ["doc_id"])


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """The documents' texts without lines that repeat an earlier passage, with the lines before and removed."""
    return line_dedup.drop_repeated_lines(_read(spark, location, "documents").select("doc_id", "text"))


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each web page, learnt from the labelled documents and all pages' markup, addresses and hosts."""
    return language.identify_languages(_read(spark, location, "pages"), _read(spark, location, "documents"), ["page_id"])


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _read(spark, location, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mixing.sample(docs, F.col("source"), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def piece_encoding(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SentencePiece ids, their number, and whether decoding them restores the whole text."""
    encoded = pieces.encode_and_restore(_read(spark, location, "documents"), pieces.load_pieces(), ["doc_id"])
    return encoded.select("doc_id", "pieces", F.coalesce(F.array_size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "restored")


def repeated_spans(spark: SparkSession, location: str) -> DataFrame:
    """How many words each document loses to passages that repeat an earlier one, and a digest of what it keeps."""
    kept = span_dedup.drop_repeated_spans(_read(spark, location, "documents"), ["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Each vector's number of near duplicates, and the group that it belongs to."""
    return vectors.link_vectors(_read(spark, location, "embeddings").select("vec_id", "embedding")).drop("embedding")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def text_scores(spark: SparkSession, location: str) -> DataFrame:
    """Each document's log10 probability under the language model and under single words' frequencies.

    ``word_score`` is the model's where one unknown word stands for all, as it does in ``base_score``.
    """
    scored = language_model.score_texts(_read(spark, location, "documents"), ~held_out(), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "word_score")


def middles(spark: SparkSession, location: str) -> DataFrame:
    """How each document is cut to learn filling in its middle, with digests of the result and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_read(spark, location, "documents"), F.col("doc_id"), ["doc_id"])
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def token_totals(spark: SparkSession, location: str, limit: int = 2048) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it has more than ``limit`` tokens."""
    docs = _read(spark, location, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, token_counts.load_definition(), ["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
