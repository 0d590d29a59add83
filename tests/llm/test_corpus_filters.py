"""Quality rules, line and passage removal and near duplicates, against plain Python on made-up texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from foliolens.llm import line_dedup, quality, simhash, span_dedup
from foliolens.llm.components import connect


def _texts(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    chance = random.Random(8)
    a, b, c = (" ".join(str(chance.random()) for _ in range(50)) for _ in range(3))
    # Repeated rows, rows without an id, and an id that two different texts share.
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (3, b), (None, c), (None, c)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (0, c)])


def test_measures_of_a_text(spark):
    text = "a b c x\nd | e\nd | e\n\n a b c"
    got = quality.judge(_texts(spark, [text, None]), ["doc_id"]).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [(13, 13, 2, 1, 12), (0, 0, 0, 0, 0)]
    assert all(r.base_failed and not r.kept for r in got)


def test_junk_is_told_from_prose_without_labels(spark):
    chance = random.Random(1)
    words = ["house", "tree", "walks", "over", "green", "river", "and", "the", "with", "small", "quiet", "morning"]
    words += [a + b for a in words for b in words]
    prose = [" ".join(chance.choice(words) + ("." if i % 12 == 11 else "") for i in range(150)) for _ in range(60)]
    junk = [" ".join(chance.choice(words).upper() + "!!" for _ in range(150)) for _ in range(8)] + [" ".join(chance.choice(words) + "***" for _ in range(150)) for _ in range(8)]
    got = {r.doc_id: r.kept for r in quality.judge(_texts(spark, prose + junk)).collect()}
    assert [got[i] for i in range(76)] == [True] * 60 + [False] * 16


def test_repeated_lines_go_and_their_first_occurrence_stays(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb\nz", "q\nq\nq\nq\nq", None, "\n\n\n\n"]
    got = line_dedup.drop_repeated_lines(_texts(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\nb\nc\nd", "x\ny", "a\nb\nz", "q", None, "\n\n\n\n"]
    assert [r.n_removed_lines for r in got] == [0, 4, 0, 4, 0, 0]


@pytest.mark.parametrize("window", [4, 20])
def test_repeated_passages_equal_brute_force(spark, window):
    chance = random.Random(window)
    passages = [[chance.choice("abcdefgh") * 2 for _ in range(window + chance.randrange(20))] for _ in range(6)]
    texts = [" ".join(sum((chance.choice(passages) if chance.random() < 0.5 else [chance.choice("abcdefgh")] * chance.randrange(1, 4) for _ in range(8)), [])) for _ in range(60)]
    got = span_dedup.drop_repeated_spans(_texts(spark, texts), window=window).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(got, texts, strict=True):
        words, gone = text.split(), set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            gone |= set(range(i, i + window)) if key in seen else set()
            seen.add(key)
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))


def test_fingerprint_groups_equal_brute_force(spark):
    chance = random.Random(3)
    base = [[f"w{chance.randrange(5000)}" for _ in range(300)] for _ in range(10)]
    texts = []
    for words in base:
        for _ in range(12):
            words = list(words)
            words[chance.randrange(300)] = "new"
            texts.append(" ".join(words))
    texts += ["", None, "Short TEXT", "short text"]
    got = {r.doc_id: r for r in simhash.group_near_duplicates(_texts(spark, texts)).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    group = list(range(len(texts)))
    while True:
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == group:
            break
        group = new
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) / 2
    assert {r.doc_id for r in simhash.keep_first(_texts(spark, texts)).collect()} == set(group)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    got = {r.node: r.root for r in connect(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_odd_rows_are_kept_and_counted(odd_docs, no_docs):
    n = odd_docs.count()
    for operator in (quality.judge, line_dedup.drop_repeated_lines, simhash.group_near_duplicates, span_dedup.drop_repeated_spans):
        out = operator(odd_docs)
        assert out.count() == n, operator
        assert len(set(out.columns)) == len(out.columns)
        assert operator(no_docs).count() == 0
    spans = span_dedup.drop_repeated_spans(odd_docs).where("doc_id = 7").select("text", F.sha2("text", 256).alias("sha")).first()
    assert (spans.text, spans.sha) == ("", hashlib.sha256(b"").hexdigest())
