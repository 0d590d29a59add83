"""Periodic runs, fill-in-middle cuts and token counts on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foliolens.llm import fill_in_middle, periodic_runs, token_counts
from foliolens.llm.fill_in_middle import restore, unit_ends


def runs_by_trying_all(words):
    """Every stretch whose words equal those ``q`` further on, for each ``q`` that no smaller one explains."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start : end + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if end > start and len(stretch) >= max(24, 3 * q) and not smaller:
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(chance):
    words = []
    for _ in range(chance.randint(0, 8)):
        unit = [chance.choice("ab") for _ in range(chance.randint(1, 12))]
        words += (unit * 40)[: chance.randint(1, 60)] + [chance.choice("abc") for _ in range(chance.randint(0, 4))]
    return words


def test_runs_equal_those_found_by_trying_all_periods(spark):
    chance = random.Random(3)
    texts = [made_up_words(chance) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    total = 0
    for r in periodic_runs.collapse_runs(docs).withColumn("best", periodic_runs.strongest(F.col("runs"))).collect():
        words = texts[r.doc_id]
        want = runs_by_trying_all(words)
        total += len(want)
        assert [tuple(x) for x in r.runs] == want
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert r.n_words == len(words)
        best = min(want, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (None if r.best is None else tuple(r.best)) == best
    assert total > 300


def test_runs_of_odd_and_no_documents(odd_docs, no_docs):
    got = periodic_runs.collapse_runs(odd_docs)
    assert set(odd_docs.columns) < set(got.columns)
    for r in got.collect():
        words = (r.text or "").encode().split()
        assert r.n_words == len(words)
        assert r.runs == []
        assert r.collapsed == b" ".join(words).decode()
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_middles_are_cut_as_announced_and_restored(odd_docs, no_docs):
    marked = odd_docs.withColumn("text", F.concat("text", F.lit(" <S>")))
    docs = odd_docs.union(marked).withColumn("doc_id", F.monotonically_increasing_id())
    docs = docs.withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(4)))).withColumn("doc_id", F.col("doc_id") * 5 + F.col("again"))
    got = fill_in_middle.fill_in_middle(docs, F.col("doc_id")).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = r.text or ""
        assert r.back == text
        assert r.n_units == len(text)
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, suffix, middle = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
        assert r.output == (prefix + suffix + middle if r.form == "psm" else suffix + prefix + middle)
        assert "<S>" not in text
    assert fill_in_middle.fill_in_middle(no_docs, F.col("doc_id")).count() == 0


@pytest.mark.parametrize("size", [3, 10**6])
def test_units_may_be_words_and_any_number(monkeypatch, size):
    monkeypatch.setattr(fill_in_middle, "MATCHED", size)
    assert unit_ends("a bc  d", r"\S+\s*") == [2, 6, 7]
    assert unit_ends("ß𓀀\nx!") == [1, 2, 3, 4, 5]
    assert unit_ends("") == []
    assert unit_ends("ab1cd", r"[a-z]") is None


@pytest.mark.parametrize("common", [2, 100_000])
def test_token_counts_equal_those_of_whole_texts(spark, odd_docs, no_docs, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    definition = token_counts.load_definition()
    tokenizer = Tokenizer.from_str(definition)
    more = ["It's <|endoftext|>a<|startoftext|> 'll 2027 é É", "one one One, one!", "y" * 70 + " one " + "y" * 70]
    docs = odd_docs.select("doc_id", "text", "row").union(spark.createDataFrame([(None, t, None) for t in more], "doc_id long, text string, row string"))
    got = token_counts.count_tokens(docs, definition).collect()
    assert len(got) == docs.count()
    assert all(r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in got)
    assert token_counts.count_tokens(no_docs, definition).count() == 0
