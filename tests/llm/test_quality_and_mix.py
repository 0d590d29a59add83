"""What the quality rules learn from votes alone, and targets of sources that tie."""

import random

import pytest
from pyspark.sql import functions as F

from foliolens.llm import mixing, quality


def test_accuracies_come_near_those_that_made_the_votes(spark):
    chance = random.Random(7)
    known = [(0.95, 0.8), (0.9, 0.7), (0.85, 0.9), (0.97, 0.6), (0.9, 0.85)]
    rows = []
    for _ in range(20_000):
        good = chance.random() < 0.7
        votes = [0 if chance.random() < 0.2 else (1 if chance.random() < on_good else -1) if good else (-1 if chance.random() < on_bad else 1) for on_good, on_bad in known]
        rows.append((votes,))
    votes = spark.createDataFrame(rows, "votes array<int>")
    model = spark.range(1).select(quality.estimate_accuracies(votes, len(known)).alias("m")).first().m
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for rule, (on_good, on_bad) in zip(model.rules, known, strict=True):
        assert rule.right_on_good == pytest.approx(on_good, abs=0.03)
        assert rule.right_on_bad == pytest.approx(on_bad, abs=0.05)


def test_one_objection_does_not_reject_a_good_text(spark):
    chance = random.Random(1)
    words = "the a river walks over green hills and people in town speak softly of rain before winter comes again".split()

    def line():
        return " ".join(chance.choice(words) for _ in range(12)) + "."

    prose = [(i, "\n".join(line() for _ in range(9))) for i in range(300)]
    junk = [(1000 + i, " ".join(chance.choice(["#$%", "<a|b>", "&&", "river", "**x**"]) for _ in range(80))) for i in range(60)]
    # A chorus repeats half of the lines, but in pieces too short to be a repeated passage.
    chorus = [line() for _ in range(3)]
    song = [(2000, "\n".join([*(line() for _ in range(12)), *chorus, *chorus, *chorus]))]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(prose + junk + song, "doc_id long, text string")).collect()}
    share = got[2000].n_dup_lines / 21
    assert share < quality.RULES["repeated_line_share"][1] <= got[2000].n_repeat_words / got[2000].n_words
    assert got[2000].kept
    assert all(got[i].kept for i, _ in prose)
    assert not any(got[i].kept for i, _ in junk)


def test_tied_sources_share_all_sizes(spark):
    sizes = spark.createDataFrame([(s, 10) for s in ("a", "b", "c", None)], "source string, size long")
    targets = mixing.source_targets(sizes).agg(F.sum("target")).first()[0]
    assert targets == pytest.approx(40)
