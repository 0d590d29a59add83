"""Quality rules that vote on documents, weighed by how far each proves right."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import save, unpack
from foliolens.llm.text import BLANKS, let, words

#: Fewest words of a document, and the largest percentage of its words that may lie in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Each rule's measure, with the value up to which it votes for a document and that from which it votes against.
#: Between them, and where the measure is NULL, it abstains. The bounds are those commonly used to filter web texts.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "capital_share": (0.1, 0.4),
    "repeated_line_share": (0.1, 0.3),
    "repeated_word_share": (0.1, 0.3),
    "characters_per_word": (8.0, 10.0),
    "sentence_ends_per_word": (0.2, 0.5),
    "odd_word_share": (0.05, 0.2),
}

#: A word of letters alone, with at most one punctuation mark behind it.
PLAIN_WORD = r"(?<![^ \t-\r])[\p{L}'-]+[,.;:!?]?(?![^ \t-\r])"

#: What is taken for true before any vote is counted, with the weight of ``START_VOTES`` votes: a rule that votes on a
#: good document votes for it this often, one that votes on a bad document votes against it this often (a document is mostly
#: bad in one respect, which the other rules do not see), and this share of the documents is good.
START = {"right_on_good": 0.9, "right_on_bad": 0.5, "good_share": 0.5}
START_VOTES = 10


def _repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more among the words ``found``."""
    windows = F.transform(found, lambda w, i: F.struct(F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)).alias("hash"), i.alias("at")))
    windows = F.array_sort(F.slice(windows, 1, F.greatest(F.size(found) - 2, F.lit(0))))

    def covered(w: Column) -> Column:
        twice = F.filter(w, lambda x, i: (F.get(w, i - 1)["hash"] == x["hash"]) | (F.get(w, i + 1)["hash"] == x["hash"]))
        starts = F.transform(twice, lambda x: x["at"])
        return F.size(F.array_distinct(F.concat(starts, F.transform(starts, lambda x: x + 1), F.transform(starts, lambda x: x + 2))))

    return let(windows, covered)


def measure(text: Column) -> Column:
    """A struct of what the rules and the base check need to know of a text; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        of_words.alias("words"),
        of_lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[.!?](?![^ \t-\r])")).cast("long").alias("n_ends"),
        F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
    )


def _votes(m: Column) -> Column:
    """The rules' votes on the measures ``m``, in the order of ``RULES``: 1 for the document, -1 against it, 0 for none."""
    w, lines = m["words"], m["lines"]
    measures = {
        "symbols_per_word": F.try_divide(m["n_symbols"], w["n_words"]),
        "capital_share": F.try_divide(m["n_capitals"], w["word_chars"]),
        "repeated_line_share": F.try_divide(lines["n_dup_lines"], lines["n_lines"]),
        "repeated_word_share": F.try_divide(w["n_repeat_words"], w["n_words"]),
        "characters_per_word": F.try_divide(w["word_chars"], w["n_words"]),
        "sentence_ends_per_word": F.try_divide(m["n_ends"], w["n_words"]),
        "odd_word_share": 1 - F.try_divide(m["n_plain_words"], w["n_words"]),
    }
    return F.array(*[F.when(measures[k] >= against, -1).when(measures[k] <= in_favour, 1).otherwise(0) for k, (in_favour, against) in RULES.items()])


def _quality(votes: Column, model: Column) -> Column:
    """The probability that a document is good, by Bayes' rule from votes that count as independent."""

    def evidence(vote: Column, right: Column) -> Column:
        good, bad = right["right_on_good"], right["right_on_bad"]
        return F.when(vote == 1, F.ln(good / (1 - bad))).when(vote == -1, F.ln((1 - good) / bad)).otherwise(0.0)

    before = F.ln(model["good_share"] / (1 - model["good_share"]))
    return 1 / (1 + F.exp(-F.aggregate(F.zip_with(votes, model["rules"], evidence), before, lambda x, y: x + y)))


def estimate_accuracies(votes: DataFrame, n_rules: int = len(RULES), rounds: int = 50) -> Column:
    """How far to trust each rule, and the share of good documents, from the column ``votes`` alone.

    Expectation-maximisation needs no labels: each round computes how likely the
    documents are good under the last estimate, and then how often each rule was right
    about the good and about the bad ones among those it voted on. It runs over the counts of equal
    votes, of which there are at most three to the number of rules, whatever
    the number of documents. The result is a constant of ``rules``, each with
    ``right_on_good`` and ``right_on_bad``, and ``good_share``.
    """
    counts = votes.groupBy("votes").count().agg(F.collect_list(F.struct("votes", "count")).alias("counts"))

    def improve(model: Column) -> Column:
        likely = F.transform("counts", lambda c: F.struct(c["votes"].alias("votes"), c["count"].alias("n"), _quality(c["votes"], model).alias("good")))

        def total(found: Column, name: str | None, number: Callable[[Column], Column]) -> Column:
            """The sum of ``number`` over the counts, or the starting value ``name`` and so many more, as a share of all."""
            return F.aggregate(found, F.lit(float(START_VOTES * (START[name] if name else 1))), lambda x, c: x + c["n"] * number(c))

        def rule(found: Column, i: Column) -> Column:
            def when(c: Column, value: Column, *accepted: int) -> Column:
                return F.when(F.get(c["votes"], i).isin(*accepted), value).otherwise(0.0)

            good = total(found, "right_on_good", lambda c: when(c, c["good"], 1)) / total(found, None, lambda c: when(c, c["good"], 1, -1))
            bad = total(found, "right_on_bad", lambda c: when(c, 1 - c["good"], -1)) / total(found, None, lambda c: when(c, 1 - c["good"], 1, -1))
            # An objection never speaks for a document.
            return F.struct(good.alias("right_on_good"), F.greatest(bad, 1 - good).alias("right_on_bad"))

        def estimate(found: Column) -> Column:
            share = total(found, "good_share", lambda c: c["good"]) / total(found, None, lambda c: F.lit(1.0))
            return F.struct(F.transform(F.sequence(F.lit(0), F.lit(n_rules - 1)), lambda i: rule(found, i)).alias("rules"), share.alias("good_share"))

        return let(likely, estimate)

    one = F.struct(*[F.lit(START[x]).alias(x) for x in ("right_on_good", "right_on_bad")])
    start = F.struct(F.array_repeat(one, n_rules).alias("rules"), F.lit(START["good_share"]).alias("good_share"))
    found = counts.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda x, _: improve(x)).alias("model")).first()["model"]
    rules = [F.struct(*[F.lit(r[x]).alias(x) for x in ("right_on_good", "right_on_bad")]) for r in found["rules"]]
    return F.struct(F.array(*rules).alias("rules"), F.lit(found["good_share"]).alias("good_share"))


def _verdict(m: Column, model: Column) -> tuple[Column, Column]:
    """Whether a text with the measures ``m`` fails the base check, and the probability that it is good."""
    n_words, repeated = m["words"]["n_words"], m["words"]["n_repeat_words"]
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return failed, _quality(_votes(m), model)


def judge(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The given columns of ``docs`` (all by default) with each text's measures, ``base_failed``, ``kept`` and ``quality``.

    ``quality`` is the probability that the document is good. It is kept from 0.5
    on, unless ``base_failed``: fewer than ``MIN_WORDS`` words, or too many of
    them in repeated windows. NULL and empty texts have no words and are not
    kept. Repeated rows are judged alike; columns of the same names are replaced.
    """
    rows = save(docs.select(F.struct(*(columns or docs.columns)).alias("row"), measure(F.col("text")).alias("m")))
    m = F.col("m")
    failed, quality = _verdict(m, estimate_accuracies(rows.select(_votes(m).alias("votes"))))
    n_words, repeated = m["words"]["n_words"], m["words"]["n_repeat_words"]
    return unpack(
        rows,
        n_words=n_words,
        word_chars=m["words"]["word_chars"],
        n_symbols=m["n_symbols"],
        n_dup_lines=m["lines"]["n_dup_lines"],
        n_repeat_words=repeated,
        base_failed=failed,
        kept=~failed & (quality >= 0.5),
        quality=quality,
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    The texts are measured twice, once to weigh the rules and once to filter, so
    that no copy of them has to be written in between.
    """
    measures = save(docs.select(measure(F.col("text")).alias("m")))
    model = estimate_accuracies(measures.select(_votes(F.col("m")).alias("votes")))

    def good(m: Column) -> Column:
        failed, quality = _verdict(m, model)
        return ~failed & (quality >= 0.5)

    return docs.where(let(measure(F.col("text")), good))
