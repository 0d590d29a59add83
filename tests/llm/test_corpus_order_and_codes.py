"""Sharding, mixing, encoding, languages, vectors and scores on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from foliolens.llm import curve_shards, language, language_model, mixing, pieces, queries, vectors
from foliolens.llm.text import count_words


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for bits, dims in ((4, 2), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), axis=-1).reshape(-1, dims)
        order = curve_shards.hilbert_index(grid, bits)
        assert sorted(order) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(order)], axis=0)).sum(axis=1) == 1).all()


def test_shards_have_equal_counts_and_gapless_slots(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("size", F.length("text")).union(odd_docs.withColumn("size", F.lit(None).cast("int")))
    got = curve_shards.shard_along_curve(docs, ["lang", "source", "size"], 4, ["doc_id"])
    by = {}
    for r in got.collect():
        by.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert sorted(map(len, by.values())) == [5, 5, 6, 6]
    assert curve_shards.shard_along_curve(no_docs, ["lang"], 4).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 390), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 170.0, None: 0.0}


def test_a_mix_meets_its_targets_and_repeats(spark, odd_docs, no_docs):
    chance = random.Random(5)
    docs = spark.createDataFrame([(i, f"s{i % 4}", int(chance.lognormvariate(4, 1))) for i in range(4000)], "doc_id long, source string, size long")
    first, again = (mixing.sample(docs, F.col("source"), F.col("size")).orderBy("doc_id").collect() for _ in range(2))
    assert first == again
    for s in {r.source for r in first}:
        own = [r for r in first if r.source == s]
        assert abs(sum(r.copies * r.size for r in own) / own[0].target - 1) < 0.01
        assert max(r.copies for r in own) <= 3
    mixed = mixing.mix(odd_docs, F.col("source"), count_words(F.col("text")))
    assert mixed.columns == odd_docs.columns
    assert mixed.count() > 0
    assert mixing.mix(no_docs, F.col("source"), F.lit(1)).count() == 0


def test_every_text_is_restored_whole_or_in_chunks(odd_docs, no_docs):
    vocabulary = pieces.load_pieces()
    whole, parts = (pieces.encode_texts(odd_docs, vocabulary, n).select("doc_id", "text", "pieces", pieces.decode_pieces(F.col("pieces"), vocabulary).alias("back")).collect() for n in (10**9, 500))
    assert len(whole) == len(parts) == odd_docs.count()
    assert all(r.text == r.back for r in [*whole, *parts])

    def score(rows):
        return {r.doc_id: round(float(vocabulary.scores[r.pieces].sum()), 4) for r in rows if r.pieces}

    assert score(whole) == score(parts)
    assert pieces.encode_texts(no_docs, vocabulary).count() == 0


def test_new_words_are_segmented_together_as_well_as_one_by_one(odd_docs, monkeypatch):
    vocabulary = pieces.load_pieces()
    # Made up for the test: characters of one to four bytes, blanks, and words longer than those segmented together.
    texts = [r.text for r in odd_docs.collect() if r.text] + [" a\0b ▁ 😀ñ漢字漢字 x", "   ", " \n\n ", " unbelievableness.\nThher", " " + "漢字" * 100]
    words = {x for text in texts for x in pieces.WORD.findall(text)}
    alone = {x: vocabulary.trace(x, vocabulary.search(x, 0, len(x))[1], 0, len(x)) for x in words}
    searched, search = [], pieces.Pieces.search
    monkeypatch.setattr(pieces.Pieces, "search", lambda self, text, *x: searched.append(text) or search(self, text, *x))
    for text in texts:
        assert vocabulary.encode(text).tolist() == [i for x in pieces.WORD.findall(text) for i in alone[x]]
    assert all(len(x) > pieces.SHORT for x in searched)


def test_large_batches_are_encoded_in_blocks():
    vocabulary = pieces.load_pieces()
    texts = [None, "", *[" some words" * 1000] * 500]
    parts = [x.to_pylist() for x in pieces.encode_batches(iter([pa.array(texts)]), vocabulary)]
    assert max(map(len, parts)) * len(texts[-1]) <= pieces.BLOCK + 3 * len(texts[-1])
    assert [x for part in parts for x in part] == [None, [], *[vocabulary.encode(texts[-1]).tolist()] * 500]


def test_encoded_documents_tell_whether_their_texts_are_restored(spark, odd_docs, scratch, monkeypatch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.encode(spark, odd_docs, scratch)
    assert kept.columns == [*odd_docs.columns, "pieces", "restored"]
    for rows in (kept.collect(), queries.piece_encoding(spark, scratch).collect()):
        assert len(rows) == odd_docs.count()
        assert all(r.restored for r in rows)
    # Made up for the test: a vocabulary that decodes every piece to a blank.
    broken = pieces.load_pieces()
    broken.values = [b" "] * len(broken.values)
    monkeypatch.setattr(pieces, "load_pieces", lambda: broken)
    lost = queries.piece_encoding(spark, scratch).collect()
    assert {r.doc_id for r in lost if r.restored} == {0, 1}


def test_encoded_documents_are_saved_in_small_groups_of_rows(spark, monkeypatch):
    monkeypatch.setattr(pieces, "ROW_GROUP", 500_000)
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.concat(F.lit("w"), (F.col("doc_id") * 7 + i) % 5000)), " ")
    docs = spark.range(3000, numPartitions=1).toDF("doc_id").withColumn("text", text)
    encoded = pieces.encode_and_restore(docs, pieces.load_pieces())
    files = [pq.ParquetFile(x.removeprefix("file://")).metadata for x in encoded.inputFiles()]
    groups = [x.row_group(i) for x in files for i in range(x.num_row_groups)]
    sizes = [sum(x.column(i).total_compressed_size for i in range(x.num_columns)) for x in groups]
    assert sum(sizes) > 4 * pieces.ROW_GROUP and max(sizes) < 2 * pieces.ROW_GROUP
    assert encoded.where("restored").count() == 3000


def test_languages_lean_on_host_and_markup_where_text_is_short(spark, no_docs):
    examples = spark.createDataFrame([("en", "the house and the tree with the dog " * 20), ("de", "das haus und der baum mit dem hund " * 20)], "lang string, text string")
    page = '<html lang="{}"><script>the the the</script><p>{}</p></html>'
    rows = [(i, f"http://h{i % 2}.example.org/{i}", page.format(("en", "de")[i % 2], ("the tree and the house", "der baum und das haus")[i % 2])) for i in range(40)]
    rows += [(40, "http://h1.example.org/x", page.format("de", "")), (41, None, None)]
    got = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), examples).collect()}
    assert [got[i].lang for i in range(41)] == ["en", "de"] * 20 + ["de"]
    assert len(got) == 42
    assert all(r.lang is None for r in language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), no_docs).collect())


def test_vector_links_reach_almost_all_of_brute_force(spark):
    chance = np.random.default_rng(2)
    x = chance.standard_normal((1500, 48))
    y = x + 0.3 * chance.standard_normal(x.shape)
    both = np.concatenate([x, y, x[:3]]).astype(np.float32)
    odd = [None, [0.0] * 48, [float("nan")] * 48, [None] * 48, [1.0], []]
    df = spark.createDataFrame([*enumerate([*both.tolist(), *odd])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.link_vectors(df).collect()}
    unit = both.astype(float) / np.linalg.norm(both.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(both))])
    assert (found <= links).all()
    assert found.sum() >= 0.95 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(both), len(got)))
    assert [got[3000 + i].component_id for i in range(3)] == [0, 1, 2]
    assert vectors.link_vectors(df.limit(0)).count() == 0


def test_large_tables_miss_no_more_vector_links_than_small_ones():
    chance = np.random.default_rng(6)
    x, y = chance.standard_normal((2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + (1 - 0.95**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    for n in (3000, 5_000_000):
        near = [(s.near(x), s.near(y)) for s in vectors.choose_directions(64, round((4 * n) ** 0.5), 0.95)]
        missed = np.mean([all(np.intersect1d(a[i], b[i]).size == 0 for a, b in near) for i in range(len(x))])
        assert missed < 0.017


def test_the_model_beats_word_frequencies_on_held_out_texts(spark, odd_docs, no_docs):
    chance = random.Random(4)
    kinds = [["ba", "di", "ku", "lo"], ["sch", "ung", "ein", "ver"]]
    texts = [" ".join("".join(chance.choices(kinds[i % 2], k=chance.randrange(1, 5))) for _ in range(120)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    held = [r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect() if r.doc_id % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    odd = language_model.score_texts(odd_docs, F.col("doc_id") != 3).collect()
    assert len(odd) == odd_docs.count()
    assert all(np.isfinite(r.score) and np.isfinite(r.base_score) and r.score < 0 for r in odd)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0
    assert language_model.score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()


def _encode(spark, texts):
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    return docs.select(language_model.encode_subwords(F.col("text"), language_model.load_ranks()).alias("ids"))


def test_kinds_show_behind_thousands_of_equal_texts(spark):
    texts = ["the same words in each of these texts " * 5] * 3000 + ["0123 4567 8901 2345 " * 10] * 40
    encoded = _encode(spark, texts).cache()
    shares = language_model.find_kinds(encoded)
    many, few = (language_model.choose_kinds([r.ids], np.log(shares).T)[0][0] for r in (encoded.first(), encoded.tail(1)[0]))
    assert many != few


def test_kinds_are_chosen_by_how_often_each_id_occurs():
    chance = np.random.default_rng(2)
    texts = [np.append(chance.integers(0, language_model.END, n), language_model.END).astype(np.uint16) for n in (0, 1, 40, 3000)]
    logs = np.log(chance.dirichlet(np.ones(language_model.END + 1), language_model.KINDS)).T
    kinds, counts = language_model.choose_kinds([(x | language_model.BEGIN).tobytes() for x in texts], logs)
    assert [dict(zip(np.flatnonzero(row), row[row > 0])) for row in counts] == [Counter(x.tolist()) for x in texts]
    assert kinds.tolist() == [logs[x].sum(axis=0).argmax() for x in texts]


def test_attention_learns_from_every_part_of_a_text(spark):
    chance = np.random.default_rng(3)
    encoded = _encode(spark, [" ".join("".join(chance.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(2000))])
    shares = chance.dirichlet(np.ones(language_model.END + 1), language_model.KINDS)
    words = language_model.Portion([encoded.first().ids])
    known = spark.sparkContext.broadcast((words.hashes, chance.random((len(words.hashes), language_model.KINDS), np.float32)))
    before, after = language_model.Attention.start(shares).weights[0], language_model.train_attention(encoded, shares, known)[0]
    met = np.unique(words.words.ids)
    assert len(met) > 300
    assert (before[met] != after[met]).any(axis=1).all()


def test_windows_score_each_place_once():
    chance = random.Random(4)
    ends = [language_model.END | language_model.BEGIN]
    texts = [[chance.randrange(300) | language_model.BEGIN for _ in range(n)] + ends for n in (0, 5, 31, 32, 200, 0, 1000, 55)]
    portion = language_model.Portion([np.array(x, np.uint16).tobytes() for x in texts])
    flat = [x for text in texts for x in text]
    times, contexts = np.zeros(len(flat), int), []
    for places, before, counts in portion.windows(7):
        np.add.at(times, places[counts], 1)
        contexts += [(p, b) for p, b in zip(places[counts], before[counts])]
    assert (times == 1).all()
    assert all(portion.words.ids[b] == flat[p - 1] % language_model.BEGIN for p, b in contexts)


def test_base_scores_equal_plain_counts(spark, odd_docs):
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in odd_docs.collect()]
    learnt = Counter(w for i, words in rows if i is not None and i != 3 for w in words)
    n, kinds = learnt.total(), len(learnt)
    expected = sorted((len(w), sum(x in learnt for x in w), round(sum(math.log10((learnt[x] + 0.5) / (n + 0.5 * (kinds + 1))) for x in w), 6)) for _, w in rows)
    got = language_model.score_texts(odd_docs, F.col("doc_id") != 3).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {n}


def test_rare_words_are_joined_by_counts_and_one_number_for_each_kind(spark, odd_docs, monkeypatch):
    usual = language_model.score_texts(odd_docs, F.col("doc_id") != 3).collect()
    saved, save = [], language_model.save
    monkeypatch.setattr(language_model, "save", lambda df, **options: saved.append(df.dtypes) or save(df, **options))
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    got = language_model.score_texts(odd_docs, F.col("doc_id") != 3).collect()
    assert sum(kind.startswith("array") for _, kind in saved[-1]) == 2 + language_model.KINDS
    assert sorted((r.n_known, round(r.base_score, 6)) for r in got) == sorted((r.n_known, round(r.base_score, 6)) for r in usual)
    assert all(np.isfinite(r.score) and r.word_score <= r.score < 0 for r in got if r.n_known == r.n_tokens)


def test_spellings_of_all_continuations_sum_to_one(spark):
    words = language_model.count_words(_encode(spark, ["one two three two", None]), np.full((2, language_model.END + 1), 1 / (language_model.END + 1)))
    table = 10.0 ** language_model.learn_spelling(words).reshape(language_model.END + 1, -1)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-3)
    assert sum(r.n0 + r.n1 for r in words.collect()) == 6


def test_attention_predicts_the_next_word_from_those_before(spark):
    """Texts of one kind in which each word settles the next, made up for the test."""
    chance = random.Random(5)
    cycle = ["red", "blue", "green", "black", "white", "brown", "grey", "pink"]
    texts = [" ".join(cycle[(start + j) % 8] for j in range(100)) for start in chance.choices(range(8), k=2000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    held = [r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect() if r.doc_id % 5 == 1]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_prediction_gradient_equals_differences():
    chance = np.random.default_rng(0)
    shares = chance.dirichlet(np.ones(language_model.END + 1), language_model.KINDS)
    places = language_model.GROUPS * language_model.EACH
    model = language_model.Attention([w + 0.1 * chance.standard_normal(w.shape) for w in language_model.Attention.start(shares, chance.random(places)).weights])
    lengths = chance.integers(1, 5, 50)
    words = language_model.Words(chance.integers(0, language_model.END, lengths.sum()), np.cumsum(lengths) - lengths, lengths)
    shape = (3, language_model.WINDOW)
    before, at = chance.integers(0, 50, shape), chance.integers(0, places, shape)
    likely, counts = chance.random((*shape, language_model.KINDS + 1)) * [*[0.01] * language_model.KINDS, 1], np.ones(shape, bool)
    gradient = model.gradient(words, before, likely, counts, at)

    def value():
        x = words.vectors(model.weights[0])[before]
        chances, kept = model.forward(x)
        chances[:, :, -1] *= model.predict(model.near(x, kept[-1], np.arange(before.size)), at.ravel())[0].reshape(shape)
        return np.log((chances * likely).sum(axis=2)).mean()

    for w, g in zip(model.weights, gradient, strict=True):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[place] += 1e-5
        up = value()
        w[place] -= 2e-5
        assert abs((up - value()) / 2e-5 - g[place]) < 1e-5 + 1e-3 * abs(g[place])
        w[place] += 1e-5


def test_attention_gradient_equals_differences():
    chance = np.random.default_rng(0)
    shares = chance.dirichlet(np.ones(language_model.END + 1), language_model.KINDS)
    model = language_model.Attention([w.astype(np.float64) for w in language_model.Attention.start(shares).weights])
    lengths = chance.integers(1, 5, 50)
    words = language_model.Words(chance.integers(0, language_model.END, lengths.sum()), np.cumsum(lengths) - lengths, lengths)
    before = chance.integers(0, 50, (3, language_model.WINDOW))
    likely, counts = chance.random((3, language_model.WINDOW, language_model.KINDS)), np.ones((3, language_model.WINDOW), bool)
    gradient = model.gradient(words, before, likely, counts)

    def value():
        return np.log((model.forward(words.vectors(model.weights[0])[before])[0] * likely).sum(axis=2)).mean()

    for w, g in zip(model.weights, gradient, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-5
        up = value()
        w[at] -= 2e-5
        assert abs((up - value()) / 2e-5 - g[at]) < 1e-5 + 1e-3 * abs(g[at])
        w[at] += 1e-5
