"""A language model with causal self-attention, trained on a corpus and used to score its texts.

Attention reads the subword ids of the words before a word and predicts it, by a softmax over the
most frequent words and one place for all others. It also judges which of several kinds of
text the word stands in, and how far to trust each of these and its own prediction. Each kind has
its own count of every word, so what the model knows grows with the corpus. New words are spelled
subword by subword.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolens.llm.tables import save, unpack

RANKS = "byte_bpe_multi_50k.tiktoken"

#: The tokenizer's first so many subwords are used, so that a table of all pairs stays small; the id behind them ends a text or a word.
END = 2000

#: Marks a subword that begins a word.
BEGIN = 1 << 15

#: Kinds of text, told apart by how often their subwords occur.
KINDS = 4

#: Words in a context window, how far windows lie apart, and the length of the attention's vectors.
WINDOW, STEP, WIDTH = 32, 24, 8

#: The most frequent words are predicted one by one, in so many groups of so many places; the last place stands for all other words.
GROUPS, EACH = 32, 32

#: Words whose counts every task holds; the others' are joined.
FREQUENT = 100_000

#: Words whose subwords a task remembers at a time.
REMEMBERED = 200_000

#: How far a kind's own counts are trusted against those of all kinds together.
OWN = 0.9


class Subwords(dict):
    """The subword ids of each word met so far, as bytes; the word's letters A to Z must be in lower case."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.encoding = tiktoken.Encoding("subwords", pat_str=r"\s?\S+|\s+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("H", self.encoding.encode_ordinary(" " + word.decode()))
        ids[0] |= BEGIN
        self[word] = found = ids.tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of all words of a text, and of its end, which counts as a word."""
        return b"".join(map(self.__getitem__, (text or "").encode().lower().split())) + array("H", [END | BEGIN]).tobytes()


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """The first ``END`` subwords of a rank file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return {word: rank for word, rank in ranks.items() if rank < END}


def encode_subwords(texts: Column, ranks: dict[bytes, int]) -> Column:
    """The subword ids of each text, as the bytes of 16-bit numbers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        subwords = Subwords(ranks)
        for batch in batches:
            yield batch.map(subwords.encode)

    return encode(texts)


class Words:
    """Different words: their subword ids end to end, where each begins, and how many it has."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.starts, self.lengths = ids, starts, lengths

    @classmethod
    def read(cls, ids: np.ndarray) -> Words:
        starts = np.flatnonzero(ids >= BEGIN)
        return cls((ids & (BEGIN - 1)).astype(np.int64), starts, np.diff(starts, append=len(ids)))

    def take(self, chosen: np.ndarray) -> Words:
        lengths = self.lengths[chosen]
        starts = np.cumsum(lengths) - lengths
        return Words(self.ids[np.repeat(self.starts[chosen] - starts, lengths) + np.arange(lengths.sum())], starts, lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's ids, which no two words share."""
        codes = np.random.default_rng(1).integers(0, 2**64, END + 1, np.uint64)
        factors = np.cumprod(np.full(self.lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
        return np.add.reduceat(codes[self.ids] * factors[np.arange(len(self.ids)) - np.repeat(self.starts, self.lengths)], self.starts).view(np.int64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Which ids follow which inside the words, as numbers of pairs: up to each id, and from each word's last to its end."""
        before = np.concatenate([[END], self.ids[:-1]])
        before[self.starts] = END
        return before * (END + 1) + self.ids, self.ids[self.starts + self.lengths - 1] * (END + 1) + END

    def spell(self, table: np.ndarray) -> np.ndarray:
        """The log10 probability of each word's spelling."""
        inside, last = self.pairs()
        return np.add.reduceat(table[inside], self.starts) + table[last]

    def vectors(self, embedding: np.ndarray) -> np.ndarray:
        """The mean of each word's subword vectors."""
        word, out = np.repeat(np.arange(len(self.lengths)), self.lengths), np.empty((len(self.lengths), embedding.shape[1]), embedding.dtype)
        for i, column in enumerate(np.ascontiguousarray(embedding.T)):
            out[:, i] = np.bincount(word, column.take(self.ids), len(out)) / self.lengths
        return out


class Portion:
    """Some texts laid end to end: their different ``words`` with ``hashes``, which of these stands ``at`` each place, and the texts' ``lengths``."""

    def __init__(self, encoded: pd.Series) -> None:
        every = Words.read(np.frombuffer(b"".join(encoded), np.uint16))
        sizes = np.cumsum([len(x) // 2 for x in encoded])
        self.lengths = np.diff(np.searchsorted(every.starts, sizes), prepend=0)
        self.hashes, first, self.at = np.unique(every.hashes(), return_index=True, return_inverse=True)
        self.words = every.take(first)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def split(cls, encoded: pd.Series, size: int = 200) -> Iterator[Portion]:
        return (cls(encoded[i : i + size]) for i in range(0, len(encoded), size))

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of context windows: their places, the words before these, and which places count.

        A text's windows overlap, and each but the first scores only what the one before did not reach.
        """
        each = 1 + np.maximum(0, -(-(self.lengths - WINDOW) // STEP))
        number = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        starts, ends = np.repeat(self.starts, each) + STEP * number, np.repeat(self.starts + self.lengths, each)
        # Each text is preceded by an end: that of the text before, or of the last one.
        before = np.roll(self.at, 1)
        for i in range(0, len(starts), size):
            places = starts[i : i + size, None] + np.arange(WINDOW)
            counts = (places < ends[i : i + size, None]) & ((number[i : i + size, None] == 0) | (np.arange(WINDOW) >= WINDOW - STEP))
            places = np.minimum(places, len(before) - 1)
            yield places, before[places], counts


def row_sums(x: np.ndarray) -> np.ndarray:
    """The sum of each row, as a column; for short rows a product is much faster than ``sum``."""
    return x @ np.ones((x.shape[-1], 1), x.dtype)


def softmax(x: np.ndarray) -> np.ndarray:
    """The chances in each row of scores, in place."""
    np.exp(np.clip(x, -40, 40, out=x), out=x)
    x /= row_sums(x)
    return x


class Attention:
    """One head of causal self-attention that predicts words, and weighs this against what the kinds of text tell at each position."""

    MASK = np.tril(np.ones((WINDOW, WINDOW), np.float32))
    APART = np.maximum(np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW)), 0)

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def start(cls, shares: np.ndarray, common: np.ndarray | None = None) -> Attention:
        """Attention that looks at all words before alike, and takes from each how typical it is of the kinds.

        It predicts words if given how ``common`` each place is, and at first by that alone.
        """
        random = np.random.default_rng(0)
        typical = np.log(shares) - np.log(shares).mean(axis=0)
        embedding = np.concatenate([typical.T, random.standard_normal((END + 1, WIDTH - len(shares)))], axis=1)
        query, key = 0.1 * random.standard_normal((2, WIDTH, WIDTH))
        out = 4 * np.eye(WIDTH, len(shares) + (common is not None))
        out[len(shares) :] = 0
        weights = [embedding, query, key, np.eye(WIDTH), out, np.zeros(out.shape[1]), np.zeros(WINDOW)]
        if common is not None:
            places = (common + 0.1).reshape(GROUPS, EACH) / (common + 0.1).sum()
            weights += [np.zeros((2 * WIDTH + 1, GROUPS)), np.zeros((GROUPS, 2 * WIDTH + 1, EACH))]
            # What counts by itself, whatever the words before.
            weights[-2][-1], weights[-1][:, -1] = np.log(places.sum(axis=1)), np.log(places)
        return cls([x.astype(np.float32) for x in weights])

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """How far to trust each kind, and last the own prediction, at each position, from the vectors of the words before it in each window; and what the gradient needs."""
        _, query, key, value, out, bias, distance = self.weights[:7]
        # One product for all windows is much faster than one for each.
        flat = x.reshape(-1, WIDTH)
        q, k, v = flat @ query, flat @ key, flat @ np.pad(value, ((0, 0), (0, 1)))
        # With vectors this short no product overflows.
        q, k = (np.clip(y, -3, 3, out=y).reshape(x.shape) for y in (q, k))
        # The last column sums up the weights.
        v[:, -1] = 1
        v = v.reshape(*x.shape[:2], -1)
        a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        np.exp(a, out=a)
        a *= self.MASK * np.exp(np.clip(distance, -5, 5))[self.APART]
        seen = (a @ v).reshape(len(flat), -1)
        total = seen[:, -1:]
        seen = seen[:, :-1] / total
        return softmax(seen @ out + bias).reshape(*x.shape[:2], -1), (q, k, v, a, total, seen)

    @staticmethod
    def near(x: np.ndarray, seen: np.ndarray, here: np.ndarray) -> np.ndarray:
        """What predicts the words ``here``: the vector of the word before each, what attention has seen, and a one."""
        out = np.ones((len(here), 2 * WIDTH + 1), x.dtype)
        out[:, :WIDTH], out[:, WIDTH:-1] = (y.reshape(-1, WIDTH).take(here, axis=0) for y in (x, seen))
        return out

    def predict(self, near: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The chance of the place that each word stands ``at``, from what is ``near`` it; and what the gradient needs.

        A softmax chooses the group and another one the place in it, so not every place is computed.
        """
        groups, places = self.weights[7:]
        # Small numbers are sorted much faster.
        order = np.argsort((at // EACH).astype(np.int16), kind="stable")
        near, at = near.take(order, axis=0), at.take(order)
        cuts = np.searchsorted(at // EACH, np.arange(GROUPS + 1)).tolist()
        first, second = near @ groups, np.empty((len(at), EACH), near.dtype)
        for a, b, w in zip(cuts, cuts[1:], places, strict=False):
            np.matmul(near[a:b], w, out=second[a:b])
        rows, found, kept = np.arange(len(at)), np.ones(len(at), near.dtype), []
        for scores, right in ((first, rows * GROUPS + at // EACH), (second, rows * EACH + at % EACH)):
            np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
            total = row_sums(scores)[:, 0]
            found *= scores.ravel().take(right) / total
            kept.append((scores, right, total))
        out = np.empty_like(found)
        out[order] = found
        return out, (order, near, cuts, kept)

    def correct(self, amount: np.ndarray, kept: tuple) -> tuple[np.ndarray, list[np.ndarray]]:
        """The gradient of the logarithms of what :meth:`predict` found, each times an ``amount``: by its vectors and by its weights."""
        order, near, cuts, softmaxes = kept
        groups, places = self.weights[7:]
        amount = amount.take(order)
        for scores, right, total in softmaxes:
            scores *= (-amount / total)[:, None]
            scores.reshape(-1)[right] += amount
        first, second = softmaxes[0][0], softmaxes[1][0]
        d_near, d_places = first @ groups.T, np.empty_like(places)
        for a, b, w, d in zip(cuts, cuts[1:], places, d_places, strict=False):
            np.matmul(near[a:b].T, second[a:b], out=d)
            d_near[a:b] += second[a:b] @ w.T
        out = np.empty_like(d_near)
        out[order] = d_near
        return out, [near.T @ first, d_places]

    def gradient(self, words: Words, before: np.ndarray, likely: np.ndarray, counts: np.ndarray, at: np.ndarray | None = None) -> list[np.ndarray]:
        """The gradient of the mean log probability, given each kind's probability of the word at each position that counts.

        If words are predicted, ``at`` tells each one's place, and the last of ``likely`` its share in that.
        """
        embedding, query, key, value, out = self.weights[:5]
        met = np.zeros(len(words.lengths), bool)
        met[before] = True
        place = (np.cumsum(met) - 1).take(before.ravel())
        words = words.take(np.flatnonzero(met))
        x = words.vectors(embedding).take(place, axis=0).reshape(*before.shape, WIDTH)
        chances, (q, k, v, a, total, seen) = self.forward(x)
        # Only positions that count have a gradient of their own.
        here = np.flatnonzero(counts)
        chances, likely = (y.reshape(-1, y.shape[2]).take(here, axis=0) for y in (chances, likely))
        right = chances * likely
        if at is not None:
            found, kept = self.predict(self.near(x, seen, here), at.ravel().take(here))
            right[:, -1] *= found
        right /= row_sums(right)
        each = 1 / max(len(here), 1)
        d_out = (right - chances) * chances.dtype.type(each)
        by_kind = [seen.take(here, axis=0).T @ d_out, d_out.sum(axis=0)]
        d_here, more = d_out @ out.T, []
        if at is not None:
            d_near, more = self.correct(right[:, -1] * right.dtype.type(each), kept)
            d_here += d_near[:, WIDTH:-1]
        # By what attention has seen, and last by the sum of its weights.
        d_seen = np.zeros((len(seen), WIDTH + 1), x.dtype)
        d_seen[here, :-1] = d_here
        d_seen[:, -1:] = -row_sums(d_seen[:, :-1] * seen)
        d_seen /= total
        d_seen = d_seen.reshape(v.shape)
        d_a = d_seen @ np.ascontiguousarray(v.transpose(0, 2, 1))
        d_a *= a
        d_q, d_k, d_v = (y.reshape(len(seen), -1) for y in (d_a @ k, d_a.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_seen))
        d_v = d_v[:, :-1]
        d_x = d_q @ query.T + d_k @ key.T + d_v @ value.T
        if at is not None:
            d_x[here] += d_near[:, :WIDTH]
        d_embedding = np.empty_like(embedding)
        for i in range(WIDTH):
            mean = np.bincount(place, d_x[:, i], len(words.lengths)) / words.lengths
            d_embedding[:, i] = np.bincount(words.ids, np.repeat(mean, words.lengths), END + 1)
        flat = x.reshape(-1, WIDTH).T
        d_distance = np.bincount(self.APART.ravel(), d_a.sum(axis=0).ravel(), WINDOW)
        return [d_embedding, *[flat @ d for d in (d_q, d_k, d_v)], *by_kind, d_distance, *more]

    def train(self, portion: Portion, likely: np.ndarray, known: np.ndarray, state: list[np.ndarray], at: np.ndarray | None = None, rate: float = 0.01) -> int:
        """Improve the weights on texts, given the kinds' probabilities of their words that are ``known``; returns the number of steps."""
        steps = 0
        for places, before, counts in portion.windows(128):
            now = portion.at.take(places)
            found = self.gradient(portion.words, before, likely.take(now, axis=0), counts & known.take(now), None if at is None else at.take(now))
            for w, m, g in zip(self.weights, state, found, strict=True):
                m *= 0.95
                m += 0.05 * g * g
                w += rate * g / (np.sqrt(m) + 1e-5)
            steps += 1
        return steps

    def chances(self, portion: Portion, at: np.ndarray) -> np.ndarray:
        """How far to trust each kind at each place of the texts, and last the chance that attention gives the word's place in the vocabulary."""
        vectors = portion.words.vectors(self.weights[0])
        out = np.empty((len(portion.at), len(self.weights[5])), np.float32)
        for places, before, counts in portion.windows(128):
            x = vectors.take(before, axis=0)
            chances, kept = self.forward(x)
            here = np.flatnonzero(counts)
            chances, now = chances.reshape(-1, chances.shape[2]).take(here, axis=0), places.ravel().take(here)
            chances[:, -1] *= self.predict(self.near(x, kept[-1], here), at.take(portion.at.take(now)))[0]
            out[now] = chances
        return out


def find(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the sorted ``known`` ones, and whether it does."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def find_places(at: np.ndarray, frequent: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place in the vocabulary of each word, given where the ``frequent`` ones stand in the list of ``places``."""
    out = np.full(len(at), GROUPS * EACH - 1)
    out[frequent] = places[at[frequent]]
    return out


def choose_places(hashes: np.ndarray, n: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """A place in the vocabulary for each word that occurs ``n`` times, and how often each place occurs among ``total`` words."""
    top = np.lexsort((hashes, -n))[: GROUPS * EACH - 1]
    places, common = np.full(len(n), GROUPS * EACH - 1), np.zeros(GROUPS * EACH)
    # Neighbours in rank go to different groups, so all groups are about as common.
    places[top] = np.arange(len(top)) % GROUPS * EACH + np.arange(len(top)) // GROUPS
    common[places[top]] = n[top]
    common[-1] = total - n[top].sum()
    return places, common


def choose_kinds(encoded: pd.Series, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each text, by the kinds' ``logs`` of how common each id is; and how often each id occurs in each text."""
    lengths = np.array([len(x) // 2 for x in encoded])
    ids = np.frombuffer(b"".join(encoded), np.uint16) & (BEGIN - 1)
    cells = np.repeat(np.arange(len(lengths)) * len(logs), lengths) + ids
    counts = np.bincount(cells, minlength=len(lengths) * len(logs)).reshape(-1, len(logs)).astype(np.float64)
    return (counts @ logs).argmax(axis=1), counts


def count_kinds(encoded: DataFrame, shares: np.ndarray) -> np.ndarray:
    """How often each id occurs in the texts of each kind; each text is of the kind whose ``shares`` fit it best."""
    logs = np.log(shares).T

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(shares.shape)
        for batch in batches:
            for i in range(0, len(batch), 200):
                kind, found = choose_kinds(batch["ids"][i : i + 200], logs)
                counts += np.eye(len(shares))[kind].T @ found
        yield pd.DataFrame({"cell": np.arange(counts.size), "n": counts.ravel().astype(np.int64)})

    found = encoded.select("ids").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(shares.size)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(shares.shape)


def find_kinds(encoded: DataFrame, kinds: int = KINDS, rounds: int = 15) -> np.ndarray:
    """Sort all texts, given by their ``ids``, into kinds of similar ones; returns each kind's shares of the ids.

    All texts start as one kind. Kinds are split by a slight random change of their shares, and
    then follow the texts that fit them best, until few ids change their kind. Only the
    kinds' counts are collected.
    """
    random = np.random.default_rng(0)
    overall = count_kinds(encoded, np.full((1, END + 1), 1 / (END + 1)))[0] + 0.1
    overall /= overall.sum()
    shares = overall[None]
    while len(shares) < kinds:
        change = np.exp(0.1 * random.standard_normal(shares.shape))
        shares = np.concatenate([shares * change, shares / change])[:kinds]
        shares /= shares.sum(axis=1, keepdims=True)
        before = np.zeros(shares.shape)
        for _ in range(rounds):
            counts = count_kinds(encoded, shares)
            shares = counts + 50 * overall
            shares /= shares.sum(axis=1, keepdims=True)
            if np.abs(counts - before).sum() <= counts.sum() / 100:
                break
            before = counts
    return shares


def count_words(encoded: DataFrame, shares: np.ndarray) -> DataFrame:
    """Each different ``word``, a hash, with its ``ids`` and how often it occurs in each kind of text: ``n0``, ``n1`` and so on."""
    logs, names = np.log(shares).T, [f"n{k}" for k in range(len(shares))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 400):
                texts = batch["ids"][i : i + 400]
                found, kind = Portion(texts), choose_kinds(texts, logs)[0]
                cells = found.at * len(names) + np.repeat(kind, found.lengths)
                n = np.bincount(cells, minlength=len(found.hashes) * len(names)).reshape(-1, len(names))
                ids, ends = found.words.ids.astype(np.uint16).tobytes(), 2 * (found.words.starts + found.words.lengths)
                spelled = [ids[a:b] for a, b in zip((2 * found.words.starts).tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame({"word": found.hashes, "ids": spelled} | {x: n[:, k] for k, x in enumerate(names)})

    counted = encoded.select("ids").mapInPandas(count, "word long, ids binary, " + ", ".join(f"{x} long" for x in names))
    return counted.groupBy("word", "ids").agg(*[F.sum(x).alias(x) for x in names])


def learn_spelling(words: DataFrame) -> np.ndarray:
    """The log10 probability of each id after each other one in a word, by how many different words have the pair.

    Rare pairs lean on how common the second id is.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = np.array([len(x) // 2 for x in batch["ids"]])
            if len(lengths):
                every = Words(np.frombuffer(b"".join(batch["ids"]), np.uint16).astype(np.int64), np.cumsum(lengths) - lengths, lengths)
                pairs, n = np.unique(np.concatenate(every.pairs()), return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    found = words.select("ids").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((END + 1) ** 2, np.float32)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    table = table.reshape(END + 1, END + 1)
    common = table.sum(axis=0) + np.float32(0.1)
    table += 5 * common / common.sum()
    table /= table.sum(axis=1, keepdims=True)
    return np.log10(table, out=table).ravel()


def train_attention(encoded: DataFrame, shares: np.ndarray, known: Broadcast, common: np.ndarray | None = None, rounds: int = 2) -> list[np.ndarray]:
    """The weights of attention trained on all windows of every text, given by its ``ids``.

    Each frequent word is predicted, by its place in the vocabulary if these are given with how ``common``
    they are; the others only serve as context. In each round
    every task trains on its own texts, and the tasks' weights are averaged. What is
    collected has the size of the weights, whatever the number of tasks.
    """
    weights = Attention.start(shares, common).weights
    for _ in range(rounds):

        def improve(batches: Iterator[pd.DataFrame], weights: list[np.ndarray] = weights) -> Iterator[pd.DataFrame]:
            own, steps = Attention([w.copy() for w in weights]), 0
            state = [np.full_like(w, 1e-4) for w in weights]
            hashes, likely = known.value[:2]
            for batch in batches:
                for portion in Portion.split(batch["ids"]):
                    at, frequent = find(portion.hashes, hashes)
                    chances = np.ones((len(at), likely.shape[1]), np.float32)
                    chances[frequent] = likely[at[frequent]]
                    steps += own.train(portion, chances, frequent, state, None if common is None else find_places(at, frequent, known.value[2]))
            yield pd.DataFrame({"steps": [steps], "weights": [np.concatenate([w.ravel() for w in own.weights])]})

        trained = encoded.select("ids").mapInPandas(improve, "steps long, weights array<float>").where("steps > 0")
        mean = trained.select("steps", F.posexplode("weights").alias("i", "w")).groupBy("i").agg((F.sum(F.col("w") * F.col("steps")) / F.sum("steps")).alias("w")).toPandas()
        if len(mean):
            flat = mean.sort_values("i")["w"].to_numpy(np.float32)
            parts = np.split(flat, np.cumsum([w.size for w in weights])[:-1])
            weights = [x.reshape(w.shape) for x, w in zip(parts, weights, strict=True)]
    return weights


def score_texts(docs: DataFrame, training: Column, columns: list[str] | None = None, path: str | None = None) -> DataFrame:
    """The given columns of ``docs`` (all by default) with each text's log10 probability ``score``.

    The model learns from the rows where ``training`` holds. A word's probability is what attention
    predicts, mixed with that of the kinds of text which it expects there, and a new word's is the chance of
    any new word times that of its spelling. ``base_score`` is what
    single words' frequencies in these rows give: with half a count added to
    each word and to one unknown word, which stands for all. ``word_score`` is the model's
    probability where one unknown word stands for all too, so these two compare like with like. ``n_tokens`` counts the words and the end of the text,
    ``n_known`` those met in training, and ``train_tokens`` all in the training texts. A NULL text
    counts as empty, and a NULL in ``training`` as false. Without training rows every word is
    unknown. Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    kept = F.struct(*(columns or docs.columns)).alias("row")
    encoded = save(docs.select(kept, F.coalesce(training, F.lit(False)).alias("training"), encode_subwords(F.col("text"), load_ranks(path)).alias("ids")), compression="zstd")
    learnt = encoded.where("training")
    shares = find_kinds(learnt)
    counted = save(count_words(learnt, shares))
    names = [f"n{k}" for k in range(len(shares))]
    n = sum(F.col(x) for x in names)
    *sizes, distinct, once = counted.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in names], F.count("*"), F.count_if(n == 1)).first()
    total = sum(sizes)
    whole = math.log10(total + 0.5 * (distinct + 1))
    # As many words will be new as have occurred once.
    new = (once + 1) / (total + 1)
    likely = [(1 - new) * (OWN * F.col(x) / max(size, 1) + (1 - OWN) * n / max(total, 1)) for x, size in zip(names, sizes, strict=True)]
    chances = [f"p{k}" for k in range(len(shares))]
    words = counted.select("word", n.alias("n"), (F.log10(n + 0.5) - whole).alias("base"), *[p.alias(x) for p, x in zip(likely, chances, strict=True)])

    # The most frequent words, as many as fit; the others' counts are joined.
    falling = Window.orderBy(F.desc("n"))
    least = words.groupBy("n").count().select("n", F.sum("count").over(falling).alias("words")).where(F.col("words") <= FREQUENT).agg(F.min("n")).first()[0]
    frequent = words.where(F.col("n") >= F.lit(least)).select("word", "n", "base", *chances).orderBy("word").toArrow()
    places, common = choose_places(frequent["word"].to_numpy(), frequent["n"].to_numpy(), total)
    # Each word's share in its place is the last of its probabilities.
    shares_in_place = (1 - new) * frequent["n"].to_numpy() / np.maximum(common[places], 1)
    table = np.stack([*[frequent[x].to_numpy() for x in chances], shares_in_place], axis=1).astype(np.float32)
    # Of the other words' probabilities, what one occurrence in each kind adds where a kind, or last the own prediction, is trusted alone.
    each = np.diag(OWN / np.maximum(sizes, 1.0)) + (1 - OWN) / max(total, 1)
    each = (1 - new) * np.concatenate([each, np.full((1, len(sizes)), 1 / max(float(common[-1]), 1.0))])
    # Plain arrays, as the executors may not know this module.
    known = spark.sparkContext.broadcast((frequent["word"].to_numpy(), table, places, frequent["base"].to_numpy()))
    spelling = spark.sparkContext.broadcast(learn_spelling(counted))
    weights = train_attention(learnt, shares, known, common)

    adds = [f"a{k}" for k in range(len(shares))]
    lists = ["word", "spelled", *adds]

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, known double, word array<long>, spelled array<float>, " + ", ".join(f"{x} array<float>" for x in adds))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        attention, (hashes, likely, places, base) = Attention(weights), known.value
        for batch in batches:
            for portion in Portion.split(batch):
                at, found = find(portion.hashes, hashes)
                spelled = portion.words.spell(spelling.value) + math.log10(new)
                expected, here = attention.chances(portion, find_places(at, found, places)), found[portion.at]
                rare, usual = np.flatnonzero(~here), portion.at[here]
                logs = np.zeros((4, len(here)))
                logs[0, here] = 1
                if len(usual):
                    logs[1, here] = base[at[usual]]
                    chance = (expected[here] * likely[at[usual]]).sum(axis=1)
                    logs[2:, here] = np.log10([chance + 10.0 ** spelled[usual], chance])
                sums = np.add.reduceat(logs, portion.starts, axis=1)
                cuts = np.searchsorted(rare, portion.starts[1:])
                others = [portion.hashes[portion.at[rare]], spelled[portion.at[rare]], *(expected[rare] @ each).astype(np.float32).T]
                columns = [portion.lengths, sums[0].astype(np.int64), *sums[1:], *[np.split(x, cuts) for x in others]]
                yield pd.DataFrame(dict(zip(["n_tokens", "n_known", "base", "score", "known", *lists], columns, strict=True)))

    rows = save(encoded.select("row", F.monotonically_increasing_id().alias("key"), score("ids").alias("found")).select("row", "key", "found.*"), compression="zstd")
    others = rows.select("key", F.inline(F.arrays_zip(*lists))).toDF("key", *lists)
    others = others.join(counted.drop("ids"), "word", "left")
    expected = sum(F.col(a) * F.col(x) for a, x in zip(adds, names, strict=True))
    met = n.isNotNull()
    others = others.groupBy("key").agg(
        F.count(n).alias("more_known"),
        F.sum(F.log10(F.coalesce(n, F.lit(0)) + 0.5) - whole).alias("more_base"),
        F.sum(F.when(met, F.log10(expected + F.pow(F.lit(10.0), "spelled"))).otherwise(F.col("spelled").cast("double"))).alias("more"),
        F.sum(F.when(met, F.log10(expected)).otherwise(math.log10(new))).alias("more_words"),
    )
    return unpack(
        rows.drop(*lists).join(others, "key", "left"),
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_known") + F.coalesce("more_known", F.lit(0)),
        train_tokens=F.lit(total).cast("long"),
        base_score=F.col("base") + F.coalesce("more_base", F.lit(0.0)),
        score=F.col("score") + F.coalesce("more", F.lit(0.0)),
        word_score=F.col("known") + F.coalesce("more_words", F.lit(0.0)),
    )
