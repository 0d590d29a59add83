"""SentencePiece encoding by best-scoring segmentation, parallel within giant documents, and decoding."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolens.llm.tables import pack, save, unpack
from foliolens.llm.word_codes import blocks

MODEL = "piece_bpe_32k.model"

#: Texts of more characters are split into chunks of at most this size.
CHUNK = 50_000

#: Bytes of text that a task encodes at a time.
BLOCK = 2_000_000

#: Compressed bytes of each group of rows in the encoded table, which Spark reads and writes a group at a time.
ROW_GROUP = 4_000_000

#: Words whose pieces a task remembers at a time.
REMEMBERED = 250_000

#: Words of up to so many characters are segmented together, so many at a time.
SHORT, TOGETHER = 64, 20_000

#: A word with the spaces before it. No piece has a space behind another character, so none reaches into the next word.
WORD = re.compile(" +[^ ]*|[^ ]+")
WORD_START = re.compile("(?<=[^ ]) ")


class Pieces(dict):
    """A vocabulary with the ids of the best segmentation of each word met so far, as bytes.

    The model ranks its pieces by frequency. A piece's score is the logarithm of
    the chance that Zipf's law gives its rank, and a text's best segmentation is
    the one with the largest sum. Characters that are no piece are spelled as
    bytes, so every text can be restored.
    """

    def __init__(self, names: list[str], first_byte: int) -> None:
        super().__init__()
        self.first_byte = first_byte
        self.ids = {x: i for i, x in enumerate(names) if x}
        self.values = [x.encode() for x in names]
        self.values[first_byte : first_byte + 256] = [bytes([i]) for i in range(256)]
        self.scores = -np.log(np.arange(len(names)) + 1.0)
        # Scores are below 0; a 0 stands for a beginning of pieces that is none itself.
        self.known = {x[:n]: 0.0 for x in self.ids for n in range(1, len(x))} | {x: float(self.scores[i]) for x, i in self.ids.items()}
        self.reach = max(map(len, self.ids))
        # Beginnings by length and then alphabet: one's number is its place among the pairs of the number before its last character and this character.
        beginnings = sorted(self.known, key=lambda x: (len(x), x))
        number = {x: i for i, x in enumerate(["", *beginnings])}
        self.steps = np.array([number[x[:-1]] << 21 | ord(x[-1]) for x in beginnings])
        self.found = np.array([-1, *[self.ids.get(x, -1) for x in beginnings]], np.int32)

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        plain = [not (model.is_byte(i) or model.is_unknown(i) or model.is_control(i)) for i in range(n)]
        names = [model.id_to_piece(i).replace("▁", " ") if plain[i] else "" for i in range(n)]
        if any(WORD_START.search(x) for x in names):
            raise ValueError(f"{path} has pieces that reach over the end of a word")
        return cls(names, model.piece_to_id("<0x00>"))

    def search(self, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
        """The best score of each position that pieces beginning from ``start`` on and before ``stop`` reach, and where the last began."""
        best, last = [-math.inf] * (stop + self.reach + 1), [0] * (stop + self.reach + 1)
        best[start] = 0.0
        known, n = self.known.get, len(text)
        for i in range(start, stop):
            so_far = best[i]
            if so_far == -math.inf:
                continue
            for j in range(i + 1, min(n, i + self.reach) + 1):
                score = known(text[i:j])
                if j == i + 1 and not score:
                    score = float(self.scores[-1]) * len(text[i].encode())
                elif score is None:
                    break
                if score and so_far + score > best[j]:
                    best[j], last[j] = so_far + score, i
        return best, last

    def trace(self, text: str, last: list[int], start: int, end: int) -> list[int]:
        """The pieces of the best way from ``start`` to ``end``."""
        out: list[int] = []
        while end > start:
            piece = self.ids.get(text[last[end] : end])
            out += [piece] if piece is not None else [self.first_byte + x for x in reversed(text[last[end] : end].encode())]
            end = last[end]
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.trace(word, self.search(word, 0, len(word))[1], 0, len(word))
        self[word] = ids = array("i", found).tobytes()
        return ids

    def segment(self, words: list[str]) -> list[bytes]:
        """What :meth:`search` and :meth:`trace` find for each word, the longest first, by one pass over the characters of all words."""
        sizes = np.array([len(x) for x in words])
        longest, every = int(sizes[0]), np.arange(len(words))
        # How many words are longer than each number of characters; these come first.
        longer = np.searchsorted(-sizes, -np.arange(longest + 1)).tolist()
        letters = np.zeros((len(words), longest), np.int64)
        letters[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters = np.ascontiguousarray(letters.T)
        width = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)

        best = np.full((longest + 1, len(words)), -np.inf)
        last, piece = np.zeros(best.shape, np.int64), np.full(best.shape, -1, np.int32)
        best[0] = 0
        for i in range(longest):
            at, state = every[: longer[i]], np.zeros(longer[i], np.int64)
            for j in range(i + 1, min(longest, i + self.reach) + 1):
                n = np.searchsorted(at, longer[j - 1])
                at = at[:n]
                step = state[:n] << 21 | letters[j - 1, at]
                state = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                goes_on = self.steps[state] == step
                state += 1
                if j == i + 1:
                    ids = np.where(goes_on, self.found[state], -1)
                    ends, score = at, np.where(ids < 0, self.scores[-1] * width[i, at], self.scores[ids])
                    at, state = at[goes_on], state[goes_on]
                else:
                    at, state = at[goes_on], state[goes_on]
                    ids = self.found[state]
                    whole = ids >= 0
                    ends, ids = at[whole], ids[whole]
                    score = self.scores[ids]
                score = best[i, ends] + score
                better = score > best[j, ends]
                ends = ends[better]
                best[j, ends], last[j, ends], piece[j, ends] = score[better], i, ids[better]
                if not len(at):
                    break

        # From the words' ends back to their beginnings.
        passed, at, end = np.zeros(best.shape, bool), every, sizes
        while len(at):
            passed[end, at] = True
            end = last[end, at]
            at, end = at[end > 0], end[end > 0]
        word, end = np.nonzero(passed.T)
        ids = piece[end, word]
        spelled = ids < 0
        n = np.where(spelled, width[end - 1, word], 1)
        ids = np.repeat(ids, n)
        ids[ids < 0] = self.first_byte + np.frombuffer(letters[end - 1, word][spelled].astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32)
        cuts = (4 * np.cumsum(np.bincount(word, n, len(words)))).astype(np.int64).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; words that are new are segmented together."""
        words = [WORD.findall(x) for x in texts]
        new = set().union(*words).difference(self)
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = set().union(*words)
        short = sorted((x for x in new if len(x) <= SHORT), key=len, reverse=True)
        for i in range(0, len(short), TOGETHER):
            some = short[i : i + TOGETHER]
            self.update(zip(some, self.segment(some), strict=True))
        return [np.frombuffer(b"".join(map(self.__getitem__, x)), np.int32) for x in words]

    def middle(self, text: str, size: int) -> tuple[int, int]:
        """The first and last word start that every segmentation of a chunk passes; the chunk's ends if there is none."""
        starts = [m.start() for m in WORD_START.finditer(text, self.reach - 1, size + 1)]
        return (starts[0], starts[-1]) if starts else (size, size)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The best scores through a chunk, by how far a piece reaches into it and how far one reaches out of it.

        ``text`` is the chunk of ``size`` characters with what follows it, as far as
        a piece can reach.
        """
        first, end = self.middle(text, size)
        out = np.full((self.reach, self.reach), -np.inf)
        if first < size:
            inner = self.scores[self.encode(text[first:end])].sum()
            tail = np.array(self.search(text, end, size)[0][size : size + self.reach]) if end < size else np.array([0.0] + [-np.inf] * (self.reach - 1))
        for i in range(min(self.reach, size + 1)):
            head = self.search(text, i, first)[0]
            out[i] = head[first] + inner + tail if first < size else head[size : size + self.reach]
        return out

    def between(self, text: str, size: int, enter: int, leave: int) -> np.ndarray:
        """The pieces of the best way through a chunk that is entered and left as far in and out as given."""
        first, end = self.middle(text, size)
        if first >= size:
            return np.array(self.trace(text, self.search(text, enter, size)[1], enter, size + leave), np.int32)
        head = self.trace(text, self.search(text, enter, first)[1], enter, first)
        tail = self.trace(text, self.search(text, end, size)[1], end, size + leave)
        return np.concatenate([np.array(head, np.int32), self.encode(text[first:end]), np.array(tail, np.int32)])


def join_chunks(chunks: list[np.ndarray]) -> list[tuple[int, int]]:
    """How far the best segmentation reaches into and out of each chunk, from the chunks' transfer matrices in order.

    Matrices combine associatively: the best score from one boundary over the
    next to the one after is the largest sum over all ways to cross the middle.
    """
    upto = list(accumulate(chunks, lambda a, b: (a[:, :, None] + b[None]).max(axis=1)))
    ways, leave = [], 0
    for i in range(len(chunks) - 1, -1, -1):
        enter = int(np.argmax(upto[i - 1][0] + chunks[i][:, leave])) if i else 0
        ways.append((enter, leave))
        leave = enter
    return ways[::-1]


def load_pieces(path: str | None = None) -> Pieces:
    """The vocabulary in a SentencePiece model file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return Pieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def encode_batches(batches: Iterator[pa.Array], pieces: Pieces) -> Iterator[pa.Array]:
    """The ids of each text, NULL for NULL; a batch's texts are encoded ``BLOCK`` bytes at a time, so that a task needs little memory."""
    for batch in batches:
        for texts in blocks(batch, BLOCK):
            found = pieces.encode_all([x or "" for x in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]), mask=texts.is_null())


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The text that ``ids`` encode; NULL for NULL."""

    values = pa.array(pieces.values, pa.binary())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                some = batch.slice(i, 1000)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(some), 0).to_pylist()], dtype=np.int32)
                spelled = pa.ListArray.from_arrays(pa.array(ends), values.take(some.flatten()), mask=some.is_null())
                yield pc.utf8_slice_codeunits(pc.binary_join(spelled, b"").cast(pa.string()), 1)

    return decode(ids)


def _encode_giants(texts: DataFrame, pieces: Pieces, chunk: int) -> DataFrame:
    """``key`` and ``pieces`` for the ``key`` and ``text`` of documents that are split into chunks."""

    reach = pieces.reach

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                size = max(-(-len(text) // -(-len(text) // chunk)), reach)
                for i, at in enumerate(range(0, len(text), size)):
                    yield pd.DataFrame({"key": [key], "part": [i], "text": [text[at : at + size + reach - 1]], "size": [min(size, len(text) - at)]})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [pieces.transfer(text, size).ravel() for text, size in zip(batch["text"], batch["size"], strict=True)]
            yield batch[["key", "part"]].assign(matrix=matrices)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        ways = join_chunks([x.reshape(reach, reach) for x in group["matrix"]])
        return group[["key", "part"]].assign(enter=[x for x, _ in ways], leave=[x for _, x in ways])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [pieces.between(*x) for x in zip(batch["text"], batch["size"], batch["enter"], batch["leave"], strict=True)]
            yield batch[["key", "part"]].assign(pieces=ids)

    chunks = save(texts.mapInPandas(split, "key long, part int, text string, size int").repartition("key", "part"))
    ways = chunks.mapInPandas(measure, "key long, part int, matrix array<double>").groupBy("key").applyInPandas(choose, "key long, part int, enter int, leave int")
    parts = chunks.join(save(ways), ["key", "part"]).mapInPandas(trace, "key long, part int, pieces array<int>")
    return parts.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "pieces"))), lambda x: x["pieces"])).alias("pieces"))


def encode_texts(docs: DataFrame, pieces: Pieces, chunk: int = CHUNK) -> DataFrame:
    """Add ``pieces``, the ids of each text's best segmentation; an empty array for an empty text and NULL for NULL.

    A document of more than ``chunk`` characters is split. Each chunk yields a matrix
    of the best scores between its boundaries, these together decide where the
    best segmentation crosses the boundaries, and each chunk is then traced on
    its own. The result scores as high as that of the whole text. As usual for this kind of model,
    a space is put before each text, and decoding takes it away.
    """
    rows = pack(docs, text=F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(F.col("text")))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, pieces)

    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    small = rows.where(~giant).select("row", encode("text").alias("pieces"))
    giants = save(rows.where(giant).select(F.monotonically_increasing_id().alias("key"), "row", "text"))
    found = giants.select("key", "row").join(_encode_giants(giants.select("key", "text"), pieces, chunk), "key")
    return unpack(small.unionByName(found.select("row", "pieces")), pieces=F.col("pieces"))


def encode_and_restore(docs: DataFrame, pieces: Pieces, columns: list[str] | None = None, chunk: int = CHUNK) -> DataFrame:
    """The given columns of ``docs`` (all by default) with ``pieces`` and ``restored``, whether these decode to the whole text.

    The encoded table is saved and then decoded in a job of its own, so no task
    holds what both steps need. It is saved in small groups of rows, so that a task needs
    little memory for them and large files are shared between tasks. Texts are compared by their SHA-256 digests, as the
    saved table may not hold them. A NULL text is restored as NULL.
    """
    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), "text", F.sha2("text", 256).alias("digest"))
    encoded = save(encode_texts(rows, pieces, chunk).select("row", "digest", "pieces"), **{"parquet.block.size": str(ROW_GROUP)})
    return unpack(encoded, pieces=F.col("pieces"), restored=F.sha2(decode_pieces(F.col("pieces"), pieces), 256).eqNullSafe(F.col("digest")))
