"""Near-duplicate vectors, found by the random directions that they both lie close to."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolens.llm.components import connect
from foliolens.llm.tables import pack, save, unpack

#: Linked vectors have at least this cosine.
COSINE = 0.95

#: A direction joins a unit vector from each of so many blocks of coordinates.
BLOCKS = 2

#: In each independent set of directions, about so many lie close enough to a vector.
FILTERS = 6

#: There are at least so many sets, and as many as it takes to miss no more than this share of the links between random vectors.
SETS = 4
MISSED = 0.01

#: Vectors compared at once; a direction with more of them is dealt out to several tasks.
BATCH = 1024


class Directions:
    """``size`` to the power of ``BLOCKS`` directions in ``dims`` dimensions, and the vectors' way to those near them.

    The directions are all combinations of ``size`` random unit vectors in each
    block, so those near a vector are found from its products with the few
    vectors of the blocks. The same arguments always give the same directions,
    and each ``number`` gives others.
    """

    def __init__(self, dims: int, size: int, number: int) -> None:
        random = np.random.default_rng([dims, number])
        self.turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
        self.parts = np.array_split(np.arange(dims), min(BLOCKS, dims))
        self.first = number * size**BLOCKS
        self.words = [w / np.linalg.norm(w, axis=1, keepdims=True) for w in (random.standard_normal((size, len(p))) for p in self.parts)]
        trial = random.standard_normal((200, dims))
        halves = zip(*self._halves(trial / np.linalg.norm(trial, axis=1, keepdims=True)), strict=True)
        near = [np.sort(np.add.outer(np.sort(a)[-FILTERS:], np.sort(b)[-FILTERS:]), axis=None) for a, b in halves]
        self.least = float(np.mean([x[-min(FILTERS, len(x))] for x in near]))

    def _halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's products with all combinations over the first half of the blocks, and over the second."""
        turned = unit @ self.turn
        products = [turned[:, p] @ w.T for p, w in zip(self.parts, self.words, strict=True)]
        sums = [np.zeros((len(unit), 1)), np.zeros((len(unit), 1))]
        for i, x in enumerate(products):
            half = 2 * i // len(products)
            sums[half] = (sums[half][:, :, None] + x[:, None, :]).reshape(len(unit), -1)
        return sums[0], sums[1]

    def near(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each unit vector, the numbers of all directions whose product with it exceeds the common bound."""
        out = []
        for i in range(0, len(unit), 256):
            for a, b in zip(*self._halves(unit[i : i + 256]), strict=True):
                order = np.argsort(b)
                first = np.nonzero(a >= self.least - b[order[-1]])[0]
                fits = np.searchsorted(b[order], self.least - a[first])
                out.append(self.first + np.concatenate([np.int64(x) * len(b) + order[k:] for x, k in zip(first, fits, strict=True)] or [np.empty(0, np.int64)]))
        return out


def choose_directions(dims: int, size: int, cosine: float) -> list[Directions]:
    """As many sets of directions as find all but ``MISSED`` of the pairs that have just this cosine.

    The more directions a set has, the closer a vector must lie to one, and the more pairs share none. How many do is
    tried on random pairs.
    """
    sets = [Directions(dims, size, number) for number in range(SETS)]
    random = np.random.default_rng(dims)
    a, b = random.standard_normal((2, 1000, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    b = cosine * a + math.sqrt(max(0.0, 1 - cosine**2)) * b
    missed = np.mean([np.intersect1d(x, y).size == 0 for s in sets for x, y in zip(s.near(a), s.near(b), strict=True)])
    # Where hardly any pair is found, as in one dimension, more sets would not help.
    needed = math.ceil(math.log(MISSED) / math.log(missed)) if 0 < missed < 0.9 else SETS
    return sets + [Directions(dims, size, number) for number in range(SETS, needed)]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(rows: pd.DataFrame, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each direction in ``rows``: its linked vectors' ids, their lowest linked ids, and how many vectors each links with.

    Of the directions that two vectors share, only the lowest counts their link.
    """
    rows = rows.sort_values(["filter", "i", "j"], kind="stable")
    keys = rows[["filter", "i", "j"]].to_numpy()
    edges = [0, *(np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1).tolist(), len(rows)]
    ids, copies, block, filters = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy(), rows["filters"].to_numpy()
    lengths = rows["vector"].map(len).to_numpy()
    units = np.zeros((len(rows), lengths.max()))
    for n in np.unique(lengths):
        units[lengths == n, :n] = _unit(rows["vector"][lengths == n])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a < 2:
            continue
        linked = units[a:b] @ units[a:b].T >= cosine
        np.fill_diagonal(linked, False)
        if keys[a, 1] != keys[a, 2]:
            linked &= block[a:b, None] != block[None, a:b]
        if not linked.any():
            continue
        some = np.nonzero(linked.any(axis=1))[0]
        linked, at = linked[np.ix_(some, some)], some + a
        lower = [x[x < keys[a, 0]] for x in filters[at]]
        known, column = np.unique(np.concatenate(lower), return_inverse=True)
        shares = np.zeros((len(at), len(known)), dtype=np.float32)
        shares[np.repeat(np.arange(len(at)), [len(x) for x in lower]), column] = 1
        count = ((linked & (shares @ shares.T == 0)) * copies[at]).sum(axis=1)
        root = ids[at]
        while True:
            found = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (found == root).all():
                break
            root = found
        yield ids[at], root, count


def link_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to the rows of ``vec_id`` and ``embedding``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``. Vectors are compared if a random direction lies close to both. There are as
    many directions as find 99 % of the links of that cosine between random vectors, for
    tables of any size, and more of those above it; no link below it is reported. ``n_links`` counts the other vectors linked
    directly, and ``component_id`` is the smallest ``vec_id`` reachable over links,
    itself included; ``kept`` marks that one. Equal vectors are compared once. Vectors of
    different lengths are not linked, nor are rows without an id and vectors that
    are NULL, all zero, or hold NULLs or infinite values. Columns of the same names
    are replaced.
    """
    values = F.col("embedding")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("vec_id").isNotNull() & ~bad & F.exists(values, lambda x: x != 0)
    distinct = save(rows.where(sound).groupBy(values.alias("vector")).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n = distinct.count()
    # The directions grow with the vectors, so that about as many vectors lie close to each at any size.
    size = max(8, round((4 * n) ** (1 / BLOCKS)))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, list[Directions]] = {}
        for batch in batches:
            lengths = batch["vector"].map(len)
            for dims, part in batch.groupby(lengths):
                if dims not in known:
                    known[dims] = choose_directions(dims, size, cosine)
                near = [x.near(_unit(part["vector"])) for x in known[dims]]
                yield part.assign(filters=[np.concatenate(x) for x in zip(*near, strict=True)])

    kind = distinct.schema["vector"].dataType.simpleString()
    vectors = save(distinct.repartition("id").mapInPandas(decode, f"vector {kind}, id long, copies long, filters array<long>"))
    sizes = vectors.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
    sizes = save(sizes.select("filter", F.ceil(F.col("count") / BATCH).alias("blocks")))
    members = vectors.select("*", F.explode("filters").alias("filter")).join(sizes, "filter")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least("block", x).alias("i"), F.greatest("block", x).alias("j")))
    members = members.select("*", F.inline(pairs))
    tasks = max(8, n * SETS * FILTERS // (8 * BATCH))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": x, "root": y, "links": z}) for x, y, z in _compare(group, cosine)]
        return pd.concat(found) if found else pd.DataFrame({"id": [], "root": [], "links": []}, dtype="int64")

    links = save(members.groupBy(F.pmod(F.xxhash64("filter", "i", "j"), F.lit(tasks))).applyInPandas(compare, "id long, root long, links long"))
    roots = save(connect(links.select(F.col("id").alias("a"), F.col("root").alias("b"))))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    groups = save(groups.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root")))
    found = pack(rows, vec_id=F.col("vec_id"), key=F.when(sound, values)).join(groups, F.col("key") == F.col("vector"), "left")
    component = F.coalesce("root", "vec_id")
    return unpack(found, n_links=F.coalesce("links", F.lit(0)).cast("long"), component_id=component, kept=component.eqNullSafe(F.col("vec_id")))
