"""The words of whole batches of texts as numbers, for work on arrays instead of on single words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text that one task works on at a time; a longer text is a block of its own.
BLOCK = 4_000_000


class Words(NamedTuple):
    """The words of some texts: text ``i`` has those from ``ends[i]`` to ``ends[i + 1]``; equal words have equal ``codes``."""

    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))


def blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[pa.Array]:
    """Consecutive texts of about ``size`` bytes together; at least one block, which is empty if there are no texts."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(upto // size)) + 1), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False))


def split_words(texts: pa.Array) -> Words:
    """The words of each text; none for NULL."""
    trimmed = pc.fill_null(pc.ascii_trim(texts, " \t\n\x0b\x0c\r"), "")
    found = pc.ascii_split_whitespace(trimmed)
    # A text without words splits into one empty string.
    flat, sizes = found.flatten(), pc.list_value_length(found).to_numpy(zero_copy_only=False)
    sizes = np.where(pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0, sizes)
    words = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    return Words(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary)
