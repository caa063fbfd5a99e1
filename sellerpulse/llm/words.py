"""Words of many texts at once, as hashes and byte positions in NumPy arrays.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased. Texts are read straight from Arrow's character buffer, in
pieces of bounded size, so a batch costs a few array passes and no Python
string per word. Equal words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PIECE_TEXTS = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
_FOLDED = np.where(_WORD_BYTE, [b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], 0).astype(np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_strings(texts: pa.Array) -> pa.Array:
    """The same texts with 64-bit offsets and nulls as empty texts."""
    return texts.cast(pa.large_string()).fill_null("")


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of at most ``PIECE_TEXTS`` whole texts and ``limit`` bytes (or one longer text): first index, bytes, text bounds."""
    texts = as_strings(texts)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        end = min(end, at + PIECE_TEXTS)
        yield at, chars[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def words(texts: pa.Array) -> Iterator[Words]:
    """The words of every text, piece by piece and in order; null texts have none."""
    for first, chars, bounds in pieces(texts):
        folded = _FOLDED[chars]
        inside = folded > 0
        edge = np.zeros(len(chars) + 1, bool)
        edge[bounds] = True
        before = np.concatenate(([False], inside))[:-1] & ~edge[:-1]
        after = np.concatenate((inside, [False]))[1:] & ~edge[1:]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        size = 1 << max(20, int(len(chars)).bit_length())
        power, inverse = _powers(size)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(folded * power[: len(chars)], dtype=np.uint64)))
        hashes = mix((total[ends] - total[starts]) * inverse[starts]) | np.uint64(1)
        yield Words(first, hashes, np.searchsorted(starts, bounds))
