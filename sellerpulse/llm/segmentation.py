"""Sampled segmentation of texts into vocabulary pieces, and lossless decoding.

All ways to cut a text into pieces form a lattice. A forward pass sums the
weight of every way to reach a character; a backward pass then draws one cut
after the other in proportion to those sums, so each segmentation comes up with
exactly its own probability. No piece crosses a line break or the start of a
run of spaces, so the lattice is summed once per distinct pre-token, and all
occurrences in a batch are drawn together. Draws are seeded by the row's key
and the place in the text: a rerun, a retry or another partitioning gives the
same pieces.

The vocabulary file ranks pieces by how early they were merged instead of
giving probabilities, so a piece of rank ``r`` weighs ``(r + 1) ** -sharpness``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.token_counts import PRE_TOKEN, SPACE, load_pieces
from sellerpulse.llm.words import mix

SHARPNESS = 1.0
# Python strings are decoded in runs of about this many characters.
CHUNK_CHARS = 1 << 20
# Letters of distinct pre-tokens whose pieces are looked up at once.
LOOKUP_LETTERS = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(64, _STEP))


def _code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)


class Vocabulary:
    """Pieces by text with their log weights, and the bytes every id stands for."""

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor, sharpness: float) -> None:
        self.ids: dict[str, int] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(pieces.get_piece_size()):
            text = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(text[3:-1], 16)] = i
                self.bytes.append(bytes([int(text[3:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.ids[text.replace(SPACE, " ")] = i
                self.bytes.append(text.replace(SPACE, " ").encode())
        self.longest = max(map(len, self.ids))
        self.weights = -sharpness * np.log(np.arange(1.0, len(self.bytes) + 1))
        letters, lengths = _code_points(self.ids), np.array([len(text) for text in self.ids])
        hashes = np.zeros(len(lengths), np.uint64)
        for back in range(self.longest):
            longer = lengths > back
            hashes[longer] += letters[(np.cumsum(lengths) - 1 - back)[longer]] * _POWERS[back]
        self.by_hash = pd.Index(hashes)
        self.hashed_ids = np.array([*self.ids.values(), -1], np.int64)

    def ending_at(self, letters: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that end at each letter and fit into its ``room``: letter, length and id, the longest first."""
        found = np.full((len(letters), self.longest), -1, np.int64)
        hashes = np.zeros(len(letters), np.uint64)
        at = np.arange(len(letters))
        for back in range(self.longest):
            at = at[room[at] > back]
            hashes[at] += letters[at - back] * _POWERS[back]
            found[at, self.longest - 1 - back] = self.hashed_ids[self.by_hash.get_indexer(hashes[at])]
        letter, column = np.nonzero(found >= 0)
        return letter, self.longest - column, found[letter, column]


@lru_cache(maxsize=1)
def vocabulary(model: bytes, sharpness: float) -> Vocabulary:
    """The vocabulary, parsed once per Python worker."""
    return Vocabulary(load_pieces(model), sharpness)


class Lattice:
    """Summed lattices of distinct pre-tokens.

    Nodes are character positions; ``node[w]`` is the first node of pre-token
    ``w`` and ``node[w + 1] - 1`` its last. The edges that end in a node lie
    together from ``first[node]`` on, with running shares that end in 1.
    """

    def __init__(self, words: list[str], known: Vocabulary) -> None:
        lengths = np.array([len(word) for word in words], np.int64)
        ends = np.cumsum(lengths)
        self.node = np.concatenate(([0], ends + np.arange(1, len(words) + 1)))
        letters = _code_points(words)
        owner = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(1, len(letters) + 1) - (ends - lengths)[owner]

        found = []
        cuts = np.unique(ends[np.searchsorted(ends, np.arange(0, len(letters), LOOKUP_LETTERS), "right") - 1]) if len(words) else ends
        cuts = np.unique(np.concatenate(([0], cuts[cuts < len(letters)], [len(letters)])))
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            letter, length, piece = known.ending_at(letters[low:high], place[low:high])
            found.append((letter + low, length, piece))
        letter, length, piece = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        # A character outside the vocabulary is spelled in bytes; beyond ASCII it stays a negative code point until then.
        spelled = np.ones(len(letters), bool)
        spelled[letter[length == 1]] = False
        spelled = np.flatnonzero(spelled)
        code = letters[spelled].astype(np.int64)
        code = np.where(code < 128, np.array(known.byte_ids)[np.minimum(code, 127)], -code)
        at = np.searchsorted(letter, spelled, "right")
        letter, length, self.piece = np.insert(letter, at, spelled), np.insert(length, at, 1), np.insert(piece, at, code)
        end = letter + owner[letter] + 1
        self.start = end - length
        self.first = np.searchsorted(end, np.arange(self.node[-1] + 1))
        weight = known.weights[np.where(self.piece < 0, len(known.weights) - 1, self.piece)]
        place = place[letter]

        # Forward pass over all pre-tokens at once, one character position after the other.
        by_place = np.argsort(place, kind="stable")
        steps = np.searchsorted(place[by_place], np.arange(1, int(lengths.max(initial=0)) + 2))
        reach = np.zeros(self.node[-1])
        total = np.zeros(len(end))
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            edges = by_place[low:high]
            total[edges] = reach[self.start[edges]] + weight[edges]
            ends = end[edges]
            heads = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
            reach[ends[heads]] = np.logaddexp.reduceat(total[edges], heads)
        share = np.cumsum(np.exp(total - reach[end]))
        before = np.concatenate(([0.0], share))[self.first[end]]
        self.share = share - before
        self.share[self.first[1:][np.diff(self.first) > 0] - 1] = 1.0

    def sample(self, occurrences: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation per occurrence of a pre-token: pieces in text order and how many each occurrence has."""
        node, root = self.node[occurrences + 1] - 1, self.node[occurrences]
        who, drawn = [], []
        active, state = np.arange(len(occurrences)), seeds
        while len(active):
            state = mix(state + _STEP)
            point = (state >> np.uint64(11)).astype(np.float64) * 2.0**-53
            edge = self.first[node]
            behind = np.flatnonzero(self.share[edge] <= point)
            while len(behind):
                edge[behind] += 1
                behind = behind[self.share[edge[behind]] <= point[behind]]
            who.append(active)
            drawn.append(self.piece[edge])
            node = self.start[edge]
            more = node > root
            active, state, node, root = active[more], state[more], node[more], root[more]
        if not who:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = np.bincount(np.concatenate(who), minlength=len(occurrences))
        stop = np.cumsum(sizes)
        pieces = np.empty(stop[-1], np.int64)
        for step, owner, piece in zip(count(1), who, drawn, strict=False):
            pieces[stop[owner] - step] = piece
        return pieces, sizes


def encode(texts: list[str], keys: np.ndarray, known: Vocabulary) -> list[np.ndarray]:
    """A sampled segmentation of every text as piece ids. Like the vocabulary's own encoding, it puts a space in front."""
    index: dict[str, int] = {}
    occurrences, sizes = [], []
    for text in texts:
        found = PRE_TOKEN.findall(" " + text) if text else []
        occurrences.extend([index.setdefault(word, len(index)) for word in found])
        sizes.append(len(found))
    sizes = np.array(sizes, np.int64)
    ends = np.cumsum(sizes)
    place = np.arange(len(occurrences)) - np.repeat(ends - sizes, sizes)
    seeds = mix(np.repeat(mix(keys.astype(np.int64).view(np.uint64) + _STEP), sizes) + place.astype(np.uint64))
    pieces, lengths = Lattice(list(index), known).sample(np.array(occurrences, np.int64), seeds)
    cuts = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], ends))]
    return [_spell(pieces[a:b], known) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _spell(pieces: np.ndarray, known: Vocabulary) -> np.ndarray:
    """Replace characters outside the vocabulary, given as negative code points, by the pieces of their bytes."""
    outside = np.flatnonzero(pieces < 0)
    if not len(outside):
        return pieces
    parts, done = [], 0
    for at in outside.tolist():
        parts.append(pieces[done:at])
        parts.append(np.array([known.byte_ids[b] for b in chr(-pieces[at]).encode()]))
        done = at + 1
    return np.concatenate([*parts, pieces[done:]])


def decode(pieces: np.ndarray | list[int], known: Vocabulary) -> str:
    """The text that ``pieces`` were cut from."""
    return b"".join(map(known.bytes.__getitem__, pieces)).decode()[1:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        sizes = np.cumsum(np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0), np.int64))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_CHARS, "right")))
            yield batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at)
            at = end


def sampled_pieces(docs: DataFrame, model_file: str, sharpness: float = SHARPNESS) -> DataFrame:
    """Per document, sampled piece ids: ``doc_id``, ``pieces``, ``n_pieces`` and ``lossless``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    ``lossless`` tells whether the pieces decode to the very same text. Null
    texts give null pieces, empty texts none; rows that share key and text get
    the same pieces, and a null key counts as 0.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model, sharpness)
        for ids, column in _chunks(batches):
            texts = column.to_pylist()
            found = encode([text or "" for text in texts], np.array(ids.fill_null(0)), known)
            lists = [None if text is None else pieces.astype(np.int32) for text, pieces in zip(texts, found, strict=True)]
            same = [None if text is None else decode(pieces.tolist(), known) == text for text, pieces in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(lists, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["doc_id", "pieces", "lossless"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, pieces array<int>, lossless boolean")
    return rows.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "lossless")
