"""Find benchmark passages inside training texts with suffix arrays.

Every batch of training texts is a shard with its own suffix array over words.
All suffixes of the benchmark items are binary-searched in it: the range they
span holds every place where a window of consecutive item words occurs
verbatim, and each place is then extended to its longest match. Nothing of the
training texts is shuffled. The benchmark lies in the shared folder in blocks of
bounded size, which every task reads one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.llm.words import Words, words

WINDOW = 10
BLOCK_BYTES = 32 << 20
# Stands for a missing item id within tasks.
NO_ID = np.iinfo(np.int64).min

MATCHES = "doc_id long, n_words long, matches array<struct<start:long, length:long, item_id:long, item_start:long>>"


class Suffixes(NamedTuple):
    """Every suffix of some benchmark items: search key, item, place in it, words to match, and all item words."""

    keys: np.ndarray
    item: np.ndarray
    start: np.ndarray
    need: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def _keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Byte strings that sort like the first ``window`` words of each suffix; words past the text's end are zero."""
    at = starts[:, None] + np.arange(window)
    inside = at < ends[:, None]
    table = np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0)) if len(hashes) else np.zeros(at.shape, np.uint64)
    return np.ascontiguousarray(table.astype(">u8")).view(f"S{8 * window}").ravel()


def benchmark_suffixes(item_ids: list[int | None], texts: list[str | None], window: int = WINDOW) -> Suffixes:
    """All suffixes of the items that hold a whole window; an item of fewer words is one window by itself."""
    parts = list(words(pa.array(texts, pa.string())))
    hashes = np.concatenate([p.hashes for p in parts]) if parts else np.zeros(0, np.uint64)
    counts = np.concatenate([np.diff(p.bounds) for p in parts]) if parts else np.zeros(0, np.int64)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    need = np.minimum(counts, window)
    owner = np.repeat(np.arange(len(counts)), np.where(counts > 0, counts - need + 1, 0))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    starts = bounds[owner] + place
    keys = _keys(hashes, starts, bounds[owner + 1], window)
    numbers = np.array([NO_ID if i is None else i for i in item_ids], np.int64)
    return Suffixes(keys, numbers[owner], place, need[owner], hashes, np.stack((starts, bounds[owner + 1]), 1))


def longest_matches(hashes: np.ndarray, bounds: np.ndarray, items: Suffixes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Longest verbatim matches of benchmark suffixes in a shard: text, start word, length and suffix number.

    A match that only continues one word later what an earlier match already
    covers is left out, so a copied passage appears once, at its full length.
    """
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    # A training suffix can only match if its first word starts some benchmark suffix.
    openings = np.unique(items.words[items.bounds[:, 0]])
    slot = np.minimum(np.searchsorted(openings, hashes), len(openings) - 1)
    starts = np.flatnonzero(openings[slot] == hashes)
    if len(starts) and items.need.min() > 1:
        pairs = np.unique(items.words[items.bounds[:, 0]] * np.uint64(3) + items.words[items.bounds[:, 0] + 1])
        starts = starts[starts + 1 < text_end[starts]]
        own = hashes[starts] * np.uint64(3) + hashes[starts + 1]
        starts = starts[pairs[np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)] == own]
    keys = _keys(hashes, starts, text_end[starts], window)
    order = np.argsort(keys, kind="stable")
    keys, suffix_array = keys[order], starts[order]

    low = np.searchsorted(keys, items.keys, "left")
    high = np.searchsorted(keys, items.keys, "right")
    for i in np.flatnonzero(items.need < window):
        high[i] = np.searchsorted(keys, items.keys[i].ljust(8 * items.need[i], b"\0") + b"\xff" * (8 * (window - items.need[i])), "right")
    found = np.repeat(np.arange(len(low)), high - low)
    place = suffix_array[np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]]

    begin, end = items.bounds[found, 0], items.bounds[found, 1]
    same_before = (items.start[found] > 0) & (place > 0)
    same_before[same_before] = items.words[begin[same_before] - 1] == hashes[place[same_before] - 1]
    same_before &= np.isin(place, bounds, invert=True)
    found, place, begin, end = (x[~same_before] for x in (found, place, begin, end))
    length = items.need[found].copy()
    growing = np.arange(len(found))
    while len(growing):
        fits = (begin[growing] + length[growing] < end[growing]) & (place[growing] + length[growing] < text_end[place[growing]])
        growing = growing[fits]
        growing = growing[items.words[begin[growing] + length[growing]] == hashes[place[growing] + length[growing]]]
        length[growing] += 1
    return np.searchsorted(bounds, place, "right") - 1, place, length, found


@lru_cache(maxsize=1)
def _read_suffixes(path: str, window: int) -> Suffixes:
    """The suffixes of one block; tasks that share a Python worker share it too."""
    system, inner = fs.FileSystem.from_uri(path)
    items = parquet.read_table(inner, filesystem=system).sort_by([("item_id", "ascending"), ("text", "ascending")])
    return benchmark_suffixes(items["item_id"].to_pylist(), items["text"].to_pylist(), window)


def _benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Write all items with a text in blocks of about ``block_bytes``; return their places."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) / block_bytes))
    folder = session.fresh_dir(spark, "benchmark")
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        items.where(own).coalesce(1).write.parquet(f"{folder}/{block}")
    return [f"{folder}/{block}" for block in range(blocks)]


def _matcher(blocks: list[str], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matches(part: Words) -> tuple[np.ndarray, ...]:
        """Text, place, length, item and place in the item of all matches, by text and place."""
        found = [np.zeros((5, 0), np.int64)]
        for block in blocks if len(part.hashes) else ():
            items = _read_suffixes(block, window)
            if len(items.keys):
                text, place, length, suffix = longest_matches(part.hashes, part.bounds, items, window)
                found.append(np.stack((text, place, length, items.item[suffix], items.start[suffix])))
        every = np.concatenate(found, axis=1)
        return tuple(every[:, np.lexsort((every[4], every[3], every[1]))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1)):
                n = len(part.bounds) - 1
                text, place, length, item, item_start = matches(part)
                table = pa.StructArray.from_arrays(
                    [pa.array(place - part.bounds[text]), pa.array(length), pa.array(item, mask=item == NO_ID), pa.array(item_start)],
                    ["start", "length", "item_id", "item_start"],
                )
                offsets = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(np.diff(part.bounds), pa.int64()), pa.ListArray.from_arrays(offsets, table)],
                    ["doc_id", "n_words", "matches"],
                )

    return run


def _finder(blocks: list[str], window: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hit = np.zeros(len(texts), bool)
            for block in blocks:
                items = _read_suffixes(block, window)
                for part in words(texts) if len(items.keys) else ():
                    if len(part.hashes):
                        hit[part.first + longest_matches(part.hashes, part.bounds, items, window)[0]] = True
            yield pa.array(hit)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``, the longest verbatim matches with benchmark items of at least ``window`` words.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Positions count words from 0. Null
    texts have no words and no matches, repeated items and items without an id
    match each on their own, and an empty benchmark matches nothing. Tasks hold
    one block of about ``block_bytes`` of benchmark text at a time.
    """
    session.ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_matcher(_benchmark_blocks(benchmark, window, block_bytes), window), MATCHES)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its words, the words inside matches, and the sorted ids of the items found in it.

    Words covered by several matches count once. Words of items without an id
    count, but there is no id to list.
    """
    start = F.array_sort(F.transform("matches", lambda m: F.struct(m.start.alias("start"), (m.start + m.length).alias("end"))))
    covered = F.aggregate(
        start,
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda done, m: F.struct(
            (done.hit + F.greatest(F.lit(0), m.end - F.greatest(m.start, done.end))).alias("hit"),
            F.greatest(done.end, m.end).alias("end"),
        ),
        lambda done: done.hit,
    )
    items = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string")))))
    return benchmark_matches(docs, benchmark, window, block_bytes).select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without those that hold a benchmark passage of ``window`` words; all columns stay as they are.

    Every row is judged by its own text, so missing and repeated ids make no difference.
    """
    session.ship_package(docs.sparkSession)
    found = F.arrow_udf(_finder(_benchmark_blocks(benchmark, window, block_bytes), window), "boolean")
    return docs.where(~found("text"))
