"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal, for
the smallest such ``q``) that holds at least two periods and ``LEAST_WORDS``
words, and that no neighbouring word extends.

Any run with a period from ``2L - 1`` to ``4L - 2`` holds a whole aligned block
of ``L`` words together with its copy one period later. So for blocks of 4, 8,
16, ... words, the sum of squared differences between a block and every place of
the window behind it is computed with number-theoretic transforms, in integers
without rounding. Where it is zero the block occurs again; the distance is a
candidate period, and extending the match both ways gives the run. Blocks with
a word that doesn't occur again within the window can't match and are left out
beforehand.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sellerpulse import session

LEAST_WORDS = 12
BATCH_WORDS = 1 << 17
TRANSFORM_CELLS = 1 << 20
# A prime with roots of unity for transforms of up to 2**23 words, and a generator of its units.
PRIME, GENERATOR, LARGEST_TRANSFORM = 998244353, 3, 1 << 23
RUNS = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``size / 2`` of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)))
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row, whose length is a power of two."""
    count, size = rows.shape
    prime = np.uint64(PRIME)
    # Halves are combined in order, so no row has to be shuffled first.
    out = rows.reshape(count, size, 1)
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        even, odd = out[:, :half], out[:, half:]
        twisted = odd * _roots(out.shape[2] * 2, inverse) % prime
        out = np.concatenate((even + twisted, even + (prime - twisted)), axis=2) % prime
    out = out.reshape(count, size)
    return out * np.uint64(pow(size, -1, PRIME)) % prime if inverse else out


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of each block and its window from every place on.

    Equal places have 0; another sum can only be 0 if it is a multiple of the
    prime, which extending the match finds out.
    """
    count, length = blocks.shape
    places = windows.shape[1] - length + 1
    size = 1 << int(windows.shape[1] - 1).bit_length()
    prime = np.uint64(PRIME)
    padded = np.zeros((2, count, size), np.uint64)
    padded[0, :, :length] = blocks[:, ::-1]
    padded[1, :, : windows.shape[1]] = windows
    product = transform(transform(padded[0]) * transform(padded[1]) % prime, inverse=True)[:, length - 1 : length - 1 + places]
    squares = np.concatenate((np.zeros((count, 1), np.uint64), np.cumsum(windows * windows % prime, axis=1)), axis=1)
    both = (blocks * blocks % prime).sum(axis=1, keepdims=True) + squares[:, length:] - squares[:, :places]
    return (both + np.uint64(2) * (prime - product)) % prime


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How far behind each word the same word comes next; the number of words if it doesn't."""
    order = np.argsort(words, kind="stable")
    found = np.full(len(words), len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    found[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return found


def scales(longest: int) -> Iterator[tuple[int, range]]:
    """Block lengths with the periods that they find in texts of up to ``longest`` words."""
    if longest >= LEAST_WORDS:
        yield 4, range(1, 15)
    length, period = 8, 15
    while 2 * period <= longest:
        yield length, range(period, period + 2 * length)
        period += 2 * length
        length = min(2 * length, LARGEST_TRANSFORM // 4)


def matches(words: np.ndarray, starts: np.ndarray, length: int, distances: range) -> tuple[np.ndarray, np.ndarray]:
    """Which of the blocks at ``starts`` occur again, and how far behind: one entry per block and distance."""
    reach = distances[-1] + length
    padded = np.concatenate((words, np.full(reach, words.max(initial=0) + 1))).astype(np.uint64)
    step = max(1, TRANSFORM_CELLS // (4 * length))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        sums = mismatches(padded[some[:, None] + np.arange(length)], padded[some[:, None] + np.arange(distances[0], reach)])
        block, place = np.nonzero(sums == 0)
        found.append((some[block], place + distances[0]))
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _reach(words: np.ndarray, start: int, distance: int, step: int) -> int:
    """How many words from ``start`` on, going by ``step``, equal those ``distance`` behind them."""
    done, size = 0, 16
    limit = len(words) - distance - start if step > 0 else start + 1
    while done < limit:
        count = min(size, limit - done)
        a = start + done * step
        low = a if step > 0 else a - count + 1
        equal = words[low : low + count] == words[low + distance : low + distance + count]
        if not equal.all():
            return done + int(np.argmin(equal if step > 0 else equal[::-1]))
        done, size = done + count, size * 2
    return done


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs by start and period, each as start, length and period.

    ``words`` numbers the words of one or more texts of up to ``longest`` words;
    a number used nowhere else must stand between two texts.
    """
    ahead = _next_distance(words)
    # Ends of the runs with smaller periods around each word: all of them, and those with periods of at most a block.
    within, explained = np.zeros(len(words) + 1, np.int64), np.zeros(len(words) + 1, np.int64)
    runs: list[tuple[int, int, int]] = []
    waiting: list[tuple[int, int, int]] = []
    for length, distances in scales(longest):
        # Twelve words with a period of 6 are too few to hold an aligned block of 4, so these start at every other word.
        starts = np.arange(0, len(words) - length + 1, 2 if length == 4 else length)
        recurring = np.lib.stride_tricks.sliding_window_view(ahead, length)[starts].max(axis=1) <= distances[-1]
        starts = starts[recurring]
        for run in waiting:
            if run[2] <= length:
                _mark(explained, run)
        waiting = [run for run in waiting if run[2] > length]
        # A block and its copy inside a run with a period of at most a block repeat because of that period.
        starts = starts[explained[starts] < starts + length + distances[-1]]
        starts, periods = matches(words, starts, length, distances)
        news = explained[starts] < starts + length + periods
        order = np.lexsort((starts[news], periods[news]))
        period = end = 0
        for start, distance in zip(starts[news][order].tolist(), periods[news][order].tolist(), strict=True):
            if distance == period and start < end:
                continue
            first = start - _reach(words, start - 1, distance, -1)
            period, end = distance, start + _reach(words, start, distance, 1)
            run = first, end + distance - first, distance
            if end - first >= distance and run[1] >= LEAST_WORDS and within[first] < first + run[1]:
                runs.append(run)
                waiting.append(run)
                _mark(within, run)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _mark(ends: np.ndarray, run: tuple[int, int, int]) -> None:
    part = ends[run[0] : run[0] + run[1]]
    np.maximum(part, run[0] + run[1], out=part)


def _batches(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts in order, for about ``BATCH_WORDS`` words at a time."""
    some, size = [], 0
    for text in texts:
        # Without arguments, bytes are split at exactly the white space meant here.
        some.append((text.as_py() or "").encode().split())
        size += len(some[-1]) + 1
        if size >= BATCH_WORDS:
            yield some
            some, size = [], 0
    if some:
        yield some


def find_in_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as words."""
    numbers: dict[bytes, int] = {}
    words, starts = [], []
    for i, own in enumerate(texts):
        starts.append(len(words))
        words += [numbers.setdefault(word, len(numbers)) for word in own]
        words.append(-1 - i)
    found = np.array(words, np.int64)
    found[found < 0] = len(numbers) - 1 - found[found < 0]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, count, period in find_runs(found, max(map(len, texts), default=0)):
        text = bisect_right(starts, start) - 1
        runs[text].append((start - starts[text], count, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that a run repeats after its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, count, period in runs:
            keep[start + period : start + count] = False
        words = [word for word, kept in zip(words, keep.tolist(), strict=True) if kept]
    return b" ".join(words)


def periodic_runs(text: Column | str) -> Column:
    """``n_words``, ``runs`` (start, length and period in words, by start and period) and ``collapsed`` of a text.

    Words are stretches without ASCII white space, numbered from 0; null texts
    have none. ``collapsed`` is the text with every run cut to its first period
    and one space between words. Texts of any length are searched whole.
    """
    session.ship_package(SparkSession.getActiveSession())

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, runs, collapsed = [], [], []
            for some in _batches(texts):
                found = find_in_texts(some)
                sizes += map(len, some)
                runs += [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in found]
                collapsed += [collapse(words, own).decode() for words, own in zip(some, found, strict=True)]
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            columns = [pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return F.arrow_udf(find, RUNS)(text)
