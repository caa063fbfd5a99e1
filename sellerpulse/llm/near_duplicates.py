"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is the weighted set of its runs of five words; the weight counts how
often a run occurs. Each run sends exponentially spaced arrivals, faster with
more weight, to the registers of a signature; a register keeps the run that
arrives first, and a run stops once it can no longer win anywhere. Two
signatures then agree per register with the texts' probability Jaccard
similarity. Texts that agree on a whole band become candidates, and candidates
are linked when their sets of runs really overlap enough. That overlap does not
depend on how often a run occurs, so a text with repeated runs also has the bands
of a second signature, in which every run counts once.

Large groups never meet pairwise. Texts with equal sets of runs are merged
first. Then the most central text of every band bucket is compared with the
others and joins most of them into one class. Only pairs from different classes
are still open after that. A bucket with few of them compares them all. The texts
of crowded buckets, say of all documents with one common passage, are filed anew under
their rarest runs: linked texts differ in so few runs that they must share one of
these, while texts that only have the passage in common do not meet there. Where
even such a bucket is crowded, say by copies with many small changes each, it is dealt
out in blocks, and every pair of blocks is compared as a whole within one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.llm.rows import keyed, one_per_class
from sellerpulse.llm.words import mix, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
# A bucket with more open pairs than this per text is crowded.
OPEN_PAIRS = 5
# Texts of a crowded bucket that are compared with as many others at a time.
BLOCK = 500
# Runs are told apart by 48 bits; the other 16 number the texts that are sorted together.
RUN_BITS = 48

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text of each; a shorter text is one run, an empty one has none."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), np.where(counts > 0, np.maximum(1, counts - width + 1), 0))
    start = bounds[text] + np.arange(len(text)) - np.searchsorted(text, text)
    run = np.zeros(len(text), np.uint64)
    for k in range(width):
        inside = start + k < bounds[text + 1]
        run[inside] = mix(run[inside] + _STEP) + hashes[start[inside] + k]
    return mix(run), text


def weighted_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of every text in ascending order, the text of each, and how often it occurs there."""
    runs, text = shingles(hashes, bounds)
    key = np.sort(text.astype(np.uint64) << np.uint64(RUN_BITS) | runs >> np.uint64(64 - RUN_BITS))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    key = key[at]
    return key & np.uint64(2**RUN_BITS - 1), (key >> np.uint64(RUN_BITS)).astype(np.int64), np.diff(np.append(at, len(runs)))


def signatures(elements: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures of weighted sets: per text and register the element that arrives there first.

    Arrivals of an element depend only on the element and its weight. Texts
    without elements keep zeros.
    """
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(elements))
    state = elements
    while len(elements):
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        slot = text * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        wins = time == first[slot]
        winner[slot[wins]] = elements[wins]
        active = time < first.reshape(texts, registers).max(axis=1)[text]
        elements, text, weights, time, state = (x[active] for x in (elements, text, weights, time, state))
    return winner.reshape(texts, registers)


def _band_keys(winner: np.ndarray) -> np.ndarray:
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(winner), 1))
    for row in range(ROWS):
        key = mix(key + _STEP) + winner[:, row::ROWS]
    return mix(key).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch.column(1)):
            n = len(part.bounds) - 1
            runs, text, counts = weighted_sets(part.hashes, part.bounds)
            ends = np.searchsorted(text, np.arange(n + 1))
            content = [xxhash.xxh3_128_digest(runs[b:e].tobytes()) if e > b else None for b, e in zip(ends[:-1], ends[1:], strict=True)]
            keys = _band_keys(signatures(runs, text, np.ones(len(runs)), n))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
            repeats = np.zeros(n, bool)
            repeats[text[counts > 1]] = True
            own = repeats[text]
            weighted = _band_keys(signatures(runs[own], (np.cumsum(repeats) - 1)[text[own]], counts[own], int(repeats.sum())))
            differs = np.zeros((n, BANDS), bool)
            differs[repeats] = weighted != keys[repeats]
            ends = np.concatenate(([0], np.cumsum(differs.sum(axis=1))))
            more = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(weighted[differs[repeats]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, n), pa.array(content, pa.binary()), bands, more], ["doc_id", "content", "bands", "weighted_bands"]
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch.column(1)):
            n = len(part.bounds) - 1
            runs, text, _ = weighted_sets(part.hashes, part.bounds)
            sets = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(runs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, n), sets], ["doc_id", "runs"])


def _written(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """``frame`` as a table in the shared folder, so later steps neither recompute it nor depend on lost executors."""
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Smallest id reachable from every id in ``links`` (``a``, ``b``): columns ``doc_id`` and ``class_id``.

    Every pass takes the smallest label among neighbours and then jumps to that
    label's own label, so long chains shrink quickly.
    """
    both = _written(links.select("a", "b").union(links.select("b", "a")).distinct(), folder, "edges")
    labels = _written(both.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("class_id")), folder, "labels-0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["doc_id"]).groupBy("a").agg(F.min("class_id").alias("near_id"))
        lower = labels.join(near, labels["doc_id"] == near["a"]).select("doc_id", "class_id", F.least("class_id", "near_id").alias("near_id"))
        jump = labels.select(F.col("doc_id").alias("near_id"), F.col("class_id").alias("far_id"))
        moved = lower.join(jump, "near_id").select("doc_id", F.col("far_id").alias("class_id"), (F.col("far_id") != F.col("class_id")).alias("moved"))
        moved = _written(moved, folder, f"labels-{step}")
        labels = moved.select("doc_id", "class_id")
        if moved.where("moved").isEmpty():
            return labels


def _centred(members: DataFrame) -> DataFrame:
    """``members`` with the most central text of their bucket (``other``) and its class."""
    centre = members.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "class_id")).alias("centre"))
    named = centre.select("bucket", (-F.col("centre.id")).alias("other"), F.col("centre.class_id").alias("other_class"))
    return members.join(named, "bucket")


def _by_rarest_runs(members: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The same texts in buckets of runs, so that any two texts that qualify for a link share a bucket.

    A text with n runs shares at least ``similarity * n`` of them with a linked
    one. So in any common order of runs, here the rarest first, the first
    ``n - similarity * n + 1`` runs of both have one in common. The text with fewer
    runs shares even more of them, so it has that run further in front, where
    its row is marked ``front``; without such a row a bucket holds no link.
    """
    texts = members.select("doc_id", "weight").distinct()
    filed = runs.join(texts, "doc_id").select("doc_id", "weight", F.size("runs").alias("n"), F.explode("runs").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("doc_id")
    # Runs that no other text has come first and open no bucket.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("texts", "bucket"))
    rows = filed.join(shared, "bucket").withColumn("place", place)

    def within(share: float) -> Column:
        return F.col("place") <= F.col("n") - F.ceil(F.lit(share) * F.col("n") - 1e-6) + 1

    return rows.where(within(similarity)).select("bucket", "doc_id", "weight", within(2 * similarity / (1 + similarity)).alias("front"))


def _open_pairs(members: DataFrame) -> DataFrame:
    """All pairs of a bucket whose texts are in different classes and of which one is in front."""
    others = members.select("bucket", F.col("doc_id").alias("other"), F.col("class_id").alias("other_class"), F.col("front").alias("other_front"))
    pairs = members.where("front").join(others, "bucket").where("class_id != other_class and (doc_id < other or not other_front)")
    return pairs.select("doc_id", "other")


def _links_within(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds the links between texts of different classes among rows of ``doc_id, class_id, runs``."""

    def links(texts: pd.DataFrame) -> pd.DataFrame:
        ids, classes = texts["doc_id"].to_numpy(), texts["class_id"].to_numpy()
        sizes = texts["runs"].str.len().to_numpy()
        _, run, spread = np.unique(np.concatenate(texts["runs"].to_list()), return_inverse=True, return_counts=True)
        shared = spread[run] > 1
        run = (np.cumsum(spread > 1) - 1)[run[shared]]
        text = np.repeat(np.arange(len(ids)), sizes)[shared]
        order = np.argsort(run, kind="stable")
        run, text = run[order], text[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        width = 2048
        for first in range(0, int(run[-1]) + 1 if len(run) else 0, width):
            at = slice(*np.searchsorted(run, [first, first + width]))
            has = np.zeros((len(ids), width), np.float32)
            has[text[at], run[at] - first] = 1
            common += has @ has.T
        alike = common >= similarity * (sizes[:, None] + sizes - common.astype(np.float64))
        one, other = np.nonzero(np.triu(alike & (classes[:, None] != classes), 1))
        return pd.DataFrame({"a": np.minimum(ids[one], ids[other]), "b": np.maximum(ids[one], ids[other])})

    return links


def _links_in_blocks(members: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """Links between different classes in the buckets of ``members`` (with their size ``n``), however large they are."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = members.withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("doc_id"), blocks)})
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = met.select("bucket", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "doc_id", "class_id")
    return cells.join(runs, "doc_id").groupBy("bucket", "low", "high").applyInPandas(_links_within(similarity), "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id`` (smallest id of its class).

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored, and
    rows without an id are left out. Two texts are linked when they share at
    least ``similarity`` of their distinct five-word runs, and classes follow
    links. Texts of fewer than five words count as one run; texts without words
    stay alone. Ties between centres go to the smaller id.
    """
    spark = docs.sparkSession
    folder = session.fresh_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketched = _written(texts.mapInArrow(_sketch, "doc_id long, content binary, bands array<long>, weighted_bands array<long>"), folder, "sketches")

    # One representative per set of runs stands for all its copies.
    kept = sketched.where("content is not null").groupBy("content").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("rep_id"))
    kept = _written(kept, folder, "representatives")
    rows = kept.select(F.explode("bands").alias("bucket"), F.col("rep_id").alias("doc_id"))
    # Copies with equal sets of runs may repeat them differently; the representative gets the weighted bands of all.
    weighted = sketched.select("content", F.explode("weighted_bands").alias("bucket")).distinct()
    rows = rows.union(weighted.join(kept.select("content", "rep_id"), "content").select("bucket", "rep_id"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = _written(rows.join(shared, "bucket"), folder, "members")
    company = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    company = _written(company, folder, "company")
    members = _written(members.select("bucket", "doc_id", F.lit(True).alias("front")).join(company, "doc_id"), folder, "weighted")

    candidates = company.select(F.col("doc_id").alias("candidate"))
    wanted = texts.join(candidates.hint("shuffle_hash"), texts["doc_id"] == candidates["candidate"], "left_semi")
    runs = _written(wanted.mapInArrow(_shingle_sets, "doc_id long, runs array<long>"), folder, "runs")

    links = classes = None
    # The centres of all buckets, then all pairs of small buckets, then what is left of the crowded ones.
    for turn in range(3):
        if classes is None:
            placed = members.withColumn("class_id", F.col("doc_id"))
        else:
            placed = members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
        spread = placed.groupBy("bucket", "class_id").agg(F.count("*").alias("n"), F.count_if("front").alias("m")).groupBy("bucket")
        spread = spread.agg(F.sum("n").alias("n"), F.sum("m").alias("m"), F.sum(F.col("n") * F.col("m")).alias("settled")).where("n * m > settled")
        crowded = (F.col("n") * F.col("m") - F.col("settled")) / 2 > OPEN_PAIRS * F.col("n")
        placed = _written(placed.join(spread.select("bucket", "n", crowded.alias("crowded")), "bucket"), folder, f"open-{turn}")
        small, large = placed.where("not crowded"), placed.where("crowded")
        if turn == 0:
            members = placed.select("bucket", "doc_id", "weight", "front")
            pairs = _centred(placed).where("class_id != other_class").select("doc_id", "other")
        else:
            pairs = _open_pairs(small)
        pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        pairs = pairs.join(runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a")), "a")
        pairs = pairs.join(runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b")), "b")
        common = F.size(F.array_intersect("runs_a", "runs_b"))
        found = pairs.where(common >= F.lit(similarity) * (F.size("runs_a") + F.size("runs_b") - common)).select("a", "b")
        if turn == 1:
            members = _written(_by_rarest_runs(large, runs, similarity), folder, "refiled")
        if turn == 2:
            found = found.union(_links_in_blocks(large, runs, similarity)).distinct()
        found = _written(found, folder, f"links-{turn}")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            classes = connected_components(spark, links, f"{folder}/classes-{turn}")

    reps = kept.select("content", "rep_id")
    if classes is None:
        reps = reps.withColumn("class_id", F.col("rep_id"))
    else:
        reps = reps.join(classes.withColumnRenamed("doc_id", "rep_id"), "rep_id", "left")
    rows = sketched.select("doc_id", "content").join(reps, "content", "left")
    return rows.select("doc_id", F.coalesce("class_id", "rep_id", "doc_id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY, stored: bool = False) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of every class of near-duplicates; all columns stay as they are.

    Documents without an id or with a repeated one are told apart by their rows;
    for ``stored`` see ``rows.keyed``.
    """
    table = keyed(docs, stored)
    found = near_duplicate_classes(table.select(F.col("row_id").alias("doc_id"), "doc.text"), similarity)
    return one_per_class(table, found.withColumnRenamed("doc_id", "row_id"))
