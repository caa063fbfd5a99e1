"""Stratified assignment of sellers and minority oversampling.

Assignments are decided by a seeded hash of each ``seller_id``, so the same
input and seed give the same split and folds however the rows are ordered or
partitioned. Sellers are numbered inside their class by hash order with a range
partitioning, never by collecting ids or sorting a class in one task.

Oversampling follows SMOTE (Chawla et al., 2002): each synthetic row lies on the
segment between a minority row and one of its nearest minority neighbours,
using unscaled Euclidean distance. Neighbours are found exactly without
comparing all pairs: space is cut into cells of about equally many rows, the
nearest rows of its own cell bound how far a row's true neighbours can lie, and
only the cells within that distance are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sellerpulse import session
from sellerpulse.functions.ranking import with_position
from sellerpulse.operators.cleaning import tasks_for

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
NEIGHBOURS = 5
# Rows per cell of the neighbour search, and how many rows decide where cells are cut; neither changes the result.
CELL_ROWS = 256
CUT_SAMPLE = 100_000
# Distances computed at a time, and rows that a task hands on at a time.
BLOCK, OUTPUT_ROWS = 1 << 20, 20_000


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns, stable across runs and partitionings."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) derived from the seed and the given columns."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(1 << 30)).cast("double") / float(1 << 30)


def class_positions(rows: DataFrame, seed: int = SEED, label: str = "label") -> DataFrame:
    """Add ``class_pos``: each row's 0-based place within its class in seeded hash order."""
    hashed = rows.withColumn("__h", seeded_hash(seed, "seller_id"))
    order = [F.col(label).asc(), F.col("__h").asc(), F.col("seller_id").asc()]
    # Few sellers need few ranges, whatever the number of shuffle partitions.
    numbered = with_position(hashed, order, "__g", tasks_for(rows))
    # Rows of lower labels come first in the global order; subtract their count.
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__before",
        F.coalesce(F.sum("__n").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(label, "__before", "__n")
    # One row per class: a broadcast of a two-row table.
    return (
        numbered.join(F.broadcast(offsets), label)
        .withColumn("class_pos", (F.col("__g") - 1 - F.col("__before")).cast("long"))
        .withColumnRenamed("__n", "class_size")
        .drop("__h", "__g", "__before")
    )


def _test_quota(class_sizes: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class: ``ceil(fraction · n)`` in total, each class within one of its share."""
    n = sum(class_sizes.values())
    total = math.ceil(fraction * n - 1e-9)
    base = {c: math.floor(fraction * s) for c, s in class_sizes.items()}
    left = total - sum(base.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-(fraction * class_sizes[c] - base[c]), c))
    for c in by_remainder[:left]:
        base[c] += 1
    return base


def stratified_split(cohort: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """``seller_id, label, split``: a seeded, class-preserving train/test assignment.

    The test part holds ``ceil(test_fraction · n)`` sellers, and each class's
    share is within one row of ``test_fraction`` of its size. Only the class
    counts (one per class) reach the driver.
    """
    sizes = {int(r[0]): int(r[1]) for r in cohort.groupBy("label").count().collect()}
    quota = _test_quota(sizes, test_fraction)
    quota_map = F.create_map(*[x for c, q in sorted(quota.items()) for x in (F.lit(c), F.lit(q))])
    ranked = class_positions(cohort.select("seller_id", "label"), seed)
    return ranked.select(
        "seller_id",
        F.col("label").cast("int").alias("label"),
        F.when(F.col("class_pos") < F.element_at(quota_map, F.col("label")), F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def stratified_folds(cohort: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``seller_id, label, fold``: seeded folds 0..folds-1 whose sizes differ by at most one per class."""
    ranked = class_positions(cohort.select("seller_id", "label"), seed)
    return ranked.select(
        "seller_id",
        F.col("label").cast("int").alias("label"),
        F.pmod(F.col("class_pos"), F.lit(folds)).cast("int").alias("fold"),
    )


def _distances(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Euclidean distances of each row of ``x`` to all of ``y``, for a block of rows at a time."""
    block = max(1, BLOCK // max(len(y), 1))
    for first in range(0, len(x), block):
        rows = slice(first, first + block)
        total = np.zeros((len(x[rows]), len(y)))
        for own, other in zip(x[rows].T, y.T, strict=True):
            total += np.square(own[:, None] - other)
        yield rows, np.sqrt(total)


class Cuts(NamedTuple):
    """Feature and value at which each cell is halved, and the box of every cell; cells are numbered like a binary heap."""

    feature: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _balanced_cuts(rows: np.ndarray, depth: int) -> Cuts:
    """Cells that hold about equally many of ``rows``, ``depth`` cuts deep.

    A cell is cut near the median of its widest feature; one whose rows are all
    equal stays whole.
    """
    feature, value = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    lowest = np.full((2 ** (depth + 1) - 1, rows.shape[1]), -np.inf)
    highest = -lowest
    parts = {0: rows}
    for cell in range(2**depth - 1):
        part = parts.pop(cell)
        low = np.ones(len(part), bool)
        if len(part) and np.ptp(part, axis=0).any():
            feature[cell] = part.std(axis=0).argmax()
            column = part[:, feature[cell]]
            value[cell] = min(np.median(column), column[column < column.max()].max())
            low = column <= value[cell]
        below, above = 2 * cell + 1, 2 * cell + 2
        parts[below], parts[above] = part[low], part[~low]
        lowest[[below, above]], highest[[below, above]] = lowest[cell], highest[cell]
        highest[below, feature[cell]] = lowest[above, feature[cell]] = value[cell]
    return Cuts(feature, value, lowest, highest)


def _cells_within(x: np.ndarray, radius: np.ndarray, cuts: Cuts) -> tuple[np.ndarray, np.ndarray]:
    """All cells that may hold a point within ``radius`` of each row: row numbers and cells. A radius of 0 gives its own."""
    row, cell = np.arange(len(x)), np.zeros(len(x), np.int64)
    while len(cell) and cell[0] < len(cuts.value):
        beyond = x[row, cuts.feature[cell]] - cuts.value[cell]
        low, high = beyond <= radius[row], beyond > -radius[row]
        row, cell = np.concatenate((row[low], row[high])), np.concatenate((2 * cell[low] + 1, 2 * cell[high] + 2))
        outside = np.maximum(np.maximum(cuts.low[cell] - x[row], x[row] - cuts.high[cell]), 0)
        near = np.linalg.norm(outside, axis=1) <= radius[row]
        row, cell = row[near], cell[near]
    return row, cell


def _in_cells(spots: DataFrame, cuts: Cuts, reach: str) -> DataFrame:
    """Each spot once for every ``cell`` within the distance ``reach`` of it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                row, cell = _cells_within(np.stack(batch["features"]), batch.pop("reach").to_numpy(), cuts)
                for first in range(0, len(row), OUTPUT_ROWS):
                    part = slice(first, first + OUTPUT_ROWS)
                    yield batch.iloc[row[part]].assign(cell=cell[part])

    session.ship_package(spots.sparkSession)
    return spots.withColumn("reach", F.expr(reach)).mapInPandas(run, StructType([*spots.schema, StructField("cell", LongType())]))


def nearest_neighbours(points: DataFrame, k: int = NEIGHBOURS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Exact ``k`` nearest other points by Euclidean distance.

    ``points`` has ``pid`` (unique) and ``features``. Returns ``pid, rank,
    nid, nfeatures`` with ranks 1..min(k, n − 1), ties broken by ``nid``.

    Equal points are searched for once, as one spot that knows its ``k + 1``
    smallest ids. Dense regions are cut into more cells, so a cell holds about
    ``cell_rows`` spots everywhere.
    """
    folder = session.fresh_dir(points.sparkSession, "neighbours")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")

    first = points.withColumn("r", F.row_number().over(Window.partitionBy("features").orderBy("pid"))).where(F.col("r") <= k + 1)
    spots = first.groupBy("features").agg(F.min("pid").alias("spot"), F.sort_array(F.collect_list("pid")).alias("pids"))
    spots = written(spots, "spots")
    total = spots.count()
    chance = min(1.0, CUT_SAMPLE / max(total, 1))
    sample = spots.where(unit_uniform(SEED, "spot") < chance).select("features").collect()
    depth = max(0, math.ceil(math.log2(max(1.0, min(total / cell_rows, len(sample) / 8)))))
    cuts = _balanced_cuts(np.array([r[0] for r in sample], ndmin=2), depth)
    placed = written(_in_cells(spots, cuts, "0D"), "cells")
    kind = spots.schema["spot"].dataType.simpleString()

    def bounded(cell: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(cell["features"])
        radius = np.full(len(x), np.inf)
        if len(x) > k:
            for rows, d in _distances(x, x):
                radius[rows] = np.partition(d, k, axis=1)[:, k]
        return cell[["spot", "features"]].assign(radius=radius)

    def met(visitors: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"spot": visitors["spot"][:0], "d": np.zeros(0), "nfeatures": there["features"][:0], "npids": there["pids"][:0]})]
        if len(visitors) and len(there):
            radius = visitors["radius"].to_numpy()
            for rows, d in _distances(np.stack(visitors["features"]), np.stack(there["features"])):
                # More than the nearest k + 1 spots of a cell are never needed.
                most = np.minimum(radius[rows], np.partition(d, k, axis=1)[:, k]) if len(there) > k else radius[rows]
                own, other = np.nonzero(d <= most[:, None])
                names = visitors["spot"].to_numpy()[rows][own]
                near = there.iloc[other]
                parts.append(pd.DataFrame({"spot": names, "d": d[own, other], "nfeatures": near["features"].to_numpy(), "npids": near["pids"].to_numpy()}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    # The nearest spots of the own cell bound how far the true neighbours can lie.
    reached = written(placed.groupBy("cell").applyInPandas(bounded, f"spot {kind}, features array<double>, radius double"), "reach")
    visitors = _in_cells(reached, cuts, "radius * (1 + 1e-9)")
    pairs = visitors.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(met, f"spot {kind}, d double, nfeatures array<double>, npids array<{kind}>")
    found = pairs.select("spot", "d", "nfeatures", F.explode("npids").alias("nid"))
    ranked = found.withColumn("r", F.row_number().over(Window.partitionBy("spot").orderBy("d", "nid"))).where(F.col("r") <= k + 1)
    lists = ranked.groupBy("spot").agg(F.sort_array(F.collect_list(F.struct("r", "nid", "nfeatures"))).alias("near"))

    lists = lists.join(spots.select("spot", "features").hint("merge"), "spot").select("features", "near")
    others = F.slice(F.filter("near", lambda n: n.nid != F.col("pid")), 1, k)
    rows = points.join(lists.hint("merge"), "features").select("pid", F.posexplode(others).alias("place", "n"))
    return rows.select("pid", (F.col("place") + 1).alias("rank"), F.col("n.nid").alias("nid"), F.col("n.nfeatures").alias("nfeatures"))


def smote_oversample(
    train: DataFrame, use_oversampling: bool, k: int = NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Training rows plus synthetic minority rows until both classes have the same count.

    ``train`` has ``seller_id, label, features``. Output columns are
    ``seller_id, label, synthetic, features``; synthetic rows have a null
    ``seller_id``. Each minority row seeds ``need / minority`` synthetic rows
    (the remainder going to the first rows in hash order); each picks one of
    the row's ``k`` nearest minority neighbours and a point on the segment to
    it, both from a seeded hash. Below two minority rows nothing is added.
    """
    base = train.select("seller_id", F.col("label").cast("int").alias("label"), F.lit(False).alias("synthetic"),
                        "features")
    if not use_oversampling:
        return base
    sizes = {int(r[0]): int(r[1]) for r in train.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return base
    minority = min(sizes, key=lambda c: (sizes[c], c))
    n_min, n_maj = sizes[minority], max(sizes.values())
    need = n_maj - n_min
    if n_min < 2 or need <= 0:
        return base
    pts = train.where(F.col("label") == minority).select(F.col("seller_id").alias("pid"), "features")
    neigh = nearest_neighbours(pts, min(k, n_min - 1))
    n_neigh = neigh.groupBy("pid").agg(F.max("rank").alias("kk"))
    order = class_positions(
        pts.select(F.col("pid").alias("seller_id"), F.lit(minority).alias("label")), seed
    ).select(F.col("seller_id").alias("pid"), "class_pos")
    per_row, extra = divmod(need, n_min)
    seeds = (
        order.join(n_neigh.hint("merge"), "pid")
        .withColumn("count", F.lit(per_row) + F.when(F.col("class_pos") < extra, 1).otherwise(0))
        .where(F.col("count") > 0)
        .select("pid", "kk", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("s"))
        .withColumn("rank", (F.pmod(seeded_hash(seed, "pid", "s", F.lit("neighbour")), F.col("kk")) + 1).cast("int"))
        .withColumn("u", unit_uniform(seed, "pid", "s", F.lit("gap")))
    )
    synthetic = (
        seeds.join(neigh.hint("merge"), ["pid", "rank"])
        .join(pts.hint("merge"), "pid")
        .select(
            F.lit(None).cast("string").alias("seller_id"),
            F.lit(minority).cast("int").alias("label"),
            F.lit(True).alias("synthetic"),
            F.zip_with("features", "nfeatures", lambda x, z: x + F.col("u") * (z - x)).alias("features"),
        )
    )
    return base.unionByName(synthetic)
