"""Move a corpus from its old shards into new ones while moving few bytes.

Old shard sizes and new capacities form a flow network in which bytes that stay
in their shard are free and moved bytes cost their number. The cheapest flow
says how much each shard sends to which other. Every old shard is then cut into
runs of documents, largest first, that follow the flow, so the cuts fall among
small documents. Only shard sizes, cut points and a bounded number of very
large documents reach the driver.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# A document over this share of a new shard is placed on its own; there are at most shards / share of them.
LARGE_SHARE = 1 / 64
TIE_BUCKETS = 64
FILE_BYTES = 256 << 20


def cheapest_flow(supply: list[int], room: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from every old shard to every new one with the fewest bytes moved; ``room`` must hold all of ``supply``.

    Grows the flow along cheapest augmenting paths; leaving bytes where they are costs nothing.
    """
    source, sink, new = len(supply) + len(room), len(supply) + len(room) + 1, len(supply)
    edges: list[list[int]] = []  # from, to, capacity left, cost; the reverse edge follows each edge
    leaving: list[list[int]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> None:
        for edge in ([a, b, capacity, cost], [b, a, 0, -cost]):
            leaving[edge[0]].append(len(edges))
            edges.append(edge)

    for i, size in enumerate(supply):
        connect(source, i, size, 0)
        for j in range(len(room)):
            connect(i, new + j, size, int(i != j))
    for j, size in enumerate(room):
        connect(new + j, sink, size, 0)
    while True:
        cost, by = {source: 0}, {}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                _, b, left, step = edges[e]
                if left > 0 and cost[a] + step < cost.get(b, 1 << 62):
                    cost[b], by[b] = cost[a] + step, e
                    queue.append(b)
        if sink not in by:
            break
        path, at = [], sink
        while at != source:
            path.append(by[at])
            at = edges[by[at]][0]
        amount = min(edges[e][2] for e in path)
        for e in path:
            edges[e][2] -= amount
            edges[e ^ 1][2] += amount
    sent = zip(edges[::2], edges[1::2], strict=True)
    return {(a, b - new): back[2] for (a, b, _, _), back in sent if a < new <= b < source and back[2]}


def level_room(loads: list[int], amount: int) -> list[int]:
    """How much of ``amount`` each shard takes so that the final loads are as level as possible."""
    order = sorted(range(len(loads)), key=lambda j: loads[j])
    filled, below = 0, 0
    for count, j in enumerate(order, 1):
        below += loads[j]
        filled = count
        if count == len(order) or loads[order[count]] * count - below >= amount:
            break
    level, extra = divmod(amount + below, filled)
    return [max(0, level + (rank < extra) - loads[j]) if rank < filled else 0 for j, rank in sorted(zip(order, range(len(order)), strict=True))]


def place_large(documents: list[tuple[int, int, int]], shards: int, capacity: float) -> tuple[dict[int, int], list[int]]:
    """Shard of every large document (``doc_id``, ``old_shard``, ``size``), and the loads they make.

    A document stays where it is while it fits and else goes to the emptiest shard.
    """
    loads, place = [0] * shards, {}
    for doc_id, old, size in sorted(documents, key=lambda d: (-d[2], d[0])):
        stays = old < shards and loads[old] + size <= capacity
        place[doc_id] = old if stays else min(range(shards), key=lambda j: (loads[j], j))
        loads[place[doc_id]] += size
    return place, loads


def assign_shards(docs: DataFrame, old_shard: Column, size: Column, shards: int, capacity: int | None = None) -> DataFrame:
    """``docs`` with ``size``, ``old_shard`` and ``shard``, with few bytes moved from ``old_shard``.

    Without ``capacity``, shards become near equal in bytes. With it, documents
    leave only shards that hold more bytes than that, or that no longer exist;
    a shard may exceed it by part of a document.

    ``docs`` has ``doc_id``. Old shards are numbered from 0; a shard beyond the
    new number is emptied. Sizes are positive. Columns of ``docs`` with the
    names of the new ones are replaced, and all others are left as they are.
    """
    spark = docs.sparkSession
    new = ("size", "old_shard", "shard")
    others = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns if name.lower() not in new]
    # The columns of ``docs`` travel inside one, where their names can't clash with those below.
    named = docs.select(F.struct(*others).alias("doc"), "doc_id", size.cast("long").alias("size"), old_shard.cast("int").alias("shard"))
    # Larger documents first; documents of one size are told apart by a hash of their id.
    rank = -F.col("size") * TIE_BUCKETS + F.pmod(F.xxhash64("doc_id"), F.lit(TIE_BUCKETS))
    narrow = named.select("doc_id", F.col("shard").alias("old"), "size", rank.alias("rank"))
    total = narrow.agg(F.sum("size")).first()[0] or 0
    if capacity is not None and capacity * shards < total:
        raise ValueError(f"{shards} shards of {capacity} bytes can't hold {total} bytes")
    is_large = F.col("size") > total / shards * LARGE_SHARE
    large = narrow.where(is_large).where("doc_id is not null").select("doc_id", "old", "size").collect()
    place, loads = place_large([tuple(row) for row in large], shards, capacity or total / shards)

    ranked = narrow.where(~is_large | F.col("doc_id").isNull()).groupBy("old", "rank").agg(F.sum("size").alias("bytes"))
    supply = [0] * max(shards, 1)
    for row in ranked.groupBy("old").agg(F.sum("bytes").alias("bytes")).collect():
        supply += [0] * (row["old"] + 1 - len(supply))
        supply[row["old"]] = row["bytes"]
    room = level_room(loads, sum(supply)) if capacity is None else [max(0, capacity - load) for load in loads]
    flow = cheapest_flow(supply, room)
    cuts = []
    for old in range(len(supply)):
        at = 0
        for _, new in sorted((key for key in flow if key[0] == old), key=lambda key: (key[0] != key[1], key[1])):
            cuts.append((old, new, at))
            at += flow[old, new]
    # Where each run of documents begins, in the order of their ranks.
    running = F.sum("bytes").over(Window.partitionBy("old").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    middle = ranked.withColumn("middle", running - F.col("bytes") / 2)
    wanted = spark.createDataFrame(cuts, "old int, shard int, cut long")
    begins = middle.join(F.broadcast(wanted), "old").where("middle >= cut").groupBy("old", "shard", "cut").agg(F.min("rank").alias("rank")).collect()
    begins.sort(key=lambda r: (r["old"], r["cut"], r["rank"]))
    lowest, highest = -(1 << 63), (1 << 63) - 1
    runs = []
    for k, r in enumerate(begins):
        first = not k or begins[k - 1]["old"] != r["old"]
        last = k + 1 == len(begins) or begins[k + 1]["old"] != r["old"]
        runs.append((r["old"], lowest if first else r["rank"], highest if last else begins[k + 1]["rank"], r["shard"]))

    # Both tables are bounded by the number of shards, not by the corpus.
    runs = F.broadcast(spark.createDataFrame(runs, "run_old int, run_from long, run_to long, run_shard int"))
    alone = F.broadcast(spark.createDataFrame(list(place.items()), "large_id long, large_shard int"))
    joined = named.join(alone, F.col("doc_id") == F.col("large_id"), "left").join(
        runs, (F.col("shard") == F.col("run_old")) & (rank >= F.col("run_from")) & (rank < F.col("run_to")), "left"
    )
    shard = F.coalesce("large_shard", "run_shard", F.pmod("shard", F.lit(shards)))
    return joined.select("doc.*", "size", F.col("shard").alias("old_shard"), shard.alias("shard"))


def rewrite_shards(assigned: DataFrame, folder: str, stored: str | None = None) -> DataFrame:
    """Write documents with their ``shard`` into one folder per shard and return them read back with their ``slot``.

    ``stored`` is the folder of an earlier call whose shards are the
    ``old_shard`` of ``assigned``. Shards that neither gain nor lose a document
    are then read from there and not written again.

    A large shard gets several files. ``slot`` counts a shard's rows from 0, in
    the order of its files and of the rows inside them.
    """
    docs = assigned.drop("slot", "old_shard")
    if stored is None:
        return _numbered(_write(docs, folder))
    moved = assigned.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
    affected = F.col("shard").isin([row["shard"] for row in moved.distinct().collect()])
    kept = _read(assigned.sparkSession, docs.schema, stored).where(~affected)
    return _numbered(_write(docs.where(affected), folder).union(kept))


def _write(docs: DataFrame, folder: str) -> DataFrame:
    sizes = docs.groupBy("shard").agg(F.sum("size").alias("bytes"))
    files = max(1, -(-(sizes.agg(F.max("bytes")).first()[0] or 0) // FILE_BYTES))
    shards = sizes.count() or 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(files))
    docs.repartition(int(shards * files), "shard", part).write.partitionBy("shard").parquet(folder)
    return _read(docs.sparkSession, docs.schema, folder)


def _read(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Rows of all shards in ``doc``, each with its file and its place there."""
    schema = StructType([*(field for field in schema if field.name != "shard"), StructField("shard", IntegerType())])
    return spark.read.schema(schema).parquet(folder).select(F.struct("*").alias("doc"), "shard", "_metadata.file_name", "_metadata.row_index")


def _numbered(written: DataFrame) -> DataFrame:
    counts = written.groupBy("shard", "file_name").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("file_name")) - F.col("rows")
    starts = counts.select("shard", "file_name", before.alias("before"))
    return written.join(starts, ["shard", "file_name"]).select("doc.*", (F.col("before") + F.col("row_index")).alias("slot"))
