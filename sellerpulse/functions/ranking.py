"""Ordering helpers that stay distributed.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task. Seller-grain tables are not bounded in size, so positions over them are
numbered with a range partitioning instead: each range is sorted in its own
task, and the only global step is a prefix sum over one count per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse import session

_PID = "__range_id"
_LOCAL = "__range_row"
_OFFSET = "__range_offset"


def _written_ranges(ranged: DataFrame) -> DataFrame:
    """The table as written once: sampling a range partitioning again could deal the rows out differently."""
    path = session.fresh_dir(ranged.sparkSession, "ranges")
    ranged.write.parquet(path)
    return ranged.sparkSession.read.schema(ranged.schema).parquet(path)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column: each row's place in the total order ``order``.

    ``order`` must be a total order (break ties on a key), so the numbering is
    the same however the input is partitioned.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _written_ranges(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    # One row per range: at most ``n`` rows, so a global window over it is cheap.
    offsets = (
        ranged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(_PID, _OFFSET)
    )
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long"))
        .drop(_PID, _LOCAL, _OFFSET)
    )


def small_position(order: Sequence[Column]) -> Column:
    """1-based position over a table whose size is bounded by a domain, not by the data.

    Use only for tables with one row per category, feature, tier or bin.
    """
    return F.row_number().over(Window.orderBy(*order))


def with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    name: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order. Rows are range-partitioned, each range sums
    its own rows, and one offset per range (a prefix sum over at most
    ``partitions`` totals) is added, so no single task holds the whole table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _written_ranges(df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()))
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum(weight).over(within))
    # One row per range: bounded by ``n``.
    offsets = (
        ranged.groupBy(_PID)
        .agg(F.sum(weight).alias("__t"))
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum("__t").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select(_PID, _OFFSET)
    )
    return (
        local.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + F.col("__local"))
        .drop(_PID, _OFFSET, "__local")
    )
