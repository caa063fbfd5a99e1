"""Merging the order feed, delivered in daily arrival batches, into a table keyed by ``order_id``.

A batch is the set of rows whose ``ingested_at`` falls on one UTC day. A row
inserts its ``order_id`` if new and replaces the stored row only when its
``ingested_at`` is later; on a tie the stored row stays. That rule is a
maximum per key, so the target is kept merge-on-read:

* ``batches/ingest_day=<day>`` holds each applied batch, written with a
  dynamic partition overwrite, so re-applying a batch rewrites the same rows;
* ``_commits`` is an append-only log of committed batch days; a restart
  skips them and resumes with the first uncommitted day;
* ``snapshot`` is the compacted target: per ``order_id`` the winning row over
  all committed batches. Each run publishes a new version of it (see
  ``versions``), so readers keep the old one until the new one is complete.

All pending batches are written in one pass over the feed; with
``days_per_commit`` they are committed in groups of so many days, in day order.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sellerpulse.plans.versions import replace_table

ORDER_COLUMNS = ["order_id", "seller_id", "order_date", "gmv", "num_items", "category", "ingested_at"]

# A busy day's rows go to several tasks.
ROWS_PER_FILE = 1_000_000


def ingest_day(col: str = "ingested_at") -> F.Column:
    """UTC calendar day of an ingestion timestamp."""
    return F.to_date(F.to_utc_timestamp(F.col(col), F.current_timezone()))


def committed_deliveries(spark: SparkSession, target: str, batch: str = "ingest_day") -> set[tuple]:
    """Batches and content marks already recorded in the commit log (one value per delivery)."""
    log = os.path.join(target, "_commits")
    try:
        rows = spark.read.parquet(log).select(batch, "delivery").distinct().collect()
    except Exception as err:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {(r[0], r[1]) for r in rows}


def apply_deliveries(
    staged: DataFrame,
    batch: str,
    target: str,
    only: Sequence | None = None,
    per_commit: int | None = None,
) -> list:
    """Write the batches of ``staged`` (rows sharing a value of ``batch``) that ``target`` lacks, in ascending order.

    Returns the batches written by this call. What a batch delivered is marked by
    its number of rows and a checksum over them: the same delivery is applied
    once, and a batch that brings other rows later is applied again beside its
    earlier ones.
    """
    spark = staged.sparkSession
    mark = F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*[c for c in staged.columns if c != batch]).cast("decimal(38,0)")))
    # One row per batch: the list of what was delivered.
    found = staged.groupBy(batch).agg(mark.alias("delivery"), F.ceil(F.count("*") / ROWS_PER_FILE).alias("files")).collect()
    done = committed_deliveries(spark, target, batch)
    fresh = sorted((r[0], r[1], r[2]) for r in found if (r[0], r[1]) not in done and (only is None or r[0] in only))
    schema = StructType([staged.schema[batch], StructField("delivery", StringType()), StructField("files", LongType())])
    per_commit = per_commit or max(1, len(fresh))
    for start in range(0, len(fresh), per_commit):
        pending = spark.createDataFrame(fresh[start : start + per_commit], schema)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (
            staged.join(F.broadcast(pending), batch)
            .repartition(tasks, batch, F.pmod(F.xxhash64("order_id"), F.col("files")))
            .drop("files")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(batch, "delivery")
            .parquet(os.path.join(target, "batches"))
        )
        log = pending.drop("files")
        log.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(target, "_commits"))
    return [value for value, _, _ in fresh]


def committed_rows(spark: SparkSession, target: str, batch: str) -> DataFrame:
    """All rows of the committed deliveries; what a stopped run left uncommitted is ignored."""
    committed = spark.read.parquet(os.path.join(target, "_commits")).select(batch, "delivery").distinct()
    return spark.read.parquet(os.path.join(target, "batches")).join(committed, [batch, "delivery"], "left_semi")


def apply_batches(
    spark: SparkSession,
    orders: DataFrame,
    target: str,
    days: list[dt.date] | None = None,
    days_per_commit: int | None = None,
) -> list[dt.date]:
    """Apply the uncommitted arrival days of ``orders`` (or those among ``days``) in day order and return them."""
    staged = orders.select(*ORDER_COLUMNS).withColumn("ingest_day", ingest_day())
    return apply_deliveries(staged, "ingest_day", target, days, days_per_commit)


def merged_view(spark: SparkSession, target: str) -> DataFrame:
    """The target as of the committed batches: per ``order_id``, the row with the latest ``ingested_at``.

    Ties keep the row of the earliest batch.
    """
    rank = Window.partitionBy("order_id").orderBy(
        F.col("ingested_at").desc(), F.col("ingest_day").asc(), *[F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]
    )
    rows = committed_rows(spark, target, "ingest_day")
    return rows.withColumn("__r", F.row_number().over(rank)).where(F.col("__r") == 1).select(*ORDER_COLUMNS)


def compact(spark: SparkSession, target: str) -> DataFrame:
    """Publish a new ``snapshot`` of the committed batches and return it read back."""
    return replace_table(merged_view(spark, target), os.path.join(target, "snapshot"))


def orders_upsert_merge(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """Apply every pending batch of ``orders`` to ``target`` and return the compacted table."""
    apply_batches(spark, orders, target)
    return compact(spark, target)


# Reference statement in DuckDB SQL of the merged table: with repeated
# deliveries being exact copies, the distinct rows of the feed.

MERGED_ORDERS_SQL = f"""
SELECT DISTINCT {", ".join(ORDER_COLUMNS)} FROM seller_orders
"""
