"""Sellers who have stopped selling, flagged while their orders stream in.

The stream keeps daily GMV per seller in checkpointed state. After each run the
silences are told anew from those days, so an order that arrives late shortens,
splits or removes a silence however late it is. The flags are published as a
whole together with what changed since the run before: a run that stops
anywhere neither loses a flag nor raises it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerpulse.plans import versions
from sellerpulse.streaming import feeds

SILENT_DAYS = 30
GMV_DAYS = 30
FLAG_COLUMNS = ["seller_id", "last_order_date", "next_order_date", "silent_days", "gmv_before"]
FLAGS = "seller_id string, last_order_date date, next_order_date date, silent_days int, gmv_before decimal(38,2), change string"


def silences(days: DataFrame) -> DataFrame:
    """One row per stretch of ``SILENT_DAYS`` or more between a seller's order dates, or from the last one to the feed's latest.

    ``days`` has one row per ``seller_id`` and ``order_date`` with the day's
    ``gmv``. Days without a seller only tell how far the feed has come.
    ``gmv_before`` is the seller's GMV of the ``GMV_DAYS`` days up to the silence.
    """
    latest = days.agg(F.max("order_date")).first()[0]
    by_day = Window.partitionBy("seller_id").orderBy(F.unix_date("order_date"))
    found = days.where("seller_id is not null").select(
        "seller_id",
        F.col("order_date").alias("last_order_date"),
        F.lead("order_date").over(by_day).alias("next_order_date"),
        F.sum("gmv").over(by_day.rangeBetween(1 - GMV_DAYS, 0)).cast("decimal(38,2)").alias("gmv_before"),
    )
    until = F.coalesce("next_order_date", F.lit(latest).cast("date"))
    return found.withColumn("silent_days", F.date_diff(until, "last_order_date")).where(F.col("silent_days") >= SILENT_DAYS).select(*FLAG_COLUMNS)


def with_changes(flags: DataFrame, before: DataFrame) -> DataFrame:
    """``flags`` and those of ``before`` that no longer hold, each with its ``change``.

    ``raised`` flags are new, of ``ended`` ones the seller sells again,
    ``withdrawn`` ones were disproved by late orders, and the rest is ``kept``.
    """
    key = ["seller_id", "last_order_date"]
    old = before.select(*FLAG_COLUMNS)
    known = old.select(*key, F.lit(True).alias("known"), F.col("next_order_date").isNull().alias("lasted"))
    ended = F.col("lasted") & F.col("next_order_date").isNotNull()
    change = F.when(F.col("known").isNull(), "raised").when(ended, "ended").otherwise("kept")
    current = flags.join(known, key, "left").select(*FLAG_COLUMNS, change.alias("change"))
    return current.union(old.join(flags, key, "left_anti").select(*FLAG_COLUMNS, F.lit("withdrawn").alias("change")))


def silent_sellers(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """All silences in the order feed as read so far; ``flag_changes`` tells what this run changed."""
    work = work or feeds.stream_dir(spark, "streaming_silent_sellers", base)
    target, checkpoint = os.path.join(work, "updates"), os.path.join(work, "checkpoint")
    feeds.use_rocksdb_state(spark)
    # No watermark: an order may arrive however late.
    daily = (
        feeds.read_feed(spark, base, "seller_orders")
        .dropDuplicates(["order_id"])
        .groupBy("seller_id", "order_date")
        .agg(F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(38,2)").alias("gmv"))
    )
    query = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(feeds.upsert_batches(target))
        .trigger(availableNow=True)
        .start()
    )
    feeds.run_to_end(query)
    days = feeds.latest_per_key(daily, target, ["seller_id", "order_date"], ["seller_id", "order_date", "gmv"])
    versions.replace_table(with_changes(silences(days), _flags(spark, work).where("change != 'withdrawn'")), os.path.join(work, "flags"))
    return _flags(spark, work).where("change != 'withdrawn'").select(*FLAG_COLUMNS)


def _flags(spark: SparkSession, work: str) -> DataFrame:
    place = versions.published(spark, os.path.join(work, "flags"))
    return spark.read.schema(FLAGS).parquet(place) if place else spark.createDataFrame([], FLAGS)


def flag_changes(spark: SparkSession, work: str) -> DataFrame:
    """The flags that the last run in ``work`` raised, ended or withdrew, for those who call the sellers."""
    return _flags(spark, work).where("change != 'kept'")


SILENT_SELLERS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, seller_id, order_date, gmv FROM seller_orders),
d AS (SELECT DISTINCT seller_id, order_date FROM o WHERE seller_id IS NOT NULL),
gaps AS (
    SELECT seller_id, order_date AS last_order_date, lead(order_date) OVER (PARTITION BY seller_id ORDER BY order_date) AS next_order_date FROM d
)
SELECT g.*, CAST(coalesce(next_order_date, (SELECT max(order_date) FROM o)) - last_order_date AS INTEGER) AS silent_days,
       (SELECT coalesce(sum(gmv), 0) FROM o WHERE o.seller_id = g.seller_id
        AND o.order_date > last_order_date - {GMV_DAYS} AND o.order_date <= last_order_date) AS gmv_before
FROM gaps g WHERE coalesce(next_order_date, (SELECT max(order_date) FROM o)) - last_order_date >= {SILENT_DAYS}
"""
