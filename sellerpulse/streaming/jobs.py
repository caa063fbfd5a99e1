"""Streaming jobs over the order and return feeds.

Each job runs a checkpointed query with ``trigger(availableNow=True)``: it
processes what has arrived, records its progress and state in the checkpoint,
and stops. Running it again resumes from the checkpoint without counting any
row twice; the functions return the sink's current contents.

* ``orders_dedup`` passes each ``order_id`` downstream once, into an
  append-only Parquet sink whose commit log keeps restarts exactly-once.
* ``seller_daily_gmv`` keeps daily GMV and order counts per seller, counting a
  row only if it arrived within seven days after the end of its order day.
* ``corrected_gmv`` keeps monthly GMV per seller right while later versions of orders arrive.
* ``return_reason_counts`` counts distinct returns per week and normalised reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.operators.cleaning import normalised_reason
from sellerpulse.plans.revisions import NEWEST_ORDERS_SQL, newest
from sellerpulse.plans.upsert import ORDER_COLUMNS
from sellerpulse.sources import schemas
from sellerpulse.streaming import feeds

LATE_DAYS = 7


def _midnight_utc(day: F.Column) -> F.Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def orders_dedup(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each ``order_id`` of the order feed once, as first delivered, all columns unchanged."""
    work = work or feeds.stream_dir(spark, "streaming_orders_dedup", base)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    feeds.use_rocksdb_state(spark)
    # Files written side by side overlap in time, so every key stays in state, on disk.
    stream = feeds.read_feed(spark, base, "seller_orders").dropDuplicates(["order_id"])
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    feeds.run_to_end(query)
    return spark.read.schema(stream.schema).parquet(sink).select(*ORDER_COLUMNS)


def seller_daily_gmv(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per (seller, order day): distinct orders and their GMV, from rows at most seven days late."""
    work = work or feeds.stream_dir(spark, "streaming_seller_daily_gmv", base)
    target, checkpoint = os.path.join(work, "updates"), os.path.join(work, "checkpoint")
    feeds.use_rocksdb_state(spark)
    orders = feeds.read_feed(spark, base, "seller_orders")
    on_time = orders.where(
        F.col("seller_id").isNotNull()
        & (F.col("ingested_at") < _midnight_utc(F.date_add(F.col("order_date"), LATE_DAYS + 1)))
    )
    # Lateness is judged row by row above. A watermark would also drop accepted rows of files that overlap in time.
    deduped = on_time.dropDuplicates(["order_id"])
    daily = deduped.groupBy("seller_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(18,2)").alias("gmv"),
    )
    query = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(feeds.upsert_batches(target))
        .trigger(availableNow=True)
        .start()
    )
    feeds.run_to_end(query)
    result = feeds.latest_per_key(daily, target, ["seller_id", "order_date"], ["seller_id", "order_date", "orders", "gmv"])
    return result.select("seller_id", "order_date", F.col("orders").cast("long"), F.col("gmv").cast("decimal(18,2)"))


def corrected_gmv(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per (seller, month): orders and their GMV, each order counted once in its newest version.

    State keeps the newest version per order, so a correction that moves an order
    takes it away from the seller and month it was counted for.
    """
    work = work or feeds.stream_dir(spark, "streaming_corrected_gmv", base)
    target, checkpoint = os.path.join(work, "updates"), os.path.join(work, "checkpoint")
    feeds.use_rocksdb_state(spark)
    orders = feeds.read_feed(spark, base, "seller_orders").withColumn("revision_id", F.lit(None).cast("string"))
    revisions = feeds.read_feed(spark, base, "order_revisions", schemas.ORDER_REVISIONS).select(*orders.columns)
    versions = orders.union(revisions).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    latest = versions.groupBy("order_id").agg(newest("seller_id", "order_month", "gmv").alias("row"))
    latest = latest.select("order_id", "row.*")
    query = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(feeds.upsert_batches(target))
        .trigger(availableNow=True)
        .start()
    )
    feeds.run_to_end(query)
    current = feeds.latest_per_key(latest, target, ["order_id"], ["seller_id", "order_month", "gmv"])
    total = F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(38,2)")
    return current.where("seller_id is not null").groupBy("seller_id", "order_month").agg(F.count("*").alias("orders"), total.alias("gmv"))


def return_reason_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per (week starting Monday, normalised reason): distinct returns. Null reasons form their own group."""
    work = work or feeds.stream_dir(spark, "streaming_return_reason_counts", base)
    target, checkpoint = os.path.join(work, "updates"), os.path.join(work, "checkpoint")
    feeds.use_rocksdb_state(spark)
    returns = feeds.read_feed(spark, base, "order_returns")
    # The return feed carries no arrival time, so deduplication keeps every key in state.
    counts = (
        returns.dropDuplicates(["return_id"])
        .select(
            F.to_date(F.date_trunc("week", F.col("return_date"))).alias("week_start"),
            normalised_reason().alias("return_reason"),
        )
        .groupBy("week_start", "return_reason")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(feeds.upsert_batches(target))
        .trigger(availableNow=True)
        .start()
    )
    feeds.run_to_end(query)
    result = feeds.latest_per_key(
        counts, target, ["week_start", "return_reason"], ["week_start", "return_reason", "returns"]
    )
    return result.select("week_start", "return_reason", F.col("returns").cast("long"))


# Reference statements in DuckDB SQL of the final results over the whole feeds,
# compared with the streaming results in the tests.

ORDERS_DEDUP_SQL = f"""
SELECT DISTINCT {", ".join(ORDER_COLUMNS)} FROM seller_orders
"""

SELLER_DAILY_GMV_SQL = f"""
WITH o AS (
    SELECT DISTINCT order_id, seller_id, order_date, gmv FROM seller_orders
    WHERE seller_id IS NOT NULL
      AND ingested_at < timezone('UTC', CAST(order_date + {LATE_DAYS + 1} AS TIMESTAMP))
)
SELECT seller_id, order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(18, 2)) AS gmv
FROM o GROUP BY seller_id, order_date
"""

RETURN_REASON_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT return_id, return_date, return_reason FROM order_returns)
SELECT CAST(date_trunc('week', return_date) AS DATE) AS week_start, lower(trim(return_reason)) AS return_reason,
       CAST(count(*) AS BIGINT) AS returns
FROM r GROUP BY 1, 2
"""

CORRECTED_GMV_SQL = f"""
SELECT seller_id, strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders, coalesce(sum(gmv), 0) AS gmv
FROM ({NEWEST_ORDERS_SQL}) WHERE seller_id IS NOT NULL GROUP BY ALL
"""
