"""Streaming sources over the order and return feeds, and an idempotent upsert sink.

The feeds are read with the file source, a bounded number of files per
micro-batch, in the order the files are listed. Aggregates are emitted in update mode through
``foreachBatch``: each micro-batch writes its changed rows to its own
``batch_id`` partition with a dynamic overwrite, so a batch replayed after a
restart rewrites the same rows, and the result is the latest row per key.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sellerpulse import session
from sellerpulse.sources import schemas

FILES_PER_BATCH = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large operator state in RocksDB unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_feed(
    spark: SparkSession, base: str, table: str, schema: StructType | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The files ``<base>/<table>*.parquet``, or the files in folders of such names, as a stream, oldest first."""
    return (
        spark.readStream.schema(schema or schemas.TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{base}/{table}*.parquet")
    )


def stream_dir(spark: SparkSession, job: str, base: str) -> str:
    """A stable folder for one streaming job over one source folder (checkpoint and sink)."""
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return session.job_dir(spark, job, f"source-{tag}")


def upsert_batches(target: str):
    """A ``foreachBatch`` function writing each micro-batch to ``target/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    return write


def latest_per_key(updates: DataFrame, target: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch for each key of the upsert target that ``updates`` was written to."""
    schema = StructType([*updates.schema, StructField("batch_id", LongType())])
    rows = updates.sparkSession.read.schema(schema).parquet(target)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1).select(*columns)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
