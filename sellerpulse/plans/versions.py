"""Tables that are replaced as a whole while others read them.

A new version is written beside the old ones and then published by one row in a
log. Readers take the version published last, so a run that stops anywhere
leaves the table as it was. Versions published earlier stay until whoever owns
the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version string, number long"


def _log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG).parquet(f"{folder}/_published")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_version(folder: str) -> str:
    """A place under ``folder`` for the next version; nobody reads it before it is published."""
    return f"{folder}/version-{uuid.uuid4().hex[:12]}"


def published(spark: SparkSession, folder: str) -> str | None:
    """The place of the version published last, or None."""
    log = _log(spark, folder)
    last = log.orderBy(F.desc("number"), "version").first() if log is not None else None
    return f"{folder}/{last.version}" if last else None


def publish(spark: SparkSession, folder: str, place: str) -> None:
    """From now on readers of ``folder`` get the version at ``place``."""
    log = _log(spark, folder)
    number = (log.agg(F.max("number")).first()[0] or 0) + 1 if log is not None else 1
    row = spark.createDataFrame([(place.rsplit("/", 1)[1], number)], LOG)
    row.coalesce(1).write.mode("append").parquet(f"{folder}/_published")


def replace_table(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as the new content of ``folder`` and return it read back; it may be computed from the old content."""
    spark, place = table.sparkSession, new_version(folder)
    table.write.parquet(place)
    publish(spark, folder, place)
    return spark.read.schema(table.schema).parquet(place)
