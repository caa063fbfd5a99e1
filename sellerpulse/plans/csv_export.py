"""CSV export of a report, read back with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sellerpulse.sources.csv_files import read_csv, write_csv


def round_trip(spark: SparkSession, df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Export ``df`` to ``path`` and return what reads back."""
    write_csv(df, path)
    return read_csv(spark, path, schema)
