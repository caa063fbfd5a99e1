r"""Headed CSV files, written so that every value reads back with its declared schema.

Every value is quoted and surrounding white space is kept, quotes are doubled,
nulls are written as the conventional ``\N`` marker and empty strings as
``""``, so names with spaces, tabs, quotes, line breaks or non-ASCII letters,
empty names and null ratios all survive the round trip. A text that begins with
a backslash gets another one in front, so no text reads back as null. Reading
fails on any malformed row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}
# Values may span lines, so a file can't be split: one task reads it whole.
ROWS_PER_FILE = 500_000


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    return df.select(*[change(column(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else column(f.name) for f in df.schema])


def unguarded(text: Column) -> Column:
    """A text as it was before ``write_csv`` set it apart from the null marker."""
    return F.when(text.startswith("\\"), F.substr(text, F.lit(2))).otherwise(text)


def write_csv(df: DataFrame, path: str, file_by: str | None = None, compression: str = "none", values: Sequence[Column] | None = None) -> None:
    """Write a headed CSV folder at ``path``, replacing earlier output.

    With ``file_by``, every value of that column gets a file of its own, and the
    column itself is left out. ``compression`` is that of the files, such as ``gzip``.
    ``values`` are written in place of the columns of ``df``. They are computed where
    the files are written, as most values are shorter before they become text.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, file_by) if file_by else df
    if values is not None:
        dealt = dealt.select(*values, *([column(file_by)] if file_by else []))
    guarded = _texts(dealt, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = guarded.write.mode("overwrite").options(**CSV_OPTIONS, compression=compression)
    (writer.partitionBy(file_by) if file_by else writer.option("maxRecordsPerFile", ROWS_PER_FILE)).csv(path)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reads what ``write_csv`` writes, also in subfolders, failing on malformed rows and on files with another header."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("quoteAll", "emptyValue")}
    return spark.read.options(**options, emptyValue="", multiLine="true", mode="FAILFAST", enforceSchema="false", recursiveFileLookup="true")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema."""
    return _texts(csv_reader(spark).schema(schema).csv(path), unguarded)
