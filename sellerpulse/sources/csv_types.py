"""CSV folders without declared types: find the narrowest type of every column and load with it.

Every value has a kind, and kinds merge: a column's kinds within a file are the
union of its values', those of the column the union of its files'. So one pass
over the folder tells the type of each column in each file, which types all
files agree on, and which files differ.

Types are chosen so that loading changes no value: numbers with needless zeros
or signs, and anything with surrounding spaces, stay texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerpulse.sources.csv_files import column, csv_reader, unguarded

# One bit per kind of value.
BIGINT, DECIMAL, DATE, TIMESTAMP, STRING = (1 << i for i in range(5))
# The type that fits all values of a set of kinds; any other mix is a string.
TYPES = {0: "none", BIGINT: "bigint", DECIMAL: "decimal", BIGINT | DECIMAL: "decimal", DATE: "date", TIMESTAMP: "timestamp"}
SPARK_TYPES = {"bigint": "bigint", "decimal": "decimal(38,18)", "date": "date"}

WHOLE = r"^(?:0|-?[1-9][0-9]{0,19})\z"
FRACTION = r"^-?(?:0|[1-9][0-9]{0,19})\.[0-9]{0,17}[1-9]\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"


def _utc(value: Column) -> Column:
    return F.concat(value, F.lit("Z")).try_cast("timestamp")


def kind(value: Column) -> Column:
    """The bit of a text's kind; nulls have none."""
    whole = F.when(value.try_cast("bigint").isNotNull(), BIGINT).otherwise(DECIMAL)
    return (
        F.when(value.isNull(), 0)
        .when(value.rlike(WHOLE), whole)
        .when(value.rlike(FRACTION), DECIMAL)
        .when(value.rlike(DAY) & value.try_cast("date").isNotNull(), DATE)
        .when(value.rlike(MOMENT) & _utc(value).isNotNull(), TIMESTAMP)
        .otherwise(STRING)
    )


def type_of(kinds: Column) -> Column:
    """The narrowest type for a set of kinds."""
    found = F.lit("string")
    for mask, name in TYPES.items():
        found = F.when(kinds == mask, name).otherwise(found)
    return found


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV folder with every column as written. All files must have the same header."""
    return csv_reader(spark).csv(path)


def inferred_types(texts: DataFrame) -> DataFrame:
    """Per file and column of a CSV folder: ``file``, ``column_name``, ``file_type`` and ``load_type``.

    ``texts`` comes from ``read_texts``. ``load_type`` is the narrowest of
    ``bigint``, ``decimal``, ``date``, ``timestamp`` and ``string`` that fits the
    column in all files, ``file_type`` that within the file. A column of nulls
    alone is ``none``. Files without rows tell nothing and are left out.
    """
    masks = [F.bit_or(kind(unguarded(column(name)))).alias(f"kinds_{i}") for i, name in enumerate(texts.columns)]
    by_file = texts.groupBy(F.col("_metadata.file_path").alias("file")).agg(*masks)
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"kinds_{i}").alias("kinds")) for i, name in enumerate(texts.columns)])
    kinds = by_file.select("file", F.inline(columns))
    # The kinds of a column's files merge to those of the column.
    merged = F.bit_or("kinds").over(Window.partitionBy("column_name"))
    return kinds.select("file", "column_name", type_of(F.col("kinds")).alias("file_type"), type_of(merged).alias("load_type"))


def disagreeing_files(types: DataFrame) -> DataFrame:
    """The files and columns whose own type is not the one that the column is loaded with."""
    return types.where("file_type != load_type")


def load_inferred(texts: DataFrame, types: DataFrame) -> DataFrame:
    """The rows of ``read_texts`` with the ``load_type`` of ``types``; columns of nulls alone are strings."""
    # One row per column of the table.
    found = {r.column_name: r.load_type for r in types.select("column_name", "load_type").distinct().collect()}

    def typed(name: str) -> Column:
        value = unguarded(column(name))
        if found.get(name) == "timestamp":
            return _utc(value)
        return value.cast(SPARK_TYPES[found[name]]) if found.get(name) in SPARK_TYPES else value

    return texts.select(*[typed(name).alias(name) for name in texts.columns])
