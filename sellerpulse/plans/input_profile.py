"""Profile of the inputs as delivered in CSV files: every column's nulls, distinct values and range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from sellerpulse.sources import schemas
from sellerpulse.sources.csv_files import write_csv
from sellerpulse.sources.tables import read_table, table_path


def _as_text(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``; repeated rows count each time.

    Ranges come from one aggregate over the typed columns. Distinct values are
    counted from one list of (column, value), reduced before it is shuffled.
    """
    ranges = []
    for field in table.schema:
        c = F.col(field.name)
        length = F.coalesce(F.sum(F.length(c)), F.lit(0)) if isinstance(field.dataType, StringType) else F.lit(None)
        ranges.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(c.isNull()).alias("null_count"),
                _as_text(F.min(c), field).alias("min_value"),
                _as_text(F.max(c), field).alias("max_value"),
                length.cast("long").alias("total_characters"),
            )
        )
    per_column = table.agg(F.array(*ranges).alias("all")).select(F.inline("all"))
    texts = table.select(*[_as_text(F.col(f.name), f).alias(f.name) for f in table.schema])
    values = texts.unpivot([], texts.columns, "column_name", "value").where("value is not null").distinct()
    distinct = values.groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    return per_column.join(distinct, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        "min_value",
        "max_value",
        "total_characters",
    )


def csv_inputs_profile(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the four inputs under ``base`` as CSV to ``out_dir``, and profile them as they read back."""
    profiles = []
    for name in schemas.TABLE_SCHEMAS:
        write_csv(read_table(spark, base, name), table_path(out_dir, name, "csv"))
        profiles.append(profile(read_table(spark, out_dir, name, "csv"), name))
    return reduce(DataFrame.unionByName, profiles)
