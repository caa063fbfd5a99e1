"""Loading the four input tables.

Tables are read with their declared schemas (see ``schemas``), so Parquet column
pruning and filter pushdown work from the first operator on, and a file whose
types drift fails at read time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.sources import schemas
from sellerpulse.sources.csv_files import read_csv


@dataclass(frozen=True)
class SellerTables:
    """The four inputs of every job: seller master, order feed, return feed, listings."""

    sellers: DataFrame
    orders: DataFrame
    returns: DataFrame
    listings: DataFrame


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under a base folder: ``<base>/<name>.<fmt>``."""
    return os.path.join(base, f"{name}.{fmt}")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema.

    ``fmt`` is ``parquet`` (the default) or ``csv``: headed files as
    ``csv_files.write_csv`` writes them, where malformed rows are an error.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def load_tables(spark: SparkSession, base: str, fmt: str = "parquet") -> SellerTables:
    """Read sellers, seller_orders, order_returns and product_listings from ``base``."""
    return SellerTables(
        sellers=read_table(spark, base, "sellers", fmt),
        orders=read_table(spark, base, "seller_orders", fmt),
        returns=read_table(spark, base, "order_returns", fmt),
        listings=read_table(spark, base, "product_listings", fmt),
    )


def delivery_mark(tables: SellerTables) -> str:
    """A checksum of the files behind the tables; it changes when any file is added, replaced or removed."""
    files = None
    for table in (tables.sellers, tables.orders, tables.returns, tables.listings):
        found = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files = found if files is None else files.union(found)
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])
