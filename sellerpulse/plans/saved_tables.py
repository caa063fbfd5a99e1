"""The inputs as lasting named tables, which analysts can read even while they are loaded anew.

A load writes all tables beside those of earlier loads and publishes them at
once (see ``versions``), so a load that stops midway changes nothing. Names are
views in a database of their own: whoever queries one gets the tables published
last, and queries already running keep theirs. Another session, or one of another
application, picks the names up with ``open_tables``.

Orders and returns are bucketed by ``order_id``, so joining them moves no rows,
and within a bucket rows are sorted by seller and date, so Parquet skips what a
report on a few sellers or days doesn't need.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.plans import versions
from sellerpulse.sources.tables import SellerTables

DATABASE = "marketplace"
# One task writes a bucket and holds its rows while it drops repeats.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 8


class Layout(NamedTuple):
    """The column that deals a table's rows out to buckets, and their order within one."""

    bucket_by: str
    sort_by: tuple[str, ...]


LAYOUTS = {
    "sellers": Layout("seller_id", ("seller_id",)),
    "orders": Layout("order_id", ("seller_id", "order_date")),
    "returns": Layout("order_id", ("seller_id", "return_date")),
    "product_listings": Layout("listing_id", ("seller_id",)),
}


def save_tables(tables: SellerTables, folder: str, database: str = DATABASE) -> None:
    """Save the inputs under ``folder`` and name them in ``database``; repeated orders and returns are saved once."""
    spark = tables.orders.sparkSession
    # Counting reads only the files' footers.
    buckets = max(LEAST_BUCKETS, math.ceil(tables.orders.count() / ROWS_PER_BUCKET))
    place = versions.new_version(folder)
    inputs = {"sellers": tables.sellers, "orders": tables.orders, "returns": tables.returns, "product_listings": tables.listings}
    keys = {"orders": "order_id", "returns": "return_id"}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in inputs.items():
        layout = LAYOUTS[name]
        # Dealt out as the buckets are, every task writes one file; repeats of a row meet there too.
        dealt = table.repartition(buckets, layout.bucket_by)
        rows = dealt.dropDuplicates([layout.bucket_by, keys[name]]) if name in keys else dealt
        writer = rows.write.bucketBy(buckets, layout.bucket_by).sortBy(*layout.sort_by).option("path", f"{place}/{name}")
        writer.saveAsTable(_stored_name(database, name, place))
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{place}/layout")
    versions.publish(spark, folder, place)
    _name_views(spark, database, place)


def open_tables(spark: SparkSession, folder: str, database: str = DATABASE) -> None:
    """Name the tables published last under ``folder`` in this session's catalogue."""
    place = versions.published(spark, folder)
    if place is None:
        raise ValueError(f"no tables were saved under {folder}")
    buckets = spark.read.parquet(f"{place}/layout").first()["buckets"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, layout in LAYOUTS.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{place}/{name}").schema)
        arranged = f"CLUSTERED BY ({layout.bucket_by}) SORTED BY ({', '.join(layout.sort_by)}) INTO {buckets} BUCKETS"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_stored_name(database, name, place)} ({columns}) USING parquet {arranged} LOCATION '{place}/{name}'")
    _name_views(spark, database, place)


def _stored_name(database: str, name: str, place: str) -> str:
    return f"{database}.{name}_{place.rsplit('-', 1)[1]}"


def _name_views(spark: SparkSession, database: str, place: str) -> None:
    for name in LAYOUTS:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {_stored_name(database, name, place)}")


def net_gmv_after_returns(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Per seller and month of ordering: orders, those returned, and what the sales are worth without them.

    An order counts as returned, in full and once, when any return names it.
    Orders without a seller are left out; unknown sellers stay.
    """
    orders = spark.table(f"{database}.orders").where("seller_id IS NOT NULL")
    returned = spark.table(f"{database}.returns").select("order_id").distinct().withColumn("returned", F.lit(True))
    money = lambda total: F.coalesce(total, F.lit(0)).cast("decimal(38,2)")
    month = F.date_format("order_date", "yyyy-MM").alias("order_month")
    report = orders.join(returned, "order_id", "left").groupBy("seller_id", month).agg(
        F.count("*").alias("orders"),
        money(F.sum("gmv")).alias("gross_gmv"),
        F.count("returned").alias("returned_orders"),
        money(F.sum(F.when(F.col("returned"), F.col("gmv")))).alias("returned_gmv"),
    )
    return report.withColumn("net_gmv", (F.col("gross_gmv") - F.col("returned_gmv")).cast("decimal(38,2)"))


NET_GMV_AFTER_RETURNS_SQL = """
WITH orders AS (SELECT DISTINCT * FROM seller_orders),
valued AS (SELECT *, order_id IN (SELECT order_id FROM order_returns) AS returned FROM orders WHERE seller_id IS NOT NULL)
SELECT seller_id, strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS gross_gmv,
       count(*) FILTER (WHERE returned) AS returned_orders,
       CAST(coalesce(sum(gmv) FILTER (WHERE returned), 0) AS DECIMAL(38,2)) AS returned_gmv,
       CAST(coalesce(sum(gmv) FILTER (WHERE NOT returned), 0) AS DECIMAL(38,2)) AS net_gmv
FROM valued GROUP BY ALL
"""
