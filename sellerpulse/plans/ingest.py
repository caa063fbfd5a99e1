"""Ingestion of the four raw tables into clean tables, with a quarantine.

Each table is read with its declared schema (a type mismatch fails the read),
repeated deliveries of a key are reduced to one row, and rows breaking a
validity rule go to a quarantine table tagged with the first rule they break.
Clean and quarantine tables are written with overwrite, so a rerun after a stop
replaces any partial output with identical tables. The returned counts are
read back from what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.operators.cleaning import normalised_reason, tasks_for
from sellerpulse.sources.tables import SellerTables

TABLE_ORDER = ["sellers", "seller_orders", "order_returns", "product_listings"]


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key. Repeated deliveries are exact copies, so a distinct over all columns suffices."""
    return df.repartition(tasks_for(df), key).distinct()


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def tag_rows(tables: SellerTables) -> dict[str, DataFrame]:
    """Per table: one row per key with a ``rule`` column, null for rows that are kept."""
    one_seller = _one_per_key(tables.sellers, "seller_id")
    one_order = _one_per_key(tables.orders, "order_id")
    # Known keys come from the deduplicated frames, already partitioned by key.
    seller_ids = one_seller.select("seller_id").distinct().withColumn("__known", F.lit(True))
    order_ids = one_order.select("order_id").distinct().withColumn("__order_known", F.lit(True))

    sellers = one_seller.withColumn("rule", F.lit(None).cast("string"))

    orders = one_order.join(seller_ids, "seller_id", "left")
    orders = orders.withColumn(
        "rule",
        _first_rule(
            [
                ("null seller_id", F.col("seller_id").isNull()),
                ("unknown seller_id", F.col("__known").isNull()),
                ("null gmv", F.col("gmv").isNull()),
                ("negative gmv", F.col("gmv") < 0),
                ("bad num_items", F.col("num_items").isNull() | (F.col("num_items") < 1)),
            ]
        ),
    ).drop("__known")

    returns = _one_per_key(tables.returns, "return_id").join(order_ids, "order_id", "left")
    returns = returns.withColumn(
        "rule", _first_rule([("unknown order_id", F.col("__order_known").isNull())])
    ).drop("__order_known")

    listings = _one_per_key(tables.listings, "listing_id").join(seller_ids, "seller_id", "left")
    listings = listings.withColumn(
        "rule",
        _first_rule(
            [
                ("non-positive listed_price", F.col("listed_price") <= 0),
                ("unknown seller_id", F.col("__known").isNull()),
            ]
        ),
    ).drop("__known")

    columns = {
        "sellers": tables.sellers.columns,
        "seller_orders": tables.orders.columns,
        "order_returns": tables.returns.columns,
        "product_listings": tables.listings.columns,
    }
    tagged = {"sellers": sellers, "seller_orders": orders, "order_returns": returns, "product_listings": listings}
    return {name: tagged[name].select(*columns[name], "rule") for name in TABLE_ORDER}


def _raw(tables: SellerTables, name: str) -> DataFrame:
    return {
        "sellers": tables.sellers,
        "seller_orders": tables.orders,
        "order_returns": tables.returns,
        "product_listings": tables.listings,
    }[name]


def ingest_raw_tables(spark: SparkSession, tables: SellerTables, out_dir: str) -> DataFrame:
    """Write ``clean/<table>`` and ``quarantine/<table>`` under ``out_dir``; return counts per table.

    Columns: ``table_name, rows_read, rows_repeated, rows_quarantined, rows_kept``,
    with ``rows_read = rows_repeated + rows_quarantined + rows_kept``. In the
    clean returns the reason is trimmed and lower-cased.
    """
    counted = []
    for name, tagging in tag_rows(tables).items():
        # Tag once, then split the staged rows into the clean and quarantine tables.
        staged = os.path.join(out_dir, "_tagged", name)
        tagging.write.mode("overwrite").parquet(staged)
        tagged = spark.read.parquet(staged)
        clean = tagged.where(F.col("rule").isNull()).drop("rule")
        if name == "order_returns":
            clean = clean.withColumn("return_reason", normalised_reason())
        clean_path = os.path.join(out_dir, "clean", name)
        quarantine_path = os.path.join(out_dir, "quarantine", name)
        clean.write.mode("overwrite").parquet(clean_path)
        tagged.where(F.col("rule").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
        stacked = (
            _raw(tables, name).select(F.lit("read").alias("kind"))
            .unionByName(spark.read.parquet(clean_path).select(F.lit("kept").alias("kind")))
            .unionByName(spark.read.parquet(quarantine_path).select(F.lit("quarantined").alias("kind")))
        )
        counted.append(
            stacked.agg(
                F.count_if(F.col("kind") == "read").alias("rows_read"),
                F.count_if(F.col("kind") == "quarantined").alias("rows_quarantined"),
                F.count_if(F.col("kind") == "kept").alias("rows_kept"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("long"),
                (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_kept")).cast("long").alias("rows_repeated"),
                F.col("rows_quarantined").cast("long"),
                F.col("rows_kept").cast("long"),
            )
        )
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


# Reference statement in DuckDB SQL of the counts, over views named after the
# input tables; compared with the job's result in the tests.

INGEST_COUNTS_SQL = """
WITH known_sellers AS (SELECT DISTINCT seller_id FROM sellers),
known_orders AS (SELECT DISTINCT order_id FROM seller_orders),
o AS (SELECT DISTINCT * FROM seller_orders),
r AS (SELECT DISTINCT * FROM order_returns),
l AS (SELECT DISTINCT * FROM product_listings),
c AS (
    SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows_read,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows, 0 AS bad
    UNION ALL
    SELECT 'seller_orders', (SELECT count(*) FROM seller_orders), (SELECT count(*) FROM o),
           (SELECT count(*) FROM o WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM known_sellers)
                OR gmv IS NULL OR gmv < 0 OR num_items IS NULL OR num_items < 1)
    UNION ALL
    SELECT 'order_returns', (SELECT count(*) FROM order_returns), (SELECT count(*) FROM r),
           (SELECT count(*) FROM r WHERE order_id NOT IN (SELECT order_id FROM known_orders))
    UNION ALL
    SELECT 'product_listings', (SELECT count(*) FROM product_listings), (SELECT count(*) FROM l),
           (SELECT count(*) FROM l WHERE listed_price <= 0 OR seller_id NOT IN (SELECT seller_id FROM known_sellers))
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_read - distinct_rows AS BIGINT) AS rows_repeated,
       CAST(bad AS BIGINT) AS rows_quarantined, CAST(distinct_rows - bad AS BIGINT) AS rows_kept
FROM c
"""
