"""The report stage: five seller and category reports written as one batch job.

The anchor (latest order date) is computed once and shared by all reports, and
the order feed is deduplicated once into a staged table that the three
order-based reports read, so the stage shuffles the feed once rather than
three times. Each report is written to its own folder with overwrite, sorted
for reading, so a rerun after a stop replaces partial output. The manifest
counts the rows read back from each written report.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.operators import reports as Q
from sellerpulse.operators.cleaning import distinct_orders
from sellerpulse.sources.tables import SellerTables


def build_reports(tables: SellerTables, anchor: dt.date, orders_unique: bool = False) -> dict[str, DataFrame]:
    """The five reports at one anchor, each sorted as it is presented."""
    t = tables
    u = orders_unique
    return {
        "seller_gmv_summary": Q.seller_gmv_summary(t.sellers, t.orders, anchor, orders_unique=u).orderBy(
            F.col("gmv_last_30d").desc(), "seller_id"
        ),
        "seller_return_rates": Q.seller_return_rates(t.sellers, t.orders, t.returns, orders_unique=u).orderBy(
            F.col("return_rate_pct").desc_nulls_last(), "seller_id"
        ),
        "category_pricing_benchmark": Q.category_pricing_benchmark(t.listings).orderBy(
            F.col("price_gap_pct").desc_nulls_last(), "category"
        ),
        "seller_monthly_trend": Q.seller_monthly_trend(t.orders, anchor, orders_unique=u).orderBy("seller_id"),
        "seller_catalogue_health": Q.seller_catalogue_health(t.sellers, t.listings).orderBy(
            F.col("total_listings").desc(), "seller_id"
        ),
    }


def report_stage_run(
    spark: SparkSession, tables: SellerTables, out_dir: str, anchor: dt.date | None = None
) -> DataFrame:
    """Write every report under ``out_dir/<report>``; return ``report_name, row_count, anchor_date``."""
    a = anchor or Q.latest_order_date(tables.orders)
    staged = os.path.join(out_dir, "_unique_orders")
    distinct_orders(tables.orders, "seller_id", "order_date", "gmv").write.mode("overwrite").parquet(staged)
    unique = replace(tables, orders=spark.read.parquet(staged))
    parts = []
    for name, df in build_reports(unique, a, orders_unique=True).items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("report_name"), "row_count", F.lit(a).alias("anchor_date")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference statement in DuckDB SQL of the manifest; compared in the tests.

REPORT_MANIFEST_SQL = f"""
WITH a AS (SELECT max(order_date) AS a FROM seller_orders)
SELECT 'seller_gmv_summary' AS report_name, CAST(count(*) AS BIGINT) AS row_count, (SELECT a FROM a) AS anchor_date
FROM sellers
UNION ALL SELECT 'seller_return_rates', CAST(count(*) AS BIGINT), (SELECT a FROM a) FROM sellers
UNION ALL SELECT 'category_pricing_benchmark', CAST(count(DISTINCT category) AS BIGINT), (SELECT a FROM a)
    FROM product_listings
UNION ALL SELECT 'seller_monthly_trend', CAST(count(DISTINCT seller_id) AS BIGINT), (SELECT a FROM a)
    FROM seller_orders, a
    WHERE seller_id IS NOT NULL AND order_date <= a.a
      AND order_date >= CAST(date_trunc('month', a.a) - to_months({Q.TREND_MONTHS - 1}) AS DATE)
UNION ALL SELECT 'seller_catalogue_health', CAST(count(*) AS BIGINT), (SELECT a FROM a) FROM sellers
"""
