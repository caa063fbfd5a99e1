"""Analysts' own SQL over the inputs as named tables.

``register_tables`` exposes ``sellers``, ``orders``, ``returns`` and
``product_listings`` as temporary views, each order and return once, and
``sql_report`` answers any ``SELECT`` over them with named parameters. Views
replace those of an earlier load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sellerpulse.sources.tables import SellerTables

CITY_REPORT = """
WITH recent AS (
    SELECT seller_id, COUNT(*) AS orders, SUM(gmv) AS gmv
    FROM orders WHERE order_date > :as_of - INTERVAL '90' DAY GROUP BY seller_id
)
SELECT s.city, COUNT(*) AS sellers, COUNT(r.seller_id) AS selling_sellers, COALESCE(SUM(r.orders), 0) AS orders, SUM(r.gmv) AS gmv
FROM sellers s LEFT JOIN recent r ON r.seller_id = s.seller_id GROUP BY s.city
"""


def register_tables(tables: SellerTables) -> None:
    """Name the inputs for SQL; copies of a row are equal, so any of them stands for its key."""
    tables.sellers.createOrReplaceTempView("sellers")
    tables.orders.dropDuplicates(["order_id"]).createOrReplaceTempView("orders")
    tables.returns.dropDuplicates(["return_id"]).createOrReplaceTempView("returns")
    tables.listings.createOrReplaceTempView("product_listings")


def latest_order_date(spark: SparkSession) -> dt.date | None:
    """The date up to which the named tables know orders."""
    return spark.sql("SELECT MAX(order_date) FROM orders").first()[0]


def sql_report(spark: SparkSession, text: str, as_of: dt.date | None) -> DataFrame:
    """The answer to a ``SELECT`` over the named tables; ``:as_of`` in the text stands for the date."""
    return spark.sql(text, args={"as_of": as_of})


CITY_REPORT_SQL = """
WITH orders AS (SELECT DISTINCT * FROM seller_orders),
recent AS (
    SELECT seller_id, count(*) AS orders, sum(gmv) AS gmv FROM orders
    WHERE order_date > (SELECT max(order_date) FROM orders) - 90 GROUP BY seller_id
)
SELECT s.city, count(*) AS sellers, count(r.seller_id) AS selling_sellers,
       CAST(coalesce(sum(r.orders), 0) AS BIGINT) AS orders, sum(r.gmv) AS gmv
FROM sellers s LEFT JOIN recent r ON r.seller_id = s.seller_id GROUP BY s.city
"""
