"""Declared schemas of the four input tables.

Reading with a declared schema keeps type drift out of the reports: a file whose
columns do not match fails fast instead of being silently re-inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("account_tier", T.StringType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)

SELLER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("gmv", MONEY),
        T.StructField("num_items", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ORDER_RETURNS = T.StructType(
    [
        T.StructField("return_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("return_reason", T.StringType()),
    ]
)

PRODUCT_LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("listed_price", MONEY),
        T.StructField("competitor_price", MONEY),
    ]
)

# Later versions of orders, in producer files.
ORDER_REVISIONS = T.StructType(
    [T.StructField("revision_id", T.StringType()), *SELLER_ORDERS.fields, T.StructField("file_id", T.StringType())]
)

TABLE_SCHEMAS = {
    "sellers": SELLERS,
    "seller_orders": SELLER_ORDERS,
    "order_returns": ORDER_RETURNS,
    "product_listings": PRODUCT_LISTINGS,
}

# Key column of each table: the value that identifies one delivery of a row.
TABLE_KEYS = {
    "sellers": "seller_id",
    "seller_orders": "order_id",
    "order_returns": "return_id",
    "product_listings": "listing_id",
}

# Output schema of the per-seller return-rate report, used to read its CSV export back.
SELLER_RETURN_RATES = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_returns", T.LongType()),
        T.StructField("return_rate_pct", T.DoubleType()),
        T.StructField("quality_returns", T.LongType()),
        T.StructField("size_returns", T.LongType()),
        T.StructField("damage_returns", T.LongType()),
    ]
)
