"""Keeping an order table right while later versions of orders arrive in producer files.

The table starts with the order feed; every file of revisions is one delivery,
recorded in a commit log as in ``upsert``. An order's newest version is the one
that arrived last; of versions that arrived together, a revision beats the
feed's row and a larger ``revision_id`` beats a smaller one. That is a maximum
per order, so late, repeated and reordered files all lead to the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.plans import upsert
from sellerpulse.plans.upsert import ORDER_COLUMNS
from sellerpulse.plans.versions import replace_table

ORDER_FEED = "order-feed"


def newest(*columns: str) -> Column:
    """Aggregate: the given columns, nulls included, of the newest version in a group of versions."""
    return F.max_by(F.struct(*columns), F.struct("ingested_at", "revision_id"))


def merge_revisions(spark: SparkSession, orders: DataFrame, revisions: DataFrame, target: str) -> DataFrame:
    """Apply what ``target`` lacks of the order feed and the revision files; return the newest version of every order."""
    feed = orders.select(*ORDER_COLUMNS, F.lit(None).cast("string").alias("revision_id"), F.lit(ORDER_FEED).alias("file_id"))
    upsert.apply_deliveries(feed, "file_id", target)
    upsert.apply_deliveries(revisions.select(*feed.columns), "file_id", target)
    versions = upsert.committed_rows(spark, target, "file_id")
    latest = versions.groupBy("order_id").agg(newest(*ORDER_COLUMNS).alias("row")).select("row.*")
    return replace_table(latest, os.path.join(target, "snapshot"))


NEWEST_ORDERS_SQL = f"""
SELECT {", ".join(ORDER_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, revision_id DESC) AS place
    FROM (SELECT {", ".join(ORDER_COLUMNS)}, '' AS revision_id FROM seller_orders
          UNION ALL SELECT {", ".join(ORDER_COLUMNS)}, revision_id FROM order_revisions)
) WHERE place = 1
"""
