"""Restated months and silent sellers against DuckDB, small cases and their laws."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from conftest import duck
from helpers import assert_same, rows_of

from sellerpulse import jobs
from sellerpulse.operators import restatements
from sellerpulse.sources import schemas
from sellerpulse.streaming import jobs as SJ
from sellerpulse.streaming import silences

BOTH = pytest.mark.parametrize("which", ["sf001", "odd"])


@BOTH
def test_restatements_match_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(jobs.gmv_restatements(spark, base), duck(base), restatements.GMV_RESTATEMENTS_SQL)


def _order(order_id, seller, day, gmv, arrived):
    return (order_id, seller, day, None if gmv is None else Decimal(gmv), 1, "F", arrived)


def test_a_month_is_restated_by_late_moved_and_cancelled_orders(spark):
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    orders = [
        _order("a", "S", jan, 10, dt.datetime(2024, 1, 31, 23, 59, 59, 999999)),
        _order("b", None, jan, 5, dt.datetime(2024, 2, 1)),
        _order("c", "S", feb, None, dt.datetime(2024, 1, 5)),
    ]
    later = [
        ("r1", *_order("a", "S", jan, 7, dt.datetime(2024, 2, 9)), "f"),
        ("r2", *_order("a", "S", feb, 8, dt.datetime(2024, 3, 9)), "f"),
        ("r3", *_order("a", "S", feb, 9, dt.datetime(2024, 3, 9)), "f"),
    ]
    feed, versions = spark.createDataFrame(orders * 2, schemas.SELLER_ORDERS), spark.createDataFrame(later, schemas.ORDER_REVISIONS)
    assert rows_of(restatements.gmv_restatements(feed, versions)) == [
        ("2024-01", "2024-01", 1, 10.0, 10.0, 0.0),
        ("2024-01", "2024-02", 2, 12.0, 5.0, -3.0),
        ("2024-01", "2024-03", 1, 5.0, 0.0, -7.0),
        ("2024-02", "2024-02", 1, 0.0, 0.0, 0.0),
        ("2024-02", "2024-03", 2, 9.0, 0.0, 9.0),
    ]
    # Versions that arrive later leave earlier closes alone.
    assert rows_of(restatements.gmv_restatements(feed, versions.limit(1))) == [
        ("2024-01", "2024-01", 1, 10.0, 10.0, 0.0),
        ("2024-01", "2024-02", 2, 12.0, 5.0, -3.0),
        ("2024-02", "2024-02", 1, 0.0, 0.0, 0.0),
    ]
    assert restatements.gmv_restatements(feed.limit(0), versions.limit(0)).count() == 0


@BOTH
def test_silent_sellers_match_reference(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    assert_same(silences.silent_sellers(spark, base, scratch), duck(base), silences.SILENT_SELLERS_SQL)


def test_flags_follow_late_orders_over_restarts(spark, scratch):
    feed, work = os.path.join(scratch, "feed", "seller_orders.parquet"), os.path.join(scratch, "work")
    arrived = dt.datetime(2024, 4, 1)

    def deliver(*rows):
        spark.createDataFrame([_order(*row, arrived) for row in rows], schemas.SELLER_ORDERS).coalesce(1).write.mode("append").parquet(feed)
        return rows_of(silences.silent_sellers(spark, os.path.dirname(feed), work))

    def changes():
        return sorted((r.seller_id, r.last_order_date.isoformat(), r.change) for r in silences.flag_changes(spark, work).collect())

    one, two, three = dt.date(2024, 1, 1), dt.date(2024, 1, 30), dt.date(2024, 3, 15)
    assert deliver(("a", "S", one, 1), ("b", "S", two, 2), ("c", "S", three, 4), ("d", None, dt.date(2024, 3, 20), 8)) == [("S", two, three, 45, 3.0)]
    assert changes() == [("S", "2024-01-30", "raised")]
    # A repeated order and a new seller; then nothing new at all.
    quiet = ("T", two, None, 50, 0.0)
    assert deliver(("a", "S", one, 1), ("e", "T", two, None)) == [("S", two, three, 45, 3.0), quiet]
    assert changes() == [("T", "2024-01-30", "raised")]
    assert len(rows_of(silences.silent_sellers(spark, os.path.dirname(feed), work))) == 2 and changes() == []
    # A late order disproves the first silence, and the other seller sells again.
    assert deliver(("f", "S", dt.date(2024, 2, 20), 16), ("g", "T", three, 32)) == [("T", two, three, 45, 0.0)]
    assert changes() == [("S", "2024-01-30", "withdrawn"), ("T", "2024-01-30", "ended")]


def test_streams_over_empty_feeds(spark, scratch):
    feed = os.path.join(scratch, "none")
    for table, schema in {**schemas.TABLE_SCHEMAS, "order_revisions": schemas.ORDER_REVISIONS}.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(feed, f"{table}.parquet"))
    runs = [silences.silent_sellers, SJ.orders_dedup, SJ.seller_daily_gmv, SJ.corrected_gmv, SJ.return_reason_counts]
    assert [run(spark, feed, os.path.join(scratch, run.__name__)).count() for run in runs] == [0] * 5
