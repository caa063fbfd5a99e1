"""Saved named tables: reports, reloads, stopped loads, and joins that move no rows."""

from __future__ import annotations

import dataclasses

import pytest
from conftest import duck
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from sellerpulse.plans import saved_tables, versions
from sellerpulse.sources.tables import load_tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_net_gmv_after_returns(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    saved_tables.save_tables(load_tables(spark, base), scratch, "shop")
    assert_same(saved_tables.net_gmv_after_returns(spark, "shop"), duck(base), saved_tables.NET_GMV_AFTER_RETURNS_SQL)


def test_loads_replace_tables_whole_or_not_at_all(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    saved_tables.save_tables(tables, scratch, "shop")
    before = rows_of(spark.table("shop.orders"))
    running = spark.table("shop.orders")

    failing = tables.returns.withColumn("return_id", F.when(F.col("return_id") > "", F.raise_error(F.lit("stopped midway"))).cast("string"))
    with pytest.raises(Exception, match="stopped midway"):
        saved_tables.save_tables(dataclasses.replace(tables, returns=failing, orders=tables.orders.limit(5)), scratch, "shop")
    assert rows_of(spark.table("shop.orders")) == before

    few = dataclasses.replace(tables, orders=tables.orders.where("order_date >= '2024-06-01'"))
    saved_tables.save_tables(few, scratch, "shop")
    after = rows_of(spark.table("shop.orders"))
    assert 0 < len(after) < len(before) and rows_of(running) == before

    # A catalogue that doesn't know the tables yet, as in another application.
    saved_tables.open_tables(spark, scratch, "shop_elsewhere")
    assert rows_of(spark.table("shop_elsewhere.orders")) == after
    with pytest.raises(ValueError, match="no tables were saved"):
        saved_tables.open_tables(spark, scratch + "/nothing")


def test_orders_meet_their_returns_without_an_exchange(spark, sf001, scratch):
    saved_tables.save_tables(load_tables(spark, sf001), scratch, "shop")
    saved_tables.open_tables(spark, scratch, "shop_elsewhere")
    for database in ("shop", "shop_elsewhere"):
        orders, returns = (spark.table(f"{database}.{name}") for name in ("orders", "returns"))
        plan = orders.hint("merge").join(returns, "order_id")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_tables_can_be_replaced_from_their_own_rows(spark, scratch):
    assert versions.published(spark, scratch) is None
    table = versions.replace_table(spark.range(3), scratch)
    table = versions.replace_table(table.where("id > 0"), scratch)
    assert {r.id for r in spark.read.parquet(versions.published(spark, scratch)).collect()} == {r.id for r in table.collect()} == {1, 2}
