"""Point-in-time features against their DuckDB reference statements, traps and properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import duck
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from sellerpulse import jobs
from sellerpulse.operators import features as X
from sellerpulse.sources import schemas
from sellerpulse.sources.tables import load_tables


@pytest.mark.parametrize(
    "name, sql",
    [
        ("feature_trailing_activity", X.FEATURE_TRAILING_ACTIVITY_SQL),
        ("feature_gmv_momentum", X.FEATURE_GMV_MOMENTUM_SQL),
        ("feature_trend_slopes", X.FEATURE_TREND_SLOPES_SQL),
        ("feature_return_quality", X.FEATURE_RETURN_QUALITY_SQL),
        ("feature_catalogue_pricing", X.FEATURE_CATALOGUE_PRICING_SQL),
        ("feature_tenure", X.FEATURE_TENURE_SQL),
        ("feature_one_hot", X.FEATURE_ONE_HOT_SQL),
        ("feature_matrix", X.FEATURE_MATRIX_SQL),
        ("training_cohort", X.TRAINING_COHORT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feature_matches_reference(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, base), duck(base), sql)


# Rows built below are made up for the tests.


def _order(oid, sid, day, gmv):
    return (oid, sid, day, None if gmv is None else Decimal(gmv), 1, "Footwear", dt.datetime(2024, 7, 1))


def _sellers(spark, ids, join=dt.date(2023, 1, 1), tier="Gold"):
    return spark.createDataFrame(
        [(i, f"name {i}", "Footwear", None, join, tier, 1) for i in ids], schemas.SELLERS
    )


def test_window_edges(spark):
    sellers = _sellers(spark, ["S"])
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    orders = spark.createDataFrame([_order(f"o{i}", "S", d, "1.00") for i, d in enumerate(days)], schemas.SELLER_ORDERS)
    (row,) = X.feature_trailing_activity(sellers, orders).collect()
    assert row.orders_30d == 2 and row.gmv_30d == 2.0
    (mom,) = X.feature_gmv_momentum(sellers, orders).collect()
    assert mom.gmv_prev30 == 1.0


def test_momentum_minus_hundred_and_zero(spark):
    sellers = _sellers(spark, ["A", "B"])
    orders = spark.createDataFrame(
        [_order("o1", "A", dt.date(2024, 2, 15), "100.00"), _order("o2", "B", dt.date(2024, 3, 15), "100.00")],
        schemas.SELLER_ORDERS,
    )
    out = {r.seller_id: r.gmv_mom_change for r in X.feature_gmv_momentum(sellers, orders).collect()}
    assert out == {"A": -100.0, "B": 0.0}


def test_slope_counts_empty_months_as_zero(spark):
    sellers = _sellers(spark, ["S"])
    orders = spark.createDataFrame(
        [_order(f"o{m}", "S", dt.date(2023, m, 10), "100.00") for m in (10, 11, 12)], schemas.SELLER_ORDERS
    )
    (row,) = X.feature_trend_slopes(sellers, orders).collect()
    assert row.gmv_trend_slope == pytest.approx(-900 / 35)
    assert row.order_trend_slope == pytest.approx(-9 / 35)


def test_return_rate_can_exceed_hundred(spark):
    sellers = _sellers(spark, ["S"])
    orders = spark.createDataFrame([_order("o1", "S", dt.date(2024, 3, 10), "1.00")], schemas.SELLER_ORDERS)
    returns = spark.createDataFrame(
        [(f"r{i}", f"old{i}", "S", dt.date(2024, 3, 1), "quality issue") for i in range(3)], schemas.ORDER_RETURNS
    )
    (row,) = X.feature_return_quality(sellers, orders, returns).collect()
    assert (row.return_rate, row.quality_return_pct) == (300.0, 100.0)


def test_mean_of_ratios_skips_zero_competitor(spark):
    sellers = _sellers(spark, ["A", "B"])
    listings = spark.createDataFrame(
        [
            ("L1", "A", "x", "F", Decimal("110.00"), Decimal("100.00")),
            ("L2", "A", "x", "F", Decimal("900.00"), Decimal("1000.00")),
            ("L3", "B", "x", "F", Decimal("110.00"), Decimal("100.00")),
            ("L4", "B", "x", "F", Decimal("50.00"), Decimal("0.00")),
        ],
        schemas.PRODUCT_LISTINGS,
    )
    out = {r.seller_id: r for r in X.feature_catalogue_pricing(sellers, listings).collect()}
    assert out["A"].avg_price_gap_pct == 0.0
    assert out["B"].avg_price_gap_pct == 10.0 and out["B"].price_above_competitor_pct == 100.0


def test_cohort_gate_excludes_exactly_ninety_days(spark):
    sellers = _sellers(spark, ["A", "B"])
    orders = spark.createDataFrame(
        [_order("o1", "A", dt.date(2024, 1, 1), "1.00"), _order("o2", "B", dt.date(2024, 1, 2), None)],
        schemas.SELLER_ORDERS,
    )
    assert [r.seller_id for r in X.training_cohort(sellers, orders).collect()] == ["B"]


def test_rows_after_cutoff_never_change_features(spark, sf001):
    t = load_tables(spark, sf001)
    full = rows_of(X.feature_matrix(t.sellers, t.orders, t.returns, t.listings))
    cut = X.DEFAULT_CUTOFF
    trimmed = rows_of(
        X.feature_matrix(
            t.sellers,
            t.orders.where(F.col("order_date") <= F.lit(cut)),
            t.returns.where(F.col("return_date") <= F.lit(cut)),
            t.listings,
        )
    )
    assert full == trimmed


def test_repartitioning_never_changes_features(spark, sf001):
    t = load_tables(spark, sf001)
    a = rows_of(X.feature_matrix(t.sellers, t.orders, t.returns, t.listings))
    b = rows_of(
        X.feature_matrix(
            t.sellers.repartition(5), t.orders.repartition(7), t.returns.repartition(3), t.listings.repartition(2)
        )
    )
    assert a == b


def test_windows_nest(spark, sf01):
    for r in jobs.feature_trailing_activity(spark, sf01).collect():
        assert r.gmv_30d <= r.gmv_60d <= r.gmv_90d


def test_price_gap_of_extreme_prices(spark):
    # Made-up listing whose price is far above the competitor's.
    rows = spark.createDataFrame([("S1", "1000000.00", "0.01")], "seller_id string, listed string, comp string").select(
        "seller_id", F.col("listed").cast("decimal(18,2)").alias("listed_price"), F.col("comp").cast("decimal(18,2)").alias("competitor_price")
    )
    row = X.catalogue_activity(rows).first()
    assert row.gap_units == 9_999_999_900 * X.GAP_SCALE
