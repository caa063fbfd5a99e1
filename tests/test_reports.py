"""Reports against their DuckDB reference statements and hand-computed cases."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from conftest import duck
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from sellerpulse import jobs
from sellerpulse.functions.stats import exact_median
from sellerpulse.operators import reports as Q
from sellerpulse.sources import schemas
from sellerpulse.sources.tables import load_tables


@pytest.mark.parametrize(
    "name, sql",
    [
        ("seller_gmv_summary", Q.SELLER_GMV_SUMMARY_SQL),
        ("seller_return_rates", Q.SELLER_RETURN_RATES_SQL),
        ("category_pricing_benchmark", Q.CATEGORY_PRICING_BENCHMARK_SQL),
        ("seller_catalogue_health", Q.SELLER_CATALOGUE_HEALTH_SQL),
        ("dataset_summary", Q.DATASET_SUMMARY_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_reference(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, base), duck(base), sql)


# Rows built below are made up for the tests.


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.SELLER_ORDERS)


def _sellers(spark, ids):
    return spark.createDataFrame(
        [(i, f"name {i}", "Footwear", None, dt.date(2023, 1, 1), "Gold", 1) for i in ids], schemas.SELLERS
    )


def _order(oid, sid, day, gmv):
    return (oid, sid, day, None if gmv is None else Decimal(gmv), 1, "Footwear", dt.datetime(2024, 7, 1))


def test_month_over_month_null_when_current_month_silent(spark):
    sellers = _sellers(spark, ["SL-1", "SL-2"])
    orders = _orders(
        spark,
        [
            _order("o1", "SL-1", dt.date(2024, 5, 15), "100.00"),
            _order("o2", "SL-2", dt.date(2024, 6, 15), "100.00"),
        ],
    )
    out = {r.seller_id: r for r in Q.seller_gmv_summary(sellers, orders, dt.date(2024, 6, 30)).collect()}
    assert out["SL-1"].gmv_cur_month == 0.0 and out["SL-1"].gmv_prev_month == 100.0
    assert out["SL-1"].gmv_mom_change_pct is None
    assert out["SL-2"].gmv_mom_change_pct is None


def test_return_rate_rounds_half_away_on_exact_ratio(spark):
    sellers = _sellers(spark, ["SL-1"])
    orders = _orders(spark, [_order(f"o{i}", "SL-1", dt.date(2024, 1, 1), "1.00") for i in range(400)])
    returns = spark.createDataFrame(
        [(f"r{i}", f"o{i}", "SL-1", dt.date(2024, 1, 5), " Quality Issue ") for i in range(93)],
        schemas.ORDER_RETURNS,
    )
    (row,) = Q.seller_return_rates(sellers, orders, returns).collect()
    assert (row.total_orders, row.total_returns, row.return_rate_pct, row.quality_returns) == (400, 93, 23.3, 93)


def test_order_returned_twice_counts_two(spark):
    sellers = _sellers(spark, ["SL-1", "SL-9"])
    orders = _orders(spark, [_order("o1", "SL-1", dt.date(2024, 1, 1), "5.00")] * 2)
    returns = spark.createDataFrame(
        [
            ("r1", "o1", "SL-1", dt.date(2024, 1, 2), "damaged"),
            ("r1", "o1", "SL-1", dt.date(2024, 1, 2), "damaged"),
            ("r2", "o1", None, dt.date(2024, 1, 3), None),
            ("r3", "o-missing", "SL-1", dt.date(2024, 1, 3), "damaged"),
        ],
        schemas.ORDER_RETURNS,
    )
    out = {r.seller_id: r for r in Q.seller_return_rates(sellers, orders, returns).collect()}
    assert (out["SL-1"].total_orders, out["SL-1"].total_returns, out["SL-1"].return_rate_pct) == (1, 2, 200.0)
    assert out["SL-1"].damage_returns == 1
    assert (out["SL-9"].total_orders, out["SL-9"].return_rate_pct) == (0, None)


def _listings(spark, rows):
    return spark.createDataFrame(
        [
            (f"L{i}", sid, "thing", cat, Decimal(lp), None if cp is None else Decimal(cp))
            for i, (sid, cat, lp, cp) in enumerate(rows)
        ],
        schemas.PRODUCT_LISTINGS,
    )


def test_median_interpolates_and_gap_is_ratio_of_means(spark):
    listings = _listings(
        spark,
        [("S", "A", "1.00", None), ("S", "A", "2.00", None), ("S", "A", "3.00", None), ("S", "A", "10.00", None),
         ("S", "B", "110.00", "100.00"), ("S", "B", "900.00", "1000.00")],
    )
    out = {r.category: r for r in Q.category_pricing_benchmark(listings).collect()}
    assert out["A"].median_listed_price == 2.5
    assert out["A"].avg_competitor_price is None and out["A"].price_gap_pct is None
    assert out["B"].price_gap_pct == -8.18


def test_medians_of_whole_numbers_of_any_size(spark):
    """Negative, huge, repeated and missing values, a null group and a group without values."""
    rng = random.Random(3)
    groups = {
        "one": [7],
        "even": [1, 2, 3, 10],
        "signs": [-(2**40), -1, 0, 1, 2**40],
        "hot": [5] * 900 + [70_000] * 901,
        "wide": [rng.randrange(-(2**50), 2**50) for _ in range(400)],
        None: [3, 9],
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("nothing", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.m for r in exact_median(df, ["k"], F.col("v"), "m").collect()}
    assert got == {k: statistics.median(values) for k, values in groups.items()}
    assert exact_median(df.limit(0), ["k"], F.col("v")).count() == 0


def test_catalogue_shares_keep_equal_prices_in_denominator(spark):
    sellers = _sellers(spark, ["S", "T"])
    listings = _listings(spark, [("S", "A", "2.00", "1.00"), ("S", "A", "1.00", "2.00"), ("S", "A", "1.00", "1.00")])
    out = {r.seller_id: r for r in Q.seller_catalogue_health(sellers, listings).collect()}
    assert (out["S"].pct_priced_above_competitor, out["S"].pct_priced_below_competitor) == (33.3, 33.3)
    assert (out["T"].total_listings, out["T"].avg_listed_price) == (0, None)


def test_approximate_quantiles_are_listed_prices_within_rank_band(spark, sf01):
    t = jobs.load_tables(spark, sf01)
    approx = {r.category: r for r in Q.approx_category_price_quantiles(t.listings).collect()}
    prices = {}
    for r in t.listings.select("category", "listed_price").collect():
        prices.setdefault(r.category, []).append(float(r.listed_price))
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        row = approx[cat]
        assert row.num_listings == n
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, q, v)
            band = max(1, 0.01 * n)
            assert any(abs(rk - q * n) <= band for rk in ranks), (cat, q, v, ranks)
        assert row.p25 <= row.p50 <= row.p75 <= row.p90


def test_approximate_monthly_counts_within_five_percent(spark, sf01):
    con = duck(sf01)
    exact = dict(
        (m, (s, o))
        for m, s, o in con.execute(
            "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT seller_id), count(DISTINCT order_id) "
            "FROM seller_orders GROUP BY 1"
        ).fetchall()
    )
    got = rows_of(jobs.approx_monthly_active_sellers(spark, sf01))
    assert len(got) == len(exact)
    for month, s, o in got:
        es, eo = exact[month]
        assert abs(s - es) <= 0.05 * es and abs(o - eo) <= 0.05 * eo


def test_reports_without_any_order(spark, sf001):
    t = load_tables(spark, sf001)
    none = t.orders.where("false")
    found = Q.seller_gmv_summary(t.sellers, none).collect()
    numbers = [f.name for f in Q.seller_gmv_summary(t.sellers, none).schema if f.dataType.simpleString() != "string"]
    assert len(found) == t.sellers.count() and all(r[c] in (0, None) for r in found for c in numbers)
    assert Q.seller_monthly_trend(none).count() == 0
