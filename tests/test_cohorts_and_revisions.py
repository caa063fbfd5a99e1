"""Retention, feature drift, SQL reports, input profiles and corrected orders against DuckDB and small cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from conftest import duck
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from sellerpulse import jobs
from sellerpulse.operators import cohorts
from sellerpulse.plans import input_profile, revisions, sql_reports
from sellerpulse.sources import schemas
from sellerpulse.sources.tables import load_tables
from sellerpulse.streaming import jobs as SJ

BOTH = pytest.mark.parametrize("which", ["sf001", "odd"])


@BOTH
def test_retention_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(jobs.seller_retention_cohorts(spark, base), duck(base), cohorts.SELLER_RETENTION_COHORTS_SQL, rel=1e-12)


@BOTH
def test_city_report_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(jobs.sql_reports_on_named_tables(spark, base), duck(base), sql_reports.CITY_REPORT_SQL)


def test_named_tables_follow_the_last_load(spark, sf001, odd):
    count = "SELECT COUNT(*) FROM orders WHERE order_date <= :as_of"
    seen = []
    for base in (sf001, odd, sf001):
        sql_reports.register_tables(load_tables(spark, base))
        seen.append(sql_reports.sql_report(spark, count, dt.date(2030, 1, 1)).first()[0])
    assert seen[0] == seen[2] == duck(sf001).execute("SELECT count(DISTINCT order_id) FROM seller_orders").fetchone()[0]


def test_drift_of_small_groups(spark):
    past = spark.createDataFrame([(float(v), 1.0) for v in (1, 2, 3, 4)], "a double, b double")
    now = spark.createDataFrame([(float(v), 1.0) for v in (3, 4, 5, 6)], "a double, b double")
    assert rows_of(cohorts.feature_drift(past, now, ["a", "b"])) == [("a", 2.5, 4.5, 0.5), ("b", 1.0, 1.0, 0.0)]
    assert rows_of(cohorts.feature_drift(past, now.limit(0), ["a"])) == [("a", 2.5, None, None)]


def test_drift_report_against_all_thresholds(spark, sf001):
    from sellerpulse.operators import features as X

    t = load_tables(spark, sf001)
    days = (X.DEFAULT_CUTOFF, dt.date(2024, 6, 30))
    groups = [X.cohort_matrix(X.feature_matrix(t.sellers, t.orders, t.returns, t.listings, d)).toPandas() for d in days]
    for r in jobs.feature_drift_report(spark, sf001).collect():
        a, b = (g[r.feature].round(6) for g in groups)
        widest = max(abs((a <= v).mean() - (b <= v).mean()) for v in {*a, *b})
        assert r.ks_distance == pytest.approx(widest, abs=1e-12), r.feature
        assert r.train_mean == pytest.approx(groups[0][r.feature].mean()), r.feature


@BOTH
def test_profile_of_csv_inputs(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r[2:] for r in input_profile.csv_inputs_profile(spark, base, scratch).collect()}
    con = duck(base)
    for table, schema in schemas.TABLE_SCHEMAS.items():
        back, whole = load_tables(spark, scratch, "csv"), load_tables(spark, base)
        name = {"seller_orders": "orders", "order_returns": "returns", "product_listings": "listings"}.get(table, table)
        assert rows_of(getattr(back, name)) == rows_of(getattr(whole, name))
        for field in schema:
            c, kind = field.name, field.dataType.typeName()
            text = f"strftime({{}}({c}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp" else f"{{}}({c})::VARCHAR"
            size = f"coalesce(sum(length({c})), 0)::BIGINT" if kind == "string" else "NULL"
            sql = f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), {text.format('min')}, {text.format('max')}, {size} FROM {table}"
            assert got[table, c] == con.execute(sql).fetchone(), (table, c)


@BOTH
def test_revisions_give_the_newest_version(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    orders = load_tables(spark, base).orders
    files = spark.read.schema(schemas.ORDER_REVISIONS).parquet(os.path.join(base, "order_revisions.parquet"))
    # First the later half of the files, then everything.
    revisions.merge_revisions(spark, orders, files.where(F.crc32("file_id") % 2 == 0), scratch)
    merged = revisions.merge_revisions(spark, orders, files, scratch)
    assert_same(merged, duck(base), revisions.NEWEST_ORDERS_SQL)
    assert_same(SJ.corrected_gmv(spark, base, os.path.join(scratch, "stream")), duck(base), SJ.CORRECTED_GMV_SQL)


def test_old_version_in_a_late_file_changes_nothing(spark, scratch):
    day = dt.date(2024, 1, 1)

    def row(hour, gmv):
        return ("o1", None if gmv == 3 else "S", day, Decimal(gmv), 1, "F", dt.datetime(2024, 1, 2, hour))

    orders = spark.createDataFrame([row(9, 1)], schemas.SELLER_ORDERS)
    versions = [("r1", *row(10, 2), "f1"), ("r2", *row(12, 3), "f2"), ("r3", *row(11, 4), "f3")]
    merged = revisions.merge_revisions(spark, orders, spark.createDataFrame(versions, schemas.ORDER_REVISIONS), scratch)
    assert [(r.seller_id, r.gmv) for r in merged.collect()] == [(None, Decimal(3))]
