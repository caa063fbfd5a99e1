"""Batch and streaming jobs: results against DuckDB, laws, restarts and round trips."""

from __future__ import annotations

import os

import pytest
from conftest import duck
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from sellerpulse import jobs
from sellerpulse.functions.ranking import with_position
from sellerpulse.operators import portfolio as D
from sellerpulse.operators import reports as Q
from sellerpulse.operators import scoring as R
from sellerpulse.plans import csv_export, dashboard, ingest, report_stage, upsert, versions
from sellerpulse.sources import schemas
from sellerpulse.sources.tables import load_tables
from sellerpulse.streaming import jobs as SJ


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ingest_counts(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    out = ingest.ingest_raw_tables(spark, load_tables(spark, base), scratch)
    assert_same(out, duck(base), ingest.INGEST_COUNTS_SQL)
    for r in out.collect():
        assert r.rows_read == r.rows_repeated + r.rows_quarantined + r.rows_kept
    clean = spark.read.parquet(os.path.join(scratch, "clean", "order_returns"))
    reasons = {r[0] for r in clean.select("return_reason").distinct().collect()}
    assert all(x is None or x == x.strip().lower() for x in reasons)


def test_ingest_rerun_gives_identical_tables(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    ingest.ingest_raw_tables(spark, t, scratch).collect()
    first = rows_of(spark.read.parquet(os.path.join(scratch, "clean", "seller_orders")))
    ingest.ingest_raw_tables(spark, t, scratch).collect()
    assert rows_of(spark.read.parquet(os.path.join(scratch, "clean", "seller_orders"))) == first


def test_upsert_is_idempotent_and_batch_independent(spark, sf001, scratch):
    orders = load_tables(spark, sf001).orders
    con = duck(sf001)
    expected = upsert.MERGED_ORDERS_SQL
    # Apply the first days, stop, then resume; then re-apply everything.
    days = sorted(r[0] for r in orders.select(upsert.ingest_day().alias("d")).distinct().collect())
    applied = upsert.apply_batches(spark, orders, scratch, days=days[:10], days_per_commit=3)
    assert applied == days[:10]
    upsert.apply_batches(spark, orders, scratch, days_per_commit=50)
    assert upsert.apply_batches(spark, orders, scratch) == []
    assert_same(upsert.compact(spark, scratch), con, expected)
    other = os.path.join(scratch, "one-commit")
    upsert.apply_batches(spark, orders, other, days_per_commit=10_000)
    assert rows_of(upsert.compact(spark, other)) == rows_of(upsert.compact(spark, scratch))


def test_later_delivery_replaces_and_tie_keeps_stored(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    rows = [
        ("o1", "S", dt.date(2024, 1, 1), Decimal("1.00"), 1, "F", dt.datetime(2024, 1, 1, 10)),
        ("o1", "S", dt.date(2024, 1, 1), Decimal("2.00"), 1, "F", dt.datetime(2024, 1, 3, 10)),
        ("o2", "S", dt.date(2024, 1, 1), Decimal("5.00"), 1, "F", dt.datetime(2024, 1, 1, 9)),
    ]
    orders = spark.createDataFrame(rows, schemas.SELLER_ORDERS)
    out = {r.order_id: r.gmv for r in upsert.orders_upsert_merge(spark, orders, scratch).collect()}
    assert out == {"o1": Decimal("2.00"), "o2": Decimal("5.00")}


def test_report_stage_manifest(spark, sf01, scratch):
    out = report_stage.report_stage_run(spark, load_tables(spark, sf01), scratch)
    assert_same(out, duck(sf01), report_stage.REPORT_MANIFEST_SQL)
    written = spark.read.parquet(os.path.join(scratch, "seller_gmv_summary"))
    assert rows_of(written) == rows_of(jobs.seller_gmv_summary(spark, sf01))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_csv_round_trip_is_exact(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    report = jobs.seller_return_rates(spark, base)
    back = csv_export.round_trip(spark, report, os.path.join(scratch, "csv"), schemas.SELLER_RETURN_RATES)
    assert back.schema == report.schema or [f.dataType for f in back.schema] == [f.dataType for f in report.schema]
    assert rows_of(back) == rows_of(report)


def test_csv_keeps_awkward_names_and_nulls(spark, scratch):
    # Made-up names for the test: spaces, tabs, quotes, a line break, non-ASCII and an empty string.
    names = ["\\N", "\\", "\\\\N", "  padded  ", "tab\there", 'say "hi"', "two\nlines", "Ünïcødé", "", None, "x" * 600]
    df = spark.createDataFrame(
        [(f"S{i}", n, "C", i, 0, None if i % 2 else 1.5, 0, 0, 0) for i, n in enumerate(names)],
        schemas.SELLER_RETURN_RATES,
    )
    back = csv_export.round_trip(spark, df, os.path.join(scratch, "odd-csv"), schemas.SELLER_RETURN_RATES)
    assert rows_of(back) == rows_of(df)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stream_results_match_reference(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    con = duck(base)
    assert_same(SJ.orders_dedup(spark, base, os.path.join(scratch, "d")), con, SJ.ORDERS_DEDUP_SQL)
    assert_same(SJ.seller_daily_gmv(spark, base, os.path.join(scratch, "g")), con, SJ.SELLER_DAILY_GMV_SQL)
    assert_same(SJ.return_reason_counts(spark, base, os.path.join(scratch, "r")), con, SJ.RETURN_REASON_COUNTS_SQL)


def test_streams_survive_restarts_and_batch_sizes(spark, odd, scratch):
    """Feeds arriving as several files over two runs give the same result as one pass."""
    feed = os.path.join(scratch, "feed")
    staging = os.path.join(scratch, "staging")
    orders = spark.read.parquet(os.path.join(odd, "seller_orders.parquet"))
    returns = spark.read.parquet(os.path.join(odd, "order_returns.parquet"))
    days = sorted(r[0] for r in orders.select(upsert.ingest_day().alias("d")).distinct().collect())
    cut = days[len(days) // 2]

    def publish(df, table, tag):
        # A complete file appears in the feed folder at once, as a producer would deliver it.
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, tag))
        (src,) = [f for f in os.listdir(os.path.join(staging, tag)) if f.endswith(".parquet")]
        os.makedirs(feed, exist_ok=True)
        os.replace(os.path.join(staging, tag, src), os.path.join(feed, f"{table}-{tag}.parquet"))

    runs = {
        "d": SJ.orders_dedup,
        "g": SJ.seller_daily_gmv,
        "r": SJ.return_reason_counts,
    }
    publish(orders.where(upsert.ingest_day() < F.lit(cut)), "seller_orders", "1")
    publish(returns.where(F.col("return_id") < "RET-00000000005000"), "order_returns", "1")
    for key, run in runs.items():
        run(spark, feed, os.path.join(scratch, "work", key)).collect()
    publish(orders.where(upsert.ingest_day() >= F.lit(cut)), "seller_orders", "2")
    publish(returns.where(F.col("return_id") >= "RET-00000000005000"), "order_returns", "2")
    publish(orders.where(upsert.ingest_day() >= F.lit(cut)).limit(50), "seller_orders", "3")
    for key, run in runs.items():
        resumed = run(spark, feed, os.path.join(scratch, "work", key))
        whole = run(spark, odd, os.path.join(scratch, "whole", key))
        assert rows_of(resumed) == rows_of(whole), key


def _direct_views(t, scores, categories, tiers):
    """The additive views computed from sellers and feeds for one selection."""
    chosen = D.portfolio_filter(D.scores_enriched(scores, t.sellers), categories, tiers)
    return {
        "portfolio_kpis": D.portfolio_kpis(chosen),
        "tier_distribution": D.tier_distribution(chosen),
        "probability_histogram": D.probability_histogram(chosen),
        "action_workload": D.action_workload(chosen),
        "monthly_gmv_by_category": D.monthly_gmv_by_category(Q.seller_monthly_trend(t.orders), chosen),
        "revenue_at_risk_by_category": D.revenue_at_risk_by_category(chosen),
        "gmv_by_account_tier": D.gmv_by_account_tier(chosen),
        "return_reason_mix": D.return_reason_mix(t.returns, chosen),
        "category_return_rate": D.category_return_rate(Q.seller_return_rates(t.sellers, t.orders, t.returns), chosen),
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dashboard_answers_every_selection_from_one_refresh(spark, request, scratch, which):
    t = load_tables(spark, request.getfixturevalue(which))
    path = f"{scratch}/scores-of-the-test"
    R.stand_in_scores(t.sellers, t.orders, t.returns, t.listings).write.parquet(path)
    scores = spark.read.parquet(path)
    chosen = ["Footwear"], ["High", "Medium"]
    manifest = {r.view: r.rows for r in dashboard.dashboard_tables_refresh(spark, t, scores, scratch, *chosen).collect()}
    assert set(manifest) == set(dashboard.views_for(spark, scratch))
    stored = versions.published(spark, scratch)
    for name, rows in manifest.items():
        assert spark.read.parquet(f"{stored}/{name}").count() == rows, name
    # The pricing views ignore the tier selection and keep only the chosen category.
    assert {r.category for r in spark.read.parquet(f"{stored}/price_comparison").collect()} <= {"Footwear"}
    for selection in [chosen, ([], []), (["Footwear", "Kidswear"], []), ([], ["Low"]), (["no such category"], [])]:
        answers = dashboard.views_for(spark, scratch, *selection)
        for name, direct in _direct_views(t, scores, *selection).items():
            assert answers[name].dtypes == direct.dtypes, name
            assert rows_of(answers[name]) == rows_of(direct), (name, selection)


def test_upsert_keeps_rows_that_a_day_delivers_later(spark, sf001, scratch):
    orders = load_tables(spark, sf001).orders
    half = orders.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0)
    upsert.orders_upsert_merge(spark, half, scratch)
    merged = upsert.orders_upsert_merge(spark, orders, scratch)
    assert_same(merged, duck(sf001), upsert.MERGED_ORDERS_SQL)


def test_streams_read_folders_whose_files_overlap_in_time(spark, sf001, scratch):
    """The order feed as a folder of part files, each with rows of all days."""
    feed = os.path.join(scratch, "parts")
    load_tables(spark, sf001).orders.repartition(3, "seller_id").write.parquet(os.path.join(feed, "seller_orders.parquet"))
    con = duck(sf001)
    assert_same(SJ.orders_dedup(spark, feed, os.path.join(scratch, "d2")), con, SJ.ORDERS_DEDUP_SQL)
    assert_same(SJ.seller_daily_gmv(spark, feed, os.path.join(scratch, "g2")), con, SJ.SELLER_DAILY_GMV_SQL)


def test_positions_of_many_rows_with_other_columns(spark):
    """Rows with a payload column, where the numbering and its offsets use different columns."""
    rows = spark.range(50_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 50).alias("payload"))
    placed = with_position(rows, [F.col("key")], partitions=8)
    expected = {r.id: i for i, r in enumerate(sorted(rows.select("key", "id").collect(), key=lambda r: r.key), 1)}
    assert {r.id: r.position for r in placed.select("id", "position").collect()} == expected
