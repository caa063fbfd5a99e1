"""Physical-plan properties: shared scans, pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

import pytest

from sellerpulse import jobs
from sellerpulse.functions import ranking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_scans_orders_once(spark, sf01):
    plan = _plan(jobs.feature_matrix(spark, sf01))
    assert plan.count("seller_orders.parquet") == 1
    assert plan.count("order_returns.parquet") == 1


def test_report_filters_reach_the_scan(spark, sf01):
    plan = _plan(jobs.seller_gmv_summary(spark, sf01))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date," in plan
    assert "LessThanOrEqual(order_date," in plan
    assert "ReadSchema: struct<order_id:string,seller_id:string,order_date:date,gmv:decimal(18,2)>" in plan


@pytest.mark.parametrize(
    "name",
    ["feature_matrix", "seller_risk_scores", "watchlist", "roc_auc", "category_pricing_benchmark", "stratified_folds"],
)
def test_no_python_evaluation(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, (name, marker)


def test_watchlist_positions_use_a_range_exchange(spark, sf01, monkeypatch):
    plans, write = [], ranking._written_ranges
    monkeypatch.setattr(ranking, "_written_ranges", lambda ranged: plans.append(_plan(ranged)) or write(ranged))
    jobs.watchlist(spark, sf01)
    plan = plans[-1].lower()
    assert "rangepartitioning(churn_probability" in plan
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f"rangepartitioning(churn_probability#" in plan and f", {n})" in plan
