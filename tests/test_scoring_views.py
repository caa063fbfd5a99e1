"""Scores, evaluation and portfolio views against their DuckDB reference statements."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same

from sellerpulse import jobs
from sellerpulse.operators import evaluation as E
from sellerpulse.operators import portfolio as D
from sellerpulse.operators import scoring as R

CASES = [
    ("seller_risk_scores", R.SELLER_RISK_SCORES_SQL),
    ("risk_tier", R.RISK_TIER_SQL),
    ("recommended_action", R.RECOMMENDED_ACTION_SQL),
    ("risk_summary", R.RISK_SUMMARY_SQL),
    ("high_risk_hits", R.HIGH_RISK_HITS_SQL),
    ("class_balance", E.CLASS_BALANCE_SQL),
    ("classification_metrics", E.CLASSIFICATION_METRICS_SQL),
    ("confusion_matrix", E.CONFUSION_MATRIX_SQL),
    ("classification_report", E.CLASSIFICATION_REPORT_SQL),
    ("roc_auc", E.ROC_AUC_SQL),
    ("scores_enriched", D.SCORES_ENRICHED_SQL),
    ("filter_options", D.FILTER_OPTIONS_SQL),
    ("portfolio_filter", D.PORTFOLIO_FILTER_SQL),
    ("portfolio_kpis", D.PORTFOLIO_KPIS_SQL),
    ("risk_map", D.RISK_MAP_SQL),
    ("tier_distribution", D.TIER_DISTRIBUTION_SQL),
    ("probability_histogram", D.PROBABILITY_HISTOGRAM_SQL),
    ("action_workload", D.ACTION_WORKLOAD_SQL),
    ("monthly_gmv_by_category", D.MONTHLY_GMV_BY_CATEGORY_SQL),
    ("revenue_at_risk_by_category", D.REVENUE_AT_RISK_BY_CATEGORY_SQL),
    ("gmv_by_account_tier", D.GMV_BY_ACCOUNT_TIER_SQL),
    ("top_sellers_at_risk", D.TOP_SELLERS_AT_RISK_SQL),
    ("return_reason_mix", D.RETURN_REASON_MIX_SQL),
    ("category_return_rate", D.CATEGORY_RETURN_RATE_SQL),
    ("pricing_with_competitor_median", D.PRICING_WITH_COMPETITOR_MEDIAN_SQL),
    ("price_comparison", D.PRICE_COMPARISON_SQL),
    ("price_gap_direction", D.PRICE_GAP_DIRECTION_SQL),
    ("watchlist", D.WATCHLIST_SQL),
]


@pytest.mark.parametrize("name, sql", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, base), duck(base), sql)
