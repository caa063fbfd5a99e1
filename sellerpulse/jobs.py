"""Ready-made jobs: each reads the input tables under a folder and returns one result.

Every function takes a ``SparkSession`` and the folder holding
``sellers.parquet``, ``seller_orders.parquet``, ``order_returns.parquet`` and
``product_listings.parquet``, and returns a lazy DataFrame. They wire the
operators together with the default cutoff (2024-03-31), the latest order date
as report anchor, and, for the dashboard views, the stand-in score table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from sellerpulse import session
from sellerpulse.model import backtest, explain
from sellerpulse.model import sampling as S
from sellerpulse.model.churn import ChurnModelRun
from sellerpulse.operators import cohorts as C
from sellerpulse.operators import evaluation as E
from sellerpulse.operators import features as X
from sellerpulse.operators import portfolio as D
from sellerpulse.operators import reports as Q
from sellerpulse.operators import restatements
from sellerpulse.operators import scoring as R
from sellerpulse.plans import churn_run as P_churn
from sellerpulse.plans import csv_export as P_csv
from sellerpulse.plans import dashboard as P_dashboard
from sellerpulse.plans import ingest as P_ingest
from sellerpulse.plans import input_profile as P_profile
from sellerpulse.plans import report_stage as P_reports
from sellerpulse.plans import revisions as P_revisions
from sellerpulse.plans import saved_tables as P_saved
from sellerpulse.plans import sql_reports as P_sql
from sellerpulse.plans import upsert as P_upsert
from sellerpulse.sources import schemas
from sellerpulse.sources.tables import SellerTables, delivery_mark, load_tables, table_path
from sellerpulse.streaming import feeds as SF
from sellerpulse.streaming import jobs as SJ
from sellerpulse.streaming import silences

# The selection shown by the filtered portfolio view.
EXAMPLE_CATEGORIES = ("Footwear", "Kidswear")
EXAMPLE_TIERS = ("High", "Medium")


def _t(spark: SparkSession, base: str) -> SellerTables:
    return load_tables(spark, base)


def _revisions(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(schemas.ORDER_REVISIONS).parquet(table_path(base, "order_revisions"))


# Reports


def seller_gmv_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return Q.seller_gmv_summary(t.sellers, t.orders)


def seller_return_rates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return Q.seller_return_rates(t.sellers, t.orders, t.returns)


def category_pricing_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return Q.category_pricing_benchmark(_t(spark, base).listings)


def seller_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return Q.seller_monthly_trend(_t(spark, base).orders)


def seller_catalogue_health(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return Q.seller_catalogue_health(t.sellers, t.listings)


def seller_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.seller_retention_cohorts(t.sellers, t.orders)


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.feature_drift_report(t.sellers, t.orders, t.returns, t.listings, Q.latest_order_date(t.orders))


def gmv_restatements(spark: SparkSession, base: str) -> DataFrame:
    """What each month's GMV was at every month end since, so that published figures can be explained."""
    return restatements.gmv_restatements(_t(spark, base).orders, _revisions(spark, base))


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return Q.dataset_summary(t.sellers, t.orders, t.returns, t.listings)


def approx_category_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return Q.approx_category_price_quantiles(_t(spark, base).listings)


def approx_monthly_active_sellers(spark: SparkSession, base: str) -> DataFrame:
    return Q.approx_monthly_active_sellers(_t(spark, base).orders)


# Point-in-time features


def feature_trailing_activity(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.feature_trailing_activity(t.sellers, t.orders)


def feature_gmv_momentum(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.feature_gmv_momentum(t.sellers, t.orders)


def feature_trend_slopes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.feature_trend_slopes(t.sellers, t.orders)


def feature_return_quality(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.feature_return_quality(t.sellers, t.orders, t.returns)


def feature_catalogue_pricing(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.feature_catalogue_pricing(t.sellers, t.listings)


def feature_tenure(spark: SparkSession, base: str) -> DataFrame:
    return X.feature_tenure(_t(spark, base).sellers)


def feature_one_hot(spark: SparkSession, base: str) -> DataFrame:
    return X.feature_one_hot(_t(spark, base).sellers)


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.feature_matrix(t.sellers, t.orders, t.returns, t.listings)


def training_cohort(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.training_cohort(t.sellers, t.orders)


# Scores with the stand-in probability, and their evaluation


def seller_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.stand_in_scores(t.sellers, t.orders, t.returns, t.listings)


def risk_tier(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.cohort_tiers(t.sellers, t.orders)


def recommended_action(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.cohort_actions(t.sellers, t.orders, t.returns, t.listings)


def risk_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.risk_summary(seller_risk_scores(spark, base))


def high_risk_hits(spark: SparkSession, base: str) -> DataFrame:
    return R.high_risk_hits(seller_risk_scores(spark, base), _t(spark, base).sellers)


def _cohort_predictions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    cohort = X.training_cohort(t.sellers, t.orders)
    return E.with_prediction(R.with_stand_in_probability(cohort))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return E.class_balance(X.training_cohort(t.sellers, t.orders))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return E.classification_metrics(_cohort_predictions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return E.confusion_matrix(_cohort_predictions(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return E.classification_report(_cohort_predictions(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return E.roc_auc(_cohort_predictions(spark, base))


# Portfolio views over the stand-in scores


def scores_enriched(spark: SparkSession, base: str) -> DataFrame:
    return D.scores_enriched(seller_risk_scores(spark, base), _t(spark, base).sellers)


def _all_selected(spark: SparkSession, base: str) -> DataFrame:
    return D.portfolio_filter(scores_enriched(spark, base))


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return D.filter_options(seller_risk_scores(spark, base))


def portfolio_filter(spark: SparkSession, base: str) -> DataFrame:
    return D.portfolio_filter(scores_enriched(spark, base), EXAMPLE_CATEGORIES, EXAMPLE_TIERS)


def portfolio_kpis(spark: SparkSession, base: str) -> DataFrame:
    return D.portfolio_kpis(_all_selected(spark, base))


def risk_map(spark: SparkSession, base: str) -> DataFrame:
    return D.risk_map(_all_selected(spark, base))


def tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    return D.tier_distribution(_all_selected(spark, base))


def probability_histogram(spark: SparkSession, base: str) -> DataFrame:
    return D.probability_histogram(_all_selected(spark, base))


def action_workload(spark: SparkSession, base: str) -> DataFrame:
    return D.action_workload(_all_selected(spark, base))


def monthly_gmv_by_category(spark: SparkSession, base: str) -> DataFrame:
    return D.monthly_gmv_by_category(seller_monthly_trend(spark, base), _all_selected(spark, base))


def revenue_at_risk_by_category(spark: SparkSession, base: str) -> DataFrame:
    return D.revenue_at_risk_by_category(_all_selected(spark, base))


def gmv_by_account_tier(spark: SparkSession, base: str) -> DataFrame:
    return D.gmv_by_account_tier(_all_selected(spark, base))


def top_sellers_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return D.top_sellers_at_risk(_all_selected(spark, base))


def return_reason_mix(spark: SparkSession, base: str) -> DataFrame:
    return D.return_reason_mix(_t(spark, base).returns, _all_selected(spark, base))


def category_return_rate(spark: SparkSession, base: str) -> DataFrame:
    return D.category_return_rate(seller_return_rates(spark, base), _all_selected(spark, base))


def pricing_with_competitor_median(spark: SparkSession, base: str) -> DataFrame:
    return D.pricing_with_competitor_median(_t(spark, base).listings)


def price_comparison(spark: SparkSession, base: str) -> DataFrame:
    return D.price_comparison(pricing_with_competitor_median(spark, base))


def price_gap_direction(spark: SparkSession, base: str) -> DataFrame:
    return D.price_gap_direction(pricing_with_competitor_median(spark, base))


def watchlist(spark: SparkSession, base: str) -> DataFrame:
    return D.watchlist(_all_selected(spark, base))


# The churn model. Fits are kept per session, input folder and delivery, so the views
# below share one hold-out model and one set of fold models until the tables change.

_RUNS: dict[tuple[int, str, str], ChurnModelRun] = {}
_RUNS_LOCK = threading.Lock()


def churn_run(spark: SparkSession, base: str) -> ChurnModelRun:
    tables = _t(spark, base)
    key = (id(spark), base, delivery_mark(tables))
    with _RUNS_LOCK:
        if key not in _RUNS:
            _RUNS[key] = ChurnModelRun.prepare(spark, tables)
        return _RUNS[key]


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.stratified_split(X.training_cohort(t.sellers, t.orders))


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.stratified_folds(X.training_cohort(t.sellers, t.orders))


def smote_oversample(spark: SparkSession, base: str) -> DataFrame:
    return churn_run(spark, base).oversampled_train()


def train_gbt(spark: SparkSession, base: str) -> DataFrame:
    return churn_run(spark, base).model_summary()


def predict_churn(spark: SparkSession, base: str) -> DataFrame:
    return churn_run(spark, base).holdout_predictions()


def out_of_fold_predictions(spark: SparkSession, base: str) -> DataFrame:
    return churn_run(spark, base).out_of_fold()


def train_and_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """How well the fold models and the hold-out model predict, as written beside the model run's other results."""
    return P_churn.write_metrics(churn_run(spark, base), SF.stream_dir(spark, "churn_model_run", base))


def shap_values(spark: SparkSession, base: str) -> DataFrame:
    return churn_run(spark, base).shap_values()


def churn_drivers(spark: SparkSession, base: str) -> DataFrame:
    return explain.churn_drivers(churn_run(spark, base).shap_values())


# Batch jobs that write their outputs under the session's work folder.


def ingest_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    return P_ingest.ingest_raw_tables(spark, _t(spark, base), session.job_dir(spark, "ingest_raw_tables"))


def orders_upsert_merge(spark: SparkSession, base: str) -> DataFrame:
    target = SF.stream_dir(spark, "orders_upsert_merge", base)  # one target per source folder
    return P_upsert.orders_upsert_merge(spark, _t(spark, base).orders, target)


def report_stage_run(spark: SparkSession, base: str) -> DataFrame:
    return P_reports.report_stage_run(spark, _t(spark, base), session.job_dir(spark, "report_stage_run"))


def reports_csv_export(spark: SparkSession, base: str) -> DataFrame:
    path = session.job_dir(spark, "reports_csv_export", "seller_return_rates")
    return P_csv.round_trip(spark, seller_return_rates(spark, base), path, schemas.SELLER_RETURN_RATES)


def dashboard_tables_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    scores = R.stand_in_scores(t.sellers, t.orders, t.returns, t.listings)
    return P_dashboard.dashboard_tables_refresh(
        spark, t, scores, session.job_dir(spark, "dashboard_tables_refresh")
    )


def portfolio_selection_cube(spark: SparkSession, base: str) -> DataFrame:
    """Counts and sums by category and risk tier, from which the portfolio views of any selection are answered."""
    path = session.fresh_dir(spark, "portfolio_selection_cube")
    return P_dashboard.stored_cube(spark, _t(spark, base), scores_enriched(spark, base), path)


def churn_model_run(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return P_churn.churn_model_run(spark, t, churn_run(spark, base), SF.stream_dir(spark, "churn_model_run", base))


def model_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """The cohort's score table with the churn model's out-of-fold probabilities."""
    return P_churn.write_scores(spark, _t(spark, base), churn_run(spark, base), SF.stream_dir(spark, "churn_model_run", base))


def portfolio_views_on_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard table refreshed from the model's scores; returns the figures about sellers."""
    target = SF.stream_dir(spark, "portfolio_views_on_model_scores", base)
    return P_dashboard.refresh_on_scores(spark, _t(spark, base), model_risk_scores(spark, base), target)


def score_current_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Today's sellers scored with the model of the whole past cohort."""
    t = _t(spark, base)
    target = SF.stream_dir(spark, "score_current_sellers", base)
    return P_churn.score_sellers(spark, t, churn_run(spark, base), Q.latest_order_date(t.orders), target)


def churn_model_trees(spark: SparkSession, base: str) -> DataFrame:
    """The trees of the whole cohort's saved model, so that sellers can be scored and scores audited anywhere."""
    return churn_run(spark, base).cohort_trees()


def churn_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What the churn model would have foreseen at past month ends."""
    return backtest.churn_backtest(_t(spark, base), SF.stream_dir(spark, "churn_backtest", base))


def orders_upsert_merge_replay(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of every order, from the order feed and the files of revisions."""
    target = SF.stream_dir(spark, "orders_upsert_merge_replay", base)
    return P_revisions.merge_revisions(spark, _t(spark, base).orders, _revisions(spark, base), target)


def net_gmv_after_returns(spark: SparkSession, base: str) -> DataFrame:
    """What each seller's monthly sales are worth after returns, asked of the saved named tables."""
    P_saved.save_tables(_t(spark, base), SF.stream_dir(spark, "saved_tables", base))
    return P_saved.net_gmv_after_returns(spark)


def csv_inputs_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every input column after a trip through CSV files."""
    return P_profile.csv_inputs_profile(spark, base, SF.stream_dir(spark, "csv_inputs_profile", base))


def sql_reports_on_named_tables(spark: SparkSession, base: str) -> DataFrame:
    """The city report, asked in SQL over the named tables."""
    P_sql.register_tables(_t(spark, base))
    return P_sql.sql_report(spark, P_sql.CITY_REPORT, P_sql.latest_order_date(spark))


# Streaming jobs over the feeds under ``base``; state and sinks live under the work folder.


def streaming_orders_dedup(spark: SparkSession, base: str) -> DataFrame:
    return SJ.orders_dedup(spark, base)


def streaming_seller_daily_gmv(spark: SparkSession, base: str) -> DataFrame:
    return SJ.seller_daily_gmv(spark, base)


def streaming_corrected_gmv(spark: SparkSession, base: str) -> DataFrame:
    return SJ.corrected_gmv(spark, base)


def streaming_return_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return SJ.return_reason_counts(spark, base)


def streaming_silent_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Sellers who have stopped selling, or had for a while, with the sales at stake."""
    return silences.silent_sellers(spark, base)
