"""The churn-model run: features at the cutoff, six fits, explanations and the score table.

The point-in-time matrix of the training cohort is persisted first. The five
fold models and the hold-out model are fitted side by side; out-of-fold
probabilities become the scores, so no seller is scored by a model that saw
it, while the attributions explain the hold-out model on the held-out rows.
Metrics, attributions, drivers and scores each replace the table of the last run
as a whole.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.model import explain, training
from sellerpulse.model.churn import ChurnModelRun
from sellerpulse.operators import features as X
from sellerpulse.operators import scoring as R
from sellerpulse.plans.versions import replace_table
from sellerpulse.sources.tables import SellerTables


def model_scores(run: ChurnModelRun, tables: SellerTables) -> DataFrame:
    """The score table with out-of-fold probabilities."""
    inputs = R.scoring_inputs(tables.sellers, tables.orders, tables.returns, tables.listings, run.cutoff, run.activity)
    return R.score_table(inputs, run.out_of_fold().select("seller_id", "churn_probability"))


def write_scores(spark: SparkSession, tables: SellerTables, run: ChurnModelRun, out_dir: str) -> DataFrame:
    """Write the score table to ``out_dir/scores``, replacing the previous one, and return it read back."""
    return replace_table(model_scores(run, tables), os.path.join(out_dir, "scores"))


def score_sellers(spark: SparkSession, tables: SellerTables, run: ChurnModelRun, as_of: dt.date, out_dir: str) -> DataFrame:
    """Score the sellers with an order in the 90 days to ``as_of`` with the model of the whole past cohort.

    Their features are taken at ``as_of``. The table replaces the previous one.
    """
    feeds = tables.orders, tables.returns, tables.listings
    activity = X.SellerActivity.at(*feeds, as_of).written(session.fresh_dir(spark, "current_activity"))
    matrix = X.cohort_matrix(X.feature_matrix(tables.sellers, *feeds, as_of, activity=activity))
    probabilities = training.score(run.cohort_model(), matrix.select("seller_id", "features"))
    inputs = R.scoring_inputs(tables.sellers, *feeds, as_of, activity)
    scores = R.score_table(inputs, probabilities)
    scores = scores.select("seller_id", F.lit(as_of).alias("as_of"), *scores.columns[1:])
    return replace_table(scores, os.path.join(out_dir, "current_scores"))


def write_metrics(run: ChurnModelRun, out_dir: str) -> DataFrame:
    """Fit all models of the run, write how well they predict, and return it read back."""
    run.fit_all()
    return replace_table(run.evaluation(), os.path.join(out_dir, "metrics"))


def churn_model_run(spark: SparkSession, tables: SellerTables, run: ChurnModelRun, out_dir: str) -> DataFrame:
    """Fit, evaluate, explain and score; write every output under ``out_dir``; return the scores read back."""
    write_metrics(run, out_dir)
    attributions = replace_table(run.shap_values(), os.path.join(out_dir, "shap_values"))
    replace_table(explain.churn_drivers(attributions), os.path.join(out_dir, "churn_drivers"))
    return write_scores(spark, tables, run, out_dir)
