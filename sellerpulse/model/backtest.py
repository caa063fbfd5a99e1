"""Replay of the churn model at past month ends, to see how early it warns of sellers who leave.

At each cutoff a seller is scored by a model that never saw it: sellers are
dealt into folds once, and the model for a cutoff and fold is fitted on the
other folds' rows of this and all earlier cutoffs. All these fits are groups of
one Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.model import boosting, sampling
from sellerpulse.model.boosting import GBTSettings
from sellerpulse.operators import evaluation as E
from sellerpulse.operators import features as X
from sellerpulse.operators.feature_history import feature_matrices
from sellerpulse.plans.versions import replace_table
from sellerpulse.sources.tables import SellerTables

CUTOFFS = [dt.date(2023, 10, 31), dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
# As for the model itself, the minority class is repeated where it is outnumbered by more than this.
BALANCED = 3.0


def training_sets(cohorts: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Each row once for every model that may learn from it: ``model_cutoff``, ``model_fold``, ``label``, ``features``.

    Rows of the rarer class are repeated until both classes weigh about the same.
    """
    later = F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: c >= F.col("cutoff"))
    others = F.filter(F.array(*[F.lit(f) for f in range(sampling.FOLDS)]), lambda f: f != F.col("fold"))
    rows = cohorts.select("seller_id", "label", "features", "fold", F.explode(later).alias("model_cutoff"))
    rows = rows.select("seller_id", "label", "features", "model_cutoff", F.explode(others).alias("model_fold"))
    keys = ["model_cutoff", "model_fold"]
    # One row per model.
    sizes = rows.groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("churned"), F.count_if(F.col("label") == 0).alias("active"))
    few, many = F.least("churned", "active"), F.greatest("churned", "active")
    rare = F.when(F.col("churned") < F.col("active"), 1).otherwise(0)
    copies = F.when((F.col("label") == rare) & (few > 0) & (many > BALANCED * few), F.round(many / few)).otherwise(1).cast("int")
    repeated = rows.join(F.broadcast(sizes), keys).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*keys, "label", "features", F.concat_ws("-", "copy", "seller_id").alias("seller_id"))


def _scored(cohorts: DataFrame, models: DataFrame, sets: DataFrame) -> DataFrame:
    """``cohorts`` with the ``churn_probability`` from the model of each row's cutoff and fold, or that model's only label."""
    spark = cohorts.sparkSession
    session.ship_package(spark)
    # Bounded by cutoffs, folds, rounds and nodes per tree.
    forests = {key: boosting.Forest.of(nodes) for key, nodes in models.toPandas().groupby(["model_cutoff", "model_fold"])}
    shared = spark.sparkContext.broadcast(forests)

    def log_odds(cutoff: pd.Series, fold: pd.Series, features: pd.Series) -> pd.Series:
        found = pd.Series(np.nan, index=features.index)
        for key, rows in features.groupby([cutoff, fold]):
            if key in shared.value:
                found[rows.index] = shared.value[key].log_odds(np.stack(rows.to_numpy()))
        return found

    priors = sets.groupBy(F.col("model_cutoff").alias("cutoff"), F.col("model_fold").alias("fold")).agg(F.avg("label").alias("prior"))
    scored = cohorts.withColumn("log_odds", F.pandas_udf(log_odds, "double")("cutoff", "fold", "features"))
    one_class = F.col("log_odds").isNull() | F.isnan("log_odds")
    probability = F.when(one_class, F.coalesce("prior", F.lit(0.0))).otherwise(1 / (1 + F.exp(-F.col("log_odds"))))
    return scored.join(F.broadcast(priors), ["cutoff", "fold"], "left").withColumn("churn_probability", probability)


def churn_backtest(tables: SellerTables, out_dir: str, cutoffs: Sequence[dt.date] = CUTOFFS, settings: GBTSettings = GBTSettings()) -> DataFrame:
    """One row per cutoff and seller of its cohort: label, some features, and the probability foreseen then.

    Writes ``features`` (all cutoffs), ``predictions`` and ``metrics`` (accuracy,
    precision, recall and ROC-AUC per cutoff) under ``out_dir``.
    """
    matrix = feature_matrices(tables.sellers, tables.orders, tables.returns, tables.listings, cutoffs)
    matrix = replace_table(matrix, f"{out_dir}/features")
    fold = F.pmod(sampling.seeded_hash(settings.seed, "seller_id"), F.lit(sampling.FOLDS)).cast("int")
    cohorts = X.cohort_matrix(matrix).withColumn("fold", fold)
    cohorts = cohorts.select("cutoff", "seller_id", "fold", "label", "orders_90d", "gmv_90d", "return_rate", "gmv_trend_slope", "features")
    sets = training_sets(cohorts, cutoffs)
    models = replace_table(boosting.fit_groups(sets, ["model_cutoff", "model_fold"], settings), f"{out_dir}/models")
    scored = E.with_prediction(_scored(cohorts, models, sets))
    found = scored.select("cutoff", "seller_id", "label", "orders_90d", "gmv_90d", "return_rate", "gmv_trend_slope", "churn_probability", "prediction")
    found = replace_table(found, f"{out_dir}/predictions")
    evaluated = []
    for cutoff in cutoffs:
        own, day = found.where(F.col("cutoff") == F.lit(cutoff)), F.lit(cutoff).alias("cutoff")
        evaluated.append(E.classification_metrics(own).select(day, "*").join(E.roc_auc(own).select(day, "auc"), "cutoff"))
    replace_table(reduce(DataFrame.unionByName, evaluated), f"{out_dir}/metrics")
    return found
