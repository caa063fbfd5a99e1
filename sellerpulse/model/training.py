"""Boosted-tree churn model: fitting, scoring, out-of-fold predictions and evaluation.

Training rows are the cohort's feature arrays, oversampled inside each training
set when the class ratio calls for it; evaluation rows are never oversampled.
The sum ``F`` of a row's leaves gives the churn probability ``1 / (1 + e^(−F))``.

The five fold models are independent, so their fits are submitted to Spark
from separate driver threads and run side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.model import boosting, sampling
from sellerpulse.model.boosting import GBTSettings
from sellerpulse.operators import evaluation as E


@dataclass
class FittedModel:
    """The nodes of a fitted model (see ``boosting.NODES``), or the class prior when the training rows hold one class."""

    nodes: pd.DataFrame | None
    prior: float | None = None
    n_rows: int = 0


def fit_churn_model(train: DataFrame, settings: GBTSettings = GBTSettings()) -> FittedModel:
    """Fit on rows with ``seller_id, label, features``; one class gives a prior-only model.

    A fit reads its rows several times, so they are written first: the search for
    neighbours behind oversampled ones runs once.
    """
    folder = session.fresh_dir(train.sparkSession, "training_rows")
    train.select("seller_id", "label", "features").write.parquet(folder)
    train = train.sparkSession.read.parquet(folder)
    counts = {int(r[0]): int(r[1]) for r in train.groupBy("label").count().collect()}
    n = sum(counts.values())
    if len(counts) < 2:
        prior = 1.0 if counts.get(1, 0) > 0 else 0.0
        return FittedModel(None, prior=prior, n_rows=n)
    nodes = boosting.fit_groups(train.withColumn("model", F.lit(0)), ["model"], settings).drop("model")
    return FittedModel(boosting.collected(nodes), n_rows=n)


def score(fitted: FittedModel, rows: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``margin`` (log-odds) to rows with ``features``."""
    if fitted.nodes is None:
        p = float(fitted.prior)
        return rows.withColumn("churn_probability", F.lit(p)).withColumn("margin", F.lit(None).cast("double"))
    session.ship_package(rows.sparkSession)
    margin = boosting.log_odds(boosting.Forest.of(fitted.nodes))("features")
    scored = rows.withColumn("margin", margin)
    return scored.select(*rows.columns, (1 / (1 + F.exp(-F.col("margin")))).alias("churn_probability"), "margin")


def oversampled(train: DataFrame, use_oversampling: bool, seed: int = sampling.SEED) -> DataFrame:
    """Training rows with synthetic minority rows when oversampling is on."""
    return sampling.smote_oversample(train, use_oversampling, seed=seed).select("seller_id", "label", "features")


def use_oversampling(cohort: DataFrame) -> bool:
    """The class-balance decision, taken once on the whole cohort."""
    return bool(E.class_balance(cohort).first()["use_oversampling"])


def fit_holdout(
    cohort: DataFrame, split: DataFrame, oversample: bool, settings: GBTSettings = GBTSettings()
) -> FittedModel:
    """The model fitted on the train rows of ``split``."""
    train = cohort.join(split.where(F.col("split") == "train").select("seller_id").hint("merge"), "seller_id", "left_semi")
    return fit_churn_model(oversampled(train.select("seller_id", "label", "features"), oversample, settings.seed), settings)


def predict_holdout(cohort: DataFrame, split: DataFrame, fitted: FittedModel) -> DataFrame:
    """``seller_id, label, churn_probability, prediction`` for the test rows."""
    test = cohort.join(split.where(F.col("split") == "test").select("seller_id").hint("merge"), "seller_id", "left_semi")
    scored = score(fitted, test.select("seller_id", "label", "features"))
    return E.with_prediction(scored.select("seller_id", F.col("label").cast("int"), "churn_probability"))


def fit_folds(
    cohort: DataFrame,
    folds: DataFrame,
    oversample: bool,
    settings: GBTSettings = GBTSettings(),
    k: int = sampling.FOLDS,
) -> dict[int, FittedModel]:
    """One model per fold, each fitted on the other folds' (oversampled) rows, in parallel."""
    tagged = cohort.select("seller_id", "label", "features").join(folds.select("seller_id", "fold").hint("merge"), "seller_id")

    def fit_one(f: int) -> FittedModel:
        train = tagged.where(F.col("fold") != f).select("seller_id", "label", "features")
        return fit_churn_model(oversampled(train, oversample, settings.seed), settings)

    with ThreadPoolExecutor(max_workers=k) as pool:
        models = list(pool.map(fit_one, range(k)))
    return dict(enumerate(models))


def out_of_fold_predictions(cohort: DataFrame, folds: DataFrame, models: dict[int, FittedModel]) -> DataFrame:
    """``seller_id, fold, label, churn_probability, prediction``: each row scored by the model that never saw it."""
    tagged = cohort.select("seller_id", "label", "features").join(folds.select("seller_id", "fold").hint("merge"), "seller_id")
    parts = [
        score(m, tagged.where(F.col("fold") == f)).select(
            "seller_id", F.col("fold").cast("int"), F.col("label").cast("int"), "churn_probability"
        )
        for f, m in sorted(models.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return E.with_prediction(out)


def evaluation_table(cv: DataFrame, holdout: DataFrame) -> DataFrame:
    """Eight rows: accuracy, precision, recall and ROC-AUC for the cross-validated and hold-out predictions."""

    def block(name: str, preds: DataFrame) -> DataFrame:
        metrics = E.classification_metrics(preds).select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("accuracy", "precision", "recall")]
                )
            ).alias("m")
        ).select(F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))
        auc = E.roc_auc(preds).select(F.lit("roc_auc").alias("metric"), F.coalesce(F.col("auc"), F.lit(0.0)).alias("value"))
        return metrics.unionByName(auc).select(
            F.lit(name).alias("evaluation"), "metric", F.col("value").cast("double").alias("value")
        )

    return block("cv", cv).unionByName(block("holdout", holdout))
