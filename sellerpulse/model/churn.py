"""One churn-model run: cohort matrix, assignments, fits and their outputs.

A run persists the point-in-time feature matrix of the training cohort as a
Parquet table under the session's work folder, so the six fits and every
scoring pass read a short lineage that survives lost executors. The
oversampling decision is taken once on the whole cohort; oversampling itself
happens only inside training data.

Models are fitted on first use and saved in a model store under the work
folder, keyed by a checksum of the cohort matrix and the settings. A later run
over the same cohort with the same settings loads them instead of refitting;
any change to the data or the settings gives a new key.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.model import boosting, explain, sampling, training
from sellerpulse.model.boosting import GBTSettings
from sellerpulse.model.training import FittedModel
from sellerpulse.operators import features as X
from sellerpulse.sources.tables import SellerTables


@dataclass
class ChurnModelRun:
    spark: SparkSession
    cohort: DataFrame
    feature_names: list[str]
    oversample: bool
    split: DataFrame
    folds: DataFrame
    scratch: str
    settings: GBTSettings = GBTSettings()
    store: str | None = None
    cutoff: dt.date = X.DEFAULT_CUTOFF
    # What the feeds said about each seller at the cutoff when the run was prepared.
    activity: X.SellerActivity | None = None
    _holdout: FittedModel | None = None
    _folds: dict[int, FittedModel] | None = None
    _holdout_lock: threading.Lock = field(default_factory=threading.Lock)
    _folds_lock: threading.Lock = field(default_factory=threading.Lock)

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        tables: SellerTables,
        cutoff: dt.date = X.DEFAULT_CUTOFF,
        settings: GBTSettings = GBTSettings(),
        scratch: str | None = None,
    ) -> ChurnModelRun:
        """Build and persist the cohort matrix, then assign the split and folds."""
        scratch = scratch or session.fresh_dir(spark, "churn_model")
        cats = X.seller_categories(tables.sellers)
        names = X.feature_names(cats)
        feeds = tables.orders, tables.returns, tables.listings
        activity = X.SellerActivity.at(*feeds, cutoff).written(f"{scratch}/activity")
        matrix = X.feature_matrix(tables.sellers, *feeds, cutoff, cats, activity)
        matrix_path = f"{scratch}/feature_matrix"
        X.cohort_matrix(matrix).write.mode("overwrite").parquet(matrix_path)
        cohort = spark.read.parquet(matrix_path)
        oversample = training.use_oversampling(cohort)
        assign_path = f"{scratch}/assignments"
        split = sampling.stratified_split(cohort, seed=settings.seed)
        folds = sampling.stratified_folds(cohort, seed=settings.seed)
        split.join(folds.select("seller_id", "fold"), "seller_id").write.mode("overwrite").parquet(assign_path)
        assigned = spark.read.parquet(assign_path)
        return cls(
            spark,
            cohort,
            names,
            oversample,
            assigned.select("seller_id", "label", "split"),
            assigned.select("seller_id", "label", "fold"),
            scratch,
            settings,
            model_store(spark, cohort, settings),
            cutoff,
            activity,
        )

    def _stored(self, name: str, fit) -> FittedModel:
        """Load model ``name`` from the store, or fit it and save it there."""
        if self.store is None:
            return fit()
        path = f"{self.store}/{name}"
        loaded = load_fitted(self.spark, path)
        if loaded is not None:
            return loaded
        fitted = fit()
        save_fitted(self.spark, fitted, path)
        return fitted

    def holdout_model(self) -> FittedModel:
        with self._holdout_lock:
            if self._holdout is None:
                self._holdout = self._stored(
                    "holdout", lambda: training.fit_holdout(self.cohort, self.split, self.oversample, self.settings)
                )
            return self._holdout

    def fold_models(self) -> dict[int, FittedModel]:
        with self._folds_lock:
            if self._folds is None:
                stored = {f: load_fitted(self.spark, f"{self.store}/fold-{f}") for f in range(sampling.FOLDS)}
                if self.store is not None and all(m is not None for m in stored.values()):
                    self._folds = stored
                else:
                    self._folds = training.fit_folds(self.cohort, self.folds, self.oversample, self.settings)
                    if self.store is not None:
                        for f, m in self._folds.items():
                            save_fitted(self.spark, m, f"{self.store}/fold-{f}")
            return self._folds

    def fit_all(self) -> None:
        """Fit the hold-out model and the fold models side by side (six concurrent fits)."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(self.holdout_model), pool.submit(self.fold_models)]
            for j in jobs:
                j.result()

    def cohort_model(self) -> FittedModel:
        """The model fitted on the whole cohort, as saved: the one that scores sellers outside it."""
        rows = self.cohort.select("seller_id", "label", "features")
        fit = lambda: training.fit_churn_model(training.oversampled(rows, self.oversample, self.settings.seed), self.settings)
        fitted = self._stored("cohort", fit)
        return fitted if self.store is None else load_fitted(self.spark, f"{self.store}/cohort")

    def train_rows(self) -> DataFrame:
        return self.cohort.join(
            self.split.where(F.col("split") == "train").select("seller_id"), "seller_id", "left_semi"
        ).select("seller_id", "label", "features")

    def test_rows(self) -> DataFrame:
        return self.cohort.join(
            self.split.where(F.col("split") == "test").select("seller_id"), "seller_id", "left_semi"
        ).select("seller_id", "label", "features")

    def oversampled_train(self) -> DataFrame:
        return sampling.smote_oversample(self.train_rows(), self.oversample, seed=self.settings.seed)

    def holdout_predictions(self) -> DataFrame:
        return training.predict_holdout(self.cohort, self.split, self.holdout_model())

    def out_of_fold(self) -> DataFrame:
        return training.out_of_fold_predictions(self.cohort, self.folds, self.fold_models())

    def evaluation(self) -> DataFrame:
        return training.evaluation_table(self.out_of_fold(), self.holdout_predictions())

    def shap_values(self) -> DataFrame:
        return explain.shap_values(self.holdout_model(), self.test_rows(), self.feature_names)

    def model_summary(self) -> DataFrame:
        """Per feature of the hold-out model: its share of what all splits gained, and how many nodes split on it."""
        nodes = self.holdout_model().nodes
        schema = "feature string, importance double, split_nodes long"
        if nodes is None:
            return self.spark.createDataFrame([], schema)
        gained = explain.split_gains(nodes, len(self.feature_names))
        rows = [(name, float(gained[i] / max(gained.sum(), 1e-300)), int((nodes["feature"] == i).sum())) for i, name in enumerate(self.feature_names)]
        return self.spark.createDataFrame(rows, schema)

    def cohort_trees(self) -> DataFrame:
        """The trees of the whole cohort's model, one row per node, with features by name.

        A seller's log-odds of churn are the sum of the leaves it reaches, from
        node 1 on: below the threshold to node 2n, else to 2n + 1. A cohort of one
        class has a single leaf.
        """
        fitted = self.cohort_model()
        if fitted.nodes is None:
            schema = "tree int, node int, feature string, threshold double, gradient double, hessian double, leaf_value double"
            return self.spark.createDataFrame([(0, 1, None, None, None, None, explain.prior_log_odds(fitted))], schema)
        names = F.array(*[F.lit(name) for name in self.feature_names])
        return boosting.as_table(self.spark, fitted.nodes).withColumn("feature", F.get(names, F.col("feature")))


# Raise when the way models are trained changes, so stored models of the old way are not reused.
MODEL_FORMAT = 3


def model_store(spark: SparkSession, cohort: DataFrame, settings: GBTSettings) -> str:
    """Store folder for models of this cohort and these settings.

    The key is the row count and an order-independent sum of row hashes of the
    cohort matrix, the feature layout, the settings and ``MODEL_FORMAT``.
    """
    row = cohort.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("seller_id", "label", "features").cast("decimal(38,0)")).alias("h"),
    ).first()
    layout = ",".join(cohort.columns)
    key = f"{MODEL_FORMAT}:{row['n']}:{row['h']}:{layout}:{settings!r}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:20]
    return session.job_dir(spark, "churn_model", "models", digest)


def save_fitted(spark: SparkSession, fitted: FittedModel, path: str) -> None:
    """Save a fitted model (or the prior of a one-class model) and mark it complete."""
    if fitted.nodes is not None:
        boosting.as_table(spark, fitted.nodes).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
    meta = spark.createDataFrame([(fitted.nodes is not None, fitted.prior, fitted.n_rows)], "has_nodes boolean, prior double, n_rows long")
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def load_fitted(spark: SparkSession, path: str | None) -> FittedModel | None:
    """The model saved at ``path``, or None when nothing complete is stored there."""
    if path is None:
        return None
    try:
        meta = spark.read.parquet(f"{path}/meta").first()
    except Exception as err:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if meta is None:
        return None
    nodes = boosting.collected(spark.read.parquet(f"{path}/nodes")) if meta["has_nodes"] else None
    return FittedModel(nodes, prior=meta["prior"], n_rows=int(meta["n_rows"]))
