"""Classification quality of churn scores against the churn label.

All metrics take a table with an integer ``label`` (1 = churned) and either a
``prediction`` or a score, and reduce it with one aggregate. Churn is the
positive class; a ratio with a zero denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions.stats import exact_auc

IMBALANCE_LIMIT = 3.0


def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def with_prediction(df: DataFrame, score: str = "churn_probability", threshold: float = 0.5) -> DataFrame:
    """Add ``prediction``: 1 when the score is at least ``threshold``."""
    return df.withColumn("prediction", (F.col(score) >= threshold).cast("int"))


def class_balance(cohort: DataFrame) -> DataFrame:
    """One row: churned and active counts, ``majority / max(minority, 1)`` and the oversampling decision."""
    counts = cohort.agg(
        F.count_if(F.col("label") == 1).cast("long").alias("n_pos"),
        F.count_if(F.col("label") == 0).cast("long").alias("n_neg"),
    )
    imbalance = F.greatest("n_pos", "n_neg").cast("double") / F.greatest(F.least("n_pos", "n_neg"), F.lit(1)).cast(
        "double"
    )
    return counts.select("n_pos", "n_neg", imbalance.alias("imbalance")).withColumn(
        "use_oversampling", F.col("imbalance") > IMBALANCE_LIMIT
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """One row with ``tp, fp, fn, tn`` from ``label`` and ``prediction``."""
    y, p = F.col("label"), F.col("prediction")
    return predictions.agg(
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """One row: accuracy, precision and recall of ``prediction`` against ``label``."""
    c = confusion_counts(predictions)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        _safe(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(tp, tp + fn).alias("recall"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Four rows, one per (actual, predicted) pair, with the count of sellers (0 if none)."""
    c = confusion_counts(predictions)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("sellers"))
            for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return c.select(F.explode(cells).alias("cell")).select(
        F.col("cell.actual").cast("int").alias("actual"),
        F.col("cell.predicted").cast("int").alias("predicted"),
        F.col("cell.sellers").cast("long").alias("sellers"),
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for ``active`` and ``churned``, then accuracy, macro and weighted rows."""
    c = confusion_counts(predictions)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # Class 1 (churned) and class 0 (active), each seen as the positive class.
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    per = c.select(
        p0.alias("p0"),
        r0.alias("r0"),
        s0.alias("s0"),
        p1.alias("p1"),
        r1.alias("r1"),
        s1.alias("s1"),
        total.alias("n"),
        _safe(tp + tn, total).alias("acc"),
    )

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2.0 * p * r / (p + r)).otherwise(F.lit(0.0))

    f0, f1c = f1(F.col("p0"), F.col("r0")), f1(F.col("p1"), F.col("r1"))
    n = F.col("n")

    def weighted(a: Column, b: Column) -> Column:
        return F.when(
            n > 0, (a * F.col("s0").cast("double") + b * F.col("s1").cast("double")) / n.cast("double")
        ).otherwise(F.lit(0.0))

    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("active").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 f0.alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("churned").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 f1c.alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                 F.col("acc").alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2.0).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2.0).alias("recall"), ((f0 + f1c) / 2.0).alias("f1"),
                 n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted(F.col("p0"), F.col("p1")).alias("precision"),
                 weighted(F.col("r0"), F.col("r1")).alias("recall"), weighted(f0, f1c).alias("f1"),
                 n.alias("support")),
    )
    return per.select(F.explode(rows).alias("r")).select(
        F.col("r.label").alias("label"),
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def roc_auc(scored: DataFrame, score: str = "churn_probability") -> DataFrame:
    """One row, ``auc``: exact area under the ROC curve, ties counting one half; null with one class."""
    return exact_auc(scored, "label", score)


# Reference statements in DuckDB SQL for the stand-in scores of the training
# cohort at the default cutoff; compared with the Spark results in the tests.


def _predictions_cte() -> str:
    from sellerpulse.operators.scoring import SCORES_CTES

    return f"""{SCORES_CTES},
pred AS (
    SELECT seller_id, CAST(1 - is_active AS INTEGER) AS label, churn_probability,
           CASE WHEN churn_probability >= CAST(0.5 AS DOUBLE) THEN 1 ELSE 0 END AS prediction
    FROM tiered
),
cm AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
    FROM pred
)"""


def _safe_sql(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)"


CLASS_BALANCE_SQL = f"""
WITH {_predictions_cte()},
c AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM pred)
SELECT CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CAST(greatest(n_pos, n_neg) AS DOUBLE) / CAST(greatest(least(n_pos, n_neg), 1) AS DOUBLE) AS imbalance,
       CAST(greatest(n_pos, n_neg) AS DOUBLE) / CAST(greatest(least(n_pos, n_neg), 1) AS DOUBLE) > {IMBALANCE_LIMIT}
           AS use_oversampling
FROM c
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_predictions_cte()}
SELECT {_safe_sql('tp + tn', 'tp + fp + fn + tn')} AS accuracy,
       {_safe_sql('tp', 'tp + fp')} AS precision,
       {_safe_sql('tp', 'tp + fn')} AS recall
FROM cm
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_predictions_cte()}
SELECT 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS sellers FROM cm
UNION ALL SELECT 0, 1, CAST(fp AS BIGINT) FROM cm
UNION ALL SELECT 1, 0, CAST(fn AS BIGINT) FROM cm
UNION ALL SELECT 1, 1, CAST(tp AS BIGINT) FROM cm
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_predictions_cte()},
k AS (
    SELECT {_safe_sql('tn', 'tn + fn')} AS p0, {_safe_sql('tn', 'tn + fp')} AS r0, tn + fp AS s0,
           {_safe_sql('tp', 'tp + fp')} AS p1, {_safe_sql('tp', 'tp + fn')} AS r1, tp + fn AS s1,
           tp + fp + fn + tn AS n, {_safe_sql('tp + tn', 'tp + fp + fn + tn')} AS acc
    FROM cm
),
g AS (
    SELECT *,
           CASE WHEN p0 + r0 > 0 THEN CAST(2 AS DOUBLE) * p0 * r0 / (p0 + r0) ELSE CAST(0 AS DOUBLE) END AS f0,
           CASE WHEN p1 + r1 > 0 THEN CAST(2 AS DOUBLE) * p1 * r1 / (p1 + r1) ELSE CAST(0 AS DOUBLE) END AS f1
    FROM k
)
SELECT 'active' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM g
UNION ALL SELECT 'churned', p1, r1, f1, CAST(s1 AS BIGINT) FROM g
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM g
UNION ALL SELECT 'macro avg', (p0 + p1) / CAST(2 AS DOUBLE), (r0 + r1) / CAST(2 AS DOUBLE),
                 (f0 + f1) / CAST(2 AS DOUBLE), CAST(n AS BIGINT) FROM g
UNION ALL SELECT 'weighted avg',
                 CASE WHEN n > 0 THEN (p0 * CAST(s0 AS DOUBLE) + p1 * CAST(s1 AS DOUBLE)) / CAST(n AS DOUBLE)
                      ELSE CAST(0 AS DOUBLE) END,
                 CASE WHEN n > 0 THEN (r0 * CAST(s0 AS DOUBLE) + r1 * CAST(s1 AS DOUBLE)) / CAST(n AS DOUBLE)
                      ELSE CAST(0 AS DOUBLE) END,
                 CASE WHEN n > 0 THEN (f0 * CAST(s0 AS DOUBLE) + f1 * CAST(s1 AS DOUBLE)) / CAST(n AS DOUBLE)
                      ELSE CAST(0 AS DOUBLE) END,
                 CAST(n AS BIGINT) FROM g
"""

ROC_AUC_SQL = f"""
WITH {_predictions_cte()},
per AS (
    SELECT churn_probability AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM pred GROUP BY churn_probability
),
run AS (
    SELECT pos, neg,
           coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per
),
t AS (SELECT sum(pos * (2 * below + neg)) AS w, sum(pos) AS p, sum(neg) AS n FROM run)
SELECT CASE WHEN p > 0 AND n > 0
            THEN CAST(w AS DOUBLE) / (CAST(2 AS DOUBLE) * CAST(p AS DOUBLE) * CAST(n AS DOUBLE)) END AS auc
FROM t
"""
