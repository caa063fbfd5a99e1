"""Views over groups of sellers: retention by month of joining, and drift of the model's features."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.functions.ranking import with_running_total
from sellerpulse.operators import features as X
from sellerpulse.operators.feature_history import feature_matrices


def _month(day: str) -> F.Column:
    return F.trunc(day, "month")


def seller_retention_cohorts(sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of joining and later calendar month with orders: how many of the cohort's sellers sold then.

    Sellers without a join date belong to no cohort. The order feed is reduced
    to one row per seller and month before it meets the sellers, so repeated
    deliveries change nothing and a seller with many orders weighs one row.
    """
    joined = sellers.where(F.col("join_date").isNotNull()).select("seller_id", _month("join_date").alias("joined"))
    active = orders.select("seller_id", _month("order_date").alias("month")).distinct()
    selling = active.join(joined, "seller_id").groupBy("joined", "month").agg(F.count("*").alias("selling_sellers"))
    # Both sides below have one row per calendar month.
    months = active.select("month").distinct()
    last = orders.agg(F.trunc(F.max("order_date"), "month")).first()[0]
    sizes = joined.groupBy("joined").agg(F.count("*").alias("cohort_sellers")).where(F.col("joined") <= F.lit(last))
    every = F.sequence("joined", F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = sizes.withColumn("month", F.explode(every)).join(months, "month", "left_semi").join(selling, ["joined", "month"], "left")
    sold = F.coalesce("selling_sellers", F.lit(0))
    return grid.select(
        F.date_format("joined", "yyyy-MM").alias("join_month"),
        F.date_format("month", "yyyy-MM").alias("order_month"),
        F.months_between("month", "joined").cast("int").alias("months_since_joining"),
        "cohort_sellers",
        sold.alias("selling_sellers"),
        (F.lit(100.0) * sold / F.col("cohort_sellers")).alias("retention_pct"),
    )


def feature_drift(training: DataFrame, current: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature: its mean in both groups and the Kolmogorov-Smirnov distance between them.

    Both inputs have one column per name. Values are compared rounded to six
    places. A mean over an empty group is null, and so are all distances then.
    """
    groups = training.select(F.lit(1).alias("past"), *names).union(current.select(F.lit(0).alias("past"), *names))
    path = session.fresh_dir(training.sparkSession, "feature-drift")
    groups.write.parquet(path)
    groups = training.sparkSession.read.schema(groups.schema).parquet(path)

    past = F.col("past") == 1
    sizes = groups.agg(F.count_if(past).alias("n"), F.count_if(~past).alias("m")).first()
    means = [F.struct(F.lit(c).alias("feature"), F.avg(F.when(past, F.col(c))).alias("train_mean"), F.avg(F.when(~past, F.col(c))).alias("current_mean")) for c in names]
    per_feature = groups.agg(F.array(*means).alias("all")).select(F.inline("all"))

    # Every feature's steps add up to nothing, so one running total over all of them starts each feature at 0.
    step = F.when(past, F.lit(sizes["m"])).otherwise(F.lit(-sizes["n"])).cast("decimal(38,0)")
    values = groups.withColumn("step", step).unpivot("step", list(names), "feature", "value")
    steps = values.groupBy("feature", F.round("value", 6).alias("value")).agg(F.sum("step").cast("decimal(38,0)").alias("step"))
    gaps = with_running_total(steps, [F.col("feature"), F.col("value")], "step", "gap")
    pairs = float(sizes["n"] * sizes["m"])
    widest = gaps.groupBy("feature").agg(F.max(F.abs("gap")).cast("double").alias("widest"))
    distance = F.when(F.lit(pairs > 0), F.col("widest") / F.lit(pairs or 1.0))
    return per_feature.join(widest, "feature", "left").select("feature", "train_mean", "current_mean", distance.alias("ks_distance"))


def feature_drift_report(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame, listings: DataFrame, today: dt.date, cutoff: dt.date = X.DEFAULT_CUTOFF
) -> DataFrame:
    """Drift of every model feature between the training cohort at ``cutoff`` and the sellers of ``today``."""
    categories = X.seller_categories(sellers)
    path = session.fresh_dir(sellers.sparkSession, "feature-drift")
    X.cohort_matrix(feature_matrices(sellers, orders, returns, listings, [cutoff, today], categories)).write.parquet(path)
    both = sellers.sparkSession.read.parquet(path)
    past, now = (both.where(F.col("cutoff") == F.lit(day)) for day in (cutoff, today))
    return feature_drift(past, now, X.feature_names(categories))


SELLER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT seller_id, date_trunc('month', order_date) AS m FROM seller_orders),
months AS (SELECT DISTINCT m FROM active),
joined AS (SELECT seller_id, date_trunc('month', join_date) AS j FROM sellers WHERE join_date IS NOT NULL),
sizes AS (SELECT j, count(*) AS n FROM joined GROUP BY j),
sold AS (SELECT j, m, count(*) AS k FROM joined JOIN active USING (seller_id) GROUP BY j, m)
SELECT strftime(s.j, '%Y-%m') AS join_month, strftime(months.m, '%Y-%m') AS order_month,
       CAST(datediff('month', s.j, months.m) AS INTEGER) AS months_since_joining,
       n AS cohort_sellers, coalesce(k, 0) AS selling_sellers, 100.0 * coalesce(k, 0)::DOUBLE / n AS retention_pct
FROM sizes s JOIN months ON months.m >= s.j LEFT JOIN sold ON sold.j = s.j AND sold.m = months.m
"""
