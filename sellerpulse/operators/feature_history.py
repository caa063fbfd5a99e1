"""The churn features at many cutoff dates from one scan of the feeds.

Orders and returns are reduced to one row per seller and day first. Each day
then counts towards the cutoffs whose windows it lies in, so a further cutoff
costs a few more rows per seller, not another scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions import dates
from sellerpulse.operators import features as X
from sellerpulse.operators.cleaning import distinct_orders, distinct_returns, normalised_reason

RETURN_DAYS = 90


def _first_day(cutoff: dt.date) -> dt.date:
    """The earliest order date that a feature at ``cutoff`` depends on."""
    return min(dates.days_before(cutoff, 89), dates.trailing_months(cutoff, X.TREND_MONTHS)[0])


def _cutoffs_of(day: Column, windows: dict[dt.date, dt.date]) -> Column:
    """One row per cutoff, given with the first day of its window, that ``day`` counts for."""
    listed = F.array(*[F.struct(F.lit(first).alias("first"), F.lit(cutoff).alias("cutoff")) for cutoff, first in windows.items()])
    return F.explode(F.filter(listed, lambda w: (day >= w["first"]) & (day <= w["cutoff"]))).alias("window")


def order_activity_at(orders: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """``features.order_activity`` per ``cutoff`` and seller."""
    day = F.col("order_date")
    windows = {c: _first_day(c) for c in cutoffs}
    asked = orders.where((day >= F.lit(min(windows.values()))) & (day <= F.lit(max(windows))) & F.col("seller_id").isNotNull())
    daily = distinct_orders(asked, "seller_id", "order_date", "gmv").groupBy("seller_id", "order_date").agg(F.sum("gmv").alias("gmv"), F.count("*").alias("n"))
    spread = daily.select("*", _cutoffs_of(day, windows)).withColumn("cutoff", F.col("window.cutoff"))
    age = F.datediff("cutoff", day)
    months_ago = (F.year("cutoff") - F.year(day)) * 12 + F.month("cutoff") - F.month(day)
    weight = F.when(months_ago < X.TREND_MONTHS, X.TREND_MONTHS - 1 - 2 * months_ago)
    gmv, n = F.col("gmv"), F.col("n")
    return spread.groupBy("cutoff", "seller_id").agg(
        *[F.sum(F.when(age < days, gmv)).alias(f"g{days}") for days in (30, 60, 90)],
        F.sum(F.when((age >= 30) & (age < 60), gmv)).alias("gprev30"),
        F.sum(F.when(age < 30, n)).alias("n30"),
        F.sum(F.when(age < 90, n)).alias("n90"),
        F.sum(weight * gmv).alias("slope_gmv"),
        F.sum(weight * n).alias("slope_orders"),
    )


def return_activity_at(returns: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """``features.return_activity`` per ``cutoff`` and seller."""
    day = F.col("return_date")
    windows = {c: dates.days_before(c, RETURN_DAYS - 1) for c in cutoffs}
    asked = returns.where((day >= F.lit(min(windows.values()))) & (day <= F.lit(max(windows))) & F.col("seller_id").isNotNull())
    once = distinct_returns(asked, "seller_id", "return_date", "return_reason")
    quality = F.count_if(normalised_reason() == "quality issue")
    daily = once.groupBy("seller_id", "return_date").agg(F.count("*").alias("n"), quality.alias("q"))
    spread = daily.select("*", _cutoffs_of(day, windows))
    return spread.groupBy(F.col("window.cutoff").alias("cutoff"), "seller_id").agg(F.sum("n").alias("ret_cnt"), F.sum("q").alias("qual_cnt"))


def feature_matrices(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame, listings: DataFrame, cutoffs: Sequence[dt.date], categories: Sequence[str] | None = None
) -> DataFrame:
    """``features.feature_matrix`` at every cutoff, with the date in ``cutoff``."""
    cutoffs = sorted({dates.as_date(c) for c in cutoffs})
    categories = list(categories) if categories is not None else X.seller_categories(sellers)
    names = X.feature_names(categories)
    catalogue = sellers.select("seller_id", "is_active", "account_tier", "category", "join_date").join(X.catalogue_activity(listings), "seller_id", "left")
    every = catalogue.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    base = every.join(order_activity_at(orders, cutoffs), ["cutoff", "seller_id"], "left").join(return_activity_at(returns, cutoffs), ["cutoff", "seller_id"], "left")
    wide = base.select(
        "cutoff",
        "seller_id",
        "is_active",
        *X.trailing_activity_columns(),
        *X.momentum_columns(with_windows=False),
        *X.slope_columns(),
        *X.return_quality_columns(with_counts=False),
        *X.catalogue_columns(),
        F.coalesce(F.datediff("cutoff", "join_date"), F.lit(0)).alias("account_tenure_days"),
        *X.one_hot_columns(categories),
    )
    typed = wide.select("cutoff", "seller_id", F.col("is_active").cast("int").alias("is_active"), F.col("orders_90d").cast("long").alias("orders_90d"), *[F.col(n).cast("double").alias(n) for n in names])
    return typed.withColumn("features", F.array(*[F.col(n) for n in names]))
