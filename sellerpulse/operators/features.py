"""Point-in-time churn features at a cutoff date.

Only orders and returns dated on or before the cutoff can touch a feature, so
the scans carry literal upper bounds and rows after the cutoff never change a
value. Trailing windows, the 30-day momentum and both six-month trend slopes
come from a single deduplicated scan of the order feed and one aggregate.
Listings and the account tier are undated snapshots and are used whole.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions import dates, rounding
from sellerpulse.operators.cleaning import distinct_orders, distinct_returns, normalised_reason

DEFAULT_CUTOFF = dt.date(2024, 3, 31)
COHORT_GATE_DAYS = 90
TREND_MONTHS = 6

# Model inputs in their fixed order; the category flags follow, sorted by name.
BASE_FEATURES = [
    "gmv_30d",
    "gmv_60d",
    "gmv_90d",
    "gmv_mom_change",
    "gmv_trend_slope",
    "return_rate",
    "quality_return_pct",
    "orders_30d",
    "order_trend_slope",
    "price_above_competitor_pct",
    "avg_price_gap_pct",
    "catalogue_size",
    "account_tenure_days",
    "is_gold",
    "is_silver",
    "is_bronze",
]

TIERS = {"is_gold": "Gold", "is_silver": "Silver", "is_bronze": "Bronze"}


def _pct(num: Column, den: Column) -> Column:
    """``100 · num / den`` in doubles, 0 when ``den`` is not positive."""
    return F.when(den > 0, F.lit(100.0) * num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def order_activity(orders: DataFrame, cutoff: dt.date, months: int = TREND_MONTHS) -> DataFrame:
    """Per seller, every order-based feature input from one pass over the feed.

    Columns: ``g30 g60 g90 gprev30`` (decimal GMV sums), ``n30 n90`` (order
    counts), ``slope_gmv`` and ``slope_orders`` (the least-squares numerators
    ``Σ (2i − (months − 1)) · y_i``, exact). Sellers without such orders get no row.
    """
    c = dates.as_date(cutoff)
    first_month = dates.trailing_months(c, months)[0]
    lower = min(dates.days_before(c, 90), dates.days_before(first_month, 1))
    od = F.col("order_date")
    recent = distinct_orders(
        orders.where((od > F.lit(lower)) & (od <= F.lit(c)) & F.col("seller_id").isNotNull()),
        "seller_id",
        "order_date",
        "gmv",
    )
    # Month index 0..months-1 from the first trend month; centred weight 2i − (months − 1).
    index = (F.year(od) - first_month.year) * 12 + (F.month(od) - first_month.month)
    weight = F.when(od >= F.lit(first_month), 2 * index - (months - 1))
    gmv = F.col("gmv")
    return recent.groupBy("seller_id").agg(
        F.sum(F.when(dates.in_trailing_window(od, c, 30), gmv)).alias("g30"),
        F.sum(F.when(dates.in_trailing_window(od, c, 60), gmv)).alias("g60"),
        F.sum(F.when(dates.in_trailing_window(od, c, 90), gmv)).alias("g90"),
        F.sum(F.when(dates.in_trailing_window(od, c, 30, shift=30), gmv)).alias("gprev30"),
        F.count(F.when(dates.in_trailing_window(od, c, 30), 1)).alias("n30"),
        F.count(F.when(dates.in_trailing_window(od, c, 90), 1)).alias("n90"),
        F.sum(weight * gmv).alias("slope_gmv"),
        F.sum(weight).alias("slope_orders"),
    )


def _zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def _slope_denominator(months: int) -> float:
    """``2 · Σ (i − ī)² = m (m² − 1) / 6``: the slope is ``Σ (2i − (m − 1)) · y_i`` over this (35 for six months)."""
    return months * (months * months - 1) / 6.0


def trailing_activity_columns() -> list[Column]:
    return [
        _zero("g30").cast("double").alias("gmv_30d"),
        _zero("g60").cast("double").alias("gmv_60d"),
        _zero("g90").cast("double").alias("gmv_90d"),
        _zero("n30").cast("long").alias("orders_30d"),
        _zero("n90").cast("long").alias("orders_90d"),
    ]


def feature_trailing_activity(sellers: DataFrame, orders: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per seller: GMV over the 30, 60 and 90 days to the cutoff; orders over 30 and 90 days."""
    act = order_activity(orders, cutoff)
    return sellers.select("seller_id").join(act, "seller_id", "left").select("seller_id", *trailing_activity_columns())


def momentum_columns(with_windows: bool = True) -> list[Column]:
    g30 = _zero("g30")
    gp = _zero("gprev30")
    change = _pct(g30 - gp, gp).alias("gmv_mom_change")
    if not with_windows:
        return [change]
    return [g30.cast("double").alias("gmv_30d"), gp.cast("double").alias("gmv_prev30"), change]


def feature_gmv_momentum(sellers: DataFrame, orders: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per seller: percent change of GMV from the previous 30-day window to the latest one.

    0 unless the previous window's GMV is positive; −100 for a seller who sold
    before and not since.
    """
    act = order_activity(orders, cutoff)
    return sellers.select("seller_id").join(act, "seller_id", "left").select("seller_id", *momentum_columns())


def slope_columns(months: int = TREND_MONTHS) -> list[Column]:
    den = _slope_denominator(months)
    return [
        (_zero("slope_gmv").cast("double") / den).alias("gmv_trend_slope"),
        (_zero("slope_orders").cast("double") / den).alias("order_trend_slope"),
    ]


def feature_trend_slopes(
    sellers: DataFrame, orders: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, months: int = TREND_MONTHS
) -> DataFrame:
    """Per seller: least-squares slope of monthly GMV and order count over the trend months.

    Months without orders count as zero. The slope is ``Σ (2i − 5)·y_i / 35`` for
    six months, summed exactly on decimals so its sign is exact.
    """
    act = order_activity(orders, cutoff, months)
    return sellers.select("seller_id").join(act, "seller_id", "left").select("seller_id", *slope_columns(months))


def return_activity(returns: DataFrame, cutoff: dt.date, days: int = 90) -> DataFrame:
    """Per seller (the return's own ``seller_id``): returns dated in the trailing window, and quality returns."""
    c = dates.as_date(cutoff)
    rd = F.col("return_date")
    recent = distinct_returns(
        returns.where(dates.in_trailing_window(rd, c, days) & F.col("seller_id").isNotNull()),
        "seller_id",
        "return_reason",
    )
    return recent.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("ret_cnt"),
        F.count_if(normalised_reason() == "quality issue").alias("qual_cnt"),
    )


def return_quality_columns(with_counts: bool = True) -> list[Column]:
    ret, qual, n90 = _zero("ret_cnt"), _zero("qual_cnt"), _zero("n90")
    rates = [_pct(ret, n90).alias("return_rate"), _pct(qual, ret).alias("quality_return_pct")]
    if not with_counts:
        return rates
    return [
        ret.cast("long").alias("ret_cnt"),
        qual.cast("long").alias("qual_cnt"),
        n90.cast("long").alias("orders_90d"),
        *rates,
    ]


def feature_return_quality(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Per seller: 90-day returns as a percent of 90-day orders, and the quality share of them.

    Returns are attributed by their own seller and date, whatever the order's
    date, so the rate can exceed 100. Both are 0 on a zero denominator.
    """
    act = order_activity(orders, cutoff)
    ret = return_activity(returns, cutoff)
    return (
        sellers.select("seller_id")
        .join(act.select("seller_id", "n90"), "seller_id", "left")
        .join(ret, "seller_id", "left")
        .select("seller_id", *return_quality_columns())
    )


# Gaps are summed as integers of this many units per percent.
GAP_SCALE = 10**9


def catalogue_activity(listings: DataFrame) -> DataFrame:
    """Per seller: listings, listings priced above the competitor, and the mean per-listing gap.

    A null competitor price is not above; a zero one is above. The gap mean
    covers listings with a positive competitor price. Each listing's gap percent
    is rounded to 9 decimals and summed as a wide integer, so the sum is exact for
    prices of any size and the mean does not depend on the order rows arrive in.
    """
    listed, comp = F.col("listed_price"), F.col("competitor_price")
    lc, cc = rounding.cents(listed), rounding.cents(comp)
    gap = ((lc - cc) * 100).cast("decimal(22,0)") / cc.cast("decimal(18,0)")
    units = gap.cast("decimal(29,9)") * F.lit(GAP_SCALE).cast("decimal(10,0)")
    gap_units = F.when(comp > 0, units.cast(rounding.BIG))
    return listings.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(listed > comp).alias("n_above"),
        F.sum(gap_units).alias("gap_units"),
        F.count(gap_units).alias("n_gaps"),
    )


def catalogue_columns() -> list[Column]:
    n = _zero("n_listings")
    mean_gap = F.when(
        F.col("n_gaps") > 0,
        F.col("gap_units").cast("double") / (F.col("n_gaps").cast("double") * float(GAP_SCALE)),
    )
    return [
        n.cast("long").alias("catalogue_size"),
        _pct(_zero("n_above"), n).alias("price_above_competitor_pct"),
        F.coalesce(mean_gap, F.lit(0.0)).alias("avg_price_gap_pct"),
    ]


def feature_catalogue_pricing(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Per seller: catalogue size, percent priced above the competitor, mean per-listing gap percent."""
    return (
        sellers.select("seller_id")
        .join(catalogue_activity(listings), "seller_id", "left")
        .select("seller_id", *catalogue_columns())
    )


class SellerActivity(NamedTuple):
    """Per seller, what the orders, the returns and the listings say at a cutoff: all that its features are made of."""

    orders: DataFrame
    returns: DataFrame
    listings: DataFrame

    @classmethod
    def at(cls, orders: DataFrame, returns: DataFrame, listings: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> SellerActivity:
        return cls(order_activity(orders, cutoff), return_activity(returns, cutoff), catalogue_activity(listings))

    def written(self, folder: str) -> SellerActivity:
        """The same read back from ``folder``, so that several results need only one pass over the feeds."""
        for name, rows in self._asdict().items():
            rows.write.parquet(f"{folder}/{name}")
        return SellerActivity(*[rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in self._asdict().items()])


def tenure_column(cutoff: dt.date) -> Column:
    return F.coalesce(F.datediff(F.lit(dates.as_date(cutoff)), F.col("join_date")), F.lit(0)).cast("long")


def feature_tenure(sellers: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per seller: whole days from joining to the cutoff; negative if joined later, 0 if unknown."""
    return sellers.select("seller_id", tenure_column(cutoff).alias("account_tenure_days"))


def category_flag_name(category: str) -> str:
    """``cat_`` plus the category lower-cased, spaces as underscores."""
    return "cat_" + re.sub(r" ", "_", category.lower())


def seller_categories(sellers: DataFrame) -> list[str]:
    """The distinct non-null categories of sellers, sorted: a small domain taken to the driver."""
    rows = sellers.select("category").where(F.col("category").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def one_hot_columns(categories: Sequence[str]) -> list[Column]:
    tier = F.col("account_tier")
    cat = F.col("category")
    flags = [F.coalesce((tier == value).cast("int"), F.lit(0)).alias(name) for name, value in TIERS.items()]
    by_name = sorted(categories, key=category_flag_name)
    flags += [F.coalesce((cat == c).cast("int"), F.lit(0)).alias(category_flag_name(c)) for c in by_name]
    return flags


def feature_one_hot(sellers: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Per seller: 0/1 flags for the Gold, Silver and Bronze tiers and for every category, none dropped."""
    cats = list(categories) if categories is not None else seller_categories(sellers)
    return sellers.select("seller_id", *one_hot_columns(cats))


def feature_names(categories: Sequence[str]) -> list[str]:
    """All model inputs in matrix order: the fixed features, then the category flags by name."""
    return BASE_FEATURES + sorted(category_flag_name(c) for c in categories)


def feature_matrix(
    sellers: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    listings: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    categories: Sequence[str] | None = None,
    activity: SellerActivity | None = None,
) -> DataFrame:
    """One row per seller: ``is_active``, ``orders_90d``, every model feature as double, and ``features``.

    Three seller-grain aggregates (orders, returns, listings) are joined to the
    seller table; sellers without activity get 0 for every activity feature.
    ``features`` is an array of the feature columns in matrix order. ``activity``
    is that of the feeds at the cutoff, if it is known already.
    """
    activity = activity or SellerActivity.at(orders, returns, listings, cutoff)
    c = dates.as_date(cutoff)
    cats = list(categories) if categories is not None else seller_categories(sellers)
    names = feature_names(cats)
    base = (
        sellers.select("seller_id", "is_active", "account_tier", "category", "join_date")
        .join(activity.orders, "seller_id", "left")
        .join(activity.returns, "seller_id", "left")
        .join(activity.listings, "seller_id", "left")
    )
    wide = base.select(
        "seller_id",
        "is_active",
        *trailing_activity_columns(),
        *momentum_columns(with_windows=False),
        *slope_columns(),
        *return_quality_columns(with_counts=False),
        *catalogue_columns(),
        tenure_column(c).alias("account_tenure_days"),
        *one_hot_columns(cats),
    )
    typed = wide.select(
        "seller_id",
        F.col("is_active").cast("int").alias("is_active"),
        F.col("orders_90d").cast("long").alias("orders_90d"),
        *[F.col(n).cast("double").alias(n) for n in names],
    )
    return typed.withColumn("features", F.array(*[F.col(n) for n in names]))


def training_cohort(
    sellers: DataFrame, orders: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, gate_days: int = COHORT_GATE_DAYS
) -> DataFrame:
    """Sellers with an order in the ``gate_days`` before the cutoff; label ``1 − is_active``."""
    c = dates.as_date(cutoff)
    od = F.col("order_date")
    recent = distinct_orders(
        orders.where(dates.in_trailing_window(od, c, gate_days) & F.col("seller_id").isNotNull()), "seller_id"
    )
    counts = recent.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders_90d"))
    return sellers.select("seller_id", "is_active").join(counts, "seller_id", "inner").select(
        "seller_id",
        F.col("orders_90d").cast("long"),
        (1 - F.col("is_active")).cast("int").alias("label"),
    )


def cohort_matrix(matrix: DataFrame) -> DataFrame:
    """The training rows of a feature matrix: sellers with orders in the 90 days to the cutoff, with ``label``."""
    return matrix.where(F.col("orders_90d") > 0).withColumn("label", (1 - F.col("is_active")).cast("int"))


# Reference statements in DuckDB SQL over views named after the input tables,
# at the default cutoff. They state the features independently of the Spark
# plans above and are compared with them in the tests.


def _reference_ctes(cutoff: dt.date = DEFAULT_CUTOFF, months: int = TREND_MONTHS) -> str:
    c = cutoff
    m0 = dates.trailing_months(c, months)[0]
    lower = min(dates.days_before(c, 90), dates.days_before(m0, 1))
    d30, d60, d90 = (dates.days_before(c, n) for n in (30, 60, 90))
    gap_num = f"(({rounding.cents_sql('listed_price')} - {rounding.cents_sql('competitor_price')}) * {100 * GAP_SCALE})"
    gap_den = rounding.cents_sql("competitor_price")
    gap_units = f"sign({gap_num}) * ((2 * abs({gap_num}) + {gap_den}) // (2 * {gap_den}))"
    return f"""
o AS (
    SELECT DISTINCT order_id, seller_id, order_date, gmv FROM seller_orders
    WHERE seller_id IS NOT NULL AND order_date > DATE '{lower}' AND order_date <= DATE '{c}'
),
act AS (
    SELECT seller_id,
           sum(gmv) FILTER (WHERE order_date > DATE '{d30}') AS g30,
           sum(gmv) FILTER (WHERE order_date > DATE '{d60}') AS g60,
           sum(gmv) FILTER (WHERE order_date > DATE '{d90}') AS g90,
           sum(gmv) FILTER (WHERE order_date > DATE '{d60}' AND order_date <= DATE '{d30}') AS gprev30,
           count(*) FILTER (WHERE order_date > DATE '{d30}') AS n30,
           count(*) FILTER (WHERE order_date > DATE '{d90}') AS n90,
           sum(w * gmv) AS slope_gmv,
           sum(w) AS slope_orders
    FROM (
        SELECT *, CASE WHEN order_date >= DATE '{m0}'
                  THEN 2 * ((year(order_date) - {m0.year}) * 12 + month(order_date) - {m0.month}) - {months - 1}
                  END AS w
        FROM o
    )
    GROUP BY seller_id
),
r AS (
    SELECT DISTINCT return_id, seller_id, return_reason FROM order_returns
    WHERE seller_id IS NOT NULL AND return_date > DATE '{d90}' AND return_date <= DATE '{c}'
),
ret AS (
    SELECT seller_id, count(*) AS ret_cnt,
           count(*) FILTER (WHERE lower(trim(return_reason)) = 'quality issue') AS qual_cnt
    FROM r GROUP BY seller_id
),
cat AS (
    SELECT seller_id, count(*) AS n_listings,
           count(*) FILTER (WHERE listed_price > competitor_price) AS n_above,
           CAST(sum(CASE WHEN competitor_price > 0 THEN {gap_units} END) AS BIGINT) AS gap_units,
           count(CASE WHEN competitor_price > 0 THEN 1 END) AS n_gaps
    FROM product_listings GROUP BY seller_id
),
f AS (
    SELECT s.seller_id, s.is_active, s.category, s.account_tier,
           coalesce(g30, 0) AS g30, coalesce(g60, 0) AS g60, coalesce(g90, 0) AS g90,
           coalesce(gprev30, 0) AS gprev30, coalesce(n30, 0) AS n30, coalesce(n90, 0) AS n90,
           coalesce(ret_cnt, 0) AS ret_cnt, coalesce(qual_cnt, 0) AS qual_cnt,
           coalesce(n_listings, 0) AS n_listings, coalesce(n_above, 0) AS n_above,
           CASE WHEN coalesce(gprev30, 0) > 0
                THEN CAST(100 AS DOUBLE) * CAST(coalesce(g30, 0) - coalesce(gprev30, 0) AS DOUBLE)
                     / CAST(coalesce(gprev30, 0) AS DOUBLE)
                ELSE CAST(0 AS DOUBLE) END AS gmv_mom_change,
           CAST(coalesce(slope_gmv, 0) AS DOUBLE) / CAST({_slope_denominator(months)} AS DOUBLE) AS gmv_trend_slope,
           CAST(coalesce(slope_orders, 0) AS DOUBLE) / CAST({_slope_denominator(months)} AS DOUBLE)
               AS order_trend_slope,
           CASE WHEN coalesce(n90, 0) > 0
                THEN CAST(100 AS DOUBLE) * CAST(coalesce(ret_cnt, 0) AS DOUBLE) / CAST(n90 AS DOUBLE)
                ELSE CAST(0 AS DOUBLE) END AS return_rate,
           CASE WHEN coalesce(ret_cnt, 0) > 0
                THEN CAST(100 AS DOUBLE) * CAST(coalesce(qual_cnt, 0) AS DOUBLE) / CAST(ret_cnt AS DOUBLE)
                ELSE CAST(0 AS DOUBLE) END AS quality_return_pct,
           CASE WHEN coalesce(n_listings, 0) > 0
                THEN CAST(100 AS DOUBLE) * CAST(coalesce(n_above, 0) AS DOUBLE) / CAST(n_listings AS DOUBLE)
                ELSE CAST(0 AS DOUBLE) END AS price_above_competitor_pct,
           CASE WHEN n_gaps > 0
                THEN CAST(gap_units AS DOUBLE) / (CAST(n_gaps AS DOUBLE) * CAST({GAP_SCALE} AS DOUBLE))
                ELSE CAST(0 AS DOUBLE) END AS avg_price_gap_pct,
           coalesce(DATE '{c}' - s.join_date, 0) AS account_tenure_days
    FROM sellers s
    LEFT JOIN act USING (seller_id) LEFT JOIN ret USING (seller_id) LEFT JOIN cat USING (seller_id)
)"""


# The categories of the test tables, by flag name.
REFERENCE_CATEGORIES = ["Accessories", "Activewear", "Casual Wear", "Footwear", "Kidswear", "Occasion Wear"]


def _flag_sql(categories: Sequence[str], as_type: str) -> list[str]:
    tiers = [f"CAST(coalesce(account_tier = '{v}', false) AS {as_type}) AS {k}" for k, v in TIERS.items()]
    cats = [
        f"CAST(coalesce(category = '{c}', false) AS {as_type}) AS {category_flag_name(c)}"
        for c in sorted(categories, key=category_flag_name)
    ]
    return tiers + cats


FEATURE_TRAILING_ACTIVITY_SQL = f"""
WITH {_reference_ctes()}
SELECT seller_id, CAST(g30 AS DOUBLE) AS gmv_30d, CAST(g60 AS DOUBLE) AS gmv_60d, CAST(g90 AS DOUBLE) AS gmv_90d,
       CAST(n30 AS BIGINT) AS orders_30d, CAST(n90 AS BIGINT) AS orders_90d
FROM f
"""

FEATURE_GMV_MOMENTUM_SQL = f"""
WITH {_reference_ctes()}
SELECT seller_id, CAST(g30 AS DOUBLE) AS gmv_30d, CAST(gprev30 AS DOUBLE) AS gmv_prev30, gmv_mom_change FROM f
"""

FEATURE_TREND_SLOPES_SQL = f"""
WITH {_reference_ctes()}
SELECT seller_id, gmv_trend_slope, order_trend_slope FROM f
"""

FEATURE_RETURN_QUALITY_SQL = f"""
WITH {_reference_ctes()}
SELECT seller_id, CAST(ret_cnt AS BIGINT) AS ret_cnt, CAST(qual_cnt AS BIGINT) AS qual_cnt,
       CAST(n90 AS BIGINT) AS orders_90d, return_rate, quality_return_pct
FROM f
"""

FEATURE_CATALOGUE_PRICING_SQL = f"""
WITH {_reference_ctes()}
SELECT seller_id, CAST(n_listings AS BIGINT) AS catalogue_size, price_above_competitor_pct, avg_price_gap_pct FROM f
"""

FEATURE_TENURE_SQL = f"""
SELECT seller_id, CAST(coalesce(DATE '{DEFAULT_CUTOFF}' - join_date, 0) AS BIGINT) AS account_tenure_days
FROM sellers
"""

FEATURE_ONE_HOT_SQL = f"""
SELECT seller_id, {", ".join(_flag_sql(REFERENCE_CATEGORIES, "INTEGER"))} FROM sellers
"""

_MATRIX_NAMES = feature_names(REFERENCE_CATEGORIES)

FEATURE_MATRIX_SQL = f"""
WITH {_reference_ctes()},
m AS (
    SELECT seller_id, CAST(is_active AS INTEGER) AS is_active, CAST(n90 AS BIGINT) AS orders_90d,
           CAST(g30 AS DOUBLE) AS gmv_30d, CAST(g60 AS DOUBLE) AS gmv_60d, CAST(g90 AS DOUBLE) AS gmv_90d,
           gmv_mom_change, gmv_trend_slope, return_rate, quality_return_pct,
           CAST(n30 AS DOUBLE) AS orders_30d, order_trend_slope, price_above_competitor_pct, avg_price_gap_pct,
           CAST(n_listings AS DOUBLE) AS catalogue_size, CAST(account_tenure_days AS DOUBLE) AS account_tenure_days,
           {", ".join(_flag_sql(REFERENCE_CATEGORIES, "DOUBLE"))}
    FROM f
)
SELECT *, [{", ".join(_MATRIX_NAMES)}] AS features FROM m
"""

TRAINING_COHORT_SQL = f"""
WITH o AS (
    SELECT DISTINCT order_id, seller_id FROM seller_orders
    WHERE seller_id IS NOT NULL
      AND order_date > DATE '{dates.days_before(DEFAULT_CUTOFF, COHORT_GATE_DAYS)}' AND order_date <= DATE '{DEFAULT_CUTOFF}'
)
SELECT s.seller_id, CAST(count(*) AS BIGINT) AS orders_90d, CAST(1 - s.is_active AS INTEGER) AS label
FROM o JOIN sellers s USING (seller_id)
GROUP BY s.seller_id, s.is_active
"""
