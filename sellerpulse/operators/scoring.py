"""Risk tiers, retention actions and the score table.

The score table joins a churn probability per seller (from the model's
out-of-fold scores, or the deterministic stand-in below) to the seller's
point-in-time features. The tier uses the probability after rounding to four
places; the action uses the return rate before rounding, so a shown 20.0 can
come from 19.96 and miss the return-rate rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions import rounding
from sellerpulse.operators import features as X

HIGH = "High"
MEDIUM = "Medium"
LOW = "Low"
TIER_ORDER = [HIGH, MEDIUM, LOW]
HIGH_ABOVE = 0.7
MEDIUM_FROM = 0.4

# Retention playbook actions, as shown to account managers.
NO_ACTION = "No action needed"
MONITOR = "Monitor closely"
QUALITY_AUDIT = "Quality audit + account review"
ENGAGEMENT = "Engagement call + growth incentive"
PRICING_REVIEW = "Pricing strategy review"


def stand_in_probability(seller_id: Column | str = "seller_id") -> Column:
    """A deterministic churn probability in [0, 1]: ``(37·n mod 101) / 100``.

    ``n`` is the number formed by the digits after ``SL-``. It lets the scoring
    and dashboard tables be produced and checked without training a model.
    """
    sid = F.col(seller_id) if isinstance(seller_id, str) else seller_id
    n = F.regexp_extract(sid, r"^SL-(\d+)$", 1).cast("long")
    return F.pmod(n * 37, F.lit(101)).cast("double") / 100.0


def risk_tier(probability: Column) -> Column:
    """``High`` above 0.7, ``Medium`` from 0.4, else ``Low`` (on the value given)."""
    return (
        F.when(probability > HIGH_ABOVE, F.lit(HIGH))
        .when(probability >= MEDIUM_FROM, F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def recommended_action(tier: Column, return_rate: Column, gmv_trend_slope: Column, above_pct: Column) -> Column:
    """The first matching playbook rule for a scored seller."""
    return (
        F.when(tier == LOW, F.lit(NO_ACTION))
        .when(tier == MEDIUM, F.lit(MONITOR))
        .when(return_rate >= 20, F.lit(QUALITY_AUDIT))
        .when(gmv_trend_slope < 0, F.lit(ENGAGEMENT))
        .when(above_pct > 50, F.lit(PRICING_REVIEW))
        .otherwise(F.lit(ENGAGEMENT))
    )


def scoring_inputs(
    sellers: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    listings: DataFrame,
    cutoff: dt.date = X.DEFAULT_CUTOFF,
    activity: X.SellerActivity | None = None,
) -> DataFrame:
    """Per cohort seller: the unrounded inputs of the score table.

    Columns: ``seller_id, category, is_active, g30 (decimal), orders_30d,
    ret_cnt, orders_90d, return_rate, gmv_trend_slope, price_above_competitor_pct``.
    ``activity`` is that of the feeds at the cutoff, if it is known already.
    """
    activity = activity or X.SellerActivity.at(orders, returns, listings, X.DEFAULT_CUTOFF if cutoff is None else cutoff)
    act = activity.orders.where(F.col("n90") > 0)
    base = (
        act.join(sellers.select("seller_id", "category", "is_active"), "seller_id", "inner")
        .join(activity.returns, "seller_id", "left")
        .join(activity.listings, "seller_id", "left")
    )
    return base.select(
        "seller_id",
        "category",
        "is_active",
        F.coalesce(F.col("g30"), F.lit(0)).alias("g30"),
        F.coalesce(F.col("n30"), F.lit(0)).cast("long").alias("orders_30d"),
        F.coalesce(F.col("ret_cnt"), F.lit(0)).cast("long").alias("ret_cnt"),
        F.col("n90").cast("long").alias("orders_90d"),
        *X.return_quality_columns(with_counts=False)[:1],
        *X.slope_columns()[:1],
        *X.catalogue_columns()[1:2],
    )


def score_table(inputs: DataFrame, probabilities: DataFrame) -> DataFrame:
    """The risk score table: one row per seller present in both inputs.

    ``probabilities`` has ``seller_id`` and ``churn_probability``. GMV is rounded
    half to even to two places, the return rate to one place on the exact count
    ratio, and the probability to four places before it sets the tier.
    """
    joined = inputs.join(probabilities.select("seller_id", "churn_probability"), "seller_id", "inner")
    p = rounding.double_half_even(F.col("churn_probability"), 4)
    tier = risk_tier(F.col("churn_probability"))
    return (
        joined.withColumn("churn_probability", p)
        .withColumn("risk_tier", tier)
        .select(
            "seller_id",
            "category",
            rounding.money_half_even(F.col("g30"), 2).alias("gmv_30d"),
            "orders_30d",
            F.coalesce(
                rounding.ratio_half_even(F.col("ret_cnt"), F.col("orders_90d"), 1, scale=100), F.lit(0.0)
            ).alias("return_rate"),
            "churn_probability",
            "risk_tier",
            recommended_action(
                F.col("risk_tier"),
                F.col("return_rate"),
                F.col("gmv_trend_slope"),
                F.col("price_above_competitor_pct"),
            ).alias("recommended_action"),
        )
    )


def stand_in_scores(
    sellers: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    listings: DataFrame,
    cutoff: dt.date = X.DEFAULT_CUTOFF,
) -> DataFrame:
    """The score table for the training cohort with the stand-in probability."""
    inputs = scoring_inputs(sellers, orders, returns, listings, cutoff)
    probs = inputs.select("seller_id", stand_in_probability().alias("churn_probability"))
    return score_table(inputs, probs)


def with_stand_in_probability(rows: DataFrame) -> DataFrame:
    """Add the stand-in ``churn_probability``, rounded half to even to four places, to rows with ``seller_id``."""
    return rows.withColumn("churn_probability", rounding.double_half_even(stand_in_probability(), 4))


def cohort_tiers(sellers: DataFrame, orders: DataFrame, cutoff: dt.date = X.DEFAULT_CUTOFF) -> DataFrame:
    """Per cohort seller: the stand-in probability rounded to four places and its tier."""
    cohort = with_stand_in_probability(X.training_cohort(sellers, orders, cutoff))
    return cohort.select("seller_id", "churn_probability").withColumn(
        "risk_tier", risk_tier(F.col("churn_probability"))
    )


def cohort_actions(
    sellers: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    listings: DataFrame,
    cutoff: dt.date = X.DEFAULT_CUTOFF,
) -> DataFrame:
    """Per cohort seller: stand-in tier, the unrounded rule inputs and the chosen action."""
    inputs = scoring_inputs(sellers, orders, returns, listings, cutoff)
    tier = risk_tier(rounding.double_half_even(stand_in_probability(), 4))
    return inputs.select(
        "seller_id",
        tier.alias("risk_tier"),
        "return_rate",
        "gmv_trend_slope",
        "price_above_competitor_pct",
    ).withColumn(
        "recommended_action",
        recommended_action(
            F.col("risk_tier"), F.col("return_rate"), F.col("gmv_trend_slope"), F.col("price_above_competitor_pct")
        ),
    )


def exact_money_sum(col: Column) -> Column:
    """Sum of a two-place money column held as double, summed exactly as decimal."""
    return F.sum(col.cast("decimal(18,2)"))


def risk_summary(scores: DataFrame) -> DataFrame:
    """One row: sellers per tier (0 for an empty tier), total scored, 30-day GMV of the High tier."""
    tier = F.col("risk_tier")
    agg = scores.agg(
        F.count_if(tier == HIGH).alias("high_sellers"),
        F.count_if(tier == MEDIUM).alias("medium_sellers"),
        F.count_if(tier == LOW).alias("low_sellers"),
        F.count(F.lit(1)).alias("total_scored"),
        exact_money_sum(F.when(tier == HIGH, F.col("gmv_30d"))).alias("high_gmv"),
    )
    return agg.select(
        F.col("high_sellers").cast("long"),
        F.col("medium_sellers").cast("long"),
        F.col("low_sellers").cast("long"),
        F.col("total_scored").cast("long"),
        F.coalesce(F.col("high_gmv").cast("double"), F.lit(0.0)).alias("high_gmv_30d"),
    )


def high_risk_hits(scores: DataFrame, sellers: DataFrame) -> DataFrame:
    """How many High-tier sellers really churned: one row, or none when no seller is High."""
    high = scores.where(F.col("risk_tier") == HIGH).join(sellers.select("seller_id", "is_active"), "seller_id", "left")
    return (
        high.agg(
            F.count(F.lit(1)).cast("long").alias("flagged"),
            F.count_if(F.col("is_active") == 0).cast("long").alias("caught"),
        )
        .where(F.col("flagged") > 0)
    )


# Reference statements in DuckDB SQL over views named after the input tables,
# for the stand-in score table at the default cutoff; compared in the tests.

_ACTIONS_SQL = f"""CASE WHEN risk_tier = '{LOW}' THEN '{NO_ACTION}'
                WHEN risk_tier = '{MEDIUM}' THEN '{MONITOR}'
                WHEN return_rate_raw >= 20 THEN '{QUALITY_AUDIT}'
                WHEN gmv_trend_slope < 0 THEN '{ENGAGEMENT}'
                WHEN price_above_competitor_pct > 50 THEN '{PRICING_REVIEW}'
                ELSE '{ENGAGEMENT}' END"""

_TIER_SQL = f"""CASE WHEN churn_probability > CAST({HIGH_ABOVE} AS DOUBLE) THEN '{HIGH}'
                WHEN churn_probability >= CAST({MEDIUM_FROM} AS DOUBLE) THEN '{MEDIUM}'
                ELSE '{LOW}' END"""

STAND_IN_SQL = "CAST((37 * CAST(regexp_extract(seller_id, '^SL-(\\d+)$', 1) AS BIGINT)) % 101 AS DOUBLE) / CAST(100 AS DOUBLE)"

SCORES_CTES = f"""{X._reference_ctes()},
inputs AS (
    SELECT seller_id, category, is_active, g30, n30, ret_cnt, n90, return_rate AS return_rate_raw,
           gmv_trend_slope, price_above_competitor_pct,
           round_even({STAND_IN_SQL} * CAST(10000 AS DOUBLE), 0) / CAST(10000 AS DOUBLE) AS churn_probability
    FROM f WHERE n90 > 0
),
tiered AS (SELECT *, {_TIER_SQL} AS risk_tier FROM inputs),
scores AS (
    SELECT seller_id, category, CAST(g30 AS DOUBLE) AS gmv_30d, CAST(n30 AS BIGINT) AS orders_30d,
           coalesce({rounding.half_even_sql('ret_cnt', 'n90', 1, 100)}, CAST(0 AS DOUBLE)) AS return_rate,
           churn_probability, risk_tier, {_ACTIONS_SQL} AS recommended_action
    FROM tiered
)"""

SELLER_RISK_SCORES_SQL = f"""
WITH {SCORES_CTES}
SELECT * FROM scores
"""

RISK_TIER_SQL = f"""
WITH {SCORES_CTES}
SELECT seller_id, churn_probability, risk_tier FROM tiered
"""

RECOMMENDED_ACTION_SQL = f"""
WITH {SCORES_CTES}
SELECT seller_id, risk_tier, return_rate_raw AS return_rate, gmv_trend_slope, price_above_competitor_pct,
       {_ACTIONS_SQL} AS recommended_action
FROM tiered
"""

RISK_SUMMARY_SQL = f"""
WITH {SCORES_CTES}
SELECT CAST(count(*) FILTER (WHERE risk_tier = '{HIGH}') AS BIGINT) AS high_sellers,
       CAST(count(*) FILTER (WHERE risk_tier = '{MEDIUM}') AS BIGINT) AS medium_sellers,
       CAST(count(*) FILTER (WHERE risk_tier = '{LOW}') AS BIGINT) AS low_sellers,
       CAST(count(*) AS BIGINT) AS total_scored,
       coalesce(CAST(sum(CAST(gmv_30d AS DECIMAL(18, 2))) FILTER (WHERE risk_tier = '{HIGH}') AS DOUBLE),
                CAST(0 AS DOUBLE)) AS high_gmv_30d
FROM scores
"""

HIGH_RISK_HITS_SQL = f"""
WITH {SCORES_CTES}
SELECT CAST(count(*) AS BIGINT) AS flagged, CAST(count(*) FILTER (WHERE s.is_active = 0) AS BIGINT) AS caught
FROM scores JOIN sellers s USING (seller_id)
WHERE risk_tier = '{HIGH}'
HAVING count(*) > 0
"""
