"""Portfolio views: the tables behind the seller-risk dashboard.

Every view starts from the enriched score table, filtered by a category and a
risk-tier selection (an empty selection means all). Selections are applied as
predicates and semi joins, never as collected id lists. Money totals are summed
as decimals so they are exact to the cent whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.functions import rounding
from sellerpulse.functions.ranking import small_position, with_position
from sellerpulse.operators import reports
from sellerpulse.operators.cleaning import distinct_returns, normalised_reason
from sellerpulse.operators.scoring import HIGH, LOW, MEDIUM, exact_money_sum

TOTAL_SERIES = "Total GMV"
AT_RISK_SERIES = "At-risk (High) GMV"
LISTED_SERIES = "Avg seller listed price"
COMPETITOR_SERIES = "Competitor median price"
ABOVE = "Above competitor"
BELOW = "Below competitor"
ACCOUNT_TIERS = ["Gold", "Silver", "Bronze"]
HISTOGRAM_BINS = 25


def scores_enriched(scores: DataFrame, sellers: DataFrame) -> DataFrame:
    """The score table with each seller's ``city`` and ``account_tier`` (nulls kept)."""
    return scores.join(sellers.select("seller_id", "city", "account_tier"), "seller_id", "left")


def filter_options(scores: DataFrame) -> DataFrame:
    """Distinct categories among scored sellers with their 1-based place in code-point order."""
    cats = scores.select("category").distinct()
    return cats.withColumn("position", small_position([F.col("category").asc_nulls_last()]).cast("int"))


def portfolio_filter(
    enriched: DataFrame, categories: Sequence[str] = (), tiers: Sequence[str] = ()
) -> DataFrame:
    """Rows whose category is in ``categories`` and whose tier is in ``tiers``; an empty list keeps all."""
    cond = F.lit(True)
    if categories:
        cond = cond & F.col("category").isin(list(categories))
    if tiers:
        cond = cond & F.col("risk_tier").isin(list(tiers))
    return enriched.where(cond)


def _double_sum(col: Column) -> Column:
    return F.coalesce(exact_money_sum(col).cast("double"), F.lit(0.0))


def portfolio_kpis(selected: DataFrame) -> DataFrame:
    """One row: sellers, 30-day GMV, High-tier sellers, their GMV and its percent of the total."""
    high = F.col("risk_tier") == HIGH
    agg = selected.agg(
        F.count(F.lit(1)).cast("long").alias("sellers"),
        _double_sum(F.col("gmv_30d")).alias("gmv_30d_total"),
        F.count_if(high).cast("long").alias("high_sellers"),
        _double_sum(F.when(high, F.col("gmv_30d"))).alias("high_gmv_30d"),
    )
    return with_high_share(agg)


def with_high_share(kpis: DataFrame) -> DataFrame:
    """Add the percent of the total GMV that High-tier sellers hold; 0 without any GMV."""
    return kpis.withColumn(
        "high_gmv_pct",
        F.when(
            F.col("gmv_30d_total") != 0, F.lit(100.0) * F.col("high_gmv_30d") / F.col("gmv_30d_total")
        ).otherwise(F.lit(0.0)),
    )


def risk_map(selected: DataFrame) -> DataFrame:
    """One point per selected seller: return rate, GMV, orders, tier, category and probability."""
    return selected.select(
        "seller_id", "return_rate", "gmv_30d", "orders_30d", "risk_tier", "category", "churn_probability"
    )


def tier_distribution(selected: DataFrame) -> DataFrame:
    """Three rows, High, Medium and Low: sellers and percent of all selected rows."""
    tier = F.col("risk_tier")
    agg = selected.agg(
        F.count_if(tier == HIGH).alias("h"),
        F.count_if(tier == MEDIUM).alias("m"),
        F.count_if(tier == LOW).alias("l"),
        F.count(F.lit(1)).alias("n"),
    )
    return tier_rows(agg)


def tier_rows(counts: DataFrame) -> DataFrame:
    """One row per tier from a single row with the High, Medium, Low and total counts ``h, m, l, n``."""
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("risk_tier"), F.col(col).alias("sellers"), F.lit(order).alias("tier_order"))
            for name, col, order in [(HIGH, "h", 1), (MEDIUM, "m", 2), (LOW, "l", 3)]
        ]
    )
    n = F.col("n")
    return counts.select(n, F.explode(cells).alias("c")).select(
        F.col("c.risk_tier").alias("risk_tier"),
        F.col("c.sellers").cast("long").alias("sellers"),
        F.when(n > 0, F.lit(100.0) * F.col("c.sellers").cast("double") / n.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("share_pct"),
        F.col("c.tier_order").cast("int").alias("tier_order"),
    )


def probability_bin(probability: Column, bins: int = HISTOGRAM_BINS) -> Column:
    """``floor(bins · p) + 1`` capped at ``bins``, exact on ``p`` as a four-place decimal."""
    exact = probability.cast("decimal(10,4)")
    return F.least(F.floor(exact * bins) + 1, F.lit(bins)).cast("int")


def probability_histogram(selected: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Sellers per probability bin and risk tier, for bins holding at least one seller."""
    return (
        selected.groupBy(probability_bin(F.col("churn_probability"), bins).alias("bin"), "risk_tier")
        .agg(F.count(F.lit(1)).cast("long").alias("sellers"))
    )


def action_workload(selected: DataFrame) -> DataFrame:
    """Selected sellers per recommended action."""
    return selected.groupBy("recommended_action").agg(F.count(F.lit(1)).cast("long").alias("sellers"))


def monthly_gmv_by_category(trend: DataFrame, selected: DataFrame) -> DataFrame:
    """Monthly GMV of selected sellers by category, from the wide monthly trend table.

    The month columns are unpivoted, each seller takes its category from the
    selection, and values are summed exactly per (month, category).
    """
    months = [c for c in trend.columns if c != "seller_id"]
    long = trend.unpivot("seller_id", months, "month", "gmv")
    return (
        long.join(selected.select("seller_id", "category"), "seller_id", "inner")
        .groupBy("month", "category")
        .agg(_double_sum(F.col("gmv")).alias("gmv"))
    )


def revenue_at_risk_by_category(selected: DataFrame) -> DataFrame:
    """Per category, two labelled rows: total 30-day GMV and the part held by High-tier sellers."""
    agg = selected.groupBy("category").agg(
        _double_sum(F.col("gmv_30d")).alias("total"),
        _double_sum(F.when(F.col("risk_tier") == HIGH, F.col("gmv_30d"))).alias("at_risk"),
    )
    return risk_series(agg)


def risk_series(per_category: DataFrame) -> DataFrame:
    """The columns ``total`` and ``at_risk`` of each category as two labelled rows."""
    series = F.array(
        F.struct(F.lit(TOTAL_SERIES).alias("series"), F.col("total").alias("gmv")),
        F.struct(F.lit(AT_RISK_SERIES).alias("series"), F.col("at_risk").alias("gmv")),
    )
    return per_category.select("category", F.explode(series).alias("s")).select(
        "category", F.col("s.series").alias("series"), F.col("s.gmv").alias("gmv")
    )


def gmv_by_account_tier(selected: DataFrame) -> DataFrame:
    """Three rows, Gold, Silver and Bronze: 30-day GMV of selected sellers in that account tier."""
    agg = selected.agg(
        *[_double_sum(F.when(F.col("account_tier") == t, F.col("gmv_30d"))).alias(t) for t in ACCOUNT_TIERS]
    )
    return account_tier_rows(agg)


def account_tier_rows(sums: DataFrame) -> DataFrame:
    """One row per account tier from a single row with a column for each."""
    rows = F.array(*[F.struct(F.lit(t).alias("account_tier"), F.col(t).alias("gmv_30d")) for t in ACCOUNT_TIERS])
    return sums.select(F.explode(rows).alias("r")).select(
        F.col("r.account_tier").alias("account_tier"), F.col("r.gmv_30d").alias("gmv_30d")
    )


def at_risk(selected: DataFrame) -> DataFrame:
    """Selected rows in the High or Medium tier."""
    return selected.where(F.col("risk_tier").isin(HIGH, MEDIUM))


def top_sellers_at_risk(selected: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` High or Medium sellers with the largest 30-day GMV, ties by ``seller_id``.

    Sorting with a limit plans as a distributed top-k; only ``k`` rows are ranked.
    """
    order = [F.col("gmv_30d").desc(), F.col("seller_id").asc()]
    top = at_risk(selected).orderBy(*order).limit(k)
    return top.select(
        small_position(order).cast("int").alias("rank"),
        "seller_id",
        "category",
        "gmv_30d",
        "churn_probability",
        "risk_tier",
    )


def reasons_per_seller(returns: DataFrame) -> DataFrame:
    """Lifetime returns per seller and normalised reason: ``seller_id, return_reason, n``."""
    return (
        distinct_returns(returns, "seller_id", "return_reason")
        .select("seller_id", normalised_reason().alias("return_reason"))
        .where(F.col("return_reason").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("seller_id", "return_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def return_reason_mix(returns: DataFrame, selected: DataFrame) -> DataFrame:
    """Lifetime count and percent share of each normalised reason among the selected sellers' returns.

    Returns are reduced to (seller, reason) counts before they meet the
    selection, so the join carries one row per seller and reason rather than
    every return of a large seller.
    """
    counts = (
        reasons_per_seller(returns)
        .join(selected.select("seller_id"), "seller_id", "left_semi")
        .groupBy("return_reason")
        .agg(F.sum("n").cast("long").alias("returns"))
    )
    return with_reason_share(counts)


def with_reason_share(counts: DataFrame) -> DataFrame:
    """Add each reason's percent of all ``returns``."""
    # One row per reason: a small domain, so a global total over it is cheap.
    total = F.sum("returns").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("returns").cast("double") / total.cast("double"))


def category_return_rate(return_rates: DataFrame, selected: DataFrame) -> DataFrame:
    """Per category of the selected sellers: pooled lifetime orders, returns and return rate.

    The rate is rounded half to even to one place on the exact ratio. When the
    kept sellers have no orders at all the result is empty.
    """
    kept = return_rates.join(selected.select("seller_id"), "seller_id", "left_semi")
    per_cat = kept.groupBy("category").agg(
        F.sum("total_orders").cast("long").alias("orders"),
        F.sum("total_returns").cast("long").alias("returns"),
    )
    return pooled_rates(per_cat)


def pooled_rates(per_category: DataFrame) -> DataFrame:
    """Add the return rate to ``category, orders, returns``; no rows where nothing was ordered at all."""
    # One row per category: bounded, so the overall total is a cheap window.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return (
        per_category.withColumn("__all", all_orders)
        .where(F.col("__all") > 0)
        .select(
            "category",
            "orders",
            "returns",
            rounding.ratio_half_even(F.col("returns"), F.col("orders"), 1, scale=100).alias("return_rate"),
        )
    )


def pricing_with_competitor_median(listings: DataFrame) -> DataFrame:
    """The category pricing benchmark plus the median competitor price per category."""
    return reports.pricing_with_competitor_median(listings)


def _restrict(pricing: DataFrame, categories: Sequence[str]) -> DataFrame:
    return pricing.where(F.col("category").isin(list(categories))) if categories else pricing


def price_comparison(pricing: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Per selected category, two labelled rows: mean listed price and median competitor price."""
    rows = F.array(
        F.struct(F.lit(LISTED_SERIES).alias("series"), F.col("avg_listed_price").alias("price")),
        F.struct(F.lit(COMPETITOR_SERIES).alias("series"), F.col("competitor_median_price").alias("price")),
    )
    return _restrict(pricing, categories).select("category", F.explode(rows).alias("r")).select(
        "category", F.col("r.series").alias("series"), F.col("r.price").alias("price")
    )


def price_gap_direction(pricing: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Per selected category: the gap percent, above or below competitors, and place by ascending gap."""
    gap = F.col("price_gap_pct")
    order = [gap.asc_nulls_last(), F.col("category").asc()]
    return _restrict(pricing, categories).select(
        "category",
        "price_gap_pct",
        F.when(gap >= 0, F.lit(ABOVE)).otherwise(F.lit(BELOW)).alias("direction"),
        small_position(order).cast("int").alias("position"),
    )


def watchlist(selected: DataFrame) -> DataFrame:
    """All selected High and Medium sellers with their place by probability, highest first."""
    rows = at_risk(selected).select(
        "seller_id",
        "category",
        "gmv_30d",
        "return_rate",
        "churn_probability",
        "risk_tier",
        "recommended_action",
    )
    placed = with_position(rows, [F.col("churn_probability").desc(), F.col("seller_id").asc()], "position")
    return placed.withColumn("position", F.col("position").cast("int"))


# Reference statements in DuckDB SQL over views named after the input tables,
# for the views over the stand-in scores with empty selections (the filtered
# view uses the example selection); compared with the Spark results in the tests.


def _enriched_cte() -> str:
    from sellerpulse.operators.scoring import SCORES_CTES

    return f"""{SCORES_CTES},
enriched AS (SELECT sc.*, s.city, s.account_tier FROM scores sc LEFT JOIN sellers s USING (seller_id))"""


def _money_sum_sql(expr: str) -> str:
    return f"coalesce(CAST(sum(CAST({expr} AS DECIMAL(18, 2))) AS DOUBLE), CAST(0 AS DOUBLE))"


SCORES_ENRICHED_SQL = f"""
WITH {_enriched_cte()}
SELECT * FROM enriched
"""

FILTER_OPTIONS_SQL = f"""
WITH {_enriched_cte()}
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM scores)
"""

PORTFOLIO_FILTER_SQL = f"""
WITH {_enriched_cte()}
SELECT * FROM enriched WHERE category IN ('Footwear', 'Kidswear') AND risk_tier IN ('High', 'Medium')
"""

PORTFOLIO_KPIS_SQL = f"""
WITH {_enriched_cte()},
k AS (
    SELECT CAST(count(*) AS BIGINT) AS sellers, {_money_sum_sql('gmv_30d')} AS gmv_30d_total,
           CAST(count(*) FILTER (WHERE risk_tier = '{HIGH}') AS BIGINT) AS high_sellers,
           {_money_sum_sql(f"CASE WHEN risk_tier = '{HIGH}' THEN gmv_30d END")} AS high_gmv_30d
    FROM enriched
)
SELECT *, CASE WHEN gmv_30d_total <> 0 THEN CAST(100 AS DOUBLE) * high_gmv_30d / gmv_30d_total
               ELSE CAST(0 AS DOUBLE) END AS high_gmv_pct
FROM k
"""

RISK_MAP_SQL = f"""
WITH {_enriched_cte()}
SELECT seller_id, return_rate, gmv_30d, orders_30d, risk_tier, category, churn_probability FROM enriched
"""

TIER_DISTRIBUTION_SQL = f"""
WITH {_enriched_cte()},
t AS (SELECT * FROM (VALUES ('{HIGH}', 1), ('{MEDIUM}', 2), ('{LOW}', 3)) v(risk_tier, tier_order)),
c AS (SELECT risk_tier, count(*) AS n FROM enriched GROUP BY risk_tier),
total AS (SELECT count(*) AS n FROM enriched)
SELECT t.risk_tier, CAST(coalesce(c.n, 0) AS BIGINT) AS sellers,
       CASE WHEN total.n > 0 THEN CAST(100 AS DOUBLE) * CAST(coalesce(c.n, 0) AS DOUBLE) / CAST(total.n AS DOUBLE)
            ELSE CAST(0 AS DOUBLE) END AS share_pct,
       CAST(t.tier_order AS INTEGER) AS tier_order
FROM t LEFT JOIN c USING (risk_tier) CROSS JOIN total
"""

PROBABILITY_HISTOGRAM_SQL = f"""
WITH {_enriched_cte()}
SELECT CAST(least(floor(CAST(churn_probability AS DECIMAL(10, 4)) * {HISTOGRAM_BINS}) + 1, {HISTOGRAM_BINS})
            AS INTEGER) AS bin,
       risk_tier, CAST(count(*) AS BIGINT) AS sellers
FROM enriched GROUP BY 1, 2
"""

ACTION_WORKLOAD_SQL = f"""
WITH {_enriched_cte()}
SELECT recommended_action, CAST(count(*) AS BIGINT) AS sellers FROM enriched GROUP BY 1
"""

MONTHLY_GMV_BY_CATEGORY_SQL = f"""
WITH {_enriched_cte()},
anchor AS (SELECT max(order_date) AS a FROM seller_orders),
months AS (
    SELECT strftime(CAST(date_trunc('month', a) - to_months(CAST(k AS INTEGER)) AS DATE), '%Y-%m') AS month
    FROM anchor, range(0, {reports.TREND_MONTHS}) t(k)
),
o6 AS (
    SELECT DISTINCT order_id, seller_id, order_date, gmv FROM seller_orders, anchor
    WHERE seller_id IS NOT NULL AND order_date <= a
      AND order_date >= CAST(date_trunc('month', a) - to_months({reports.TREND_MONTHS - 1}) AS DATE)
),
mg AS (SELECT seller_id, strftime(order_date, '%Y-%m') AS month, sum(gmv) AS gmv FROM o6 GROUP BY 1, 2),
long AS (
    SELECT ts.seller_id, m.month, coalesce(mg.gmv, 0) AS gmv
    FROM (SELECT DISTINCT seller_id FROM o6) ts CROSS JOIN months m
    LEFT JOIN mg ON mg.seller_id = ts.seller_id AND mg.month = m.month
)
SELECT long.month, e.category, {_money_sum_sql('long.gmv')} AS gmv
FROM long JOIN enriched e USING (seller_id) GROUP BY 1, 2
"""

REVENUE_AT_RISK_BY_CATEGORY_SQL = f"""
WITH {_enriched_cte()},
a AS (
    SELECT category, {_money_sum_sql('gmv_30d')} AS total,
           {_money_sum_sql(f"CASE WHEN risk_tier = '{HIGH}' THEN gmv_30d END")} AS at_risk
    FROM enriched GROUP BY category
)
SELECT category, '{TOTAL_SERIES}' AS series, total AS gmv FROM a
UNION ALL SELECT category, '{AT_RISK_SERIES}', at_risk FROM a
"""

GMV_BY_ACCOUNT_TIER_SQL = f"""
WITH {_enriched_cte()},
t AS (SELECT * FROM (VALUES {", ".join(f"('{t}')" for t in ACCOUNT_TIERS)}) v(account_tier))
SELECT t.account_tier, {_money_sum_sql('e.gmv_30d')} AS gmv_30d
FROM t LEFT JOIN enriched e USING (account_tier) GROUP BY t.account_tier
"""

TOP_SELLERS_AT_RISK_SQL = f"""
WITH {_enriched_cte()}
SELECT CAST(row_number() OVER (ORDER BY gmv_30d DESC, seller_id) AS INTEGER) AS rank,
       seller_id, category, gmv_30d, churn_probability, risk_tier
FROM enriched WHERE risk_tier IN ('{HIGH}', '{MEDIUM}')
QUALIFY rank <= 10
"""

RETURN_REASON_MIX_SQL = f"""
WITH {_enriched_cte()},
kept AS (
    SELECT lower(trim(return_reason)) AS return_reason
    FROM (SELECT DISTINCT return_id, seller_id, return_reason FROM order_returns) r
    WHERE seller_id IN (SELECT seller_id FROM enriched) AND return_reason IS NOT NULL
),
c AS (SELECT return_reason, count(*) AS returns FROM kept GROUP BY 1)
SELECT return_reason, CAST(returns AS BIGINT) AS returns,
       CAST(100 AS DOUBLE) * CAST(returns AS DOUBLE) / CAST(sum(returns) OVER () AS DOUBLE) AS share_pct
FROM c
"""

CATEGORY_RETURN_RATE_SQL = f"""
WITH {_enriched_cte()},
rr AS ({reports.SELLER_RETURN_RATES_SQL}),
c AS (
    SELECT category, sum(total_orders) AS orders, sum(total_returns) AS returns
    FROM rr WHERE seller_id IN (SELECT seller_id FROM enriched) GROUP BY category
)
SELECT category, CAST(orders AS BIGINT) AS orders, CAST(returns AS BIGINT) AS returns,
       {rounding.half_even_sql('returns', 'orders', 1, 100)} AS return_rate
FROM c WHERE (SELECT sum(orders) FROM c) > 0
"""

PRICING_WITH_COMPETITOR_MEDIAN_SQL = f"""
WITH b AS ({reports.CATEGORY_PRICING_BENCHMARK_SQL}),
m AS (
    SELECT category, round_even(CAST(median(CAST(competitor_price * 100 AS BIGINT)) AS DOUBLE), 0)
               / CAST(100 AS DOUBLE) AS competitor_median_price
    FROM product_listings WHERE competitor_price IS NOT NULL GROUP BY category
)
SELECT b.*, m.competitor_median_price FROM b LEFT JOIN m USING (category)
"""

PRICE_COMPARISON_SQL = f"""
WITH p AS ({PRICING_WITH_COMPETITOR_MEDIAN_SQL})
SELECT category, '{LISTED_SERIES}' AS series, avg_listed_price AS price FROM p
UNION ALL SELECT category, '{COMPETITOR_SERIES}', competitor_median_price FROM p
"""

PRICE_GAP_DIRECTION_SQL = f"""
WITH p AS ({PRICING_WITH_COMPETITOR_MEDIAN_SQL})
SELECT category, price_gap_pct,
       CASE WHEN price_gap_pct >= 0 THEN '{ABOVE}' ELSE '{BELOW}' END AS direction,
       CAST(row_number() OVER (ORDER BY price_gap_pct ASC NULLS LAST, category) AS INTEGER) AS position
FROM p
"""

WATCHLIST_SQL = f"""
WITH {_enriched_cte()}
SELECT seller_id, category, gmv_30d, return_rate, churn_probability, risk_tier, recommended_action,
       CAST(row_number() OVER (ORDER BY churn_probability DESC, seller_id) AS INTEGER) AS position
FROM enriched WHERE risk_tier IN ('{HIGH}', '{MEDIUM}')
"""
