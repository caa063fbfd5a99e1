"""Seller and category reports.

Each report reduces the fact tables to one row per seller (or per category)
with a partial aggregate before anything meets the seller table, so the seller
that holds a tenth of all orders costs one pre-aggregated row per map task.
Date bounds are literals, so they reach the Parquet scan as pushed filters.
The report anchor is the latest order date unless a caller passes one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions import dates, rounding
from sellerpulse.functions.stats import exact_median
from sellerpulse.operators.cleaning import distinct_orders, distinct_returns, normalised_reason, tasks_for

TRAILING_DAYS = (30, 60, 90)
TREND_MONTHS = 6


def latest_order_date(orders: DataFrame) -> dt.date:
    """The report anchor: the latest ``order_date`` in the order feed (one scalar), or today while there are no orders."""
    return orders.agg(F.max("order_date")).first()[0] or dt.date.today()


def _money(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast("double")


def seller_gmv_summary(
    sellers: DataFrame, orders: DataFrame, anchor: dt.date | None = None, orders_unique: bool = False
) -> DataFrame:
    """Per seller: trailing 30/60/90-day GMV, 30-day orders and calendar month-over-month change.

    Windows are ``(anchor − N days, anchor]``. The month-over-month change is
    rounded half away from zero to one place and is null unless the previous
    month is positive and the anchor's month has an order with a GMV, so a seller
    silent this month shows null rather than −100.
    """
    a = dates.as_date(anchor) if anchor else latest_order_date(orders)
    cur_start = dates.month_start(a)
    prev_start = dates.add_months(a, -1)
    lower = min(dates.days_before(a, max(TRAILING_DAYS)), dates.days_before(prev_start, 1))
    od = F.col("order_date")
    recent = distinct_orders(
        orders.where((od > F.lit(lower)) & (od <= F.lit(a)) & F.col("seller_id").isNotNull()),
        "seller_id",
        "order_date",
        "gmv",
        unique=orders_unique,
    )
    in_cur = od >= F.lit(cur_start)
    in_prev = (od >= F.lit(prev_start)) & (od < F.lit(cur_start))
    per_seller = recent.groupBy("seller_id").agg(
        *[F.sum(F.when(dates.in_trailing_window(od, a, n), F.col("gmv"))).alias(f"g{n}") for n in TRAILING_DAYS],
        F.count(F.when(dates.in_trailing_window(od, a, 30), 1)).alias("orders_last_30d"),
        F.sum(F.when(in_cur, F.col("gmv"))).alias("cur"),
        F.sum(F.when(in_prev, F.col("gmv"))).alias("prev"),
        F.count(F.when(in_cur & F.col("gmv").isNotNull(), 1)).alias("cur_priced"),
    )
    cur_c = rounding.cents(F.coalesce(F.col("cur"), F.lit(0)))
    prev_c = rounding.cents(F.col("prev"))
    return sellers.select("seller_id", "seller_name", "category").join(per_seller, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        "category",
        *[_money(F.col(f"g{n}")).alias(f"gmv_last_{n}d") for n in TRAILING_DAYS],
        F.coalesce(F.col("orders_last_30d"), F.lit(0)).cast("long").alias("orders_last_30d"),
        _money(F.col("cur")).alias("gmv_cur_month"),
        _money(F.col("prev")).alias("gmv_prev_month"),
        F.when(
            (F.col("prev") > 0) & (F.col("cur_priced") > 0),
            rounding.ratio_half_up(cur_c - prev_c, prev_c, 1, scale=100),
        ).alias("gmv_mom_change_pct"),
    )


def returns_per_order(returns: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per returned ``order_id``: its returns and those for quality, size and damage."""
    reason = normalised_reason()
    return (
        distinct_returns(returns.where("order_id is not null"), "order_id", "return_reason", by="order_id", tasks=tasks)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_returns"),
            F.count_if(reason == "quality issue").alias("n_quality"),
            F.count_if(reason == "size issue").alias("n_size"),
            F.count_if(reason == "damaged").alias("n_damaged"),
        )
    )


def seller_return_rates(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame, orders_unique: bool = False
) -> DataFrame:
    """Per seller, lifetime: distinct orders, returns matched through those orders, rate and reasons.

    A return counts for the seller of its order, whatever its own ``seller_id``;
    an order returned twice adds two; orphan returns count nowhere. The rate is
    rounded half away from zero to one place on the exact integer ratio.
    """
    tasks = tasks_for(orders)
    order_sellers = distinct_orders(orders.where(F.col("seller_id").isNotNull()), "seller_id", unique=orders_unique, tasks=tasks)
    if orders_unique:
        order_sellers = order_sellers.repartition(tasks, "order_id")
    # Both sides are dealt out by order_id to as many tasks, so the join needs no extra shuffle.
    # Returned orders grow with the feed, so they are never broadcast.
    per_seller = (
        order_sellers.join(returns_per_order(returns, tasks).hint("merge"), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(F.coalesce(F.col("n_returns"), F.lit(0))).alias("total_returns"),
            F.sum(F.coalesce(F.col("n_quality"), F.lit(0))).alias("quality_returns"),
            F.sum(F.coalesce(F.col("n_size"), F.lit(0))).alias("size_returns"),
            F.sum(F.coalesce(F.col("n_damaged"), F.lit(0))).alias("damage_returns"),
        )
    )
    counts = ["total_orders", "total_returns", "quality_returns", "size_returns", "damage_returns"]
    joined = sellers.select("seller_id", "seller_name", "category").join(per_seller, "seller_id", "left")
    filled = joined.select(
        "seller_id",
        "seller_name",
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
    return filled.select(
        "seller_id",
        "seller_name",
        "category",
        "total_orders",
        "total_returns",
        rounding.ratio_half_up(F.col("total_returns"), F.col("total_orders"), 1, scale=100).alias("return_rate_pct"),
        "quality_returns",
        "size_returns",
        "damage_returns",
    )


def _category_price_stats(listings: DataFrame) -> DataFrame:
    return listings.groupBy("category").agg(
        F.count(F.lit(1)).alias("num_listings"),
        F.sum(rounding.cents(F.col("listed_price"))).alias("listed_cents"),
        F.count("competitor_price").alias("n_comp"),
        F.sum(rounding.cents(F.col("competitor_price"))).alias("comp_cents"),
    )


def category_pricing_benchmark(listings: DataFrame) -> DataFrame:
    """Per listing category: mean and median listed price, mean competitor price, gap of the means.

    Means are rounded half away from zero and the median half to even, all to
    two places on exact values. The gap is ``100·(mean listed − mean competitor)
    / mean competitor`` from the unrounded means (a ratio of means), null when
    the competitor mean is null or zero.
    """
    return _benchmark(listings, exact_median(listings, ["category"], rounding.cents(F.col("listed_price")), "median_cents"))


def _benchmark(listings: DataFrame, median: DataFrame) -> DataFrame:
    stats = _category_price_stats(listings)
    n = F.col("num_listings")
    sl, sc, nc = F.col("listed_cents"), F.col("comp_cents"), F.col("n_comp")
    return stats.join(median, "category", "left").select(
        "category",
        rounding.ratio_half_up(sl, n * 100, 2).alias("avg_listed_price"),
        (F.bround(F.col("median_cents"), 0) / 100.0).alias("median_listed_price"),
        F.when(nc > 0, rounding.ratio_half_up(sc, nc * 100, 2)).alias("avg_competitor_price"),
        F.when(
            (nc > 0) & (sc != 0),
            rounding.ratio_half_up(sl * nc - sc * n, sc * n, 2, scale=100),
        ).alias("price_gap_pct"),
        n.cast("long").alias("num_listings"),
    )


def pricing_with_competitor_median(listings: DataFrame) -> DataFrame:
    """The pricing benchmark plus each category's median non-null competitor price, half to even to 2 places.

    Zero competitor prices count. Both medians come from one count of prices.
    """
    prices = F.array(
        F.struct(F.lit("listed").alias("kind"), rounding.cents(F.col("listed_price")).alias("cents")),
        F.struct(F.lit("competitor").alias("kind"), rounding.cents(F.col("competitor_price")).alias("cents")),
    )
    both = exact_median(listings.select("category", F.inline(prices)), ["category", "kind"], F.col("cents"), "median")
    medians = both.groupBy("category").agg(
        F.max(F.when(F.col("kind") == "listed", F.col("median"))).alias("median_cents"),
        F.max(F.when(F.col("kind") == "competitor", F.col("median"))).alias("competitor_cents"),
    )
    competitor = medians.select("category", (F.bround("competitor_cents", 0) / 100.0).alias("competitor_median_price"))
    return _benchmark(listings, medians.drop("competitor_cents")).join(competitor, "category", "left")


def seller_monthly_trend(
    orders: DataFrame, anchor: dt.date | None = None, months: int = TREND_MONTHS, orders_unique: bool = False
) -> DataFrame:
    """Wide monthly GMV: one row per seller with an order in the last ``months`` calendar months.

    Columns are ``seller_id`` and one ``YYYY-MM`` column per month, oldest first,
    all present and zero-filled. The months end with the anchor's month.
    """
    a = dates.as_date(anchor) if anchor else latest_order_date(orders)
    starts = dates.trailing_months(a, months)
    labels = [dates.month_label(m) for m in starts]
    od = F.col("order_date")
    recent = distinct_orders(
        orders.where((od >= F.lit(starts[0])) & (od <= F.lit(a)) & F.col("seller_id").isNotNull()),
        "seller_id",
        "order_date",
        "gmv",
        unique=orders_unique,
    ).withColumn("month", F.trunc(od, "month"))
    # Conditional sums are a pivot with a fixed column list, aggregated in one pass.
    wide = recent.groupBy("seller_id").agg(
        *[F.sum(F.when(F.col("month") == F.lit(m), F.col("gmv"))).alias(lab) for m, lab in zip(starts, labels)]
    )
    return wide.select("seller_id", *[_money(F.col(f"`{lab}`")).alias(lab) for lab in labels])


def seller_catalogue_health(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Per seller: listings, mean listed price and shares priced above and below the competitor.

    Equal prices and a null competitor price are neither above nor below but stay
    in the denominator; a zero competitor price counts as above. Shares are
    rounded half away from zero to one place on the integer ratio.
    """
    listed, comp = F.col("listed_price"), F.col("competitor_price")
    per_seller = listings.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.sum(rounding.cents(listed)).alias("listed_cents"),
        F.count_if(listed > comp).alias("above"),
        F.count_if(listed < comp).alias("below"),
    )
    n = F.col("total_listings")
    return (
        sellers.select("seller_id", "seller_name", "account_tier")
        .join(per_seller, "seller_id", "left")
        .select(
            "seller_id",
            "seller_name",
            "account_tier",
            F.coalesce(n, F.lit(0)).cast("long").alias("total_listings"),
            F.when(n > 0, rounding.ratio_half_up(F.col("listed_cents"), n * 100, 2)).alias("avg_listed_price"),
            F.when(n > 0, rounding.ratio_half_up(F.col("above"), n, 1, scale=100)).alias(
                "pct_priced_above_competitor"
            ),
            F.when(n > 0, rounding.ratio_half_up(F.col("below"), n, 1, scale=100)).alias(
                "pct_priced_below_competitor"
            ),
        )
    )


def dataset_summary(sellers: DataFrame, orders: DataFrame, returns: DataFrame, listings: DataFrame) -> DataFrame:
    """One-row profile: rows of each input (distinct keys for the feeds), return share, active sellers.

    Each table is counted by itself, the feeds after a distinct on their key, and
    the one-row counts are added up.
    """
    parts = [
        sellers.agg(F.count("*").alias("sellers"), F.count_if(F.col("is_active") == 1).alias("active_sellers")),
        orders.select("order_id").distinct().agg(F.count("order_id").alias("orders")),
        returns.select("return_id").distinct().agg(F.count("return_id").alias("returns")),
        listings.agg(F.count("*").alias("listings")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = stacked.agg(*[F.sum(name).alias(name) for name in stacked.columns])
    return counts.select(
        F.col("sellers").cast("long"),
        F.col("orders").cast("long"),
        F.col("returns").cast("long"),
        F.col("listings").cast("long"),
        F.when(F.col("orders") > 0, F.col("returns").cast("double") / F.col("orders").cast("double"))
        .otherwise(0.0)
        .alias("return_share"),
        F.col("active_sellers").cast("long"),
    )


def approx_category_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact listing count and approximate p25, p50, p75 and p90 of listed price.

    ``percentile_approx`` keeps a bounded summary per group, so very large
    catalogues need no sort; with the default accuracy the rank error is at most
    one in ten thousand of the count. Each quantile is an actual listed price.
    """
    qs = [0.25, 0.5, 0.75, 0.9]
    agg = listings.groupBy("category").agg(
        F.count(F.lit(1)).alias("num_listings"),
        F.percentile_approx(F.col("listed_price").cast("double"), qs, accuracy).alias("q"),
    )
    return agg.select(
        "category",
        F.col("num_listings").cast("long"),
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_monthly_active_sellers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: approximate distinct selling sellers and distinct orders.

    HyperLogLog++ sketches merge across partitions and ignore repeated rows, so
    the whole feed is scanned once with no deduplication shuffle.
    """
    per_month = orders.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.approx_count_distinct("seller_id", rsd).cast("long").alias("approx_active_sellers"),
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_orders"),
    )
    return per_month.select(
        dates.month_key(F.col("m")).alias("order_month"), "approx_active_sellers", "approx_orders"
    )


# Reference statements in DuckDB SQL over views named after the input tables.
# They state the same results independently of the Spark plans above and are
# compared with them in the tests.

_ANCHOR_BOUNDS = """
bounds AS (
    SELECT a, a - 30 AS d30, a - 60 AS d60, a - 90 AS d90,
           CAST(date_trunc('month', a) AS DATE) AS cur,
           CAST(date_trunc('month', a) - INTERVAL 1 MONTH AS DATE) AS prev
    FROM (SELECT max(order_date) AS a FROM seller_orders)
)"""

SELLER_GMV_SUMMARY_SQL = f"""
WITH {_ANCHOR_BOUNDS},
o AS (SELECT DISTINCT order_id, seller_id, order_date, gmv FROM seller_orders WHERE seller_id IS NOT NULL),
agg AS (
    SELECT o.seller_id,
           sum(CASE WHEN order_date > d30 AND order_date <= a THEN gmv END) AS g30,
           sum(CASE WHEN order_date > d60 AND order_date <= a THEN gmv END) AS g60,
           sum(CASE WHEN order_date > d90 AND order_date <= a THEN gmv END) AS g90,
           count(CASE WHEN order_date > d30 AND order_date <= a THEN 1 END) AS n30,
           sum(CASE WHEN order_date >= cur AND order_date <= a THEN gmv END) AS cur_g,
           sum(CASE WHEN order_date >= prev AND order_date < cur THEN gmv END) AS prev_g,
           count(CASE WHEN order_date >= cur AND order_date <= a AND gmv IS NOT NULL THEN 1 END) AS cur_n
    FROM o CROSS JOIN bounds GROUP BY o.seller_id
)
SELECT s.seller_id, s.seller_name, s.category,
       CAST(coalesce(g30, 0) AS DOUBLE) AS gmv_last_30d,
       CAST(coalesce(g60, 0) AS DOUBLE) AS gmv_last_60d,
       CAST(coalesce(g90, 0) AS DOUBLE) AS gmv_last_90d,
       CAST(coalesce(n30, 0) AS BIGINT) AS orders_last_30d,
       CAST(coalesce(cur_g, 0) AS DOUBLE) AS gmv_cur_month,
       CAST(coalesce(prev_g, 0) AS DOUBLE) AS gmv_prev_month,
       CASE WHEN prev_g > 0 AND cur_n > 0 THEN
           {rounding.half_up_sql(f"({rounding.cents_sql('coalesce(cur_g, 0)')} - {rounding.cents_sql('prev_g')})",
                                 rounding.cents_sql('prev_g'), 1, 100)}
       END AS gmv_mom_change_pct
FROM sellers s LEFT JOIN agg USING (seller_id)
"""

SELLER_RETURN_RATES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, seller_id FROM seller_orders WHERE seller_id IS NOT NULL),
r AS (SELECT DISTINCT return_id, order_id, lower(trim(return_reason)) AS reason FROM order_returns),
per_order AS (
    SELECT order_id, count(*) AS n,
           count(*) FILTER (WHERE reason = 'quality issue') AS q,
           count(*) FILTER (WHERE reason = 'size issue') AS sz,
           count(*) FILTER (WHERE reason = 'damaged') AS dm
    FROM r GROUP BY order_id
),
per_seller AS (
    SELECT o.seller_id, count(*) AS total_orders, coalesce(sum(n), 0) AS total_returns,
           coalesce(sum(q), 0) AS q, coalesce(sum(sz), 0) AS sz, coalesce(sum(dm), 0) AS dm
    FROM o LEFT JOIN per_order USING (order_id) GROUP BY o.seller_id
)
SELECT s.seller_id, s.seller_name, s.category,
       CAST(coalesce(total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(total_returns, 0) AS BIGINT) AS total_returns,
       {rounding.half_up_sql('coalesce(total_returns, 0)', 'coalesce(total_orders, 0)', 1, 100)} AS return_rate_pct,
       CAST(coalesce(q, 0) AS BIGINT) AS quality_returns,
       CAST(coalesce(sz, 0) AS BIGINT) AS size_returns,
       CAST(coalesce(dm, 0) AS BIGINT) AS damage_returns
FROM sellers s LEFT JOIN per_seller USING (seller_id)
"""

CATEGORY_PRICING_BENCHMARK_SQL = f"""
WITH st AS (
    SELECT category, count(*) AS n,
           sum({rounding.cents_sql('listed_price')}) AS sl,
           count(competitor_price) AS nc,
           sum({rounding.cents_sql('competitor_price')}) AS sc,
           median(CAST(listed_price * 100 AS BIGINT)) AS med
    FROM product_listings GROUP BY category
)
SELECT category,
       {rounding.half_up_sql('sl', 'n * 100', 2)} AS avg_listed_price,
       round_even(CAST(med AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS median_listed_price,
       CASE WHEN nc > 0 THEN {rounding.half_up_sql('sc', 'nc * 100', 2)} END AS avg_competitor_price,
       CASE WHEN nc > 0 AND sc <> 0 THEN {rounding.half_up_sql('(sl * nc - sc * n)', 'sc * n', 2, 100)} END
           AS price_gap_pct,
       CAST(n AS BIGINT) AS num_listings
FROM st
"""

SELLER_CATALOGUE_HEALTH_SQL = f"""
WITH per AS (
    SELECT seller_id, count(*) AS n, sum({rounding.cents_sql('listed_price')}) AS sl,
           count(*) FILTER (WHERE listed_price > competitor_price) AS above,
           count(*) FILTER (WHERE listed_price < competitor_price) AS below
    FROM product_listings GROUP BY seller_id
)
SELECT s.seller_id, s.seller_name, s.account_tier,
       CAST(coalesce(n, 0) AS BIGINT) AS total_listings,
       CASE WHEN n > 0 THEN {rounding.half_up_sql('sl', 'n * 100', 2)} END AS avg_listed_price,
       CASE WHEN n > 0 THEN {rounding.half_up_sql('above', 'n', 1, 100)} END AS pct_priced_above_competitor,
       CASE WHEN n > 0 THEN {rounding.half_up_sql('below', 'n', 1, 100)} END AS pct_priced_below_competitor
FROM sellers s LEFT JOIN per USING (seller_id)
"""

DATASET_SUMMARY_SQL = """
WITH c AS (
    SELECT (SELECT count(*) FROM sellers) AS sellers,
           (SELECT count(DISTINCT order_id) FROM seller_orders) AS orders,
           (SELECT count(DISTINCT return_id) FROM order_returns) AS returns,
           (SELECT count(*) FROM product_listings) AS listings,
           (SELECT count(*) FROM sellers WHERE is_active = 1) AS active_sellers
)
SELECT CAST(sellers AS BIGINT) AS sellers, CAST(orders AS BIGINT) AS orders, CAST(returns AS BIGINT) AS returns,
       CAST(listings AS BIGINT) AS listings,
       CASE WHEN orders > 0 THEN CAST(returns AS DOUBLE) / CAST(orders AS DOUBLE) ELSE 0.0 END AS return_share,
       CAST(active_sellers AS BIGINT) AS active_sellers
FROM c
"""
