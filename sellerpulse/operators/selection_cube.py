"""Portfolio figures for any selection of categories and tiers, from one small table.

Counts and sums of sellers add up, so they are computed once for every pair of
category and risk tier. A selection is then a few rows of that cube, and no view
reads the sellers, orders or returns again. The cube's size depends on the
categories, tiers, months, reasons and bins, not on the number of sellers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.operators import portfolio as D
from sellerpulse.operators.scoring import HIGH, LOW, MEDIUM, exact_money_sum

CELL = ["category", "risk_tier"]

# What the rows of the cube measure, and what their items are.
SELLERS = "sellers"
BINS = "sellers by probability bin"
ACTIONS = "sellers by recommended action"
ACCOUNTS = "sellers by account tier"
MONTHS = "sales by month"
REASONS = "returns by reason"
# By category, named like the columns of the return-rate report.
LIFETIME_ORDERS = "total_orders"
LIFETIME_RETURNS = "total_returns"


def _of_sellers(enriched: DataFrame) -> DataFrame:
    items = {"bin": BINS, "recommended_action": ACTIONS, "account_tier": ACCOUNTS}
    rows = enriched.select(*CELL, "gmv_30d", D.probability_bin(F.col("churn_probability")).cast("string").alias("bin"), "recommended_action", "account_tier")
    measure = F.lit(SELLERS)
    for column, name in items.items():
        measure = F.when(F.grouping(column) == 0, F.lit(name)).otherwise(measure)
    sums = rows.groupingSets([CELL, *[[*CELL, c] for c in items]], *CELL, *items).agg(
        measure.alias("measure"), F.count(F.lit(1)).alias("number"), exact_money_sum(F.col("gmv_30d")).alias("amount")
    )
    return sums.select("measure", *CELL, F.coalesce(*items).alias("item"), "number", "amount")


def selection_cube(enriched: DataFrame, trend: DataFrame, return_rates: DataFrame, returns: DataFrame) -> DataFrame:
    """``measure, category, risk_tier, item, number, amount`` over all scored sellers.

    ``enriched`` are the scores with account tiers, one row per seller; ``trend``
    and ``return_rates`` are the reports on monthly sales and lifetime returns.
    ``number`` counts sellers, orders or returns and ``amount`` adds up money.
    """
    cells = enriched.select("seller_id", *CELL)
    months = trend.unpivot("seller_id", [c for c in trend.columns if c != "seller_id"], "item", "gmv")
    lifetime = return_rates.unpivot(["seller_id", "category"], [LIFETIME_ORDERS, LIFETIME_RETURNS], "measure", "n")
    of_feeds = (
        months.select("seller_id", F.lit(MONTHS).alias("measure"), "item", F.lit(1).cast("long").alias("n"), "gmv")
        .union(D.reasons_per_seller(returns).select("seller_id", F.lit(REASONS), "return_reason", "n", F.lit(None)))
        .union(lifetime.select("seller_id", "measure", "category", "n", F.lit(None)))
    )
    sums = of_feeds.join(cells, "seller_id").groupBy("measure", *CELL, "item").agg(
        F.sum("n").alias("number"), exact_money_sum(F.col("gmv")).alias("amount")
    )
    money = F.col("amount").cast("decimal(28,2)").alias("amount")
    parts = [part.select("measure", *CELL, "item", "number", money) for part in (_of_sellers(enriched), sums)]
    return parts[0].union(parts[1])


def _number(condition: Column | None = None) -> Column:
    chosen = F.col("number") if condition is None else F.when(condition, F.col("number"))
    return F.coalesce(F.sum(chosen), F.lit(0)).cast("long")


def _money(condition: Column | None = None) -> Column:
    chosen = F.col("amount") if condition is None else F.when(condition, F.col("amount"))
    return F.coalesce(F.sum(chosen).cast("double"), F.lit(0.0))


def views_of_selection(cube: DataFrame, categories: Sequence[str] = (), tiers: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The additive portfolio views by name, as ``operators.portfolio`` defines them; empty lists select all."""
    selected = D.portfolio_filter(cube, categories, tiers)
    of = lambda measure: selected.where(F.col("measure") == measure)
    tier, item = F.col("risk_tier"), F.col("item")
    high = tier == HIGH
    lifetime = selected.where(F.col("measure").isin(LIFETIME_ORDERS, LIFETIME_RETURNS)).groupBy(item.alias("category"))
    return {
        "portfolio_kpis": D.with_high_share(
            of(SELLERS).agg(
                _number().alias("sellers"), _money().alias("gmv_30d_total"), _number(high).alias("high_sellers"), _money(high).alias("high_gmv_30d")
            )
        ),
        "tier_distribution": D.tier_rows(
            of(SELLERS).agg(*[_number(tier == t).alias(c) for t, c in ((HIGH, "h"), (MEDIUM, "m"), (LOW, "l"))], _number().alias("n"))
        ),
        "probability_histogram": of(BINS).groupBy(item.cast("int").alias("bin"), "risk_tier").agg(_number().alias("sellers")),
        "action_workload": of(ACTIONS).groupBy(item.alias("recommended_action")).agg(_number().alias("sellers")),
        "monthly_gmv_by_category": of(MONTHS).groupBy(item.alias("month"), "category").agg(_money().alias("gmv")),
        "revenue_at_risk_by_category": D.risk_series(
            of(SELLERS).groupBy("category").agg(_money().alias("total"), _money(high).alias("at_risk"))
        ),
        "gmv_by_account_tier": D.account_tier_rows(of(ACCOUNTS).agg(*[_money(item == t).alias(t) for t in D.ACCOUNT_TIERS])),
        "return_reason_mix": D.with_reason_share(of(REASONS).groupBy(item.alias("return_reason")).agg(_number().alias("returns"))),
        "category_return_rate": D.pooled_rates(
            lifetime.agg(
                _number(F.col("measure") == LIFETIME_ORDERS).alias("orders"), _number(F.col("measure") == LIFETIME_RETURNS).alias("returns")
            )
        ),
    }
