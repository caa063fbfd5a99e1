"""Refresh of every table behind the seller-risk dashboard, for any selection.

A refresh stores what all selections share: the scores with account tiers, the
cube of additive figures and the category prices. The order feed is deduplicated
once for it. The views of a selection are answered from these small tables, so
another selection needs no second refresh. All tables of a refresh are published
together; until then readers keep the previous ones. The pricing views ignore the
tier selection, and the monthly, return-mix and return-rate views cover data after
the scoring cutoff, as in the dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.operators import portfolio as D
from sellerpulse.operators import reports as Q
from sellerpulse.operators import selection_cube as C
from sellerpulse.operators.cleaning import distinct_orders
from sellerpulse.plans import versions
from sellerpulse.sources.tables import SellerTables

SCORES, CUBE, PRICING = "scores", "selection_cube", "pricing"


def _store(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stored_cube(spark: SparkSession, tables: SellerTables, enriched: DataFrame, path: str) -> DataFrame:
    """Write the selection cube of the scored sellers to ``path`` and return it read back."""
    unique = _store(distinct_orders(tables.orders, "seller_id", "order_date", "gmv"), session.fresh_dir(spark, "dashboard-orders"))
    trend = Q.seller_monthly_trend(unique, orders_unique=True)
    rates = Q.seller_return_rates(tables.sellers, unique, tables.returns, orders_unique=True)
    return _store(C.selection_cube(enriched, trend, rates, tables.returns), path)


def dashboard_views(
    enriched: DataFrame, cube: DataFrame, pricing: DataFrame, categories: Sequence[str] = (), tiers: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Every dashboard table for the selection, by name."""
    selected = D.portfolio_filter(enriched, categories, tiers)
    return {
        **C.views_of_selection(cube, categories, tiers),
        "filter_options": D.filter_options(enriched),
        "risk_map": D.risk_map(selected),
        "top_sellers_at_risk": D.top_sellers_at_risk(selected),
        "price_comparison": D.price_comparison(pricing, categories),
        "price_gap_direction": D.price_gap_direction(pricing, categories),
        "watchlist": D.watchlist(selected),
    }


def views_for(
    spark: SparkSession, out_dir: str, categories: Sequence[str] = (), tiers: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """The dashboard tables for another selection, from what the last refresh stored."""
    stored = versions.published(spark, out_dir)
    shared = [spark.read.parquet(f"{stored}/{name}") for name in (SCORES, CUBE, PRICING)]
    return dashboard_views(*shared, categories, tiers)


def dashboard_tables_refresh(
    spark: SparkSession,
    tables: SellerTables,
    scores: DataFrame,
    out_dir: str,
    categories: Sequence[str] = (),
    tiers: Sequence[str] = (),
) -> DataFrame:
    """Write and publish each view under ``out_dir``; return ``view, rows`` for what was written."""
    place = versions.new_version(out_dir)
    enriched = _store(D.scores_enriched(scores, tables.sellers), f"{place}/{SCORES}")
    cube = stored_cube(spark, tables, enriched, f"{place}/{CUBE}")
    pricing = _store(D.pricing_with_competitor_median(tables.listings), f"{place}/{PRICING}")
    parts = []
    for name, view in dashboard_views(enriched, cube, pricing, categories, tiers).items():
        written = _store(view, f"{place}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("view"), "rows"))
    versions.publish(spark, out_dir, place)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Views about sellers as (item, series, value); a view without series has only two columns here.
FIGURES = {
    "tier_distribution": ("risk_tier", "sellers"),
    "probability_histogram": ("bin", "risk_tier", "sellers"),
    "action_workload": ("recommended_action", "sellers"),
    "monthly_gmv_by_category": ("month", "category", "gmv"),
    "revenue_at_risk_by_category": ("category", "series", "gmv"),
    "gmv_by_account_tier": ("account_tier", "gmv_30d"),
    "top_sellers_at_risk": ("rank", "seller_id", "gmv_30d"),
    "return_reason_mix": ("return_reason", "returns"),
    "category_return_rate": ("category", "return_rate"),
    "watchlist": ("position", "seller_id", "churn_probability"),
}


def _figures(name: str, view: DataFrame, item: str, *rest: str) -> DataFrame:
    series = F.col(rest[0]) if len(rest) == 2 else F.lit("")
    return view.select(
        F.lit(name).alias("view"), F.col(item).cast("string").alias("item"), series.alias("series"), F.col(rest[-1]).cast("double").alias("value")
    )


def refresh_on_scores(spark: SparkSession, tables: SellerTables, scores: DataFrame, out_dir: str) -> DataFrame:
    """Refresh all views from a stored score table and return the figures about sellers in one long table."""
    dashboard_tables_refresh(spark, tables, scores, out_dir)
    figures = _figures("model_risk_scores", scores, "seller_id", "risk_tier", "churn_probability")
    stored = versions.published(spark, out_dir)
    headline = spark.read.parquet(f"{stored}/portfolio_kpis")
    headline = headline.select(*[F.col(c).cast("double") for c in headline.columns]).unpivot([], headline.columns, "item", "value")
    figures = figures.union(_figures("portfolio_kpis", headline, "item", "value"))
    for name, columns in FIGURES.items():
        figures = figures.union(_figures(name, spark.read.parquet(f"{stored}/{name}"), *columns))
    return figures
