"""Seller analytics and churn early warning on Spark.

The package turns four marketplace tables (sellers, seller_orders, order_returns,
product_listings) into seller and category reports, point-in-time churn features,
a boosted-tree churn model with out-of-fold scores and tree Shapley explanations,
risk tiers with retention actions, and the tables behind a portfolio dashboard.

Every operator is a function from DataFrames (plus plain parameters) to a
DataFrame, so Catalyst plans the whole job and the work scales with the data.
"""

from sellerpulse.sources.tables import SellerTables, load_tables

__all__ = ["SellerTables", "load_tables"]
