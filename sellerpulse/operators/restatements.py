"""How closed months change afterwards: each order month's GMV as every later month end knew it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.plans.revisions import newest


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _utc_day(moment: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def gmv_restatements(orders: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per order month and month end from then on: orders, their GMV, and why it differs from the month end before.

    Books close at the end of each month (UTC). A close sees the newest version
    of every order that had arrived by then. ``late_gmv`` comes from orders that
    the close before did not know, ``corrected_gmv`` from changes to known ones,
    which includes orders that moved to another month. A month's first row is
    all late and has no corrections. Repeated rows change nothing.

    Only the change that a version makes is counted at its close, and running
    totals over months give the rest, so no order is read once per close.
    """
    columns = ["order_id", "order_date", "gmv", "ingested_at"]
    versions = orders.select(*columns, F.lit(None).cast("string").alias("revision_id")).union(revisions.select(*columns, "revision_id"))
    versions = versions.withColumns({"order_month": _month(F.col("order_date")), "close": _month(_utc_day(F.col("ingested_at")))})

    # One shuffle by order serves both the newest version per close and the look at the close before.
    states = versions.repartition("order_id").groupBy("order_id", "close").agg(newest("order_month", "gmv").alias("now"))
    states = states.withColumn("was", F.lag("now").over(Window.partitionBy("order_id").orderBy("close")))
    worth = lambda state: F.coalesce(state["gmv"], F.lit(0)).cast("decimal(18,2)")
    nothing = F.lit(0).cast("decimal(18,2)")
    now, was = F.col("now"), F.col("was")
    comes = F.struct(now["order_month"].alias("order_month"), F.lit(1).alias("orders"), worth(now).alias("gmv"), F.when(was.isNull(), worth(now)).otherwise(nothing).alias("late"))
    goes = F.struct(was["order_month"].alias("order_month"), F.lit(-1).alias("orders"), (-worth(was)).cast("decimal(18,2)").alias("gmv"), nothing.alias("late"))
    moves = states.select("close", F.inline(F.when(was.isNull(), F.array(comes)).otherwise(F.array(comes, goes))))
    # What arrived before its month began belongs to the month's first close.
    changes = moves.groupBy("order_month", F.greatest("close", "order_month").alias("close")).agg(
        F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"), F.sum("late").alias("late")
    )

    # From here on all tables have one row per month, or per pair of months.
    months = versions.groupBy("order_month").agg(F.max("close").alias("last")).withColumn("last", F.max("last").over(Window.partitionBy()))
    closes = months.where("order_month <= last").select("order_month", F.explode(F.sequence("order_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("close"))
    so_far = Window.partitionBy("order_month").orderBy("close").rowsBetween(Window.unboundedPreceding, 0)
    money = lambda value: F.coalesce(value, F.lit(0)).cast("decimal(38,2)")
    first = F.col("close") == F.col("order_month")
    rows = closes.join(changes, ["order_month", "close"], "left").select(
        "order_month",
        "close",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).cast("long").alias("orders"),
        money(F.sum("gmv").over(so_far)).alias("gmv"),
        F.when(first, money(F.col("gmv"))).otherwise(money(F.col("late"))).alias("late_gmv"),
        F.when(first, money(F.lit(0))).otherwise(money(F.col("gmv") - F.col("late"))).alias("corrected_gmv"),
    )
    return rows.select(F.date_format("order_month", "yyyy-MM").alias("order_month"), F.date_format("close", "yyyy-MM").alias("close_month"), "orders", "gmv", "late_gmv", "corrected_gmv")


# The books of every close drawn up anew from all versions that had arrived by then.
GMV_RESTATEMENTS_SQL = """
WITH versions AS (
    SELECT order_id, order_date, gmv, ingested_at AT TIME ZONE 'UTC' AS arrived, '' AS revision_id FROM seller_orders
    UNION SELECT order_id, order_date, gmv, ingested_at AT TIME ZONE 'UTC', revision_id FROM order_revisions
),
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m FROM versions),
closes AS (
    SELECT unnest(generate_series((SELECT min(m) FROM months)::TIMESTAMP, (SELECT max(arrived) FROM versions), INTERVAL 1 MONTH))::DATE AS c
),
books AS (
    SELECT c, order_id, date_trunc('month', order_date)::DATE AS m, coalesce(gmv, 0) AS gmv,
           min(arrived) OVER (PARTITION BY c, order_id) < c AS known
    FROM closes JOIN versions ON arrived < c + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY c, order_id ORDER BY arrived DESC, revision_id DESC) = 1
),
sums AS (
    SELECT months.m, closes.c, count(order_id) AS orders, coalesce(sum(gmv), 0) AS gmv, coalesce(sum(gmv) FILTER (NOT known), 0) AS late
    FROM months JOIN closes ON c >= months.m LEFT JOIN books ON books.m = months.m AND books.c = closes.c GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS order_month, strftime(c, '%Y-%m') AS close_month, orders, gmv,
       CASE WHEN m = c THEN gmv ELSE late END AS late_gmv,
       CASE WHEN m = c THEN 0 ELSE gmv - late - lag(gmv) OVER (PARTITION BY m ORDER BY c) END AS corrected_gmv
FROM sums
"""
