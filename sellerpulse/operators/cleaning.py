"""Repeated deliveries and reason spelling.

The order and return feeds deliver about 1 % and 0.5 % of rows twice, as exact
copies keyed by ``order_id`` and ``return_id``. Every count and sum takes one
copy per key. Deduplication shuffles on the key, which is nearly unique and
therefore never skewed; callers filter and project first so the shuffle carries
only the rows and columns they need. Because copies are identical, a distinct
over the projected columns keeps exactly one row per key, and it runs as a
plain hash aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A task that tells copies apart holds its rows in memory, so larger feeds get more tasks, not larger ones.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to: one per core, or more when each would get over ``ROWS_PER_TASK``."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def distinct_orders(orders: DataFrame, *columns: str, unique: bool = False, tasks: int | None = None) -> DataFrame:
    """One row per ``order_id`` with the requested columns (copies are identical).

    ``unique=True`` declares that ``orders`` already holds one row per
    ``order_id`` (for example a table deduplicated earlier in the same job), and
    skips the shuffle. ``tasks`` is counted from the rows when not given.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    if unique:
        return orders.select(*cols)
    # Hash on the key only: the distinct reuses that partitioning, and so does a
    # later join on order_id.
    return orders.select(*cols).repartition(tasks or tasks_for(orders), "order_id").distinct()


def distinct_returns(returns: DataFrame, *columns: str, by: str = "return_id", tasks: int | None = None) -> DataFrame:
    """One row per ``return_id`` with the requested columns (copies are identical).

    Rows are shuffled on ``by``, so a later step on that column needs no further shuffle.
    ``tasks`` is counted from the rows when not given.
    """
    cols = ["return_id", *[c for c in columns if c != "return_id"]]
    return returns.select(*cols).repartition(tasks or tasks_for(returns), by).distinct()


def normalised_reason(col: Column | str = "return_reason") -> Column:
    """Return reason trimmed of white space and lower-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)\A\s+|\s+\z", ""))
