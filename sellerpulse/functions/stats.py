"""Exact order statistics computed without buffering a whole group in one task.

Both helpers first collapse equal values into (value, count) pairs with a
partial aggregate, so a hot group costs one row per distinct value rather than
one row per input row. Medians are then selected from counts by leading digits,
and scores are split into value ranges, so even a group with very many distinct
values is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse import session

# Medians of 64-bit numbers are selected in three digits of this many bits.
DIGITS, DIGIT_BITS = 3, 22


def exact_median(df: DataFrame, keys: Sequence[str], value: Column, name: str = "median") -> DataFrame:
    """Per group of ``keys``, the exact median of the non-null whole number ``value``.

    For an even count it is the mean of the two middle values (1, 2, 3, 10 give
    2.5). Groups with no non-null value get no row; null keys form groups too.

    The middle values are selected digit by digit: values are counted, then
    counted by ever fewer leading digits. Starting from the first digit, the
    counts tell which digit holds the middle row, and only values that begin with
    the digits found so far are looked at next. No step orders more rows than a digit has values.
    """
    keys = list(keys)
    group = F.struct(*keys)
    counts = [
        df.select(group.alias("__group"), value.cast("long").alias("__value"))
        .where(F.col("__value").isNotNull())
        .groupBy("__group", "__value")
        .agg(F.count(F.lit(1)).alias("__rows"))
    ]
    for _ in range(DIGITS - 1):
        leading = F.shiftright("__value", DIGIT_BITS).alias("__value")
        counts.append(counts[-1].groupBy("__group", leading).agg(F.sum("__rows").alias("__rows")))

    n = F.sum("__rows")
    middles = F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1)
    wanted = counts[-1].groupBy("__group").agg(middles.alias("__middles")).select("__group", F.posexplode("__middles").alias("__side", "__place"))
    by_value = Window.partitionBy("__group", "__side").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    found = ["__group"]
    for level in reversed(counts):
        if len(found) == 2:
            level = level.withColumn("__found", F.shiftright("__value", DIGIT_BITS))
        up_to = level.join(wanted, found).withColumn("__up_to", F.sum("__rows").over(by_value))
        before = F.col("__up_to") - F.col("__rows")
        wanted = up_to.where((before < F.col("__place")) & (F.col("__place") <= F.col("__up_to"))).select(
            "__group", "__side", (F.col("__place") - before).alias("__place"), F.col("__value").alias("__found")
        )
        found = ["__group", "__found"]
    median = wanted.groupBy("__group").agg((F.sum("__found").cast("double") / 2.0).alias("__median"))
    return median.select(*[F.col("__group")[k].alias(k) for k in keys], F.col("__median").alias(name))


def exact_auc(df: DataFrame, label: str, score: str, buckets: int = 64) -> DataFrame:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, over all pairs.

    One row, column ``auc``: the share of (positive, negative) pairs in which the
    positive scores higher, ties counting one half; null when a class is empty.
    Scores are split into value ranges at approximate quantiles so the running
    count of negatives is summed per range, never in a single task.
    """
    # One row per distinct score, written once to the checkpoint folder so the
    # quantile pass and the main pass do not both recompute the inputs.
    session.work_dir(df.sparkSession)
    per_score = df.groupBy(F.col(score).alias("__s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("__pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("__neg"),
    ).checkpoint(eager=True)
    probs = [i / buckets for i in range(1, buckets)]
    # ``buckets − 1`` range bounds: the only values taken to the driver.
    bounds = [b for b in per_score.approxQuantile("__s", probs, 0.001) if b is not None]
    bound_array = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucketed = per_score.withColumn(
        "__k",
        F.aggregate(bound_array, F.lit(0), lambda acc, b: acc + F.when(b < F.col("__s"), 1).otherwise(0)),
    )
    # One row per range: bounded by ``buckets``.
    range_negs = bucketed.groupBy("__k").agg(F.sum("__neg").alias("__range_neg"))
    before_range = range_negs.withColumn(
        "__neg_before_range",
        F.coalesce(
            F.sum("__range_neg").over(Window.orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__k", "__neg_before_range")
    within = Window.partitionBy("__k").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    scored = (
        bucketed.join(F.broadcast(before_range), "__k")
        .withColumn("__neg_below", F.col("__neg_before_range") + F.coalesce(F.sum("__neg").over(within), F.lit(0)))
        .withColumn("__twice_wins", F.col("__pos") * (2 * F.col("__neg_below") + F.col("__neg")))
    )
    totals = scored.agg(
        F.sum("__twice_wins").alias("__w"),
        F.sum("__pos").alias("__p"),
        F.sum("__neg").alias("__n"),
    )
    return totals.select(
        F.when(
            (F.col("__p") > 0) & (F.col("__n") > 0),
            F.col("__w").cast("double") / (2.0 * F.col("__p").cast("double") * F.col("__n").cast("double")),
        ).alias("auc")
    )
