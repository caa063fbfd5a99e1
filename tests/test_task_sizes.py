"""Large feeds are dealt out to more tasks, files and buckets, not to larger ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from sellerpulse.model import sampling, training
from sellerpulse.operators import cleaning, reports
from sellerpulse.plans import ingest, saved_tables
from sellerpulse.sources import csv_files


def _largest_part(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _feed(spark, key: str):
    return spark.range(20_000).select(F.concat(F.lit("k"), "id").alias(key), F.lit("s").alias("seller_id"))


def test_copies_are_told_apart_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 500)
    assert _largest_part(cleaning.distinct_orders(_feed(spark, "order_id"), "seller_id")) < 1_000
    assert _largest_part(cleaning.distinct_returns(_feed(spark, "return_id"), "seller_id")) < 1_000


def test_ingested_keys_are_told_apart_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 500)
    assert _largest_part(ingest._one_per_key(_feed(spark, "order_id"), "order_id")) < 1_000


def test_a_bucket_holds_no_more_than_a_task():
    assert saved_tables.ROWS_PER_BUCKET <= cleaning.ROWS_PER_TASK


def test_csv_files_are_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 500)
    csv_files.write_csv(_feed(spark, "order_id").coalesce(1), scratch)
    sizes = csv_files.csv_reader(spark).csv(scratch).groupBy("_metadata.file_path").count()
    assert sizes.agg(F.sum("count"), F.max("count")).first() == (20_000, 500)


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_neighbours_are_joined_without_broadcasts(spark):
    points = spark.range(50).select(F.col("id").alias("pid"), F.array(F.col("id").cast("double")).alias("features"))
    assert "Broadcast" not in _plan(sampling.nearest_neighbours(points))


def test_out_of_fold_rows_are_joined_without_broadcasts(spark):
    cohort = spark.range(50).select(F.concat(F.lit("s"), "id").alias("seller_id"), F.lit(1).alias("label"), F.array(F.lit(1.0)).alias("features"))
    folds = cohort.select("seller_id", F.lit(0).alias("fold"))
    found = training.out_of_fold_predictions(cohort, folds, {0: training.FittedModel(None, prior=1.0)})
    assert found.count() == 50 and "Broadcast" not in _plan(found)


def test_returned_orders_are_joined_without_broadcasts(spark):
    sellers = spark.createDataFrame([("s", "Shop", "Footwear")], "seller_id string, seller_name string, category string")
    orders = _feed(spark, "order_id")
    returns = orders.where("order_id < 'k2'").select(F.col("order_id").alias("return_id"), "order_id", F.lit("damaged").alias("return_reason"))
    for unique in (True, False):
        found = reports.seller_return_rates(sellers, orders, returns, orders_unique=unique)
        row = found.first()
        assert (row.total_orders, row.total_returns, row.damage_returns) == (20_000, returns.count(), returns.count())
        assert "SortMergeJoin [order_id" in _plan(found)


def test_compressed_csv_reads_back(spark, scratch):
    rows = _feed(spark, "order_id").withColumn("day", F.lit("d"))
    csv_files.write_csv(rows, scratch, file_by="day", compression="gzip")
    read = csv_files.read_csv(spark, scratch, rows.drop("day").schema)
    files = [r[0] for r in csv_files.csv_reader(spark).csv(scratch).select("_metadata.file_path").distinct().collect()]
    assert rows.drop("day").exceptAll(read).isEmpty() and read.count() == 20_000
    assert len(files) == 1 and files[0].endswith(".csv.gz")


def test_csv_values_are_made_where_the_files_are_written(spark, scratch):
    rows = spark.range(2_000).select(F.col("id").cast("decimal(18,2)").alias("price"), (F.col("id") % 3).alias("day"))
    csv_files.write_csv(rows, scratch, file_by="day", values=[F.concat(F.lit("\\"), F.col("price").cast("int")).alias("price")])
    read = csv_files.read_csv(spark, scratch, spark.createDataFrame([], "price string").schema)
    assert {r.price for r in read.collect()} == {f"\\{i}" for i in range(2_000)}
    assert len(read.inputFiles()) == 3
