"""Keep one document per class, also where document ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse import session


def _written(frame: DataFrame, job: str) -> DataFrame:
    path = session.fresh_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` with ``row_id``, which no other row has, and their columns inside ``doc``.

    ``stored`` says that ``docs`` is a Parquet table as just read: its rows are
    then known by their file and their place in it. Otherwise they are written
    once, with numbers.
    """
    if not stored:
        return _written(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")), "keyed-rows")
    placed = docs.select(F.struct("*").alias("doc"), "_metadata.file_path", "_metadata.row_index")
    # One row per file.
    files = docs.select("_metadata.file_path").distinct()
    files = _written(files.select("file_path", F.row_number().over(Window.orderBy("file_path")).cast("long").alias("file")), "files")
    return placed.join(F.broadcast(files), "file_path").select((F.shiftleft("file", 40) + F.col("row_index")).alias("row_id"), "doc")


def one_per_class(table: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents of a ``keyed`` table without those whose class has a smaller ``doc_id``.

    ``classes`` has ``row_id`` and ``class_id``, the ``row_id`` of one row of the
    class. A null ``doc_id`` counts as larger than any other, and of equal ones
    a single row stays.
    """
    others = _written(classes.where("row_id != class_id").select("row_id", "class_id"), "class-members")
    members = others.union(others.select(F.col("class_id").alias("row_id"), "class_id").distinct())
    ids = table.select("row_id", F.col("doc.doc_id").alias("doc_id"))
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")
    first = members.join(ids, "row_id").groupBy("class_id").agg(F.min(place).alias("first")).select(F.col("first.row_id").alias("row_id"))
    # What is dropped grows with the table, so it is never sent to every task.
    dropped = members.join(first, "row_id", "left_anti").select("row_id").hint("shuffle_hash")
    return table.join(dropped, "row_id", "left_anti").select("doc.*")
