"""Exact duplicates of texts with keyed streaming state that never expires.

Texts go into a content table once. A stream over that table keeps, per digest
and on disk, how many texts arrived, the smallest document id among them and
where in the table its full text lies. Digests that were hit more than once are
then checked on the full texts, so two texts that only share a digest stay
apart. Calling the operator again with the same folder adds new arrivals to the
same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.llm import rows
from sellerpulse.streaming.feeds import use_rocksdb_state

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 8
CONTENT = "doc_id long, digest binary, body string"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    """Digest of the text in UTF-8, as bytes."""
    return F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))


def update_state(spark, folder: str) -> DataFrame:
    """Let the stream take in what is new in ``folder/content``; return the state: one row per digest.

    Columns: ``digest``, ``n_texts``, ``first`` (``doc_id`` and ``file`` of the
    text with the smallest id). A batch that is repeated after a failure
    overwrites its own rows.
    """
    use_rocksdb_state(spark)
    # Otherwise every state partition reserves megabytes of disk for its logs, however small it is.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/state/batch={batch_id}")

    arrivals = spark.readStream.schema(CONTENT).parquet(f"{folder}/content").select("digest", "doc_id", F.col("_metadata.file_name").alias("file"))
    state = arrivals.groupBy("digest").agg(F.count("*").alias("n_texts"), F.min(F.struct("doc_id", "file")).alias("first"))
    stream = state.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    stream.awaitTermination()
    schema = "digest binary, n_texts long, first struct<doc_id:long,file:string>, batch int"
    updates = spark.read.schema(schema).parquet(f"{folder}/state")
    return updates.groupBy("digest").agg(F.max("n_texts").alias("n_texts"), F.min("first").alias("first"))


def exact_duplicates(docs: DataFrame, folder: str | None = None, digest=sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when they are identical after white space is normalised; null counts
    as empty. The smallest id of a group stays, and a null id counts as larger
    than any other. ``folder`` holds the content table and the state (a new one
    by default); the result covers everything that ever arrived there.
    """
    spark = docs.sparkSession
    folder = folder or session.fresh_dir(spark, "exact-duplicates")
    body = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("body"))
    body.select("doc_id", digest(F.col("body")).alias("digest"), "body").write.mode("append").parquet(f"{folder}/content")
    content = spark.read.schema(CONTENT).parquet(f"{folder}/content")

    # A digest may have any share of all texts, so these are dealt out by a salt too and reduced before they meet.
    hit = update_state(spark, folder).where("n_texts > 1").select("digest", F.explode(F.array(*[F.lit(salt).cast("long") for salt in range(SALTS)])).alias("salt"))
    salted = content.withColumn("salt", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(SALTS)))
    groups = salted.join(hit.hint("shuffle_hash"), ["digest", "salt"], "left_semi").groupBy("digest", "body")
    run = session.fresh_dir(spark, "exact-duplicates")
    groups.agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).write.parquet(f"{run}/groups")
    groups = spark.read.schema("digest binary, body string, keep_id long, group_size long").parquet(f"{run}/groups")

    # Almost every digest has one text; the texts themselves only decide where several share a digest.
    texts = groups.groupBy("digest").agg(F.count("*").alias("n"), F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    clash = texts.where("n > 1").select("digest")
    arrived = content.select("doc_id", "digest")
    if clash.isEmpty():
        found = arrived.join(texts.drop("n"), "digest", "left")
    else:
        plain = arrived.join(clash, "digest", "left_anti").join(texts.drop("n"), "digest", "left")
        split = content.join(clash, "digest", "left_semi").join(groups, ["digest", "body"]).drop("body")
        found = plain.unionByName(split)
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` with one document per text, the one with the smallest ``doc_id``; all columns stay as they are.

    Documents without an id or with a repeated one are told apart by their rows;
    for ``stored`` see ``rows.keyed``.
    """
    table = rows.keyed(docs, stored)
    found = exact_duplicates(table.select(F.col("row_id").alias("doc_id"), "doc.text"))
    return rows.one_per_class(table, found.select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("class_id")))
