"""The operators over a folder of tables: each job takes a session and the folder.

``documents`` has ``doc_id``, ``text`` and ``lang``, ``pages`` has ``page_id``,
``url`` and ``html``, and ``benchmark`` has ``item_id`` and ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.llm import (
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    personal_data,
    resharding,
    segmentation,
    token_counts,
    url_rules,
    web_archive,
)

CONTEXT_TOKENS = 4096
SITE_RULES = [
    url_rules.site_rule("allow", "org/"),
    url_rules.site_rule("block", "example.org/es/"),
    url_rules.site_rule("block", "example.org/en/1"),
    url_rules.site_rule("allow", "com/fr/"),
    url_rules.site_rule("block", "com/de/"),
]
OLD_SHARDS, NEW_SHARDS = 32, 40


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table; executors get this package on the way, for the operators that run Python there."""
    session.ship_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``CONTEXT_TOKENS``."""
    docs = read(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_counts.token_count("text", piece_model()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact_duplicates.exact_duplicates(read(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def sample_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document, checked to decode to the same text."""
    return segmentation.sampled_pieces(read(spark, folder, "documents"), piece_model())


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicates.near_duplicate_classes(read(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the records back."""
    target = session.fresh_dir(spark, "web-archive")
    index = web_archive.write_archive(read(spark, folder, "pages"), target)
    records = web_archive.read_archive(index, target)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document under a model that never saw a quarter of them, those marked ``held_out``."""
    docs = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored by id hash in ``OLD_SHARDS`` shards, rewritten into ``NEW_SHARDS`` of near equal size."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    old_shard = F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS))
    assigned = resharding.assign_shards(docs, old_shard, size, NEW_SHARDS)
    stored = resharding.rewrite_shards(assigned, session.fresh_dir(spark, "resharding"))
    checksum = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return stored.select(
        "doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the kinds that pass on their check alone."""
    docs = read(spark, folder, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    sure = [kind.name for kind in personal_data.KINDS if kind.always]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in sure]
    return docs.select("doc_id", *counts, F.sha2(told(of(*sure)), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))
