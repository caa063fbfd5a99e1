"""From raw documents to training pieces, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is a Parquet table as
just read, and returns what it keeps of it. The result is written and read again
before the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerpulse import session
from sellerpulse.llm import decontamination, exact_duplicates, jobs, language, near_duplicates, segmentation


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels."""
    return language.keep_known_languages(docs)


def one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs, stored=True)


def one_per_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs, stored=True)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled vocabulary pieces of every document."""
    return segmentation.sampled_pieces(docs, jobs.piece_model())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_per_text),
    ("near deduplication", one_per_near_copy),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = session.fresh_dir(spark, "corpus-pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
