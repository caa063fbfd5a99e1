"""Held-out accuracy of language identification, and the laws of resharding."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.llm import jobs, language, resharding


def test_languages_of_held_out_texts(spark, sf01):
    found = jobs.identify_languages(spark, sf01).join(jobs.read(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    right, score, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score"), F.count("*")).first()
    assert n > 150 and right > 0.97 and abs(score - right) < 0.05


def test_texts_without_letters_or_labels(spark):
    rows = spark.createDataFrame([("der und die", "de", 1), ("the and of", "en", 2), (None, "en", 3), ("x", None, 4)] * 3, "text string, lang string, score int")
    model = language.train(rows)
    texts = [None, "", "12 !", "und die und", "and the of"]
    assert language.predict(texts, model)[0] == ["und", "und", "und", "de", "en"]
    assert language.predict(["abc"], language.train(rows.where("false"))) == (["und"], [0.0])
    assert language.keep_known_languages(rows).columns == rows.columns


def test_a_text_that_fills_the_table_is_sampled_once(spark):
    copies = spark.range(20_000).select(F.lit("der und die").alias("text"), F.lit("de").alias("lang"))
    others = spark.range(3_000).select(F.concat(F.lit("the "), "id").alias("text"), F.lit("en").alias("lang"))
    rows = copies.union(others).withColumn("place", F.xxhash64("text"))
    sample = language._sample(rows, {"de": 1, "en": 3_000}, 200).collect()
    assert sum(r.lang == "de" for r in sample) == 1 and 60 < len(sample) < 150
    model = language.train(copies.union(others), 200)
    assert language.predict(["und", "the"], model)[0] == ["de", "en"]


def test_cheapest_flow_moves_only_the_surplus():
    draw = random.Random(1)
    for _ in range(20):
        supply = [draw.randrange(100) for _ in range(6)]
        room = resharding.level_room([0] * 8, sum(supply))
        flow = resharding.cheapest_flow(supply, room)
        assert [sum(v for (i, _), v in flow.items() if i == old) for old in range(6)] == supply
        assert [sum(v for (_, j), v in flow.items() if j == new) for new in range(8)] == room
        assert sum(v for (i, j), v in flow.items() if i != j) == sum(max(0, s - r) for s, r in zip(supply, room, strict=False))


def test_shards_are_level_complete_and_numbered(spark):
    draw = random.Random(2)
    texts = [None, "", *["é" * draw.choice([1, 20, 300, 300, 2000]) for _ in range(3000)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    assigned = resharding.assign_shards(docs, F.pmod("doc_id", F.lit(5)), size, 8)
    rows = resharding.rewrite_shards(assigned, session.fresh_dir(spark, "tests")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts)) and len(rows) == len(texts)
    loads = [sum(r["size"] for r in rows if r.shard == j) for j in range(8)]
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 8
    for j in range(8):
        assert sorted(r.slot for r in rows if r.shard == j) == list(range(sum(r.shard == j for r in rows)))
    moved = sum(r["size"] for r in rows if r.doc_id % 5 != r.shard)
    assert moved < 1.05 * 3 / 8 * sum(loads)


def test_only_shards_that_gain_or_lose_documents_are_written(spark):
    """Five shards of which one has outgrown its capacity, with column names that the operator uses itself."""
    names = ["file_name", "row_index", "before", "rows", "large_id", "run_old", "slot", "old_shard", "doc", "rank", "a.b", "Size"]
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), *[F.col("id").alias(name) for name in names])
    old = F.when(F.col("doc_id") < 1000, 0).otherwise(1 + F.pmod("doc_id", F.lit(4)))
    folders = [session.fresh_dir(spark, "tests") for _ in range(2)]
    first = resharding.rewrite_shards(docs.withColumns({"shard": old.cast("int"), "size": F.lit(10).cast("long")}), folders[0])
    assigned = resharding.assign_shards(first, F.col("shard"), F.col("size"), 5, capacity=8000)
    after = resharding.rewrite_shards(assigned, *reversed(folders)).collect()
    assert sorted(r.doc_id for r in after) == list(range(3000)) and all(r["a.b"] == r.before == r.doc_id for r in after)
    before = {r.doc_id: r.shard for r in first.collect()}
    moved = {(before[r.doc_id], r.shard) for r in after if before[r.doc_id] != r.shard}
    assert sum(before[r.doc_id] != r.shard for r in after) == pytest.approx(200, abs=20) and {a for a, _ in moved} == {0}
    written = {r[0] for r in spark.read.parquet(folders[1]).select("shard").distinct().collect()}
    assert written == {shard for pair in moved for shard in pair} and len(written) < 5
    for j in range(5):
        assert sorted(r.slot for r in after if r.shard == j) == list(range(sum(r.shard == j for r in after)))
    with pytest.raises(ValueError):
        resharding.assign_shards(first, F.col("shard"), F.col("size"), 5, capacity=5999)


def test_an_empty_corpus_has_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assigned = resharding.assign_shards(docs, F.lit(0), F.lit(1), 4)
    assert resharding.rewrite_shards(assigned, session.fresh_dir(spark, "tests")).count() == 0
