"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.llm import exact_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, digest string, kept string"
# Made-up texts: equal up to white space, null and empty, letters that only look like white space, and repeats.
TEXTS = ["a b", "a\t\n b", "a b ", None, "", "a b", "A b", "a b", "x" * 100_000, "x" * 100_000, " ", "\x0b"]


def expected_groups(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    return {i: (ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.lit(b"same")])
def test_exact_groups_also_when_digests_collide(spark, digest):
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(TEXTS)], SCHEMA)
    found = exact_duplicates.exact_duplicates(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected_groups(TEXTS)


def test_later_arrivals_join_the_state(spark):
    folder = session.fresh_dir(spark, "tests")
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS)], SCHEMA)
    exact_duplicates.exact_duplicates(docs.where("doc_id % 2 = 1"), folder)
    found = exact_duplicates.exact_duplicates(docs.where("doc_id % 2 = 0"), folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected_groups(TEXTS)


def test_state_remembers_where_the_first_text_lies(spark):
    folder = session.fresh_dir(spark, "tests")
    exact_duplicates.exact_duplicates(spark.createDataFrame([(3, "t", "", ""), (2, "t", "", "")], SCHEMA), folder)
    (row,) = exact_duplicates.update_state(spark, folder).collect()
    assert (row.n_texts, row.first.doc_id, bytes(row.digest)) == (2, 2, hashlib.sha256(b"t").digest())
    assert spark.read.parquet(f"{folder}/content/{row.first.file}").where("doc_id = 2 and body = 't'").count() == 1


def test_dropping_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "t", "x", "y"), (2, "t", "x", "y")], SCHEMA)
    for drop in (exact_duplicates.drop_exact_duplicates, near_duplicates.keep_one_per_class):
        assert [tuple(r) for r in drop(docs).collect()] == [(1, "t", "x", "y")]
        assert drop(docs.where("false")).collect() == []


def runs(text):
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts):
    label = list(range(len(texts)))
    sets = [runs(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return dict(enumerate(label))


def test_near_duplicate_classes_equal_brute_force(spark):
    """Copies with single words changed around several originals, a long chain of small edits, and odd rows."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = []
    for _ in range(12):
        original = [word() for _ in range(150)]
        for _ in range(draw.choice([1, 4, 12])):
            copy = list(original)
            for _ in range(draw.choice([0, 1, 2, 3, 8])):
                copy[draw.randrange(150)] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(200)]
    for i in range(15):
        chain[i * 13] = word()
        chain[i * 13 + 6] = word()
        texts.append(" ".join(chain))
    texts += [None, "", "...", "one two", "One, two!", "one two three", "same line\n" * 50, "same line\n" * 90]
    draw.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in enumerate(texts)], "doc_id long, text string, class_id string, bands string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs.repartition(4)).collect()}
    assert found == brute_classes(texts)


def test_dense_group_around_the_threshold_loses_no_link(spark, monkeypatch):
    """Made-up copies with a few changed words each: many pairs are just above the threshold, many just below."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 60)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for n in range(240):
        changed = set(rng.sample(range(120), rng.randint(1, 4)))
        texts.append([f"x{n}y{i}" if i in changed else w for i, w in enumerate(base)])
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if c == high else c for c in label]
    assert 10 < len(set(label)) < 200
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(label))


def test_near_copies_that_repeat_a_passage_differently_are_linked(spark):
    """Made-up pairs that share nearly all runs, while one text repeats a passage a hundred times."""
    texts = []
    for n in range(12):
        common, passage = [f"c{n}w{i}" for i in range(400)], [f"p{n}w{i}" for i in range(20)]
        texts += [" ".join([*common, *passage * times, f"end{n}x{times}"]) for times in (100, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == brute_classes(texts) == {i: i - i % 2 for i in range(24)}


def test_near_duplicate_classes_are_all_that_is_returned(spark):
    """Links inside a class are only searched until it is complete, so there is no count of them to report."""
    common = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, f"{common} end{i}") for i in range(3)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs)
    assert found.columns == ["doc_id", "class_id"]
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("drop", [exact_duplicates.drop_exact_duplicates, near_duplicates.keep_one_per_class])
def test_one_document_stays_where_ids_are_missing_or_repeated(spark, drop):
    ids = {"a": [None, None], "b": [4, 4, 4], "c": [None, 7, 6, 6], "d": [None], "e": [4], "f": [9, None]}
    docs = spark.createDataFrame([(i, f"text {name}", "", "") for name, of in ids.items() for i in of], SCHEMA)
    stays = sorted((r.text[-1], r.doc_id) for r in drop(docs.repartition(3)).collect())
    assert stays == [("a", None), ("b", 4), ("c", 6), ("d", None), ("e", 4), ("f", 9)]


@pytest.mark.parametrize("drop", [exact_duplicates.drop_exact_duplicates, near_duplicates.keep_one_per_class])
def test_stored_tables_are_filtered_without_a_copy(spark, drop):
    """Made-up copies with missing and repeated ids over several files."""
    rows = [(i % 7 or None, f"copy number {i % 9} of a text with a few words", "x") for i in range(60)] + [(3, None, "y")]
    folder = session.fresh_dir(spark, "tests")
    spark.createDataFrame(rows, "doc_id long, text string, file_path string").repartition(5).write.parquet(folder)
    docs = spark.read.parquet(folder)
    texts = lambda kept: sorted((r.doc_id or 0, r.text or "", r.file_path) for r in kept.collect())
    found = drop(docs, stored=True)
    assert texts(found) == texts(drop(docs)) and found.count() == 10
