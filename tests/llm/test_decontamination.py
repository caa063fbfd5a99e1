"""Benchmark matches against a brute-force search of every window."""

from __future__ import annotations

import random
import re

from sellerpulse.llm import decontamination


def words(text):
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for at in range(len(have) - size + 1):
                if have[at : at + size] == item[i : i + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item_id)} - {"None"}
    return len(have), len(hit), sorted(found)


def test_matches_equal_brute_force_also_in_blocks(spark):
    """Made-up texts over few words, so that matches overlap, touch text ends and repeat."""
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices(["the", "Of", "a", "ü", "b2"], weights=[8, 2, 1, 1, 1], k=n))
    items = [(i, text(draw.choice([0, 1, 3, 9, 10, 11, 30]))) for i in range(12)] + [(50, None), (51, "!?"), (52, "the"), (3, text(12)), (None, text(15))]
    texts = [text(draw.choice([0, 2, 9, 10, 40, 200])) for _ in range(60)] + [None, "", " . ", items[6][1], f"x-{items[5][1]}"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    expected = {i: brute_force(t, items, 10) for i, t in enumerate(texts)}
    for block_bytes in (decontamination.BLOCK_BYTES, 200):
        found = decontamination.contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected


def test_rows_and_items_without_ids_count(spark):
    """Null and repeated ids: one result per row however many blocks there are, and hits of an item without an id."""
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (5, passage), (5, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (1, "x " * 300), (2, "y " * 300)], "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        found = decontamination.contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert [(r.doc_id, r.n_hit, r["items"]) for r in found] == [(None, 12, []), (None, 0, []), (5, 12, []), (5, 0, [])]


def test_a_copied_passage_is_one_match_at_full_length(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"before it {item} after it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    (row,) = decontamination.benchmark_matches(docs, benchmark).collect()
    assert [tuple(m) for m in row.matches] == [(2, 40, 9, 0)]
    assert decontamination.remove_contaminated(docs, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.where("false")).collect() == docs.collect()


def test_contaminated_rows_go_whatever_their_ids(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(12))) for n in range(4)]
    rows = [(None, items[0][1]), (None, "clean"), (5, items[1][1]), (5, "clean too"), (None, items[3][1]), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        kept = decontamination.remove_contaminated(docs, benchmark, block_bytes=block_bytes).collect()
        assert [tuple(r) for r in kept] == [(None, "clean"), (5, "clean too"), (6, None)]
