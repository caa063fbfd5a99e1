"""Periodic runs against a search over all periods. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from sellerpulse.llm import periodic_runs as pr


def runs_by_search(words):
    """Every stretch that keeps a period, tried for each period from the smallest on."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q) and not any(s <= i and j + q <= s + n for s, n, _ in found):
                found.append((i, j + q - i, q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(seed):
    """Words from a small stock, with some stretches repeated whole or in part, within each other too."""
    draw = random.Random(seed)
    words = draw.choices("abcdefgh"[: draw.randrange(1, 9)], k=draw.randrange(0, 60))
    for _ in range(draw.randrange(4)):
        a = draw.randrange(len(words) + 1)
        part = words[a : a + draw.randrange(1, 40)]
        words[a:a] = (part * draw.randrange(2, 6))[: draw.randrange(1, 200)]
    return [w.encode() for w in words]


def test_all_runs_are_found_in_texts_searched_together():
    texts = [made_up(seed) for seed in range(1500)]
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        for words, runs in zip(some, pr.find_in_texts(some), strict=True):
            assert runs == runs_by_search(words), words


def test_long_runs_and_long_periods():
    draw = random.Random(1)
    part = [str(draw.randrange(10**6)).encode() for _ in range(30_001)]
    assert pr.find_in_texts([[b"x"] * 200_000 + part * 3 + part[:7]]) == [[(0, 200_000, 1), (200_000, 90_010, 30_001)]]
    barred = ([b"a"] * 40 + [b"b"]) * 60
    assert pr.find_in_texts([barred])[0] == runs_by_search(barred)


def test_transforms_multiply_exactly():
    draw = np.random.default_rng(2)
    blocks, windows = draw.integers(0, 5, (50, 4)).astype(np.uint64), draw.integers(0, 5, (50, 11)).astype(np.uint64)
    sums = pr.mismatches(blocks, windows)
    for k in range(8):
        assert (sums[:, k] == ((blocks.astype(int) - windows[:, k : k + 4].astype(int)) ** 2).sum(axis=1)).all()


def test_texts_are_cut_to_one_period(spark):
    loop = "on and on\t" * 8
    texts = [None, "", " \n", loop, "é x " + loop + "\x0bend", "no run here", loop]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r.found for r in rows.select("doc_id", pr.periodic_runs("text").alias("found")).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_words == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert found[3].collapsed == "on and" + " on" and [tuple(r) for r in found[3].runs] == [(0, 24, 3)]
    assert found[4].collapsed == "é x on and on end" and [tuple(r) for r in found[4].runs] == [(1, 24, 3)]
    assert (found[0].collapsed, found[5].collapsed, found[6]) == ("", "no run here", found[3])
    assert rows.where("false").select(pr.periodic_runs("text")).count() == 0
