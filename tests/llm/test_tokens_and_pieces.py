"""Token counts against the vocabulary's own encoder, and sampled pieces against exact probabilities."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sellerpulse.llm import jobs, segmentation, token_counts

# Made-up texts with runs of spaces, control characters, rare scripts and strings that look like special tokens.
ODD_TEXTS = ["", " ", "a", "  two  spaces ", "\n\n", "a\nb\r\n c", "<s>hi</s><unk>", "▁ ▁▁x", "\0\t", "漢字😀é", "x" * 3000, "ab " * 5000, None]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(jobs.piece_model()).read_bytes()


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())


def test_counts_equal_the_library(spark, library):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n for r in rows.select("doc_id", token_counts.token_count("text", jobs.piece_model()).alias("n")).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\r▁abtheing.,é漢\0<>s/"), max_size=40))
def test_any_text_counts_like_the_library(model, library, text):
    assert token_counts.count_texts([text], model) == [len(library.encode(text))]


def test_a_full_cache_changes_nothing(model, library, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_PRE_TOKENS", 3)
    texts = ["one two three four five", "two three six", "one"] * 3
    assert token_counts.count_texts(texts, model) == [len(library.encode(t)) for t in texts]


def test_pieces_decode_to_the_same_text_and_do_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, pieces int")
    first = {r.doc_id: r for r in segmentation.sampled_pieces(rows.coalesce(1), jobs.piece_model()).collect()}
    again = {r.doc_id: r for r in segmentation.sampled_pieces(rows.repartition(5), jobs.piece_model()).collect()}
    assert first == again
    assert all(r.lossless for r in first.values() if r.pieces is not None)
    assert first[len(ODD_TEXTS) - 1].pieces is None and first[0].pieces == []


def test_segmentations_come_up_with_their_own_probability(model):
    known = segmentation.vocabulary(model, 1.0)
    word = " then"
    chance = {}

    def cut(at: int, pieces: tuple[int, ...], weight: float) -> None:
        if at == len(word):
            chance[pieces] = weight
        for end in range(at + 1, len(word) + 1):
            if (i := known.ids.get(word[at:end])) is not None:
                cut(end, (*pieces, i), weight * np.exp(known.weights[i]))

    cut(0, (), 1.0)
    draws = 40_000
    seen = Counter(tuple(p.tolist()) for p in segmentation.encode(["then"] * draws, np.arange(draws), known))
    total = sum(chance.values())
    assert seen.keys() <= chance.keys()
    for pieces, weight in chance.items():
        share = weight / total
        assert abs(seen[pieces] / draws - share) < 5 * np.sqrt(share / draws) + 1e-4


def test_long_pre_tokens_are_counted_but_not_kept(model, library):
    texts = ["漢字" * n + " ab" for n in range(1, 60)] * 2
    assert token_counts.count_texts(texts, model) == [len(library.encode(text)) for text in texts]
    assert max(map(len, token_counts._vocabulary(model)[1])) <= token_counts.KNOWN_LENGTH
