"""Language identification: logistic regression on TF-IDF weighted character n-grams.

Character runs of one to three letters are hashed into buckets. Bucket document
frequencies come from all labelled texts. The weights are fitted on a bounded,
class-balanced sample with the follow-the-regularised-leader method, whose L1
penalty keeps them sparse and whose L2 penalty keeps them small. A temperature,
chosen on sample texts that were not fitted, makes scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 3
BUCKET_BITS = 15
SAMPLE_TEXTS = 4000
UNKNOWN = "und"

PASSES = 3
STEP, SMOOTHING = 0.5, 1.0
L1, L2 = 0.05, 0.01


class LanguageModel(NamedTuple):
    """``weights`` holds a row per bucket and a column per language of ``languages``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's character n-grams, and how often each occurs."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    key, found = np.zeros(len(letters) + 1, np.uint64), []
    for n in range(min(LONGEST_GRAM, len(letters))):
        key = (key[:-1] + letters[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((key >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    counts = np.bincount(np.concatenate(found), minlength=1) if found else np.zeros(0, np.int64)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of the text's unit vector."""
    buckets, counts = gram_counts(text)
    values = (1 + np.log(counts)) * idf[buckets]
    return buckets, values / max(np.sqrt(values @ values), 1e-12)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(margins: np.ndarray) -> np.ndarray:
    raised = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit on sample texts; every fifth one only serves to choose the temperature."""
    classes = sorted(set(languages))
    if not classes:
        return LanguageModel([], idf, np.zeros((len(idf), 0), np.float32), 1.0)
    vectors = [tf_idf(text, idf) for text in texts]
    truth = np.searchsorted(classes, languages)
    aside = np.arange(len(texts)) % 5 == 4
    z, n = np.zeros((len(idf), len(classes))), np.zeros((len(idf), len(classes)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / STEP + L2))

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(np.flatnonzero(~aside)):
            buckets, values = vectors[i]
            current = weights(z[buckets], n[buckets])
            error = _softmax(values @ current)
            error[truth[i]] -= 1
            gradient = values[:, None] * error
            before = n[buckets]
            n[buckets] = before + gradient**2
            z[buckets] += gradient - (np.sqrt(n[buckets]) - np.sqrt(before)) / STEP * current
    fitted = weights(z, n)
    checked = np.flatnonzero(aside)
    if not len(checked):
        return LanguageModel(classes, idf, fitted.astype(np.float32), 1.0)
    margins = np.array([vectors[i][1] @ fitted[vectors[i][0]] for i in checked])
    loss = lambda t: -np.log(np.maximum(_softmax(margins / t)[np.arange(len(checked)), truth[checked]], 1e-12)).mean()
    return LanguageModel(classes, idf, fitted.astype(np.float32), float(min(np.geomspace(0.05, 20, 121), key=loss)))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            total[gram_counts(text.as_py())[0]] += 1
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "texts"])


def _sample(rows: DataFrame, languages: dict[str, int], sample_texts: int) -> DataFrame:
    """About ``sample_texts`` distinct texts with their place in the order of fitting, as many per language as there are.

    ``languages`` has the number of distinct texts of each. However often a text
    is repeated, it is in the sample once at most.
    """
    chance = F.lit(0.0)
    for lang, texts in languages.items():
        chance = F.when(F.col("lang") == lang, min(1.0, sample_texts / len(languages) / texts)).otherwise(chance)
    chosen = rows.where(F.pmod("place", F.lit(1 << 30)) < chance * (1 << 30))
    return chosen.groupBy("lang", "place").agg(F.first("text").alias("text"))


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``labelled``; rows that lack one of them are left out.

    Document frequencies cover all rows. The weights are fitted on about
    ``sample_texts`` whole texts, all different, as many of each language as
    there are, chosen by a hash of the text.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("place")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang", "place").count().groupBy("lang").agg(F.count("*").alias("texts"), F.sum("count").alias("rows")).collect()
    frequency = np.zeros(1 << BUCKET_BITS)
    counted = rows.select("text").mapInArrow(_document_frequencies, "bucket long, texts long")
    for row in counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).collect():
        frequency[row["bucket"]] = row["texts"]
    idf = np.log((1 + sum(r["rows"] for r in sizes)) / (1 + frequency)) + 1

    sample = _sample(rows, {r["lang"]: r["texts"] for r in sizes}, sample_texts).collect()
    sample.sort(key=lambda r: (r["place"], r["lang"]))
    return fit([r["text"] for r in sample], [r["lang"] for r in sample], idf)


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and probability of each text; texts without a letter are ``UNKNOWN`` with 0."""
    names, scores = [], []
    for text in texts:
        if not model.languages or not has_letter(text):
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        buckets, values = tf_idf(text, model.idf)
        chances = _softmax(values @ model.weights[buckets] / model.temperature)
        best = int(chances.argmax())
        names.append(model.languages[best])
        scores.append(float(chances[best]))
    return names, scores


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """``lang`` and ``score`` of a whole text under a fitted model."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = predict(texts.to_pylist(), model)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(text)


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` whose text is more likely than not in one of the languages that ``docs`` itself labels."""
    return docs.where(language_of("text", train(docs))["score"] >= least_score)
