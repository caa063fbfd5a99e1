"""Personal data against plain patterns and checks. All names and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pytest

from sellerpulse.llm import jobs
from sellerpulse.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    number = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(number)))
        return 16 <= len(number) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def by_patterns(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if passes(kind, m[0])]


def found(text):
    return [s[:3] for s in pd.find_spans(text) if s[0] in PLAIN]


def test_patterns_give_the_same_spans():
    draw = random.Random(3)
    stock = ["@", ".", "a", "B-", "_", "%", "+", "+1", " ", "(", ")", "-", "7", "12", "255", "256", "1.2.3.4", "é", "\n", "a@b.c", "4111 1111 1111 1111", "4381893557741609"]
    for _ in range(20_000):
        text = "".join(draw.choices(stock, k=draw.randrange(1, 25)))
        assert found(text) == by_patterns(text), text


def test_checksums_and_words_nearby_decide():
    kinds = lambda text: [s[0] for s in pd.find_spans(text)]
    assert kinds("pay to DE89 3704 0044 0532 0130 00 today") == ["iban"]
    assert kinds("GB82WEST12345698765432") == ["iban"] and kinds("GB83WEST12345698765432") == []
    assert kinds("part 219-09-9999 fits") == [] and kinds("her SSN is 219-09-9999") == ["national_id"]
    assert kinds("Call 555-010-1234 now") == ["local_phone"] and kinds("model 555-010-1234") == []
    near, far = pd.find_spans("card 4111111111111111"), pd.find_spans("4111111111111111")
    assert near[0][3] > far[0][3]


def test_odd_texts(spark):
    """Null, empty and very long unbroken texts, and a column named like a result."""
    size = 2_000_000
    texts = [None, "", "a" * size + "@b.c", "1" * size, "1." * size, "@" * size, "+1" + " " * size, "😀 a@b.c", "+" * size]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    result = {r.doc_id: [tuple(s)[:3] for s in r.found] for r in rows.select("doc_id", pd.personal_data("text").alias("found")).collect()}
    assert result[2] == [("email", 0, size + 4)] and result[7] == [("email", 2, 7)]
    assert len(result[4]) == size // 4 and not any(result[i] for i in (0, 1, 3, 5, 6, 8))
    assert rows.where("false").select(pd.personal_data("text")).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_document_is_reported(spark, folder, request):
    path = request.getfixturevalue(folder)
    result = {r.doc_id: r for r in jobs.find_personal_data(spark, path).collect()}
    texts = duckdb.sql(f"SELECT doc_id, text FROM '{path}/documents.parquet'").fetchall()
    assert len(result) == len(texts)
    for doc_id, text in texts:
        spans, row = by_patterns(text or ""), result[doc_id]
        told = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert row.base_sha256 == hashlib.sha256(told.encode()).hexdigest() and row.spans.startswith(told)
