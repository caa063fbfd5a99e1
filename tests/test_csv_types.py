"""Types of CSV folders found from their files. All values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerpulse.sources.csv_files import write_csv
from sellerpulse.sources.csv_types import disagreeing_files, inferred_types, kind, load_inferred, read_texts, type_of

KINDS = {
    "bigint": ["0", "-7", "9223372036854775807", "-9223372036854775808"],
    "decimal": ["0.5", "-0.5", "12.25", "9223372036854775808", "99999999999999999999.123456789012345678"],
    "date": ["2024-02-29", "0001-01-01"],
    "timestamp": ["2024-03-31 02:30:00.000000", "2023-12-31 23:59:59.999999"],
    "string": [
        "", " 1", "1 ", "+1", "01", "-0", "1.0", "1.", ".5", "1e3", "100000000000000000000", "0.1234567890123456789", "2023-02-29", "2024-1-1",
        "2024-01-01 24:00:00.000000", "2024-01-01 10:00:00", "1\n", "NaN", "é", "\\N", "none",
    ],
    "none": [None],
}


def test_each_value_has_its_narrowest_type(spark):
    rows = spark.createDataFrame([(t, v) for t, values in KINDS.items() for v in values], "expected string, v string")
    for row in rows.select("*", type_of(kind(F.col("v"))).alias("found")).collect():
        assert row.found == row.expected, row


def test_folders_load_with_types_that_fit_all_files(spark, scratch):
    rows = [
        ("a", 1, "1", "1", None, "2024-01-01", "2024-01-01 00:00:00.000001", ""),
        ("a", 2, None, "1.5", None, None, None, None),
        ("b", 3, "2.5", "x", None, "2024-01-02", "2024-03-31 02:30:00.000000", "\\N"),
        ("b", 4, "-3", "1", None, "2024-01-03", None, "two\nlines, \"quoted\""),
    ]
    names = "part string, id long, amount string, mixed string, `no.thing` string, day string, at string, note string"
    write_csv(spark.createDataFrame(rows, names), scratch, file_by="part")
    texts = read_texts(spark, scratch)
    types = inferred_types(texts)
    found = {}
    for r in types.collect():
        found.setdefault(r.column_name, set()).add((r.file_type, r.load_type))
    assert found == {
        "id": {("bigint", "bigint")},
        "amount": {("bigint", "decimal"), ("decimal", "decimal")},
        "mixed": {("decimal", "string"), ("string", "string")},
        "no.thing": {("none", "none")},
        "day": {("date", "date")},
        "at": {("timestamp", "timestamp")},
        "note": {("string", "string")},
    }
    assert {(r.file.split("part=")[1][0], r.column_name) for r in disagreeing_files(types).collect()} == {("a", "amount"), ("a", "mixed")}
    loaded = {r.id: tuple(r)[1:] for r in load_inferred(texts, types).collect()}
    at = lambda *when: dt.datetime(*when, tzinfo=dt.UTC).astimezone().replace(tzinfo=None)
    assert loaded[1] == (Decimal(1), "1", None, dt.date(2024, 1, 1), at(2024, 1, 1, 0, 0, 0, 1), "")
    assert loaded[3] == (Decimal("2.5"), "x", None, dt.date(2024, 1, 2), at(2024, 3, 31, 2, 30), "\\N")
    assert loaded[2][-1] is None and loaded[4][-1] == 'two\nlines, "quoted"'
