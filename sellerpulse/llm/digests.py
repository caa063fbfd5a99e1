"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse import session


def joined_digest(rows: DataFrame, key: str, order: Column, line: Column) -> DataFrame:
    """SHA-256 per ``key`` of its ``line`` values in ``order``, joined by line breaks: ``key`` (a long) and ``sha256``.

    Rows stream past a running digest, so a key of any size needs no memory;
    null keys form one group.
    """
    session.ship_package(rows.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if running is None or owner != now:
                    if running:
                        done.append((now, running.hexdigest()))
                    now, running = owner, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(text.encode())
            yield _table(done)
        if running:
            yield _table([(now, running.hexdigest())])

    def _table(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], [key, "sha256"])

    lines = rows.select(F.col(key).cast("long"), order.alias("place"), line.alias("line")).repartition(key).sortWithinPartitions(key, "place")
    return lines.select(key, "line").mapInArrow(digests, f"{key} long, sha256 string")
