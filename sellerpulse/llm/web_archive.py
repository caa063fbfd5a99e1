"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends
with a seek table in a skippable frame, which lists the size of every frame, so
a record is found from its frame number and its offset inside that frame. A
page whose content another page already has becomes a revisit record without
payload. Every task writes bundles under names of its own; only those named in
the committed index belong to the archive, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 100
# Format constants of skippable frames and of the seek table inside the last one.
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame int, start long, length long"
RECORDS = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, url string, payload binary"


class BundleWriter:
    """Writes records into frames of about ``FRAME_BYTES`` and closes with the seek table."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        self.out = system.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.pending = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; return its frame number and its offset in the frame."""
        place = len(self.frames), self.pending
        self.records.append(record)
        self.pending += len(record)
        if self.pending >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.records:
            packed = self.compressor.compress(b"".join(self.records))
            self.out.write(packed)
            self.frames.append((len(packed), self.pending))
            self.written += len(packed)
            self.records, self.pending = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by number."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        sizes = np.frombuffer(self.file.read_at(8 * count, size - 9 - 8 * count), "<u4").reshape(-1, 2).astype(np.int64)
        self.packed, self.plain = sizes[:, 0], sizes[:, 1]
        self.starts = np.cumsum(self.packed) - self.packed

    def frame(self, number: int) -> bytes:
        packed = self.file.read_at(int(self.packed[number]), int(self.starts[number]))
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.plain[number]))


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, digest: str, size: int, first_id: int | None, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit of ``first_id``; both keep the HTTP header with the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    fields = [
        ("WARC-Type", "response" if first_id is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=-._~")))
    if first_id is not None:
        fields += [("WARC-Refers-To", record_id(first_id)), ("WARC-Profile", SAME_PAYLOAD)]
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record's bytes; a payload that doesn't match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(field["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    page = lambda name: int(field[name][10:-1]) if len(field.get(name, "")) > 11 else None
    kind = field["WARC-Type"]
    digest = field["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {field['WARC-Record-ID']}")
    return page("WARC-Record-ID"), kind, digest, size, page("WARC-Refers-To"), field.get("WARC-Target-URI"), payload if kind == "response" else None


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page into bundles under ``folder``; return the committed index (see ``INDEX``).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the HTML in UTF-8; null is empty. Of pages with equal
    payloads of at least ``LEAST_REVISIT_BYTES`` the smallest ``page_id`` holds
    the payload and the others revisit it, those without a ``page_id`` too. Rows
    that repeat the smallest one all hold the payload, and so do all rows where
    no page of the group has an id, as there is nothing to refer to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    long = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    copies = rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    found = rows.join(copies.drop("n").hint("shuffle_hash"), "digest", "left")
    first_id = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    found = found.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("size"), first_id.alias("first_id"), F.when(first_id.isNull(), F.col("payload")).alias("payload"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, inner = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{inner}/bundles", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = name = None
        for batch in batches:
            index = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                page_id, url, digest, size, first, content = row
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(f"{folder}/bundles/{name}")
                record = warc_record(page_id, url, digest, size, first, content or b"", date)
                index.append((page_id, name, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            columns = list(zip(*index, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["page_id", "bundle", "frame", "start", "length"])
        if bundle is not None:
            bundle.close()

    found.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, one row each (see ``RECORDS``); any subset of an archive's index will do."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for bundle, rows in batch.groupby("bundle", sort=False):
                reader = BundleReader(f"{folder}/bundles/{bundle}")
                for frame, places in rows.groupby("frame", sort=False):
                    content = reader.frame(frame)
                    records = [parse_record(content[start : start + length]) for start, length in zip(places["start"], places["length"], strict=True)]
                    yield pd.DataFrame(records, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.select("page_id", "bundle", "frame", "start", "length").mapInPandas(read, RECORDS)
