"""Web pages in WARC files of independent Zstandard frames that can be read from any frame.

A file is a row of frames, each holding some whole records, and ends with a seek table in a
skippable frame (the "Zstandard seekable format"), so ordinary tools can decompress it and readers
can fetch one frame. The index tells for each record its file, frame and place in the frame.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import chunks
from marketlens.session import stored

FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20

# Numbers of the seekable format: skippable frame, end of the seek table.
SKIPPABLE, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("page_id long, path string, frame_offset long, frame_bytes long, "
         "record_offset long, record_bytes long")
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps only the headers of the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%!*()[]~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    head += [f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one decompressed frame, as rows of ``RECORD``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(re.findall(r"^([\w-]+): (.*)$", data[at:end].decode().replace("\r", ""), re.M))
        block = data[end + 4:end + 4 + int(head["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        ids = [int(i) if (i := head.get(name, "")[10:-1]) else None for name in ("WARC-Record-ID", "WARC-Refers-To")]
        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != stated):
            raise ValueError(f"record of page {ids[0]} is damaged")
        yield ids[0], size, stated, head["WARC-Type"], ids[1], payload if head["WARC-Type"] == "response" else None
        at = end + 4 + len(block) + 4


class _Bundle:
    """One file being written: frames are compressed as they fill, the seek table comes last.

    Each attempt of a task has files of its own, as a repeated one may meet its rows in another order.
    The index names those of the attempt that counts.
    """

    def __init__(self, folder: str, name: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        self.uri = f"{folder}/{name}"
        self.out = self.files.open_output_stream(f"{root}/{name}", compression=None)  # frames are compressed here
        self.squeeze = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frame, self.filled, self.frames, self.size, self.waiting = [], 0, [], 0, []

    def add(self, page_id: int | None, data: bytes) -> Iterator[tuple]:
        self.waiting.append((page_id, self.filled, len(data)))
        self.frame.append(data)
        self.filled += len(data)
        if self.filled >= FRAME_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if not self.frame:
            return
        packed = self.squeeze.compress(b"".join(self.frame))
        self.out.write(packed)
        for page_id, offset, length in self.waiting:
            yield page_id, self.uri, self.size, len(packed), offset, length
        self.frames.append((len(packed), self.filled))
        self.size += len(packed)
        self.frame, self.filled, self.waiting = [], 0, []

    def close(self) -> Iterator[tuple]:
        yield from self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    Of pages with equal HTML the one with the largest ``page_id`` is stored as response and the
    others as revisits that refer to it. Null HTML is an empty payload. Rows that repeat this
    largest ``page_id`` are all responses, as are equal pages that all lack an id. Other columns
    are ignored; an empty table writes no file. Files that the index doesn't name are left from failed tasks.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    copies = pages.groupBy("sha").agg(F.max("page_id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1 AND first IS NOT NULL").drop("n")
    roles = pages.join(stored(copies, "page_copies"), "sha", "left") \
        .select("page_id", "url", "html", F.expr("CASE WHEN NOT page_id <=> first THEN first END").alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, number, task = None, 0, TaskContext.get()
        names = [field.split()[0] for field in INDEX.split(", ")]
        rows: list[tuple] = []
        for batch in chunks(batches, "html"):
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or _Bundle(folder, f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:03d}.warc.zst")
                rows += bundle.add(page_id, record(page_id, url, html.encode(), refers_to, date))
                if bundle.size >= FILE_BYTES:
                    rows += bundle.close()
                    bundle, number = None, number + 1
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _INDEX_TYPES)
                rows = []
        if bundle:
            rows = list(bundle.close())
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _INDEX_TYPES)

    return stored(roles.mapInArrow(write, INDEX), "record_index")


_INDEX_TYPES = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX.split(", ")])


def seek_table(path: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, read from the end of the file."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        count, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != SEEK_TABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, file.size() - 9 - 8 * count))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes, strict=False))


def read_frame(path: str, offset: int, size: int) -> bytes:
    """One decompressed frame."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))


def read_record(path: str, frame_offset: int, frame_bytes: int, record_offset: int, record_bytes: int) -> tuple:
    """The one record that a row of the index points to."""
    frame = read_frame(path, frame_offset, frame_bytes)
    return next(parse_records(frame[record_offset:record_offset + record_bytes]))


def read_bundles(spark: SparkSession, paths: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the files in ``paths`` (``path``), frame by frame in parallel."""
    def frames(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path in part["path"]:
                yield pd.DataFrame([(path, *frame) for frame in seek_table(path)], columns=["path", "offset", "size"])

    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for part in parts:
            for path, offset, size in part.itertuples(index=False):
                found = pd.DataFrame(parse_records(read_frame(path, offset, size)), columns=names)
                found = found.astype({"page_id": "Int64", "refers_to": "Int64"})
                if not payload:
                    found["payload"] = None
                yield found

    listed = paths.select("path").distinct().mapInPandas(frames, "path string, offset long, size long")
    return listed.repartition(spark.sparkContext.defaultParallelism * 4, "path", "offset").mapInPandas(records, RECORD)
