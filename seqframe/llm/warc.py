"""Web archives that can be read from the middle.

A bundle is a file of WARC records in Zstandard frames that are compressed
independently.  Its last frame, which decompressors skip, is a seek table in the
format of Zstandard's `seekable_format`: the compressed and the full size of every frame.
The index maps a page to its bundle, the number of its frame, and its place
in the frame's content, so reading one record costs one frame.

Bundles are written by Spark's tasks.  A task that is repeated writes new files,
and the index names those of the attempt that counted.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import limit_text_batches
from seqframe.session import cut_lineage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

#: Neighbouring frames that one task reads, and about how many bytes of records a task gets.
FRAMES_TOGETHER, TASK_BYTES = 16, 32 << 20
#: First numbers of a frame that decompressors skip, and of the seek table's end.
_SKIPPED, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame int, start int, size int"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if `refers_to` is given.

    Records are named `urn:page:<page_id>`.  Both kinds carry the HTTP header, which
    states the full payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        header |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in header.items()), "\r\n"]).encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """A record's page_id, type, digest, payload (None for revisits), payload_bytes and refers_to.

    Raises ValueError if a payload doesn't match its digest.
    """
    header, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and digest_of(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {
        "page_id": int(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"], "payload_digest": digest,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload if refers_to is None else None,
        "refers_to": int(refers_to[10:-1]) if refers_to else None,
    }


class BundleWriter:
    """Writes records to a file and returns each one's frame and place in it."""

    def __init__(self, path: str, frame_bytes: int):
        files, where = fs.FileSystem.from_uri(path)
        self._file, self._frame_bytes = files.open_output_stream(where, compression=None), frame_bytes
        self._pack = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._frames: list[tuple[int, int]] = []
        self._open = bytearray()
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        if self._open and len(self._open) + len(data) > self._frame_bytes:
            self._end_frame()
        place = len(self._frames), len(self._open)
        self._open += data
        return place

    def _end_frame(self) -> None:
        packed = self._pack.compress(bytes(self._open))
        self._frames.append((len(packed), len(self._open)))
        self._file.write(packed)
        self.size += len(packed)
        self._open.clear()

    def close(self) -> None:
        if self._open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPED, len(table)) + table)
        self._file.close()


class BundleReader:
    """Reads single frames of a bundle, found through its seek table."""

    def __init__(self, path: str):
        files, where = fs.FileSystem.from_uri(path)
        self._file = files.open_input_file(where)
        end = self._file.size()
        count, flags, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != _SEEKABLE or flags:
            raise ValueError(f"{path} has no seek table of this form")
        sizes = struct.iter_unpack("<II", self._file.read_at(8 * count, end - 9 - 8 * count))
        self._frames, at = [], 0
        for packed, full in sizes:
            self._frames.append((at, packed, full))
            at += packed
        self.frame = lru_cache(maxsize=1)(self._frame)

    def _frame(self, number: int) -> bytes:
        at, packed, full = self._frames[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=full)

    def close(self) -> None:
        self._file.close()


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload (binary) and refers_to.

    Of pages with equal payloads of at least `least_bytes`, the one with the largest
    page_id keeps it, and the others refer to that page.  Null html is an empty payload.
    """
    kept = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    long_enough = kept.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("same"))
    # Written first, so that its size is known: if it is small, the payloads need no shuffle.
    shared = cut_lineage(long_enough.groupBy("same").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first")).where(
        "first < last"
    ))
    keyed = kept.withColumn("same", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    return keyed.join(shared, "same", "left").select(
        "page_id", "url", "payload", F.when(F.col("last") > F.col("page_id"), F.col("last")).alias("refers_to")
    )


def write(
    pages: DataFrame, folder: str, least_bytes: int = 0, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Archive every page below `folder` and return the index: page_id, bundle, frame, start, size.

    folder: a path or URI that all executors share.  Pages without an address are named by
    their page_id.  Repeated rows are archived as often as they occur.  No pages, no files.
    """
    limit_text_batches(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = None
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None or writer.size >= bundle_bytes:
                    if writer:
                        writer.close()
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(path, frame_bytes)
                data = record(page_id, url, payload, refers_to, date)
                rows.append((page_id, path, *writer.add(data), len(data)))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if writer:
            writer.close()

    names = ["page_id", "bundle", "frame", "start", "size"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    return cut_lineage(with_revisits(pages, least_bytes).mapInArrow(run, _INDEX))


def read(index: DataFrame) -> DataFrame:
    """The records that `index` names: page_id, record_type, payload_digest, payload_bytes, refers_to and payload.

    Tasks are given neighbouring frames, as many as their records' bytes ask for, so each
    frame is read once and a task opens few bundles.  Payloads are
    checked against their digests; those of revisits are null.
    """
    limit_text_batches(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = path = None
        for batch in batches:
            rows = []
            for _, bundle, frame, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != path:
                    if reader:
                        reader.close()
                    reader, path = BundleReader(bundle), bundle
                rows.append(parse(reader.frame(frame)[start: start + size]))
            yield pa.RecordBatch.from_pylist(rows, schema)
        if reader:
            reader.close()

    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    # The index is far smaller than what it names, so its own size says nothing about the work.
    tasks = 1 + (index.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    neighbours = F.floor(F.col("frame") / FRAMES_TOGETHER)
    together = index.repartition(int(tasks), "bundle", neighbours).sortWithinPartitions("bundle", "frame", "start")
    return together.mapInArrow(
        run, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    )
