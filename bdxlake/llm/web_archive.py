"""WARC archives in seekable Zstandard bundles.

Records are compressed in independent frames. A seek table at the end of each
file lists the frames' sizes in the Zstandard seekable format, which ordinary
Zstandard tools skip. The index that the writer returns maps each record to
its frame and its place inside, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.llm import files
from bdxlake.session import area, materialize

#: A frame ends with the record that brings it to this many bytes.
FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Most tasks that read frames; beyond it, a task reads several, one after another.
READ_TASKS = 20_000
_INDEX = "page_id long, path string, frame int, frame_offset long, frame_length long, record_offset long, record_length long"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that names the record holding the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_uri(page_id)),
        ("WARC-Date", captured),
        ("WARC-Target-URI", re.sub(r"\s+", "%20", url or "")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Payload-Length", len(payload)),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_uri(refers_to)), ("WARC-Profile", _REVISIT)]
    block = _HTTP + (payload if refers_to is None else b"")
    lines = [f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of each record of a frame, in order."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(fields["Content-Length"]) + 4
        yield fields, data[start + len(_HTTP) : at - 4]


class BundleWriter:
    """Appends records to a file in independent frames and ends it with the seek table."""

    def __init__(self, out: NativeFile):
        self.out, self.held, self.size = out, [], 0
        self.frames: list[tuple[int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int]:
        """(frame number, offset within it) of the record."""
        if self.size >= FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        if self.held:
            packed = self.compressor.compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.held, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = entries + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(footer)) + footer)
        self.out.close()


def seek_table(source: NativeFile) -> list[tuple[int, int]]:
    """(offset, compressed length) of every frame, from the end of the file."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(size - 9 - 8 * count)
    lengths = [packed for packed, _ in struct.iter_unpack("<II", source.read(8 * count))]
    offsets = [sum(lengths[:k]) for k in range(count)] if count < 2 else list(pd.Series([0, *lengths[:-1]]).cumsum())
    return list(zip(offsets, lengths, strict=True))


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add `refers_to`: for a page whose payload another page shares, the largest such page_id unless it is its own.

    Payloads below `min_bytes` refer to nothing. Rows that repeat the largest
    page_id all count as originals.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("same"), F.octet_length(payload).alias("size"))
    shared = hashed.groupBy("same").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    repeated = shared.filter("copies > 1").select("same", "original")
    revisit = (F.col("size") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    return hashed.join(repeated, "same", "left").select(
        "page_id", "url", "html", F.when(revisit, F.col("original")).alias("refers_to")
    )


def write_archives(pages: DataFrame, captured: str, folder: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write one record per page and return the index: a row per record with its file, frame and place.

    The payload is the page's html in UTF-8; null html is an empty payload.
    Of pages with equal payloads of at least `min_bytes`, the one with the
    largest page_id holds the payload and the others refer to it. `captured`
    is the capture time written to every record. `folder` defaults to a new
    one in the shared folder.
    """
    target = folder or area(pages.sparkSession, "archives", uuid.uuid4().hex)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, writer, path = [], None, ""
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                if writer is None:
                    path, out = files.create(target, ".warc.zst")
                    writer = BundleWriter(out)
                page = None if pd.isna(page_id) else int(page_id)
                original = None if pd.isna(refers_to) else int(refers_to)
                record = make_record(page, url, (html or "").encode("utf-8", "replace"), original, captured)
                places.append((page, *writer.add(record), len(record)))
        if writer is not None:
            writer.close()
            with files.open_file(path) as source:
                frames = seek_table(source)
            rows = [(page, path, f, *frames[f], at, n) for page, f, at, n in places]
            index = pd.DataFrame(rows, columns=[c.split()[0] for c in _INDEX.split(", ")])
            yield index.astype({"page_id": "Int64"})

    return materialize(with_originals(pages, min_bytes).mapInPandas(write, _INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed records back from their files.

    Takes the writer's index or any part of it. Each frame is decompressed
    once. Payload length and digest of a revisit are those of the payload it
    refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset, length, wanted in batch.itertuples(index=False):
                with files.open_file(path) as source:
                    source.seek(offset)
                    data = zstandard.ZstdDecompressor().decompress(source.read(length))
                rows = []
                for at, size in wanted:
                    ((fields, payload),) = parse_records(data[at : at + size])
                    rows.append(_summary(fields, payload))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORDS.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    # A frame holds a bounded number of records, so the lists stay small.
    places = F.collect_list(F.array("record_offset", "record_length")).alias("wanted")
    frames = materialize(index.groupBy("path", "frame_offset", "frame_length").agg(places))
    # The rows are few and short but each stands for much work, so they are spread by count, not by size.
    tasks = max(1, min(frames.count(), READ_TASKS))
    return frames.repartitionByRange(tasks, "path", "frame_offset").mapInPandas(read, _RECORDS)


def _summary(fields: dict[str, str], payload: bytes) -> tuple[int | None, int, str, str, int | None]:
    page, original = (re.search(r"-?\d+(?=>?$)", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(fields["WARC-Payload-Length"])
    if kind == "response":
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return (int(page[0]) if page else None, size, digest, kind, int(original[0]) if original else None)
