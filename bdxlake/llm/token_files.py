"""Tokenised corpora as compact binary files.

Documents are written in ascending id order. A file is a series of groups;
each holds a document table (ids and token counts) and the range-coded ids of
its documents, so a reader can take any group alone. The writer returns one
row per group with its place in the corpus.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.llm import files, range_coder
from bdxlake.llm.tokens import word_ids
from bdxlake.session import area, materialize

MAGIC = b"TOKIDS01"
#: A group ends with the document that brings it to this many ids.
GROUP_IDS = 4_000_000
#: Most tasks that read groups; beyond it, a task reads several, one after another.
READ_TASKS = 20_000

_GROUPS = "part int, number int, path string, offset long, length long, n_docs long, n_tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack_group(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """Document table, then the coded ids."""
    known = np.array([d is not None for d in doc_ids], np.uint8)
    numbers = np.array([d or 0 for d in doc_ids], "<i8")
    table = zlib.compress(known.tobytes() + numbers.tobytes() + np.array(lengths, "<i8").tobytes())
    return struct.pack("<QQ", len(doc_ids), len(table)) + table + range_coder.encode(ids)


def unpack_group(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(document ids, token counts, token ids) of one group."""
    n, size = struct.unpack("<QQ", data[:16])
    table = zlib.decompress(data[16 : 16 + size])
    known, numbers = np.frombuffer(table[:n], np.uint8), np.frombuffer(table[n : 9 * n], "<i8")
    doc_ids = [int(d) if k else None for k, d in zip(known, numbers, strict=True)]
    return doc_ids, np.frombuffer(table[9 * n :], "<i8"), range_coder.decode(data[16 + size :])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenise whole texts, end each with `end_id` and write them in ascending doc_id order.

    Returns one row per group of documents (see the columns in `_GROUPS`),
    with `start`, the number of ids before it in the corpus. A null text
    counts as empty, a null doc_id comes first, and equal ids keep one order
    by text. `folder` defaults to a new one in the shared folder.
    """
    spark = docs.sparkSession
    target = folder or area(spark, "tokens", uuid.uuid4().hex)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(tokenizer_path)
        part, groups, out, path = TaskContext.get().partitionId(), [], None, ""
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        total = 0

        def flush() -> None:
            nonlocal out, path, total
            if out is None:
                path, out = files.create(target, ".tokens")
                out.write(MAGIC)
            data = pack_group(doc_ids, lengths, np.concatenate(held))
            groups.append((part, len(groups), path, out.tell(), len(data), len(doc_ids), total))
            out.write(data)
            doc_ids.clear()
            lengths.clear()
            held.clear()
            total = 0

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_each(batch["text"], end_id), strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(ids))
                held.append(ids)
                total += len(ids)
                if total >= GROUP_IDS:
                    flush()
        if doc_ids:
            flush()
        if out is not None:
            out.close()
        yield pd.DataFrame(groups, columns=["part", "number", "path", "offset", "length", "n_docs", "n_tokens"])

    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    groups = materialize(ordered.mapInPandas(write, _GROUPS))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return groups.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(groups: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset, length, start in zip(batch["path"], batch["offset"], batch["length"], batch["start"], strict=True):
                with files.open_file(path) as source:
                    source.seek(offset)
                    doc_ids, lengths, ids = unpack_group(source.read(length))
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4").tobytes())
                checks = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths, strict=True)]
                yield pd.DataFrame(
                    {"doc_id": pd.array(doc_ids, "Int64"), "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": checks}
                )

    # The rows are few and short but each stands for much work, so they are spread by count, not by size.
    tasks = max(1, min(groups.count(), READ_TASKS))
    spread = groups.select("path", "offset", "length", "start").repartitionByRange(tasks, "start")
    return spread.mapInPandas(read, _DOCUMENTS)
