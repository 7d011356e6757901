"""Documents packed into training sequences of one length, best two fit.

Sequences are filled greedily, each time with the longest piece that still
fits. Then the shortest piece of the sequence gives way to two unpacked ones
if these fill its place and the gap more tightly.

Which piece goes where depends on lengths alone, and there are no more
lengths than a sequence has places. So the plan is made from the number of
pieces of each length: it lists fillings and how often each is used, and its
size does not grow with the corpus. Every piece then finds its place from its
number among the pieces of its length.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.llm.tokens import word_ids
from bdxlake.session import materialize

_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


class Unpacked:
    """How many pieces of each length are left."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._lengths = np.arange(len(counts))
        self._update()

    def _update(self) -> None:
        self.fitting = np.maximum.accumulate(np.where(self.counts > 0, self._lengths, 0))

    def take(self, length: int, n: int) -> None:
        """Take n pieces of a length, or give them back if n is below zero."""
        before = self.counts[length]
        self.counts[length] -= n
        if (before == 0) != (self.counts[length] == 0):
            self._update()

    def best_two(self, room: int) -> tuple[int, int]:
        """The two lengths left that fill `room` most tightly; zeros if none do."""
        a = np.flatnonzero(self.counts[:room])
        b = self.fitting[room - a]
        b = np.where((b == a) & (self.counts[a] < 2), self.fitting[a - 1], b)
        total = np.where(b > 0, a + b, 0)
        if not total.any():
            return 0, 0
        best = int(total.argmax())
        return int(a[best]), int(b[best])


def plan(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Fillings as pieces per length, and how many sequences use each.

    counts[n] is the number of pieces of length n; the last length is that of
    a sequence. A filling is used again for as long as its pieces last.
    """
    size, left, fillings = len(counts) - 1, Unpacked(counts), []
    while left.fitting[size]:
        filling, gap = Counter(), size
        while length := int(left.fitting[gap]):
            n = int(min(gap // length, left.counts[length]))
            filling[length] += n
            left.take(length, n)
            gap -= n * length
        shortest = min(filling)
        two = left.best_two(gap + shortest) if gap else (0, 0)
        if sum(two) > shortest:
            filling[shortest] -= 1
            left.take(shortest, -1)
            for length in two:
                filling[length] += 1
                left.take(length, 1)
        filling = {length: n for length, n in sorted(filling.items(), reverse=True) if n}
        more = int(min(left.counts[length] // n for length, n in filling.items()))
        for length, n in filling.items():
            left.take(length, n * more)
        fillings.append((filling, 1 + more))
    return fillings


class Places:
    """Where the n-th piece of a length goes, by a plan."""

    def __init__(self, fillings: list[tuple[dict[int, int], int]]):
        rows, given, sequence = [], Counter(), 0
        for filling, times in fillings:
            offset = 0
            for length, n in filling.items():
                rows.append((length, given[length], sequence, n, offset))
                given[length] += n * times
                offset += n * length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.sequence, self.each, self.offset = table.T
        # Rows of one length lie together; piece numbers restart with each length.
        self.begin = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))

    def of(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces, each given by its length and its number among that length."""
        at = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            own, begin, end = lengths == length, self.begin[length], self.begin[length + 1]
            at[own] = begin + np.searchsorted(self.first[begin:end], numbers[own], side="right") - 1
        turn, place = np.divmod(numbers - self.first[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + place * lengths


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int) -> DataFrame:
    """Token ids of every document with `end_id` after them, in pieces of at most `size`.

    `part` and `nth` number the pieces of one length: nth counts them, from
    0, within the task `part`.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, seen = word_ids(tokenizer_path), struct.pack("<I", end_id), Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                for start in range(0, len(ids) // 4, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    length = len(piece) // 4
                    rows.append((doc_id, start // size, start, length, piece, part, seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most `size` token ids.

    Only documents longer than a sequence are cut. Returns one row per piece:
    doc_id, piece (from 0), start (its document's ids before it), length, ids
    (little-endian, unsigned 32-bit), sequence_id (from 0) and offset in the
    sequence. The pieces of a sequence follow each other without a gap. A
    null text counts as empty and leaves `end_id` alone; repeated rows and
    null ids are packed like others.
    """
    pieces = materialize(cut_documents(docs, tokenizer_path, end_id, size))
    held = materialize(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(size + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(Places(plan(counts)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.of(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("_place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "_place.sequence_id", "_place.offset")
