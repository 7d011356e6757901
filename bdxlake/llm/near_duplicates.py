"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie.

Two fingerprints are linked when few bits differ. Fingerprints are leaves of
a binary trie; walking pairs of nodes together from the root, adding up the
bits in which their paths differ, finds all links, and a pair is given up as
soon as it has used more differing bits than allowed.

To keep the top of the trie narrow, fingerprints are stored in eight
rotations, by one byte each. If two fingerprints differ in at most k bits,
then in one of the rotations every run of leading bytes holds no more than
its share of k (were there none, the excesses would add up to more than k
around the circle). So each rotation's trie is walked under a budget that
grows from 0 to k with depth, and the first byte must agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.llm.components import connected_components
from bdxlake.session import materialize

BITS, TURNS = 64, 8
#: Fingerprints that one task joins at most; larger node pairs are walked further down first.
TASK_FINGERPRINTS = 50_000
#: Node pairs walked at a time, which bounds a task's memory.
FRONT = 400_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's shingles, repeats included; 0 for a text without words.

    A-Z count as a-z and words end at ASCII white space. A text with fewer
    words than `shingle` is one shingle. A bit is set if more than half of
    the shingles' XXH64 values (seed 42) have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k : k + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits): the SimHash of every document's whole text as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


class _Sets:
    """Which fingerprints of a task are known to be connected: each has the label of its set's smallest member."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self._count()

    def _count(self) -> None:
        self.changes = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            la, lb = self.label[a], self.label[b]
            if (la == lb).all():
                break
            low = np.minimum(la, lb)
            np.minimum.at(self.label, la, low)
            np.minimum.at(self.label, lb, low)
            while (up := self.label[self.label] != self.label).any():
                self.label[up] = self.label[self.label[up]]
        self._count()

    def apart(self, lo: np.ndarray, hi: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> np.ndarray:
        """True where two ranges of fingerprints aren't all in one set already."""
        one = (self.changes[hi - 1] == self.changes[lo]) & (self.changes[hi2 - 1] == self.changes[lo2])
        return ~(one & (self.label[lo] == self.label[lo2]))


def trie_links(left: np.ndarray, right: np.ndarray | None, depth: int, used: int, budget: np.ndarray) -> np.ndarray:
    """Links between two trie nodes' fingerprints, or within one node if `right` is None.

    Arrays hold distinct fingerprints as unsigned integers, `depth` bits of
    which are walked, with `used` differing bits. budget[d] is what may
    differ in the first d bits. Returns pairs that connect exactly what all
    links together connect: pairs known to be connected are not walked.
    """
    points = np.sort(left if right is None else np.concatenate([left, right]))
    sets = _Sets(len(points))
    lo, hi = np.zeros(1, np.int64), np.full(1, len(points))
    lo2, hi2 = lo, hi
    if right is not None:
        bound = np.searchsorted(points, max(left.min(), right.min()))
        hi, lo2 = np.full(1, bound), np.full(1, bound)
    stack = [(depth, lo, hi, lo2, hi2, np.full(1, used))]
    while stack:
        d, lo, hi, lo2, hi2, err = stack.pop()
        keep = sets.apart(lo, hi, lo2, hi2)
        lo, hi, lo2, hi2, err = lo[keep], hi[keep], lo2[keep], hi2[keep], err[keep]
        if not len(lo):
            continue
        if d == BITS:
            sets.join(lo, lo2)
            continue
        if len(lo) > FRONT:
            half = len(lo) // 2
            stack.append((d, lo[half:], hi[half:], lo2[half:], hi2[half:], err[half:]))
            stack.append((d, lo[:half], hi[:half], lo2[:half], hi2[:half], err[:half]))
            continue
        ones = np.concatenate([[0], np.cumsum((points >> np.uint64(BITS - 1 - d)) & np.uint64(1))]).astype(np.int64)
        mid, mid2 = hi - (ones[hi] - ones[lo]), hi2 - (ones[hi2] - ones[lo2])
        same = lo == lo2  # a node with itself: its two children meet once
        parts = [
            (lo, mid, lo2, mid2, err, np.ones(len(lo), bool)),
            (mid, hi, mid2, hi2, err, np.ones(len(lo), bool)),
            (lo, mid, mid2, hi2, err + 1, err < budget[d + 1]),
            (mid, hi, lo2, mid2, err + 1, (err < budget[d + 1]) & ~same),
        ]
        nodes = []
        for a, b, a2, b2, e, ok in parts:
            ok = ok & (a < b) & (a2 < b2)
            nodes.append((a[ok], b[ok], a2[ok], b2[ok], e[ok]))
        stack.append((d + 1, *(np.concatenate(x) for x in zip(*nodes, strict=True))))
    linked = np.flatnonzero(sets.label != np.arange(len(points)))
    return np.stack([points[linked], points[sets.label[linked]]], axis=1)


def _budget(max_bits: int) -> np.ndarray:
    """Differing bits allowed in the first d bits, by d: the share of the byte that d ends in."""
    byte = -(-np.arange(BITS + 1) // 8)
    return byte * max_bits // TURNS


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints in `prints` (bits) that differ in at most `max_bits`."""
    turns = F.explode(F.array(*[F.lit(k) for k in range(TURNS)])).alias("turn")
    rotated = "shiftleft(bits, turn * 8) | if(turn = 0, 0L, shiftrightunsigned(bits, 64 - turn * 8))"
    turned = materialize(prints.select("bits", turns).select("turn", F.expr(rotated).alias("bits")))
    budget = _budget(max_bits)

    def node(bits: str, depth: int) -> F.Column:
        return F.expr(f"shiftrightunsigned({bits}, {BITS - depth})") if depth else F.lit(0).cast("long")

    # Node pairs of the first byte, which must agree; pairs too large for one task go a byte deeper.
    tasks, depth = [], 8
    sizes = turned.groupBy("turn", node("bits", depth).alias("a")).agg(F.count("*").alias("n"))
    pairs = sizes.select("turn", "a", F.col("a").alias("b"), F.lit(0).alias("used"), F.col("n").alias("size")).filter("n > 1")
    while True:
        pairs = materialize(pairs)
        small = pairs.filter(F.col("size") <= TASK_FINGERPRINTS) if depth < BITS else pairs
        tasks.append((depth, small))
        large = pairs.filter(F.col("size") > TASK_FINGERPRINTS)
        if depth == BITS or large.isEmpty():
            break
        sizes = turned.groupBy("turn", node("bits", depth + 8).alias("child")).agg(F.count("*").alias("n"))
        sizes = sizes.withColumn("parent", F.expr("shiftrightunsigned(child, 8)"))
        one, two = (sizes.select("turn", *[F.col(c).alias(c + s) for c in ("parent", "child", "n")]) for s in ("_a", "_b"))
        met = large.join(one, (large.turn == one.turn) & (large.a == one.parent_a)).drop(one.turn)
        met = met.join(two, (met.turn == two.turn) & (met.b == two.parent_b)).drop(two.turn)
        differing = F.col("used") + F.bit_count(F.col("child_a").bitwiseXOR(F.col("child_b")))
        size = F.when(F.col("child_a") == F.col("child_b"), F.col("n_a")).otherwise(F.col("n_a") + F.col("n_b"))
        pairs = met.filter("a <> b or child_a <= child_b").select(
            "turn", F.col("child_a").alias("a"), F.col("child_b").alias("b"), differing.cast("int").alias("used"), size.alias("size")
        )
        pairs = pairs.filter((F.col("used") <= int(budget[depth + 8])) & ((F.col("a") != F.col("b")) | (F.col("size") > 1)))
        depth += 8

    links = None
    for depth, pairs in tasks:
        sides = pairs.select("turn", "a", "b", "used", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
        members = turned.withColumn("node", node("bits", depth)).join(sides, ["turn", "node"])
        found = members.groupBy("turn", "a", "b").applyInPandas(_join_task(depth, budget), "a long, b long")
        links = found if links is None else links.union(found)
    return links


def _join_task(depth: int, budget: np.ndarray):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        turn, a, b, used = (int(rows[c].iloc[0]) for c in ("turn", "a", "b", "used"))
        bits, at = rows["bits"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy()
        found = trie_links(bits[at == a], None if a == b else bits[at == b], depth, used, budget)
        if turn:  # turn the bytes back
            by = np.uint64(8 * turn)
            found = (found >> by) | (found << (np.uint64(BITS) - by))
        found = found.view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links lead to, one row per input row. Fingerprints
    are linked if at most `max_bits` bits differ; equal ones always are.
    Texts without words, null ones included, all have fingerprint zero and
    are linked like any other.
    """
    prints = materialize(with_fingerprints(docs, shingle))
    first = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(first.select("bits"), max_bits)).toDF("bits", "component")
    placed = first.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(smallest, "component").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(known, "bits").select("doc_id", digits, "component_id")
