"""Hard negatives for contrastive training, by a secondary-sort shuffle.

An anchor's positives are its best-scoring rows of the same label; its hard
negatives for one of them are the best-scoring rows of other labels whose
score lies within a window set by the positive's. Scored pairs are packed
into keys that sort by anchor, then descending score, then id. One pass over
the sorted keys of an anchor meets its positives, which open windows, and
then the negatives, which fill them. Nothing but the open windows is held.

Pairs are scored in blocks, and a block sends on only those of its pairs that
can be in the result: the first few positives, then the first few negatives
of every window. What a whole table has first is always among what its
blocks have first, so nothing is lost.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.llm import files
from bdxlake.session import materialize

#: Rows and anchors scored at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 256
#: Integers up to here are exact as doubles, whose products are much faster.
EXACT = 2**53

# anchor, descending score, positives before negatives, id; whole numbers are moved to be above zero.
_KEY = struct.Struct(">QQBQ")
_MIDDLE = 1 << 63

_PAIRS = "anchor_id long, vec_id long, score long"
_TRIPLES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack(anchor: int, score: int, negative: bool, vec_id: int) -> bytes:
    return _KEY.pack(anchor + _MIDDLE, _MIDDLE - 1 - score, negative, vec_id + _MIDDLE)


def unpack(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, vec_id = _KEY.unpack(key)
    return anchor - _MIDDLE, _MIDDLE - 1 - score, bool(negative), vec_id - _MIDDLE


def matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of a with every row of b."""
    peak = max(1, int(np.abs(a).max(initial=0))) * max(1, int(np.abs(b).max(initial=0)))
    if peak * max(1, a.shape[1]) < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first, ties to the earlier place."""
    kept = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        kept = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return kept[np.argsort(-scores[kept], kind="stable")]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in blocks of about BLOCK_ROWS, in ascending id order, repeated ids once."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pd.concat(held).sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
            held = []
    if held:
        yield pd.concat(held).sort_values("vec_id", kind="stable").drop_duplicates("vec_id")


def _score(rows: DataFrame, anchors: DataFrame, choose: Callable[[np.ndarray, np.ndarray, tuple], np.ndarray]) -> DataFrame:
    """Pairs of anchors and rows that `choose` keeps of each block.

    `anchors` must be stored: every task reads their files a block at a time,
    so rows stay where they are and no task holds all anchors. `choose` gets
    an anchor's scores, whether each row has its label, and the anchor.
    """
    stored = anchors.inputFiles()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            own = matrix(block["vector"].to_list(), max(map(len, block["vector"])))
            for path in stored:
                with files.open_file(path) as source:
                    for part in pq.ParquetFile(source).iter_batches(BLOCK_ANCHORS):
                        asked = part.to_pandas()
                        width = max(own.shape[1], *map(len, asked["vector"]))
                        scores = products(matrix(asked["vector"].to_list(), width), np.pad(own, ((0, 0), (0, width - own.shape[1]))))
                        for anchor, found in zip(asked.itertuples(), scores, strict=True):
                            other = np.flatnonzero(ids != anchor.vec_id)
                            kept = other[choose(found[other], labels[other] == anchor.label, anchor)]
                            yield pd.DataFrame({"anchor_id": anchor.vec_id, "vec_id": ids[kept], "score": found[kept]})

    return rows.mapInPandas(score, _PAIRS)


def negatives(keys: Iterable[bytes], k: int, low: int, high: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The first k negatives of each positive, from keys in ascending order."""
    at, last, windows = None, None, []
    for key in keys:
        if key == last:
            continue
        last = key
        anchor, score, negative, vec_id = unpack(key)
        if anchor != at:
            at, windows = anchor, []
        if not negative:
            windows.append([vec_id, score, 0])
            continue
        for window in windows:
            positive, best, given = window
            if given < k and low * best <= 100 * score <= high * best:
                window[2] += 1
                yield anchor, positive, given + 1, vec_id, best, score


def hard_negatives(
    vectors: DataFrame,
    anchor_every: int = 100,
    positives: int = 5,
    k: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The first k hard negatives for each positive of every anchor.

    Anchors are the rows whose vec_id is divisible by `anchor_every`. Scores
    are inner products of vectors whose components x became floor(scale * x).
    A negative's score is `low` to `high` percent of the positive's. Higher
    scores come first, ties go to the smaller vec_id. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. A shorter vector counts as ending in zeros. Of
    repeated rows one counts. Anchors without a positive or a negative give
    no row. Scores must fit a long.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.filter(f"vec_id is not null and label is not null and embedding is not null and {finite}").select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )
    anchors = materialize(rows.filter(F.col("vec_id") % anchor_every == 0).dropDuplicates(["vec_id"]))
    found = _score(rows, anchors, lambda scores, same, _: np.flatnonzero(same)[first(scores[same], positives)])
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = materialize(found.distinct().withColumn("place", place).filter(F.col("place") <= positives).drop("place"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("best"))
    asked = materialize(anchors.join(windows, "vec_id"))

    def within(scores: np.ndarray, same: np.ndarray, anchor: tuple) -> np.ndarray:
        chosen = [np.zeros(0, np.int64)]
        for positive in anchor.best:
            inside = np.flatnonzero(~same & (100 * scores >= low * positive) & (100 * scores <= high * positive))
            chosen.append(inside[first(scores[inside], k)])
        return np.unique(np.concatenate(chosen))

    pairs = best.withColumn("negative", F.lit(False)).unionByName(
        _score(rows, asked, within).withColumn("negative", F.lit(True))
    )
    keyed = pairs.rdd.map(lambda p: (pack(p.anchor_id, p.score, p.negative, p.vec_id), None))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionAndSortWithinPartitions(tasks, lambda key: hash(key[:8]))
    triples = ordered.mapPartitions(lambda part: negatives((key for key, _ in part), k, low, high))
    return vectors.sparkSession.createDataFrame(triples, _TRIPLES, verifySchema=False)
