"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a short code whose
Hamming distance follows the distance of the vectors. Codes are cut into
substrings and every substring has its own index. If two codes differ in at
most m * s + m - 1 bits, one of their m substrings differs in at most s, so
probing each index for all values within s bits finds every code in that
radius. Found vectors are then compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.llm.fitting import fit_once

PARTS, PART_BITS = 8, 8
#: Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Share of neighbours at a given distance that the search radius must cover.
COVERED = 0.98
_FLIPS = [np.flatnonzero(np.bitwise_count(np.arange(1 << PART_BITS)) == s) for s in range(PART_BITS + 1)]


@dataclass(frozen=True)
class Codes:
    """The learned code: vectors are centred, rotated and cut to signs.

    distances and radii tabulate how many bits differ at most, up to COVERED,
    between sample vectors at a distance.
    """

    centre: np.ndarray
    rotation: np.ndarray
    distances: np.ndarray
    radii: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of PARTS bytes per vector."""
        bits = (vectors - self.centre) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, PARTS * PART_BITS - bits.shape[1]))), axis=1)

    def radius(self, distance: float) -> int:
        return int(self.radii[min(np.searchsorted(self.distances, distance), len(self.radii) - 1)])


def learn_codes(vectors: np.ndarray, rounds: int = 30) -> Codes:
    """Principal directions, turned so that signs lose least (iterative quantisation)."""
    rng = np.random.default_rng(5)
    centre = vectors.mean(axis=0)
    _, _, axes = np.linalg.svd(vectors - centre, full_matrices=False)
    axes = axes[: PARTS * PART_BITS].T
    projected = (vectors - centre) @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    codes = Codes(centre, axes @ turn, np.zeros(1), np.full(1, PARTS * PART_BITS))
    own = codes.of(vectors)
    some = vectors[:300]
    gaps = np.sqrt(np.maximum((some**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * some @ vectors.T, 0.0)).ravel()
    bits = np.bitwise_count(own[:300, None] ^ own[None]).sum(axis=2).ravel()
    order = np.argsort(gaps, kind="stable")[len(some) :]  # without each vector's distance to itself
    if not len(order):
        return codes
    edges = np.unique(np.geomspace(1, len(order), 60).astype(np.int64))
    edges = np.concatenate([edges[edges >= min(100, len(order))], [len(order)]])
    starts = np.concatenate([[0], edges[:-1]])
    groups = [(gaps[order[b - 1]], np.quantile(bits[order[a:b]], COVERED)) for a, b in zip(starts, edges, strict=True) if a < b]
    distances, radii = (np.array(x) for x in zip(*groups, strict=True))
    return Codes(centre, codes.rotation, distances, np.ceil(np.maximum.accumulate(radii)))


class SubstringIndex:
    """For each substring, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.ends = [np.concatenate([[0], np.cumsum(np.bincount(codes[:, p], minlength=256))]) for p in range(PARTS)]

    def probe(self, code: np.ndarray, flips: int) -> np.ndarray:
        """Rows with a substring exactly `flips` bits from the query's."""
        found = []
        for rows, ends, value in zip(self.rows, self.ends, code, strict=True):
            near = _FLIPS[flips] ^ int(value)
            found += [rows[a:b] for a, b in zip(ends[near], ends[near + 1], strict=True) if a < b]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


@dataclass
class VectorBlock:
    """Vectors of one task with their ids."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: Codes

    @cached_property
    def index(self) -> SubstringIndex:
        return SubstringIndex(self.codes.of(self.vectors))

    def nearest(self, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest found, nearest first, ties to the smaller id."""
        met, ids, gaps = np.zeros(len(self.ids), bool), np.zeros(0, np.int64), np.zeros(0)
        pool = np.zeros(0, np.int64)
        for flips in range(PART_BITS + 1):
            radius = PARTS * flips + PARTS - 1
            new = self.index.probe(code, flips)
            new = np.unique(new[~met[new]])
            met[new] = True
            pool = np.concatenate([pool, new])
            inside = np.bitwise_count(self.index.codes[pool] ^ code).sum(axis=1) <= radius
            near, pool = pool[inside], pool[~inside]
            gap = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
            ids, gaps = np.concatenate([ids, self.ids[near]]), np.concatenate([gaps, gap])
            best = np.lexsort((ids, gaps))[:k]
            ids, gaps = ids[best], gaps[best]
            if len(ids) == k and self.codes.radius(gaps[-1]) <= radius:
                break
        return ids, gaps


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """(vec_id, embedding) of vectors that have a direction and only finite components."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        f"vec_id is not null and {finite} and exists(embedding, x -> x <> 0)"
    )
    return kept if size is None else kept.filter(F.size("embedding") == size)


def nearest_neighbours(vectors: DataFrame, query_every: int = 100, k: int = 10, sample: int = 5000) -> DataFrame:
    """The k nearest vectors of every vector whose id is divisible by `query_every`.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision; ties go to the smaller vec_id. Vectors that are null
    or zero, hold null or non-finite components, or have another length than
    most take no part. Rows with the query's own id are never its
    neighbours, and repeated rows count once. `sample` vectors train the code.

    Every block of queries meets every block of vectors, so the work grows
    with the number of queries times the number of vectors.
    """
    usable = _usable(vectors)
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kept = _usable(vectors, sizes["size"] if sizes else 0)
    rows = kept.withColumn("order", F.xxhash64("vec_id")).orderBy("order", "vec_id").limit(sample)
    codes = fit_once(rows, lambda pdf: learn_codes(np.stack(pdf["embedding"].to_numpy())))
    shared = vectors.sparkSession.sparkContext.broadcast(codes)
    total = sizes["count"] if sizes else 0
    queries = kept.filter(F.col("vec_id") % query_every == 0)
    blocks, query_blocks = 1 + total // BLOCK_VECTORS, 1 + queries.count() // BLOCK_QUERIES

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one of n blocks, once for each of the m blocks it has to meet."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
            data = np.stack(left["embedding"].to_numpy())
            # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
            copy = left.groupby(np.unique(data, axis=0, return_inverse=True)[1].reshape(-1)).cumcount().to_numpy()
            block = VectorBlock(left["vec_id"].to_numpy()[copy <= k], data[copy <= k], shared.value)
            asked, which = np.unique(np.stack(right["embedding"].to_numpy()), axis=0, return_inverse=True)
            answers = [block.nearest(q, c, k + 1) for q, c in zip(asked, shared.value.of(asked), strict=True)]
            for query_id, at in zip(right["vec_id"], which.reshape(-1), strict=True):
                ids, gaps = answers[at]
                other = ids != query_id
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[other][:k], "score": gaps[other][:k]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    left = dealt(kept, "block", blocks, "asked", query_blocks).groupBy("block", "asked")
    right = dealt(queries, "asked", query_blocks, "block", blocks).groupBy("block", "asked")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
