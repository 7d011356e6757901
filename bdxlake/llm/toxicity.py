"""Toxicity scores from a sparse logistic regression over word n-grams and skip-grams.

FTRL-proximal training keeps a learning rate per feature and an L1 penalty
that leaves most weights at exactly zero, so the model sent to the executors
holds only the features that tell toxic documents apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.llm.fitting import fit_once, held_out, labelled_sample
from bdxlake.llm.words import WordHashes, plain_words, sigmoid, slots


@dataclass(frozen=True)
class FtrlSettings:
    """How the model is trained.

    `max_rows` bounds the labelled sample. A toxic row counts `toxic_weight`
    times, since toxic rows are few.
    """

    max_rows: int = 12_000
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0
    epochs: int = 3
    toxic_weight: float = 2.5


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by feature slot, sorted by slot."""

    bits: int
    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.slots] = self.weights
        return table


def features(text: str | None, hashes: WordHashes, bits: int) -> np.ndarray:
    """Slots of a text's distinct words, neighbouring pairs and pairs with one word skipped."""
    h = hashes.of(plain_words(text))
    pairs = h[:-1] * np.uint64(3) + h[1:]
    skips = h[:-2] * np.uint64(5) + h[2:] * np.uint64(7)
    return slots(np.concatenate([h, pairs, skips]), bits)


def fit_ftrl(sample: pd.DataFrame, settings: FtrlSettings) -> SparseModel:
    """One pass per epoch over the rows in their given order."""
    s, hashes = settings, WordHashes()
    rows = [(features(t, hashes, s.bits), float(y)) for t, y in zip(sample["text"], sample["label"], strict=True)]
    size = (1 << s.bits) + 1  # the last slot is the bias, which every row has
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - s.l1, 0.0)
        return -shrunk / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    rows = [(np.append(at, size - 1), y) for at, y in rows]
    for _ in range(s.epochs):
        for at, y in rows:
            w = weights(at)
            g = (sigmoid(w.sum()) - y) * (s.toxic_weight if y else 1.0)
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / s.alpha * w
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return SparseModel(s.bits, float(w[-1]), kept, w[kept].astype(np.float32))


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings | None = None) -> SparseModel:
    """Learn from labelled documents outside the held-out fifth; without any, every score is 0.5."""
    s = settings or FtrlSettings()
    model = fit_once(labelled_sample(docs, labels, "toxic", s.max_rows), lambda rows: fit_ftrl(rows, s))
    return model or SparseModel(s.bits, 0.0, np.zeros(0, np.int64), np.zeros(0, np.float32))


def score_toxicity(docs: DataFrame, model: SparseModel, threshold: float = 0.5) -> DataFrame:
    """Score every document's whole text.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from
    `threshold` on), one row per input row. A null or empty text gets the
    score of the model's bias alone; repeated rows each get their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m, hashes = shared.value, WordHashes()
        table = m.dense()
        for texts in batches:
            yield pd.Series([sigmoid(table[features(t, hashes, m.bits)].sum() + m.bias) for t in texts], dtype="float64")

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
