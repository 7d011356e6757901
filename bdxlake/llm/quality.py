"""Quality scores from a factorisation machine.

Each document is a sparse vector: its hashed words, the bins its structure
statistics fall into (letter case, symbols, word variety, word length, line
length) and the bin of its stated length. The machine scores single features
and all their pairs; because a pair's weight is the product of two short
factor vectors, the sum over pairs is half the difference between the square
of the sum and the sum of squares, which takes linear time.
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

STATISTICS = 9
BINS = 24


@dataclass(frozen=True)
class MachineSettings:
    """How the machine is trained. `max_rows` bounds the labelled sample."""

    max_rows: int = 12_000
    bits: int = 16
    factors: int = 4
    rate: float = 0.05
    l2: float = 1e-5
    epochs: int = 4


@dataclass(frozen=True)
class Machine:
    """Bias, one weight and one factor vector per feature."""

    bits: int
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def statistics(raw: bytes, hashes: np.ndarray, n_chars: float | None) -> np.ndarray:
    """Shares between 0 and 1 that describe a text's make-up, and its stated length on a log scale."""
    n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = n[65:91].sum(), n[97:123].sum(), n[48:58].sum()
    spaces, lines, total = n[32] + n[9:14].sum(), n[10], max(len(raw), 1)
    symbols = n[33:127].sum() - upper - lower - digits
    words = max(len(hashes), 1)
    repeats = np.count_nonzero(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    stated = 0.0 if n_chars is None or not np.isfinite(n_chars) else np.log2(max(n_chars, 0) + 1) / 32
    return np.clip(
        [
            upper / max(upper + lower, 1),
            np.sqrt(symbols / total),
            digits / total,
            spaces / total,
            np.sqrt(lines / words),
            len(np.unique(hashes)) / words,
            repeats / words,
            (total - spaces) / words / 20,
            stated,
        ],
        0.0,
        1.0,
    )


def features(text: str | None, n_chars: float | None, hashes: WordHashes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(slots, values): each statistic's bin with value 1, and the distinct words sharing one unit of length."""
    raw = (text or "").encode("utf-8", "replace")
    h = hashes.of(plain_words(text))
    bins = np.minimum(statistics(raw, h, n_chars) * BINS, BINS - 1).astype(np.int64) + np.arange(STATISTICS) * BINS
    words = slots(h, bits) + STATISTICS * BINS
    values = np.ones(len(bins) + len(words))
    values[len(bins) :] = 1.0 / np.sqrt(max(len(words), 1))
    return np.concatenate([bins, words]), values


def machine_score(x: np.ndarray, weights: np.ndarray, factors: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
    """The machine's raw score from the rows of weights and factors that belong to `x`, and the factor sums."""
    scaled = factors * x[:, None]
    sums = scaled.sum(axis=0)
    return float(bias + weights @ x + 0.5 * (sums @ sums - (scaled * scaled).sum())), sums


def fit_machine(sample: pd.DataFrame, settings: MachineSettings) -> Machine:
    """Stochastic gradient steps with a rate per feature, over the rows in their given order."""
    s, hashes, rng = settings, WordHashes(), np.random.default_rng(17)
    size = (1 << s.bits) + STATISTICS * BINS
    w, v = np.zeros(size), rng.normal(0, 0.05, (size, s.factors))
    seen_w, seen_v, bias = np.full(size, 1e-2), np.full((size, s.factors), 1e-2), 0.0
    columns = zip(sample["text"], sample["n_chars"], sample["label"], strict=True)
    rows = [(*features(t, n, hashes, s.bits), float(y)) for t, n, y in columns]
    for _ in range(s.epochs):
        for at, x, y in rows:
            wi, vi = w[at], v[at]
            raw, sums = machine_score(x, wi, vi, bias)
            g = sigmoid(raw) - y
            gw = g * x + s.l2 * wi
            gv = g * (x[:, None] * sums - vi * (x * x)[:, None]) + s.l2 * vi
            seen_w[at] += gw * gw
            seen_v[at] += gv * gv
            w[at] = wi - s.rate * gw / np.sqrt(seen_w[at])
            v[at] = vi - s.rate * gv / np.sqrt(seen_v[at])
            bias -= s.rate * 0.1 * g
    return Machine(s.bits, bias, w.astype(np.float32), v.astype(np.float32))


def train_quality(docs: DataFrame, labels: DataFrame, settings: MachineSettings | None = None) -> Machine:
    """Learn from labelled documents outside the held-out fifth; without any, every score is 0.5."""
    s = settings or MachineSettings()
    size = (1 << s.bits) + STATISTICS * BINS
    model = fit_once(labelled_sample(docs, labels, "quality", s.max_rows), lambda rows: fit_machine(rows, s))
    return model or Machine(s.bits, 0.0, np.zeros(size, np.float32), np.zeros((size, s.factors), np.float32))


def quality_score(docs: DataFrame, model: Machine) -> F.Column:
    """Quality between 0 and 1 of each row's whole text, as a column over `text` and `n_chars`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        m, hashes = shared.value, WordHashes()
        for texts, lengths in batches:
            out = []
            for text, n in zip(texts, lengths, strict=True):
                at, x = features(text, n, hashes, m.bits)
                out.append(sigmoid(machine_score(x, m.weights[at], m.factors[at], m.bias)[0]))
            yield pd.Series(out, dtype="float64")

    return score(docs["text"], docs["n_chars"].cast("double"))


def score_quality(docs: DataFrame, model: Machine, threshold: float = 0.3) -> DataFrame:
    """Score every document's whole text.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from
    `threshold` on), one row per input row. Null texts score like empty
    ones, and a null length counts as zero.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
