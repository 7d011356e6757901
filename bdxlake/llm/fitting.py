"""Fitting a small model once, in one task, on a bounded sample of labelled rows.

The sample's size is a parameter, so the task's input does not grow with the
corpus. The rows taken are those whose hashed id is smallest, and they reach
the learner in that order, so a refit on the same rows gives the same model.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLD_OUT_FOLDS = 5


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of documents, chosen by the CRC-32 of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HOLD_OUT_FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, per_label: bool = False
) -> DataFrame:
    """(text, n_chars, label, order) of at most `max_rows` labelled rows, or of that many per label.

    Only ids and labels are ranked; texts are read for the chosen ids alone.
    Held-out rows, rows without a label and unknown ids are left out.
    """
    key = F.xxhash64("doc_id")
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).alias("label"), key.alias("order")
    )
    if per_label:
        # Only rows whose hash is small enough to be among the first are ranked, about twice as many as wanted.
        # The counts have a row per label, of which a model can only have few.
        counts = known.groupBy("label").agg(F.count("*").alias("rows"))
        place = F.col("order") / 2.0**64 + 0.5
        known = known.join(F.broadcast(counts), "label").filter(place * F.col("rows") <= 2.0 * max_rows + 50).drop("rows")
        rank = F.row_number().over(Window.partitionBy("label").orderBy("order", "doc_id"))
        chosen = known.withColumn("rank", rank).filter(F.col("rank") <= max_rows)
        chosen = chosen.select("doc_id", "label", "order")
    else:
        chosen = known.orderBy("order", "doc_id").limit(max_rows)
    texts = docs.select(F.col("doc_id").alias("id"), "text", "n_chars")
    # The chosen ids are bounded by max_rows.
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("doc_id")).select("text", "n_chars", "label", "order")


def fit_once(sample: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object:
    """Run `fit` over the whole bounded sample in one executor task and return the model it makes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            yield pd.DataFrame({"model": [pickle.dumps(fit(pd.concat(parts, ignore_index=True)), protocol=5)]})

    ordered = sample.repartition(1).sortWithinPartitions("order")
    rows = ordered.mapInPandas(run, "model binary").collect()
    return pickle.loads(rows[0]["model"]) if rows else None
