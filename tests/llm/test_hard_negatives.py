"""Hard negatives against brute force, on made-up vectors."""

import math

import numpy as np
import pytest

from bdxlake.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def by_hand(rows, every, positives, k):
    good = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            good[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = set()
    for a, (vector, label) in good.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, (v, lab) in good.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:k]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("rows_at_a_time", [50, 100_000])
def test_equal_to_brute_force(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(hn, "BLOCK_ROWS", rows_at_a_time)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * 0.7).tolist(), int(k % 6 if k % 5 else k % 4), "x") for k in range(700)]
    same = rows[50][1]
    rows += [(k, same, k % 3, "x") for k in range(700, 800)]  # a vector that many share
    rows += [(k, [0.0] * 8, k % 3, "x") for k in range(800, 830)]  # scores of zero
    rows += [(900, None, 1, "x"), (901, [1.0] * 8, None, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [None] * 8, 1, "x")]
    rows += [(904, [], 1, "x"), (905, [2.0], 2, "x"), (None, [1.0] * 8, 1, "x"), (-50, [1.0] * 8, 1, "x"), rows[50], rows[3]]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.hard_negatives(frame, anchor_every=50, positives=4, k=7).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = by_hand(rows, 50, 4, 7)
    assert len(found) == len(want)
    assert set(map(tuple, found)) == want


def test_large_components_stay_exact():
    a = np.array([[2**30 + 1, 3], [5, -7]], np.int64)
    assert hn.products(a, a).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in a] for r in a]


def test_keys_sort_by_anchor_score_kind_and_id():
    rows = [(-5, 3, False, 1), (0, 9, True, -2), (0, 4, False, 8), (0, 4, True, 3), (0, 4, True, 7), (0, -4, True, 1), (6, 0, False, 2)]
    keys = [hn.pack(*r) for r in rows]
    assert keys == sorted(keys)
    assert [hn.unpack(k) for k in keys] == rows


def test_empty_table_gives_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
