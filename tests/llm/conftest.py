"""Made-up documents shared by the corpus tests."""

import random

import pytest

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me", "sol") for b in ("", "na", "ver", "lim", "dor", "sta")]


def sentence(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, marked, spaced, repeated and very long texts, null ids, and columns whose names operators use."""
    texts = [None, "", " ", "\t\n", "one", " one", "one ", "one two  three\u000b four five", "a<S>b", "é ́x 日本 Σ", "x" * 9]
    texts += ["word, and more. Words! It's <|endoftext|> 12.5 Ünder, ABC.", sentence(5000, 1), sentence(5000, 1)]
    texts += [sentence(n, n) for n in range(1, 120)]
    rows = [(k, t, k, "c", 7) for k, t in enumerate(texts)] + [(3, texts[3], 3, "c", 7), (None, "no id", 0, "c", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, form string, part int").cache()
