"""Code lengths of context trees against a plain reading of the method, and many languages at once. All texts are made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from bdxlake.llm.language import ORDER, code_lengths, fit_trees


def _plain_length(texts, text):
    """Bits of `text` by prediction by partial matching with escapes of method C, looked up byte by byte."""
    seen = defaultdict(Counter)
    for t in texts:
        b = t.encode()
        for i, symbol in enumerate(b):
            before = [None] * ORDER + list(b[:i])
            for order in range(ORDER + 1):
                seen[tuple(before[len(before) - order:])][symbol] += 1
    total, b = 0.0, text.encode()
    for i, symbol in enumerate(b):
        before = [None] * ORDER + list(b[:i])
        for order in range(ORDER, -1, -1):
            context = seen.get(tuple(before[len(before) - order:]))
            if context is None:
                continue
            n, kinds = sum(context.values()), len(context)
            if symbol in context:
                total -= math.log2(context[symbol] / (n + kinds))
                break
            total -= math.log2(kinds / (n + kinds))
        else:
            total += 8.0
    return total


def test_code_lengths_equal_a_plain_reading():
    groups = {"a": ["the cat sat", "a hat", ""], "b": ["le chat est là", "un château"]}
    rows = pd.DataFrame([(k, t) for k, g in groups.items() for t in g], columns=["label", "text"])
    trees = fit_trees(rows, 10_000)
    for text in ["the chat", "la", "", "t", "château", "cat cat cat sat", "un hat"]:
        assert code_lengths(text, trees) == pytest.approx([_plain_length(g, text) for g in groups.values()], abs=1e-3)


def test_a_hundred_languages_stay_small():
    rng = random.Random(7)

    def words(alphabet, n):
        return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n)]

    # Every language has its own words, from one of ten scripts.
    lexicons = {f"l{i:02}": words([chr(0x100 * (i % 10 + 1) + j) for j in range(30)], 200) for i in range(100)}

    def text(language, n):
        return " ".join(rng.choices(lexicons[language], k=n))

    rows = pd.DataFrame([(k, text(k, 100)) for k in lexicons for _ in range(20)], columns=["label", "text"])
    trees = fit_trees(rows, 16_384)
    held = sum(v.nbytes for v in vars(trees).values() if isinstance(v, np.ndarray))
    assert held < 50e6
    found = [trees.languages[code_lengths(text(k, 40), trees).argmin()] == k for k in lexicons]
    assert sum(found) >= 95
