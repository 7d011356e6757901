"""Language identification by prediction by partial matching (PPM).

Each language has a context tree of bytes, as deep as its statistics bear. A
byte costs the bits of its probability after the longest known context, plus
the bits of every escape on the way there. The trees are frozen after
training, so every cost is fixed and can be tabulated once; a text's language
is the one whose tree encodes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.llm.fitting import fit_once, held_out, labelled_sample

UNKNOWN = "und"
ORDER = 3
#: Bytes scored at a time, which bounds the memory a very long text takes.
CHUNK = 1 << 20


@dataclass(frozen=True)
class ContextTrees:
    """Tabulated code lengths of the symbols that some language has after a context.

    classes: byte to symbol (0: never seen in training). node: the longest
    kept context for each three preceding symbols. row[node * symbols +
    symbol]: where `bits` has the symbol's code length in each language, or
    -1 if none has it there; it then costs the node's `escape` and its code
    length after the `shorter` context. The root has every symbol.
    """

    languages: list[str]
    classes: np.ndarray
    node: np.ndarray
    row: np.ndarray
    bits: np.ndarray
    escape: np.ndarray
    shorter: np.ndarray
    symbols: int


def _grams(texts: list[str], classes: np.ndarray, a: int) -> np.ndarray:
    """Keys of every byte with its ORDER predecessors; each text starts after zeros."""
    pad = np.zeros(ORDER, np.int64)
    s = np.concatenate([x for t in texts for x in (pad, classes[np.frombuffer(t.encode("utf-8", "replace"), np.uint8)])])
    key = s[ORDER:].copy()
    for back in range(1, ORDER + 1):
        key += s[ORDER - back : len(s) - back] * a**back
    return key[s[ORDER:] > 0]


def fit_trees(sample: pd.DataFrame, max_contexts: int) -> ContextTrees:
    """Count contexts of up to ORDER bytes in each language and tabulate PPM code lengths.

    An escape is as likely as a new symbol has been in that context (method
    C). At most `max_contexts` contexts are kept, the most frequent first.
    """
    groups = {k: [t or "" for t in g] for k, g in sample.groupby("label", sort=True)["text"]}
    languages = list(groups)
    seen = np.zeros(256, bool)
    for texts in groups.values():
        for t in texts:
            seen[np.frombuffer(t.encode("utf-8", "replace"), np.uint8)] = True
    classes = np.where(seen, np.cumsum(seen), 0).astype(np.int64)
    a, n_lang = int(seen.sum()) + 1, len(languages)

    counts = []  # per language: distinct grams and how often each occurs
    for texts in groups.values():
        counts.append(np.unique(_grams(texts, classes, a), return_counts=True))

    # Contexts of each order, most frequent ones first to stay within the bound.
    kept: list[np.ndarray] = [np.zeros(1, np.int64)]
    left = max_contexts - 1
    for order in range(1, ORDER + 1):
        held = [(k // a % a**order, c) for k, c in counts]
        ctx, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        total = np.bincount(at, np.concatenate([c for _, c in held]), len(ctx))
        best = np.sort(np.argsort(-total, kind="stable")[: max(left, 0)])
        kept.append(ctx[best])
        left -= len(best)

    node = np.zeros(a**ORDER, np.int32)
    history = np.arange(a**ORDER)
    row = np.full(sum(map(len, kept)) * a, -1, np.int32)
    bits, escapes, shorter = np.zeros((0, n_lang), np.float32), [], []
    first = 0
    for order, ctx in enumerate(kept):
        if not len(ctx):
            continue
        held = []  # per language: symbols after kept contexts, and how often
        for k, c in counts:
            context = k // a % a**order
            i = np.minimum(np.searchsorted(ctx, context), len(ctx) - 1)
            ok = ctx[i] == context
            pair, at = np.unique(i[ok] * a + k[ok] % a, return_inverse=True)
            held.append((pair, np.bincount(at, c[ok], len(pair))))
        pairs = np.unique(np.concatenate([p for p, _ in held] + ([] if order else [np.arange(a)])))
        own = np.zeros((len(pairs), n_lang))
        for lang, (pair, count) in enumerate(held):
            own[np.searchsorted(pairs, pair), lang] = count
        at, symbol = pairs // a, pairs % a
        starts = np.searchsorted(at, np.arange(len(ctx)))
        n, kinds = np.add.reduceat(own, starts), np.add.reduceat((own > 0).astype(float), starts)
        # The context one byte shorter, or the longest that was kept, has all symbols that this one has.
        parent = node[ctx % a ** (order - 1)] if order else np.zeros(1, np.int32)
        above = bits[row[parent[at].astype(np.int64) * a + symbol]] if order else np.log2(256.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = -np.log2(own / (n + kinds)[at])
            escape = np.where(n > 0, -np.log2(kinds / (n + kinds)), 0.0)
        row[first * a + pairs] = len(bits) + np.arange(len(pairs))
        bits = np.concatenate([bits, np.where(own > 0, hit, escape[at] + above).astype(np.float32)])
        escapes.append(escape.astype(np.float32))
        shorter.append(parent)
        if order:
            recent = history % a**order
            i = np.minimum(np.searchsorted(ctx, recent), len(ctx) - 1)
            node = np.where(ctx[i] == recent, first + i, node).astype(np.int32)
        first += len(ctx)
    return ContextTrees(
        [str(x) for x in languages], classes, node, row, bits, np.concatenate(escapes), np.concatenate(shorter), a
    )


def code_lengths(text: str, trees: ContextTrees) -> np.ndarray:
    """Bits each language's tree needs for the whole text."""
    a = trees.symbols
    s = np.concatenate([np.zeros(ORDER, np.int64), trees.classes[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]])
    total = np.zeros(len(trees.languages))
    for start in range(ORDER, len(s), CHUNK):
        end = min(start + CHUNK, len(s))
        recent = s[start - 1 : end - 1] + s[start - 2 : end - 2] * a + s[start - 3 : end - 3] * (a * a)
        at, symbol = trees.node[recent].astype(np.int64), s[start:end]
        while len(at):
            row = trees.row[at * a + symbol]
            new = row < 0
            total += trees.bits[row[~new]].sum(axis=0, dtype=np.float64)
            at, symbol = at[new], symbol[new]
            total += trees.escape[at].sum(axis=0, dtype=np.float64)
            at = trees.shorter[at].astype(np.int64)
    return total


def train_languages(docs: DataFrame, max_rows_per_language: int = 1500, max_contexts: int = 16_384) -> ContextTrees | None:
    """Learn one tree per language from documents outside the held-out fifth; None if no document names one."""
    named = docs.select("doc_id", "lang")
    sample = labelled_sample(docs, named, "lang", max_rows_per_language, per_label=True)
    return fit_once(sample, lambda rows: fit_trees(rows, max_contexts))


def identify_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Name the language of every document's whole text.

    Returns doc_id, held_out, lang_pred and score, one row per input row. A
    text that is null or has no letter is `und` with score 0, as is every
    text when there are no trees. The score is the language's posterior
    probability under equal priors; equal lengths go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        t = shared.value
        for texts in batches:
            names, scores = [], []
            for text in texts:
                if t is None or text is None or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                bits = code_lengths(text, t)
                best = int(bits.argmin())
                names.append(t.languages[best])
                scores.append(float(1.0 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
