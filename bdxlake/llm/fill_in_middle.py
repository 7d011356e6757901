"""Fill-in-the-middle training texts: a document with its middle moved to the end.

Texts are cut between tokens, where a token is a word with the white space
before it. Finding a cut means finding the k-th byte that ends a token. The
UTF-8 bytes are viewed as 64-bit words; arithmetic on whole words marks the
ending bytes of eight at a time, `bitwise_count` counts them, a search in the
running count finds the word of the k-th mark, and dropping lower marks finds
its byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _each(byte: int) -> np.uint64:
    """The same byte in all eight places of a word."""
    return np.uint64(int.from_bytes(bytes([byte]) * 8, "little"))


_TOP, _LOW = _each(0x80), _each(0x7F)


def space_marks(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is a space or one of the bytes 9 to 13.

    Sums of two seven-bit numbers never carry into the next byte, so each
    comparison is one addition for eight bytes.
    """
    low = words & _LOW
    not_space = (low ^ _each(0x20)) + _LOW
    from_9, from_14 = low + _each(0x80 - 9), low + _each(0x80 - 14)
    return (~not_space | (from_9 & ~from_14)) & ~words & _TOP


class TokenEnds:
    """The places where the tokens of one UTF-8 text end."""

    def __init__(self, text: bytes):
        # At least one space follows, so that every word has its end.
        words = np.frombuffer(text + b" " * (8 - len(text) % 8), "<u8")
        space = space_marks(words)
        after = space >> np.uint64(8)
        after[:-1] |= space[1:] << np.uint64(56)
        self.marks = after & ~space & _TOP
        if text[-1:].isspace():
            # White space that no word follows is a token of its own.
            last = len(text) - 1
            self.marks[last // 8] |= np.uint64(0x80 << 8 * (last % 8))
        self.counts = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def after(self, k: int) -> int:
        """Bytes that the first k tokens take."""
        if k == 0:
            return 0
        word = int(np.searchsorted(self.counts, k))
        marks = int(self.marks[word])
        for _ in range(k - 1 - int(self.counts[word - 1] if word else 0)):
            marks &= marks - 1
        return 8 * word + (marks & -marks).bit_length() // 8


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of tokens, and the bytes before the earlier and the later of two drawn cuts."""
    for texts, one, other in batches:
        rows = []
        for text, a, b in zip(texts, one, other, strict=True):
            ends = TokenEnds(text)
            n = len(ends)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            rows.append((n, ends.after(low), ends.after(high)))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of `moved` percent of the documents to their end.

    Returns doc_id, n (tokens), form, prefix_chars, middle_chars and output,
    one row per input row. Of the texts moved, `suffix_first` percent have
    form 'spm' (suffix, prefix, middle), the others 'psm'; markers name each
    part. Texts that are empty or hold a marker stay as they are: form
    'plain', with null lengths. A null text counts as empty and a null doc_id
    as an empty one. Equal rows get equal results.
    """
    one, other, third, fourth = _draws(seed)
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    plain = marked | (F.col("_text") == "") | (third % 100 >= moved)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.pandas_udf(_cuts, "n long, first int, second int")
    cut = docs.select("doc_id", text.alias("_text")).withColumns(
        {"form": form, "_cut": cuts(F.col("_text").cast("binary"), one, other)}
    )

    def part(start: Column, length: Column) -> Column:
        return F.substring(F.col("_text").cast("binary"), start + 1, length).cast("string")

    first, second = F.col("_cut.first"), F.col("_cut.second")
    parts = cut.withColumns(
        {
            "_prefix": part(F.lit(0), first),
            "_middle": part(first, second - first),
            "_suffix": part(second, F.octet_length("_text") - second),
        }
    )
    prefix, suffix = (F.concat(F.lit(m), F.col(c)) for m, c in ((PREFIX, "_prefix"), (SUFFIX, "_suffix")))
    middle = F.concat(F.lit(MIDDLE), F.col("_middle"))
    moves = F.col("form") != "plain"
    return parts.select(
        "doc_id",
        F.col("_cut.n").alias("n"),
        "form",
        F.when(moves, F.char_length("_prefix")).cast("long").alias("prefix_chars"),
        F.when(moves, F.char_length("_middle")).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("_text"))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, put together again from an output and its form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
