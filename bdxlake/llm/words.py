"""Word hashing shared by the text classifiers."""

from __future__ import annotations

import string

import numpy as np
import xxhash

#: Distinct words remembered at a time; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000

_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class WordHashes(dict):
    """Word to 64-bit hash, each distinct word hashed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text without ASCII punctuation; none for a missing text."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACED).split()


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Distinct table positions, below 2**bits, of hashed features."""
    return np.unique((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0))))
