"""Token ids and token counts of whole texts, each distinct word encoded once.

Both tokenizers here never join characters across a space, so a text's tokens
are those of its words in order. Each wrapper checks that on its vocabulary
or settings and otherwise encodes texts whole.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words remembered at a time; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000
#: Characters of texts that are encoded together; a longer text is encoded alone, as a whole.
TOGETHER = 4_000_000

SPACE = "▁"  # how SentencePiece writes a space
_RUN = re.compile(f"{SPACE}+[^{SPACE}]*")

_ACCENTED = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
#: Latin letters, and the marks after them.
_LETTERS = re.compile(f"([A-Za-z{''.join(_ACCENTED)}]+)([{re.escape(string.punctuation)}]*)")
_PARTS = f"^(?P<letters>[A-Za-z{''.join(_ACCENTED)}]+)(?P<marks>[{re.escape(string.punctuation)}]*)$"
#: Byte-level models write bytes that don't print as the characters from 256 on.
_PRINTABLE = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


def _joined(ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of the words that `order` numbers, length of each); `ids` holds every distinct word's, one after another."""
    taken = lengths[order]
    after = np.cumsum(taken)
    first = np.cumsum(lengths) - lengths
    return ids[np.repeat(first[order] - after + taken, taken) + np.arange(taken.sum())], taken


class WordIds(dict):
    """Word to its token ids, as little-endian unsigned 32-bit bytes, for a `tokenizers` file.

    When the memory is full, words start anew and `older` keeps the last
    generation, from which words that still occur are taken over.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        one = [self._encode([t])[0] for t in ("a", "b", " ", "a b", "a\nb")]
        self.by_word = one[2] == b"" and one[3] == one[4] == one[0] + one[1]
        # Letters go straight to the model if neither case nor marks after them matter to it.
        tried = ["a", "the", "Where", "UNDERSTANDING", "qzxv", "internationally", "Éléments", *_ACCENTED]
        marks = ["", *string.punctuation, "$$$", ".&&&"]
        apart = [self._of_letters(w.lower()) + self._encode([e])[0] for w in tried for e in marks]
        self.plain = self.by_word and apart == self._encode([w + e for w in tried for e in marks])

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _of_letters(self, word: str) -> bytes:
        """The ids of a lower-case word; the model reads its bytes as printable characters."""
        text = word if word.isascii() else word.encode().decode("latin-1").translate(_PRINTABLE)
        ids = [t.id for t in self.model.tokenize(text)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> None:
        odd = []
        for w in words:
            if w in self.older:
                self[w] = self.older[w]
            elif self.plain and (parts := _LETTERS.fullmatch(w)):
                letters, marks = parts[1].lower(), parts[2]
                if letters not in self:
                    self[letters] = self.older.get(letters) or self._of_letters(letters)
                self[w] = self[letters] + self._mark(marks) if marks else self[letters]
            else:
                odd.append(w)
        self.update(zip(odd, self._encode(odd), strict=True))

    def _mark(self, mark: str) -> bytes:
        if mark not in self:
            self[mark] = self._encode([mark])[0]
        return self[mark]

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode([text])[0]
        return b"".join(self._of_words(text.replace("\n", " ").split(" ")))

    def _of_words(self, words: list[str]) -> Iterator[bytes]:
        if new := {w for w in words if w not in self}:
            if len(self) + len(new) > REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
                new = set(words)
            self._learn(list(new))
        return map(self.__getitem__, words)

    def encode_each(self, texts: Sequence[str], end_id: int) -> Iterator[np.ndarray]:
        """The ids of every whole text in turn, with `end_id` after them.

        Texts are taken together up to `TOGETHER` characters, so that Python
        looks up each of their distinct words once; numpy does the rest.
        """
        held: list[str] = []
        size = 0
        for text in texts:
            if held and size + len(text) > TOGETHER:
                yield from self._encode_together(held, end_id)
                held, size = [], 0
            held.append(text)
            size += len(text)
        if held:
            yield from self._encode_together(held, end_id)

    def _encode_together(self, texts: list[str], end_id: int) -> Iterator[np.ndarray]:
        if not self.by_word:
            end = np.array([end_id], "<u4")
            yield from (np.concatenate([np.frombuffer(ids, "<u4"), end]) for ids in self._encode(texts))
            return
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids, lengths = self._of_column(words.dictionary)
        # The end id counts as one more word, which follows the last of each text.
        ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        found, taken = _joined(ids, lengths, np.insert(words.indices.to_numpy(), ends, len(lengths) - 1))
        bounds = [0, *np.cumsum(taken)[ends + np.arange(len(ends))].tolist()]
        yield from (found[a:b] for a, b in pairwise(bounds))


    def _of_column(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, length of each).

        Many words differ only in case or in the marks after them, so letters
        and marks are taken apart and looked up once each.
        """
        columns = [words]
        if self.plain:
            parts = pc.extract_regex(words, _PARTS)
            letters, marks = pc.struct_field(parts, "letters"), pc.struct_field(parts, "marks")
            columns = [pc.coalesce(pc.utf8_lower(letters), words), pc.fill_null(marks, "")]
        known: list[bytes] = []
        order = np.empty((len(words), len(columns)), np.int64)
        for k, column in enumerate(columns):
            distinct = column.dictionary_encode()
            order[:, k] = distinct.indices.to_numpy() + len(known)
            known += self._of_words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, taken = _joined(np.frombuffer(b"".join(known), "<u4"), lengths, order.ravel())
        return ids, taken.reshape(order.shape).sum(axis=1)


class WordCounts(dict):
    """Word to its number of tokens for a SentencePiece model.

    `whole` holds the words proven to be one token each; every other word is
    encoded when it first occurs.
    """

    def __init__(self, path: str, whole: frozenset[str] | None):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.whole = whole
        self._start()

    def _start(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.whole or (), 1))
        self[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))  # a lone space at the end

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self._start()
        n = self[word] = len(self.model.encode(word))
        return n

    def count(self, text: str) -> int:
        if self.whole is None:
            return len(self.model.encode(text))
        if not text:
            return 0
        plain = text.replace(SPACE, " ")
        if "  " in plain or plain[0] == " " or plain[-1] == " ":
            # Runs of spaces can merge, with each other and with the word that follows them.
            runs = _RUN.findall(SPACE + plain.replace(" ", SPACE))
            return sum(map(self.__getitem__, [r[1:].replace(SPACE, " ") for r in runs]))
        return sum(map(self.__getitem__, plain.split(" ")))


def single_token_words(path: str) -> frozenset[str] | None:
    """Words of the vocabulary that, standing alone, encode as exactly one token.

    None if words cannot be counted apart: when a piece spans the end of one
    word and the start of the next, or the model rewrites text first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    spans = any(SPACE in p.lstrip(SPACE) for p in pieces)
    as_written = model.encode("a  Åﬁ", out_type=str)
    if spans or "".join(as_written).replace(SPACE, " ") != " a  Åﬁ" and not _bytes_only(model, as_written):
        return None
    words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and SPACE not in p[1:]]
    return frozenset(w for w, ids in zip(words, model.encode(words, num_threads=1), strict=True) if len(ids) == 1)


def _bytes_only(model: sentencepiece.SentencePieceProcessor, pieces: list[str]) -> bool:
    """True if the pieces differ from the text only by byte tokens for characters outside the vocabulary."""
    return model.decode(pieces) == "a  Åﬁ"


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One memory of words per Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordIds(path)


@lru_cache(maxsize=2)
def word_counts(path: str, whole: frozenset[str] | None) -> WordCounts:
    """One memory of words per Python worker, kept from task to task."""
    return WordCounts(path, whole)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document's whole text under a SentencePiece model.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    `limit` tokens), one row per input row. A null text counts as empty: no
    bytes, no tokens. `model_path` must be readable on every executor.
    """
    whole = docs.sparkSession.sparkContext.broadcast(single_token_words(model_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = word_counts(model_path, whole.value)
        for texts in batches:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
