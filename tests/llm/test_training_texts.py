"""Fill-in-the-middle texts and packed sequences against plain Python, on made-up documents."""

import hashlib
import os
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bdxlake.llm import jobs, tokens
from bdxlake.llm.contamination import find_contamination
from bdxlake.llm.fill_in_middle import TokenEnds, fill_in_middle, restored
from bdxlake.llm.mixing import mix_documents, mix_shares
from bdxlake.llm.packing import Places, pack_documents, plan

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_token_ends_equal_a_pattern():
    rng = np.random.default_rng(1)
    # Bytes beside the white space ones, and those that differ from them in the top bit only.
    letters = [*"\x08\t\n\x0b\x0c\r\x0e\x1f !a", "\x85", "\xa0", "é", "日", "\U0001f600"]
    for n in (*range(30), 400):
        for _ in range(20):
            text = "".join(rng.choice(letters, n))
            ends = TokenEnds(text.encode())
            want = [0, *np.cumsum([len(t.encode()) for t in TOKEN.findall(text)])]
            assert [ends.after(k) for k in range(len(ends) + 1)] == want


def moved_by_hand(doc_id, text):
    found = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, third, fourth = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    low, high = sorted((one % (len(found) + 1), other % (len(found) + 1)))
    prefix, middle, suffix = ("".join(found[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or "<S>" in text or third % 100 >= 50:
        return doc_id, len(found), "plain", None, None, text or ""
    if fourth % 100 < 80:
        return doc_id, len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(odd_docs):
    result = fill_in_middle(odd_docs)
    key = lambda row: tuple(map(str, row))
    want = sorted((moved_by_hand(r.doc_id, r.text) for r in odd_docs.collect()), key=key)
    assert sorted(map(tuple, result.collect()), key=key) == want
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    back = result.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(key, back)) == sorted(key((r.doc_id, r.text or "")) for r in odd_docs.collect())


@pytest.mark.parametrize("remembered", [400_000, 50])
def test_word_ids_equal_the_library(odd_docs, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    encoder, library = tokens.WordIds(path), Tokenizer.from_file(path)
    for row in odd_docs.collect() * 2:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert encoder.encode(row.text or "") == np.array(ids, "<u4").tobytes()


def test_packed_sequences_hold_every_document(odd_docs):
    size, path = 256, jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    rows = pack_documents(odd_docs, path, end_id=0, size=size).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    library = Tokenizer.from_file(path)
    want = defaultdict(list)
    for r in odd_docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, start in enumerate(range(0, len(ids), size)):
            piece = ids[start : start + size]
            want[r.doc_id].append((k, start, len(piece), piece.tobytes()))
    assert {d: sorted(p) for d, p in documents.items()} == {d: sorted(p) for d, p in want.items()}
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / size + 1


def fewest(lengths, size):
    """Fewest sequences for a few pieces, by trying everything."""
    best = len(lengths)

    def place(k, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if k == len(lengths):
            best = len(gaps)
            return
        for g in {g: i for i, g in enumerate(gaps) if g >= lengths[k]}.values():
            place(k + 1, [*gaps[:g], gaps[g] - lengths[k], *gaps[g + 1 :]])
        place(k + 1, [*gaps, size - lengths[k]])

    place(0, [])
    return best


def test_plans_place_every_piece_and_are_near_the_fewest():
    rng = np.random.default_rng(2)
    more = 0
    for _ in range(150):
        size = int(rng.integers(5, 40))
        lengths = np.sort(rng.integers(1, size + 1, rng.integers(0, 10)))[::-1]
        fillings = plan(np.bincount(lengths, minlength=size + 1))
        used = np.zeros(size + 1, int)
        for filling, times in fillings:
            assert sum(length * n for length, n in filling.items()) <= size
            for length, n in filling.items():
                used[length] += n * times
        assert (used == np.bincount(lengths, minlength=size + 1)).all()
        more += sum(times for _, times in fillings) - fewest(list(lengths), size)
    assert more <= 5


def test_two_short_pieces_replace_one():
    # Greedy filling gives 6 + 3; 6 + 2 + 2 fills the sequence.
    assert plan(np.bincount([6, 3, 2, 2], minlength=11))[0] == ({6: 1, 2: 2}, 1)


def test_many_equal_lengths_share_a_filling():
    counts = np.zeros(2049, int)
    counts[700] = 3_000_000
    fillings = plan(counts)
    assert fillings == [({700: 2}, 1_500_000)]
    sequence, offset = Places(fillings).of(np.array([700, 700, 700]), np.array([0, 1, 2_999_999]))
    assert (sequence.tolist(), offset.tolist()) == ([0, 0, 1_499_999], [0, 700, 700])


def test_every_change_of_a_fifth_of_the_words_is_found(spark):
    items, rows = [], []
    for n in range(1, 16):
        words = [f"w{n}x{k}" for k in range(n)]
        items.append((n, " ".join(words)))
        for changed in combinations(range(n), n // 5 if n >= 7 else 0):
            text = " ".join("other" if k in changed else w for k, w in enumerate(words))
            rows.append((1000 * len(rows) + n, f"before it {text} after it"))
    # One word too many changed.
    rows += [(1000 * len(rows) + 500, "w15x0 w15x1 w15x2 w15x3 a b c d w15x8 w15x9 w15x10 w15x11 w15x12 w15x13 w15x14")]
    rows += [(1000 * len(rows) + 501, "w6x0 w6x1 w6x2 w6x3 w6x4 other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, d % 1000) for d, _ in rows if d % 1000 < 500}


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": 40, "b": 130, "c": 200, "d": 1, "e": 30_000, None: 900}
    rows = [(None if s == "b" else k, " ".join(f"{s}{i}" for i in range(n)), s) for k, (s, n) in enumerate(sizes.items())]
    rows += [(None, "no id here", "e"), (4, rows[4][1], "e"), (9, None, "a"), (10, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {}
    for r in mix_shares(docs).collect():
        source = next((s for s, n in sizes.items() if r.source_size == n), "e")
        size, _, target = taken.get(source, (0, 0, 0.0))
        taken[source] = (size + r.taken, r.source_size, r.target)
    for source, (words, size, target) in taken.items():
        assert abs(words - target) <= max(1, 0.05 * target), (source, words, size, target)
    mixed = mix_documents(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(words for words, _, _ in taken.values())
    assert any(r.doc_id is None for r in mixed)


def test_empty_tables_stay_empty(odd_docs):
    none = odd_docs.limit(0)
    assert fill_in_middle(none).count() == 0
    assert pack_documents(none, jobs.tokenizer_file(jobs.WORD_TOKENIZER)).count() == 0


def test_fewest_documents_need_no_more_than_their_tokens(spark, data_dir):
    packed = jobs.packed_documents(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 2048 + 1
