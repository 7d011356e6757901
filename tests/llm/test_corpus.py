"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, vectors and pages written here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bdxlake.llm import jobs, near_duplicates, range_coder, tokens
from bdxlake.llm.contamination import find_contamination
from bdxlake.llm.language import identify_language, train_languages
from bdxlake.llm.mixing import mix_documents, mix_shares
from bdxlake.llm.neighbours import nearest_neighbours
from bdxlake.llm.quality import score_quality, train_quality
from bdxlake.llm.token_files import read_token_files, write_token_files
from bdxlake.llm.tokens import count_tokens
from bdxlake.llm.toxicity import score_toxicity, train_toxicity
from bdxlake.llm.web_archive import read_archives, write_archives

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, seed int"
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me", "sol") for b in ("", "na", "ver", "lim", "dor", "sta")]


def sentence(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, near-equal, equal, empty, null and very long texts; `seed` is a column whose name operators use."""
    base = sentence(400, 1)
    texts = [base, base, base.replace("ba ", "bo ", 1), "", None, "  \n", "One", "<|endoftext|> a  b", "é ́x 日本 Σ"]
    texts += [sentence(60, k) for k in range(2, 30)] + [sentence(30_000, 99)]
    rows = [(k, t, "en" if k % 3 else None, None if k % 7 == 0 else f"s{k % 4}", None, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).cache()


def test_near_duplicates_equal_all_pairs(docs, monkeypatch):
    prints = {}
    for r in docs.collect():
        words = (r.text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[r.doc_id] = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    want = {(d, f"{p:016x}", group[d]) for d, p in prints.items()}
    assert set(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want
    monkeypatch.setattr(near_duplicates, "TASK_FINGERPRINTS", 3)  # walks node pairs to the bottom
    assert set(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want


def test_trie_links_connect_what_all_pairs_connect():
    rng = random.Random(3)
    points = {rng.getrandbits(64) for _ in range(40)}
    for p in list(points):
        points |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(6)}
    points = np.array(sorted(points), np.uint64)
    links = near_duplicates.trie_links(points, None, 0, 0, np.full(65, 4))

    def sets(pairs):
        label = {int(p): int(p) for p in points}
        while True:
            moved = False
            for a, b in pairs:
                low = min(label[int(a)], label[int(b)])
                moved |= label[int(a)] != low or label[int(b)] != low
                label[int(a)] = label[int(b)] = low
            if not moved:
                return label

    near = [(a, b) for a in points for b in points if a < b and (int(a) ^ int(b)).bit_count() <= 4]
    assert sets(links) == sets(near)


def test_mix_meets_targets(spark, data_dir, docs):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    shares = mix_shares(table)
    rows = shares.collect()
    assert len(rows) == table.count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    sources = shares.join(table.select("doc_id", "source"), "doc_id").groupBy("source")
    for s in sources.agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size")).collect():
        assert abs(s.taken - s.target) <= 0.05 * s.target
        assert s.target <= 2 * s.size
    assert sorted(map(tuple, mix_shares(table).collect())) == sorted(map(tuple, rows))


def test_mixed_texts_hold_the_words_taken(docs):
    taken = {r.doc_id: r.taken for r in mix_shares(docs).collect()}
    clashing = {name: F.col("seed") for name in ("size", "content", "copy", "row", "spans", "pieces", "words", "block")}
    mixed = mix_documents(docs.withColumns(clashing))
    assert mixed.columns == docs.columns + list(clashing)
    assert mixed.filter("content <> seed or copy <> seed or pieces <> seed or row <> seed").count() == 0
    assert {r.doc_id: len(r.text.encode().split()) for r in mixed.collect()} == {d: n for d, n in taken.items() if n}


def test_mix_sends_no_blocks_to_every_task(docs):
    plan = mix_shares(docs)._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [line for line in plan if "Join" in line and "block#" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]


def test_token_files_round_trip(docs):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    want, start = set(), 0
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.add((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = write_token_files(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER), 2)
    assert set(map(tuple, read_token_files(files).collect())) == want


def test_texts_encoded_together_equal_the_library(monkeypatch):
    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    # Made up for the test: accents, runs of marks, a special token's text and white space of all kinds.
    texts = ["", "Éléments, naïve$$$ naïve", "\n", "a's b'. <|endoftext|> x<|endoftext|>", " Straße\t12 \n\nÿ!!", "e\u0301 日本 語", ""]
    want = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for together in (1, 30, 4_000_000):
        monkeypatch.setattr(tokens, "TOGETHER", together)
        assert [ids.tolist() for ids in tokens.WordIds(path).encode_each(texts, 2)] == want


def test_accented_words_with_marks_go_straight_to_the_model(monkeypatch):
    encoder = tokens.WordIds(jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    slow, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: slow.extend(words) or encode(words))
    encoder.encode("Éléments naïve$$$ Straße, Where&&&")
    assert sorted(slow) == ["$$$", "&&&", ","]


def test_words_that_differ_in_case_or_marks_are_looked_up_once(monkeypatch):
    encoder = tokens.WordIds(jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    looked_up, of_words = [], encoder._of_words
    monkeypatch.setattr(encoder, "_of_words", lambda words: looked_up.extend(words) or of_words(words))
    list(encoder.encode_each(["Where where, WHERE!! where.", "École, école!!"], 2))
    assert sorted(looked_up) == ["", "!!", ",", ".", "where", "école"]


@pytest.mark.parametrize("ids", [[], [7], [5] * 9000, list(range(6000)), [1, 2, 3, 4] * 3000])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_range_coder_takes_the_largest_ids():
    ids = np.array([2**32 - 1, 0, 5_000_000, 2**32 - 1] * 700, np.uint32)
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_damaged_block_is_noticed():
    data = bytearray(range_coder.encode(np.arange(3000, dtype=np.uint32) % 700))
    data[-900] ^= 255
    with pytest.raises(range_coder.ChecksumError):
        range_coder.decode(bytes(data))


def test_token_counts_equal_the_library(docs):
    path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in count_tokens(docs, path).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 4096)


def test_archives_give_back_every_page(spark):
    pages = [(1, "u\nv", "<p>é</p>"), (2, None, None), (3, "w", ""), (4, "x", "<p>é</p>"), (5, "y", "z" * 2_000_000), (6, "", "q"), (-7, "n", "r")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), jobs.CAPTURED)
    last = {(html or ""): page for page, _, html in pages}
    want = set()
    for page, _, html in pages:
        raw, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        kind = "response" if page == original else "revisit"
        want.add((page, len(raw), digest, kind, None if page == original else original))
    assert set(map(tuple, read_archives(index).collect())) == want
    assert set(map(tuple, read_archives(index.filter("page_id = 4")).collect())) == {w for w in want if w[0] == 4}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32))
    vectors = {k: (centres[k % 20] + rng.normal(size=32) * (0.1 + k % 3)).tolist() for k in range(1500)}
    odd = {2000: None, 2001: [0.0] * 32, 2002: [float("nan")] * 32, 2003: [1.0], 2100: vectors[0], 2101: vectors[0]}
    frame = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    good = vectors | {2100: vectors[0], 2101: vectors[0]}
    ids, matrix = np.array(list(good)), np.array(list(good.values()))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(frame).collect()}
    hits, queries = 0, [k for k in good if k % 100 == 0]
    assert len(found) == 10 * len(queries)
    for q in queries:
        gaps = np.sqrt(((matrix - good[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, gaps)) if ids[i] != q][:10]
        hits += len({int(ids[i]) for i in best} & {found[q, k][0] for k in range(1, 11)})
    assert hits >= 0.9 * len(found)
    assert found[0, 1] == (2100, 0.0)
    assert found[0, 2] == (2101, 0.0)


def test_contamination_tolerates_changed_words(spark, docs):
    passage = [f"word{k}" for k in range(30)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    changed = [w if k % 6 else "other" for k, w in enumerate(passage)]
    half = [w if k % 2 else "other" for k, w in enumerate(passage)]
    texts = [(100, changed), (101, half), (102, passage[:10]), (103, [w.upper() + "," for w in passage])]
    rows = [(d, f"{sentence(50, d)} {' '.join(t)} {sentence(50, d + 9)}") for d, t in texts]
    planted = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    assert {(r.doc_id, r.item_id) for r in find_contamination(planted, items).collect()} == {(100, 1), (103, 1)}


def _auc(scored, labels, label):
    rows = scored.filter("held_out").join(labels.filter(f"{label} is not null"), "doc_id").select("score", label).collect()
    ones, zeros = ([r.score for r in rows if r[1] == k] for k in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    assert _auc(score_toxicity(table, train_toxicity(table, labels)), labels, "toxic") > 0.95
    assert _auc(score_quality(table, train_quality(table, labels)), labels, "quality") > 0.97
    named = identify_language(table, train_languages(table)).join(table.select("doc_id", "lang"), "doc_id")
    held = named.filter("held_out and lang is not null and lang_pred <> 'und'")
    assert held.filter("lang = lang_pred").count() > 0.98 * held.count()


def test_scores_of_odd_rows(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).withColumn("quality", F.col("toxic"))
    for scored in (score_toxicity(docs, train_toxicity(docs, labels)), score_quality(docs, train_quality(docs, labels))):
        rows = scored.collect()
        assert len(rows) == docs.count()
        assert all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, train_languages(docs)).collect()}
    assert [found[k] for k in (0, 3, 4, 5)] == ["en", "und", "und", "und"]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_duplicates.near_duplicates(none),
        score_toxicity(none, train_toxicity(none, labels)),
        score_quality(none, train_quality(none, labels)),
        identify_language(none, train_languages(none)),
        mix_shares(none),
        mix_documents(none),
        read_token_files(write_token_files(none, jobs.tokenizer_file(jobs.WORD_TOKENIZER), 2)),
        count_tokens(none, jobs.tokenizer_file(jobs.PIECE_MODEL)),
        read_archives(write_archives(pages, jobs.CAPTURED)),
        nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")),
        find_contamination(none, items),
        find_contamination(docs, items),
    ]
    assert [r.count() for r in results] == [0] * len(results)
