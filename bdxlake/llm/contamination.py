"""Finding benchmark passages in training documents, with words changed or not.

Spaced seeds hash a few words at fixed distances and ignore those between
them, so a changed word that falls in a gap does no harm. Seeds of benchmark
items and documents meet in a join; around every hit the two texts are laid
side by side and compared word by word. Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.session import materialize

#: Which words of a window are hashed, by distance from its first. However a fifth of the words of an item or
#: window of EXACT_BELOW words or more is changed, one of these still fits somewhere.
SEEDS = ((0, 1, 2, 5, 6), (0, 2, 3, 5, 7), (0, 1, 2, 3))
#: Items of fewer words must occur word for word; those shorter than every seed are hashed whole.
EXACT_BELOW = 7
#: Words compared at a time, or the whole item if it is shorter, and how many of them must agree.
WINDOW, AGREEMENT = 15, 0.8
#: Largest tables, in rows, that are sent whole to every executor; larger ones are joined by shuffle.
BROADCAST_SEEDS, BROADCAST_IDS = 1_000_000, 1_000_000


def word_hashes(text: str = "text") -> Column:
    """Hashes of a text's lower-cased words, each a run of letters and digits; none for a null text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[\\p{L}\\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(hashes: str, patterns: Sequence[tuple[int, ...]] = SEEDS) -> Column:
    """(seed, at) of every window and seed pattern over an array column of word hashes."""

    def of_pattern(offsets: tuple[int, ...]) -> Column:
        def seed(at: Column) -> Column:
            words = [F.get(F.col(hashes), at + o) for o in offsets]
            return F.struct(F.xxhash64(F.lit(str(offsets)), *words).alias("seed"), at.alias("at"))

        reach = max(offsets)
        found = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - reach - 1, F.lit(0))), seed)
        return F.slice(found, 1, F.greatest(F.size(hashes) - reach, F.lit(0)))

    return F.concat(*[of_pattern(offsets) for offsets in patterns])


def _bounded(small: DataFrame, most: int) -> DataFrame:
    """Ask for a broadcast only after counting the rows."""
    return F.broadcast(small) if small.count() <= most else small


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents.

    Returns doc_id, item_id, overlap (largest share of agreeing words in one
    window) and agreeing_words (in the whole item), one row per pair whose
    overlap reaches AGREEMENT, or 1 for items under EXACT_BELOW words. Null
    texts, texts without words and rows without an id match nothing. Rows
    that share an id are judged together.
    """
    items = materialize(benchmark.select("item_id", word_hashes().alias("item")).filter("item_id is not null"))
    # Very short items are rare, so documents are searched for one, two or three words only if there are any.
    short = items.filter(F.size("item").between(1, 3)).select(F.size("item")).distinct().collect()
    patterns = [*SEEDS, *[tuple(range(n)) for (n,) in sorted(short)]]
    keys = items.select("item_id", F.explode(seeds("item", patterns)).alias("s")).select("item_id", "s.seed", F.col("s.at").alias("item_at"))
    keys = materialize(keys.distinct())
    placed = docs.select("doc_id", word_hashes().alias("words")).select("doc_id", F.explode(seeds("words", patterns)).alias("s"))
    hits = placed.select("doc_id", "s.seed", "s.at").join(_bounded(keys, BROADCAST_SEEDS), "seed")
    hits = materialize(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    ids = hits.select("doc_id").distinct()
    suspects = docs.select("doc_id", "text").join(_bounded(ids, BROADCAST_IDS), "doc_id", "left_semi")
    beside = suspects.select("doc_id", word_hashes().alias("words")).join(hits, "doc_id").join(items, "item_id")
    agree = F.transform("item", lambda w, i: F.coalesce((F.get("words", i + F.col("shift")) == w).cast("int"), F.lit(0)))
    width = F.col("width")
    beside = beside.select("doc_id", "item_id", agree.alias("agree"), F.least(F.size("item"), F.lit(WINDOW)).alias("width"))
    sums = F.transform(
        F.sequence(F.lit(1), F.size("agree") - width + 1),
        lambda i: F.aggregate(F.slice("agree", i, width), F.lit(0), lambda a, b: a + b),
    )
    whole = F.aggregate("agree", F.lit(0), lambda a, b: a + b)
    found = beside.select("doc_id", "item_id", (F.array_max(sums) / width).alias("overlap"), whole.alias("agreeing_words"), "width")
    found = found.filter(F.col("overlap") >= F.when(F.col("width") < EXACT_BELOW, 1.0).otherwise(AGREEMENT))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"), F.max("agreeing_words").alias("agreeing_words")
    )
