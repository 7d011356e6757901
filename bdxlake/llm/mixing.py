"""Mixing sources of text in chosen proportions.

Each source's words, document after document, are packed into blocks of fixed
length. Every output shard draws how many blocks it takes from each source;
the n-th block taken from a source is found by a pseudorandom permutation of
its block numbers, so each pass over a source takes every block once, in an
order of its own. Slots and blocks then meet in a join on the block number.
Only Spark expressions are used, and no source is ever gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.session import materialize

WORD = "[^\\x20\\x09-\\x0D]+"
ROUNDS = 12
#: A small source is cut into this many blocks at least, if it has as many words.
FEWEST_BLOCKS = 1024
SLOTS_PER_TASK = 50_000


@dataclass(frozen=True)
class MixSettings:
    """What to mix.

    weights: relative weight of the sources in code-point order, null last,
    repeating. share: words of the mix, relative to all words. most: how
    often a source may be used up. block: words per block, fewer in small sources. shards and slots:
    most output shards, and blocks in one while there are fewer.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    block: int = 128
    shards: int = 4096
    slots: int = 1024
    seed: int = 20


def source_targets(sized: DataFrame, s: MixSettings) -> DataFrame:
    """(source, source_no, source_size, target, block_words): the words to take from each source, and per block.

    Targets share the mix by weight. A source's target stops at `most` times
    its size, and the others share the rest by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source: the windows below order sources, not documents.
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, s.weights)), ((F.col("source_no") - 1) % len(s.weights) + 1).cast("int"))
    totals = totals.withColumn("source_no", F.row_number().over(order)).withColumn("weight", weight)
    cap, every = F.col("source_size") * float(s.most), Window.partitionBy()
    by_room = Window.orderBy(cap / F.col("weight"), "source_no")
    # With all sources that have less room per weight full, what each unit of weight gets:
    wanted = F.sum("source_size").over(every) * s.share
    full = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", (wanted - full) / open_weight)
    level = F.max(F.when(cap / F.col("weight") > F.col("level"), F.col("level"))).over(every)
    target = F.least(cap, F.coalesce(level * F.col("weight"), cap))
    block = F.greatest(F.least(F.lit(s.block), F.ceil(F.col("source_size") / FEWEST_BLOCKS)), F.lit(1))
    return totals.select("source", "source_no", "source_size", target.alias("target"), block.alias("block_words"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add content and copy, which with doc_id tell every row apart, equal ones included."""
    content = F.xxhash64(F.coalesce("text", F.lit("")), F.coalesce("source", F.lit("\0")))
    keyed = docs.withColumn("content", content)
    return keyed.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "content").orderBy("content")))


def packed(sized: DataFrame) -> DataFrame:
    """Add the blocks that each document's words fall in: a row for each, with the first word and how many.

    A document's place in its source is a sum over small buckets of documents
    plus one over the buckets before it. A document without words has one
    row without a block.
    """
    buckets = max(1, round(sized.count() ** 0.5))
    placed = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "content"), F.lit(buckets)))
    before = (Window.unboundedPreceding, -1)
    sums = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket").rowsBetween(*before))
    sums = sums.select("source_no", "bucket", F.coalesce(earlier, F.lit(0)).alias("base"))
    inside = F.sum("size").over(
        Window.partitionBy("source_no", "bucket").orderBy("doc_id", "content", "copy").rowsBetween(*before)
    )
    placed = placed.withColumn("inside", F.coalesce(inside, F.lit(0))).join(sums, ["source_no", "bucket"])
    placed = placed.withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside", "bucket")
    touched = F.when(F.col("size") > 0, F.expr("sequence(start div block_words, (start + size - 1) div block_words)"))
    rows = placed.withColumn("block", F.explode_outer(touched))
    first = F.greatest(F.col("block") * F.col("block_words") - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * F.col("block_words") - F.col("start"), F.col("size"))
    return rows.withColumn("first", first).withColumn("words", end - first).drop("start")


def shuffled(x: Column, size: Column, *key: Column) -> Column:
    """Position of x in a pseudorandom permutation of 0 .. size-1 chosen by `key` (the swap-or-not shuffle)."""

    def step(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        coin = F.xxhash64(*key, turn, F.greatest(at, partner)).bitwiseAND(F.lit(1))
        return F.when(coin == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), step)


def draw_slots(sources: DataFrame, s: MixSettings, tasks: int = 1) -> DataFrame:
    """(shard, source_no, block): one row for each block that an output shard takes.

    A shard's source counts are a stratified multinomial draw: one random
    point in each of its equal parts of the unit interval, on which each
    source covers its share. Counts vary by chance, but the whole mix stays
    near its targets. A source is never used up more than `most` times. The
    shards' slots are looked up in `tasks` tasks.
    """
    every = Window.partitionBy()
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    # A source's last block can be shorter, so what counts is how many of its blocks hold as many words as its target.
    needed = sources.filter("target > 0").withColumns({"blocks": blocks, "needs": F.col("target") * blocks / F.col("source_size")})
    upto = F.sum("needs").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("needs").over(every)
    shares = needed.select(
        "source_no",
        "blocks",
        ((upto - F.col("needs")) / total).alias("low"),
        F.when(F.col("source_no") == F.max("source_no").over(every), 1.0).otherwise(upto / total).alias("high"),
        F.ceil(total - 1e-6).alias("all_slots"),
    )
    shares = shares.withColumn("shards", F.least(F.ceil(F.col("all_slots") / s.slots), F.lit(s.shards)))
    drawn = shares.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    slots = F.expr("all_slots div shards + if(shard < all_slots % shards, 1, 0)")
    drawn = drawn.withColumn("slots", slots)

    def points_below(x: Column) -> Column:
        part = F.floor(F.col("slots") * x)
        chance = F.xxhash64(F.lit(s.seed), "shard", part).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
        return F.when(x >= 1.0, F.col("slots")).otherwise(part + (chance < F.col("slots") * x - part).cast("int"))

    drawn = drawn.withColumn("taken", points_below(F.col("high")) - points_below(F.col("low")))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("from", F.coalesce(F.sum("taken").over(earlier), F.lit(0)))
    last = F.least(F.col("from") + F.col("taken"), F.col("blocks") * s.most) - 1
    # A few rows per shard become many slots each, so they are spread by count, not by their own size.
    spread = drawn.filter(last >= F.col("from")).repartition(tasks, "shard", "source_no")
    taken = spread.withColumn("slot", F.explode(F.sequence(F.col("from"), last)))
    turn = F.expr("slot div blocks")
    block = shuffled(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(s.seed), F.col("source_no"), turn)
    return taken.select("shard", "source_no", block.alias("block"))


def _mixed(docs: DataFrame, s: MixSettings) -> DataFrame:
    """Every piece of a document in a block, with how often the mix takes it, and its source's figures."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Sizes come before the copies are numbered, so no text goes through that shuffle.
    keyed = with_row_key(docs.withColumn("size", size))
    sized = materialize(keyed.select("doc_id", "source", "content", "copy", "size"))
    sources = materialize(source_targets(sized, s))
    # Spark broadcasts the sources when their stored size allows it.
    numbered = sized.join(sources, sized.source.eqNullSafe(sources.source)).drop(sources.source)
    pieces = packed(numbered)
    words = sources.agg(F.sum("target")).first()[0] or 0
    tasks = min(s.shards, int(words / s.block / SLOTS_PER_TASK) + 1)  # small sources add a bounded number of slots
    times = draw_slots(sources, s, tasks).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    # There are as many blocks as the text is long, though Spark judges their size by the few sources they come from.
    times = times.hint("merge")
    return pieces.join(times, ["source_no", "block"], "left").withColumn("times", F.coalesce("times", F.lit(0)))


def mix_shares(docs: DataFrame, settings: MixSettings | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size (words of the text), source_size, target (words to
    take from its source) and taken (words taken, repeats counted), one row
    per input row. A null text has no words; rows without a source form a
    source of their own. Equal rows and settings give equal results.
    """
    row = ["doc_id", "content", "copy", "size", "source_size", "target"]
    taken = F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken")
    return _mixed(docs, settings or MixSettings()).groupBy(*row).agg(taken).drop("content", "copy")


def mix_documents(docs: DataFrame, settings: MixSettings | None = None) -> DataFrame:
    """The documents of the mix, with the columns of `docs`.

    A document's text becomes the words that the mix takes from it, in order
    and with the white space between them; a piece taken twice comes twice. A
    document of which nothing is taken is left out.
    """
    span = F.struct("first", "words", "times").alias("span")
    spans = (
        _mixed(docs, settings or MixSettings())
        .filter("times > 0")
        .groupBy("doc_id", "content", "copy")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    # The whole row travels as one value, so no column of `docs` can clash with those made here.
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    keyed = with_row_key(rows)
    same = keyed.doc_id.eqNullSafe(spans.doc_id) & (keyed.content == spans.content) & (keyed.copy == spans.copy)
    kept = keyed.join(spans, same)
    # A space before the first word keeps it apart when it follows another piece.
    spaced = F.concat(F.lit(" "), "text")
    kept = kept.withColumn("pieces", F.regexp_extract_all(spaced, F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0)))
    # Bound to a variable, the pieces of a text are split once, not again for each of its spans.
    text = F.expr(
        "transform(array(pieces), p -> array_join(flatten(transform(spans, s -> array_repeat("
        "array_join(slice(p, int(s.first + 1), int(s.words)), ''), int(s.times)))), ''))[0]"
    )
    kept = kept.withColumn("text", F.regexp_replace(text, "^[\\x20\\x09-\\x0D]+", ""))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
