"""Searching contract codes through an index of their three-letter pieces.

The index holds, per piece, the register rows with it and their codes, sorted
by piece. A search reads the rows of the rarest piece of its text and tests
the whole pattern on them, so it never reads the register.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.text import literal_pieces
from bdxlake.operators.filters import search_contracts
from bdxlake.session import area, exists, tag
from bdxlake.sources.tables import read_table, table_state

CODES = ["umr", "risk_code", "section_no", "cat_code"]
SIZE = 3


def _pieces(code: str) -> Column:
    """All pieces of a code; none if it is shorter than one."""
    text = F.lower(code)
    at = F.sequence(F.lit(1), F.greatest(F.length(text) - SIZE + 1, F.lit(1)))
    found = F.transform(at, lambda i: F.substring(text, i, F.lit(SIZE)))
    return F.when(F.length(text) >= SIZE, found).otherwise(F.array().cast("array<string>"))


def stored_pieces(spark: SparkSession, source: str) -> str:
    """Where the index lies; it is made once for each state of the register."""
    location = area(spark, "register_pieces", tag(table_state(spark, source, ["umr_register"])))
    # The counts are written last, so they tell a whole index.
    if not exists(spark, f"{location}/counts/_SUCCESS"):
        register = read_table(spark, source, "umr_register").select("id", *CODES).dropDuplicates(["id"])
        pieces = F.explode(F.array_distinct(F.flatten(F.array(*[_pieces(c) for c in CODES]))))
        rows = register.select(pieces.alias("piece"), "id", *CODES)
        # Split by id too, so a piece that most codes share spreads over several files.
        rows.repartitionByRange("piece", "id").sortWithinPartitions("piece", "id").write.mode("overwrite").parquet(f"{location}/rows")
        counts = spark.read.parquet(f"{location}/rows").groupBy("piece").agg(F.count("*").alias("rows"))
        counts.write.mode("overwrite").parquet(f"{location}/counts")
    return location


def find_contracts(spark: SparkSession, source: str, text: str) -> DataFrame:
    """(id, codes) of the register rows that `search_contracts` finds, each id once.

    A text without three literal characters in a row has no piece to look up
    and is searched in the register itself.
    """
    pieces = literal_pieces(text, SIZE)
    if not pieces:
        return search_contracts(read_table(spark, source, "umr_register"), text).select("id", *CODES).dropDuplicates(["id"])
    location = stored_pieces(spark, source)
    known = spark.read.parquet(f"{location}/counts").where(F.col("piece").isin(pieces)).orderBy("rows", "piece").collect()
    # A piece that no code has settles the search; the rows of any piece are then none.
    rarest = known[0]["piece"] if len(known) == len(pieces) else next(p for p in pieces if p not in {r["piece"] for r in known})
    return search_contracts(spark.read.parquet(f"{location}/rows").where(F.col("piece") == rarest), text).select("id", *CODES)
