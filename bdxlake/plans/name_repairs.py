"""Party names that exports cannot resolve, with the party most likely meant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR, section_key
from bdxlake.functions.text import filled, fold
from bdxlake.sources.tables import load_tables

NAMES = {"TPA": "TPA_Name", "Coverholder": "Coverholder_Name"}


def party_name_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Raw TPA and coverholder names that the bridge does not know for their section.

    Suggested are the parties bridged to that section whose names take the
    fewest single-character edits; a section without parties has none. Names
    are reduced to one row per section before they meet the bridge.
    """
    t = load_tables(spark, source)
    rows = t.claims.where(filled(UMR)).select("id", fold(section_key()).alias("section_key"), *NAMES.values())
    named = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.upper(c).alias("raw_name")) for r, c in NAMES.items()]))
    key = ["role", "section_key", "raw_name"]
    names = (
        rows.dropDuplicates(["id"])
        .select("section_key", named.alias("n"))
        .select("n.role", "section_key", "n.raw_name")
        .where(filled("raw_name"))
        .groupBy(*key)
        .agg(F.count("*").alias("claim_rows"))
    )
    known = t.bridge.select("role", fold("party_section_key").alias("party_section"))
    unresolved = names.withColumn("party_section", F.concat_ws("_", "raw_name", "section_key")).join(
        known, ["role", "party_section"], "left_anti"
    )
    parties = t.parties.select("role", F.col("id").alias("party_id"), "name").distinct()
    bridged = t.bridge.select("role", "party_id", fold("section_key").alias("section_key")).distinct()
    candidates = bridged.join(parties, ["role", "party_id"]).select("role", "section_key", "name").distinct()
    edits = F.levenshtein("raw_name", fold("name"))
    by_distance = (
        unresolved.join(candidates, ["role", "section_key"], "left")
        .groupBy(*key, "claim_rows", edits.alias("distance"))
        .agg(F.array_sort(F.collect_set("name")).alias("suggestions"))
    )
    nearest = by_distance.groupBy(*key, "claim_rows").agg(F.min(F.struct("distance", "suggestions")).alias("n"))
    return nearest.select(*key, "claim_rows", "n.distance", "n.suggestions")
