"""Party lookups on claim rows: bridged underwriters and canonical coverholder / TPA names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.functions.keys import section_key
from bdxlake.functions.text import blank_to_zero, fold


def underwriter_list(register: DataFrame, bridge: DataFrame, parties: DataFrame) -> DataFrame:
    """(section_key, Underwriter): underwriters bridged to registered sections, lead or follow.

    The name is the bridged party's own, not its root's.
    """
    reg = register.select(
        fold("umr").alias("_u"),
        fold(blank_to_zero("risk_code")).alias("_r"),
        fold(blank_to_zero("section_no")).alias("_s"),
    ).distinct()
    uw = bridge.where(F.col("role") == "Underwriter")
    uw = uw.join(
        reg,
        (fold("umr") == F.col("_u"))
        & (fold(blank_to_zero("risk_code")) == F.col("_r"))
        & (fold(blank_to_zero("section_no")) == F.col("_s")),
        "left_semi",
    )
    names = parties.where(F.col("role") == "Underwriter").select(
        F.col("id").alias("party_id"), F.col("name").alias("Underwriter")
    )
    return uw.join(names, "party_id").select("section_key", "Underwriter").distinct()


def attach_underwriters(claims: DataFrame, uw_list: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per claim row and underwriter bridged to its section; NULL when none.

    The section comes from the row's own columns, as its stored key can be
    wrong or missing. Rows outside `where` are not looked up and get NULL.
    """
    key = fold(section_key())
    lookup = uw_list.select(fold("section_key").alias("_usk"), "Underwriter").distinct()
    return claims.join(lookup, (key if where is None else F.when(where, key)) == F.col("_usk"), "left").drop("_usk")


def canonical_names(bridge: DataFrame, parties: DataFrame, role: str) -> DataFrame:
    """(_pk, name): folded party-section key -> canonical name of the bridged party.

    A root gives its own name and a child its parent's; a parent id that names
    no party gives 'Missing'. This side is the bridge, resolved before joining.
    """
    p = parties.where(F.col("role") == role)
    child = p.select(F.col("id").alias("party_id"), F.col("name").alias("_own"), F.col("parent_id").alias("_pid"))
    parent = p.select(F.col("id").alias("_pid"), F.col("name").alias("_parent"))
    resolved = child.join(parent, "_pid", "left").select(
        "party_id",
        F.when(F.col("_pid").isNull(), F.col("_own"))
        .when(F.col("_parent").isNull(), F.lit("Missing"))
        .otherwise(F.col("_parent"))
        .alias("name"),
    )
    keys = bridge.where(F.col("role") == role).select(
        fold("party_section_key").alias("_pk"), "party_id"
    )
    return keys.join(resolved, "party_id").select("_pk", "name").distinct()


def attach_canonical_party(
    claims: DataFrame, names: DataFrame, role: str, raw_column: str, out: str, where: Column | None = None
) -> DataFrame:
    """Add `out`: the canonical party name of each claim row's raw alias on its section.

    The lookup key is the upper-cased raw name, '_', and the row's section key
    computed from its columns. An ambiguous key gives one row per name; no
    match keeps the row with NULL, as does a row outside `where`.
    """
    key = fold(F.concat(F.upper(F.col(raw_column)), F.lit("_"), section_key()))
    return (
        claims.withColumn("_lk", key if where is None else F.when(where, key))
        .join(names.withColumnRenamed("name", out), F.col("_lk") == F.col("_pk"), "left")
        .drop("_lk", "_pk")
    )
