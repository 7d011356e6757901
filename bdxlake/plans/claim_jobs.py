"""Claim-row jobs: filters, party lookups and bridge views, each a function of (spark, source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR
from bdxlake.operators import access
from bdxlake.operators.filters import filter_date_range, filter_periods, filter_umrs, ordered_range
from bdxlake.operators.parties import attach_canonical_party, attach_underwriters, canonical_names, underwriter_list
from bdxlake.sources.tables import load_tables

PERIOD = "Reporting_Period_End_Date"
ROW_VIEW = ["id", UMR, PERIOD, "modified_on"]


def umr_filter(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows of the listed UMRs, ignoring case and trailing spaces."""
    claims = load_tables(spark, source).claims
    wanted = ["B0417KTR2100042", "b0417ktr2100042 ", "NO-SUCH-UMR"]
    return filter_umrs(claims, wanted, UMR).select(*ROW_VIEW).dropDuplicates(["id"])


def period_filter(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows of three listed reporting periods."""
    claims = load_tables(spark, source).claims
    return filter_periods(claims, ["2022-02-28", "2023-06-30", "2024-12-31"]).select(*ROW_VIEW).dropDuplicates(["id"])


def modified_range_filter(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows loaded between two dates given in either order, both days included."""
    claims = load_tables(spark, source).claims
    start, end = ordered_range("2024-03-31,2023-10-01")
    return filter_date_range(claims, "modified_on", start, end).select(*ROW_VIEW).dropDuplicates(["id"])


def canonical_coverholder(spark: SparkSession, source: str) -> DataFrame:
    """Each claim row's canonical coverholder through the section bridge."""
    return _canonical(spark, source, "Coverholder", "Coverholder_Name")


def canonical_tpa(spark: SparkSession, source: str) -> DataFrame:
    """Each claim row's canonical TPA through the section bridge."""
    return _canonical(spark, source, "TPA", "TPA_Name")


def _canonical(spark, source, role: str, raw: str) -> DataFrame:
    t = load_tables(spark, source)
    rows = t.claims.select("id", raw, UMR, "Risk_Code", "Section_No").dropDuplicates(["id"])
    named = attach_canonical_party(rows, canonical_names(t.bridge, t.parties, role), role, raw, role)
    return named.select("id", role).distinct()


def claim_underwriters(spark: SparkSession, source: str) -> DataFrame:
    """Every underwriter bridged to each claim row's section, or one NULL row."""
    t = load_tables(spark, source)
    rows = t.claims.select("id", UMR, "Risk_Code", "Section_No").dropDuplicates(["id"])
    return attach_underwriters(rows, underwriter_list(t.register, t.bridge, t.parties)).select(
        "id", "Underwriter"
    ).distinct()


def lead_underwritten_sections(spark: SparkSession, source: str) -> DataFrame:
    """TPA-bridged sections that have at least one lead underwriter."""
    t = load_tables(spark, source)
    tpa = t.bridge.where(F.col("role") == "TPA")
    return access.require_lead_underwriter(tpa, t.bridge).select("section_key").distinct()


def follow_rows(spark: SparkSession, source: str) -> DataFrame:
    """Underwriter bridge rows kept by the Follow option."""
    t = load_tables(spark, source)
    uw = access.filter_lead_follow(t.bridge, "Follow").where(F.col("role") == "Underwriter")
    return uw.select("party_id", "section_key").distinct()


def party_row_filter(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows whose raw TPA and coverholder are both aliases of selected roots (ids up to 15)."""
    t = load_tables(spark, source)
    roots = t.parties.where(F.col("parent_id").isNull() & (F.col("id") <= 15))
    selection = access.selection_frame(
        spark,
        {
            "TPA": roots.where(F.col("role") == "TPA").select("name"),
            "Coverholder": roots.where(F.col("role") == "Coverholder").select("name"),
        },
    )
    aliases = access.expand_parties(t.parties, selection, roots_only=True)
    rows = access.filter_party_rows(t.claims, aliases, ["TPA", "Coverholder"])
    return rows.select("id", "TPA_Name", "Coverholder_Name").dropDuplicates(["id"])
