"""Register and contract-status jobs, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR, claim_open_flag, reserve_flag, with_contract_keys
from bdxlake.functions.ranks import dense_number
from bdxlake.functions.text import fold
from bdxlake.operators.filters import (
    filter_contract_status,
    filter_open_status,
    one_row_per_key,
    page_after,
    search_contracts,
    sort_and_page,
    total_records,
)
from bdxlake.operators.search_index import find_contracts
from bdxlake.operators.status import attach_contract_status, contract_status, displayed
from bdxlake.plans.contracts import contract_page, filtered_contracts
from bdxlake.session import materialize
from bdxlake.sources.tables import REGISTER_COLUMNS, load_tables

PAGE_SORT = (("umr", "asc"),)
PAGE_COLUMNS = REGISTER_COLUMNS + ["reserve_status", "claim_status"]


def smallest_roots(t, role: str, n: int) -> DataFrame:
    """Names of the `n` root parties of a role with the smallest ids, as a one-column frame."""
    roots = t.parties.where((F.col("role") == role) & F.col("parent_id").isNull())
    return roots.orderBy("id").limit(n).select("name")


def active_reserved_page(spark: SparkSession, source: str) -> DataFrame:
    """Admin page: active contracts still carrying reserves, first 20 by UMR then id."""
    t = load_tables(spark, source)
    return sort_and_page(filtered_contracts(t, "Active", "All", "True", "All"), PAGE_SORT, 1, 20).select(*PAGE_COLUMNS)


def active_reserved_count(spark: SparkSession, source: str) -> DataFrame:
    """TotalRecords of the admin page above, before paging."""
    t = load_tables(spark, source)
    return total_records(filtered_contracts(t, "Active", "All", "True", "All"))


def inactive_reserved_page_with_total(spark: SparkSession, source: str) -> DataFrame:
    """Inactive contracts that still carry reserves: the first 20 by UMR then id, with the number of all."""
    total, rows = contract_page(load_tables(spark, source), "Inactive", "All", "True", "All")
    return rows.select(total.scalar().alias("TotalRecords"), *PAGE_COLUMNS)


def contracts_by_reserve(spark: SparkSession, source: str) -> DataFrame:
    """All active contracts with claims, numbered by reserve status, UMR (NULL first) and id."""
    rows = materialize(filtered_contracts(load_tables(spark, source), "Active", "All", "All", "All"))
    place = F.struct("reserve_status", fold("umr").alias("umr"), "id")
    numbers = dense_number(rows.select(place.alias("place")), "place", "position").select("position", "place.id")
    return rows.join(numbers, "id").select("position", *PAGE_COLUMNS)


def contracts_by_reserve_continued(spark: SparkSession, source: str) -> DataFrame:
    """The page after the first 20 active contracts by reserve status, UMR and id, found from the last row of those."""
    rows = materialize(filtered_contracts(load_tables(spark, source), "Active", "All", "All", "All"))
    order = (("reserve_status", "asc"), ("umr", "asc"))
    first = page_after(rows, order, None, 20).select("reserve_status", "umr", "id").collect()
    return page_after(rows, order, first[-1].asDict() if first else None, 20).select(*PAGE_COLUMNS)


def open_claims_search_page(spark: SparkSession, source: str) -> DataFrame:
    """Contracts with open claims whose codes contain 'gl', by claim status descending, rows 51-100."""
    t = load_tables(spark, source)
    rows = filtered_contracts(t, "All", "All", "All", "True", search="gl")
    return sort_and_page(rows, (("claim_status", "desc"), ("umr", "asc")), 2, 50).select(*PAGE_COLUMNS)


def coverholder_page(spark: SparkSession, source: str) -> DataFrame:
    """Page for a coverholder caller (the two roots with the smallest ids), every status, all rows."""
    t = load_tables(spark, source)
    rows = filtered_contracts(
        t, "All", "All", "All", "All", role="Coverholder", role_value=smallest_roots(t, "Coverholder", 2)
    )
    return rows.select(*PAGE_COLUMNS).orderBy("umr", "id")


def inactive_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Inactive register rows, any FCP status, one row per id."""
    t = load_tables(spark, source)
    return one_row_per_key(filter_contract_status(t.register, "Inactive", "All"), ["id"])


def pattern_search(spark: SparkSession, source: str) -> DataFrame:
    """Register rows matching the LIKE pattern 'b0[1-4]_7' on any code, one row per id."""
    t = load_tables(spark, source)
    return search_contracts(t.register, "b0[1-4]_7").select("id", "umr").dropDuplicates(["id"])


def indexed_search(spark: SparkSession, source: str) -> DataFrame:
    """Contracts of broker B0870 that began in 2023, found through the index of code pieces."""
    return find_contracts(spark, source, "B0870___23")


def register_dedupe(spark: SparkSession, source: str) -> DataFrame:
    """One row per register id."""
    t = load_tables(spark, source)
    return t.register.dropDuplicates(["id"])


def bdx_key_status(spark: SparkSession, source: str) -> DataFrame:
    """Per BDX key, reserve and open-claim status over all periods."""
    return contract_status(load_tables(spark, source).claims)


def register_with_status(spark: SparkSession, source: str) -> DataFrame:
    """Every register row with claims, with its displayed statuses."""
    t = load_tables(spark, source)
    rows = attach_contract_status(t.register, contract_status(t.claims)).dropDuplicates(["id"])
    return rows.select(
        "id", "umr", "umr_rc_cc_sn", "bdx_status", "fcp_status",
        displayed(F.col("reserve_status")).alias("reserve_status"),
        displayed(F.col("claim_status")).alias("claim_status"),
    )


def reserved_closed_keys(spark: SparkSession, source: str) -> DataFrame:
    """BDX keys still carrying reserves although every claim row on them is closed."""
    status = contract_status(load_tables(spark, source).claims)
    return filter_open_status(status, reserve="True", claim_status="False")


def claim_row_flags(spark: SparkSession, source: str) -> DataFrame:
    """ReserveFlag and ClaimStatusFlag of every claim row."""
    claims = load_tables(spark, source).claims
    return claims.select(
        "id", reserve_flag().alias("ReserveFlag"), claim_open_flag().alias("ClaimStatusFlag")
    ).dropDuplicates(["id"])


def contract_keys(spark: SparkSession, source: str) -> DataFrame:
    """The nine contract keys of every claim row."""
    claims = load_tables(spark, source).claims
    keys = ["umr", "sn", "cc", "umr_rc", "umr_cc", "umr_rc_cc", "umr_rc_sn", "umr_rc_cc_sn", "bdx_key"]
    return with_contract_keys(claims.select(
        "id", UMR, "Risk_Code", "Lloyds_Cat_Code", "Section_No", "Settlement_Currency", "Year_of_Account"
    )).select("id", *keys).dropDuplicates(["id"])


def lead_contracts_in_scope(spark: SparkSession, source: str) -> DataFrame:
    """Active register keys inside sections that have a lead underwriter."""
    t = load_tables(spark, source)
    return _lead_scope_keys(t).select("umr_rc_cc_sn").distinct()


def _lead_scope_keys(t) -> DataFrame:
    lead = (
        t.bridge.where((F.col("role") == "Underwriter") & F.coalesce(F.col("lead"), F.lit(False)))
        .select(fold("section_key").alias("_sk"))
        .distinct()
    )
    active = filter_contract_status(t.register, "Active")
    return active.join(lead, fold("umr_rc_sn") == F.col("_sk"), "left_semi")


def lead_claims_in_scope(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows whose stored BDX key is in the lead-underwriter contract scope."""
    t = load_tables(spark, source)
    keys = _lead_scope_keys(t).select(fold("umr_rc_cc_sn").alias("_k")).distinct()
    rows = t.claims.join(keys, fold("UMR_Risk_Cat_Section") == F.col("_k"), "left_semi")
    return rows.select("id", UMR, "UMR_Risk_Cat_Section", "Reporting_Period_End_Date").dropDuplicates(["id"])
