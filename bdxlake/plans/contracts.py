"""The contract page: which contracts still have reserves or open claims.

Claims of every period roll up to one reserve and one open-claim status per
BDX key in a single aggregation; the register joins to it, is filtered,
searched and paged. The page and its total both read the filtered contracts,
which are stored first, so claims are read once for the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.operators import access
from bdxlake.operators.filters import (
    filter_contract_status,
    filter_open_status,
    one_row_per_key,
    search_contracts,
    sort_and_page,
    total_records,
)
from bdxlake.operators.status import attach_contract_status, contract_status, displayed
from bdxlake.session import materialize
from bdxlake.sources.tables import Tables


def page_scope(t: Tables, role: str, role_value: Sequence[str] | str | None) -> DataFrame | None:
    """Sections a party caller may see on the page (children of named parties, no lead test)."""
    from bdxlake.plans.export import as_list, resolve_role

    role = resolve_role(role)
    if role == "admin":
        return None
    names = role_value if isinstance(role_value, DataFrame) else as_list(role_value)
    if names is None or (not isinstance(names, DataFrame) and not names):
        raise ValueError("a party caller needs role_value")
    spark = t.parties.sparkSession
    aliases = access.expand_parties(t.parties, access.selection_frame(spark, {role: names}), roots_only=False)
    return access.bridged_sections(t.bridge, aliases).select("section_key")


def filtered_contracts(
    t: Tables,
    umr_criteria: str | None = "Active",
    fcp_status: str | None = "All",
    reserve: str | None = "All",
    claim_status: str | None = "All",
    role: str = "admin",
    role_value: Sequence[str] | str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Register rows with displayed statuses, after every page filter, one row per id."""
    sections = page_scope(t, role, role_value)
    claims = access.claims_in_scope(t.claims, None, sections)
    status = contract_status(claims)
    reg = filter_contract_status(t.register, umr_criteria, fcp_status)
    reg = search_contracts(reg, search)
    rows = attach_contract_status(reg, status)
    rows = filter_open_status(rows, reserve, claim_status)
    rows = rows.withColumns(
        {"reserve_status": displayed(F.col("reserve_status")), "claim_status": displayed(F.col("claim_status"))}
    )
    return one_row_per_key(rows, ["id"])


def contract_page(
    t: Tables,
    umr_criteria: str | None = "Active",
    fcp_status: str | None = "All",
    reserve: str | None = "All",
    claim_status: str | None = "All",
    page: int = 1,
    page_size: int = 20,
    role: str = "admin",
    role_value: Sequence[str] | str | None = None,
    search: str | None = None,
    sort: Sequence[tuple[str, str]] = (("umr", "asc"),),
) -> tuple[DataFrame, DataFrame]:
    """(total, rows): the TotalRecords count and one sorted page of contracts.

    Who needs only one of them applies `total_records` or `sort_and_page` to
    `filtered_contracts`, which stores nothing.
    """
    rows = materialize(
        filtered_contracts(t, umr_criteria, fcp_status, reserve, claim_status, role, role_value, search)
    )
    return total_records(rows), sort_and_page(rows, sort, page, page_size)
