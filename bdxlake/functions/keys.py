"""Contract keys and per-row status flags derived from claim columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.functions.text import blank_to_zero

UMR = "Unique_Market_Reference_UMR"

# The six reserves tested for an open reserve; Reserve_Defence_Fees is deliberately not among them.
TESTED_RESERVES = [
    "Reserve_Indemnity",
    "Reserve_Fees",
    "Reserve_Expenses",
    "Reserve_Attorney_Coverage_Fees",
    "Reserve_Adjusters_Fees",
    "Reserve_TPA_Fees",
]

# Claim statuses that count as closed, compared lower-cased and right-trimmed.
CLOSED_STATUSES = ["c", "cl", "clre", "closed", "re-closed", "withdrawn", "denied"]


def _join(*parts: Column) -> Column:
    # concat, not concat_ws: a NULL UMR must give a NULL key.
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("_"))
        out.append(p)
    return F.concat(*out)


def key_parts(
    umr: str = UMR,
    risk: str = "Risk_Code",
    cat: str = "Lloyds_Cat_Code",
    section: str = "Section_No",
    currency: str = "Settlement_Currency",
    year: str = "Year_of_Account",
) -> dict[str, Column]:
    u = F.col(umr)
    r, c, s = blank_to_zero(risk), blank_to_zero(cat), blank_to_zero(section)
    cur, y = blank_to_zero(currency), blank_to_zero(year)
    return {
        "umr": u,
        "sn": s,
        "cc": c,
        "umr_rc": _join(u, r),
        "umr_cc": _join(u, c),
        "umr_rc_cc": _join(u, r, c),
        "umr_rc_sn": _join(u, r, s),
        "umr_rc_cc_sn": _join(u, r, c, s),
        "bdx_key": _join(u, r, c, s, cur, y),
    }


def bdx_key() -> Column:
    """BDX key of a claim row: UMR, risk, catastrophe code, section, currency, year."""
    return key_parts()["bdx_key"]


def section_key() -> Column:
    """Section key of a claim row: UMR, risk, section."""
    return key_parts()["umr_rc_sn"]


def with_contract_keys(df: DataFrame) -> DataFrame:
    """Add the nine contract keys used for scoping, billing and file naming."""
    return df.withColumns(key_parts())


def broker(umr: Column | str = UMR) -> Column:
    """Broker code: the first five characters of the UMR."""
    umr = F.col(umr) if isinstance(umr, str) else umr
    return F.substring(umr, 1, 5)


def reserve_flag() -> Column:
    """0 when all six tested reserves equal 0, else 1 (NULL or negative counts as reserved)."""
    all_zero = None
    for c in TESTED_RESERVES:
        test = F.coalesce(F.col(c) == 0, F.lit(False))
        all_zero = test if all_zero is None else (all_zero & test)
    return F.when(all_zero, F.lit(0)).otherwise(F.lit(1))


def claim_open_flag() -> Column:
    """0 for a closed status (case and trailing spaces ignored), else 1, including NULL."""
    status = F.lower(F.rtrim(F.col("Claim_Status")))
    return F.when(status.isin(CLOSED_STATUSES), F.lit(0)).otherwise(F.lit(1))
