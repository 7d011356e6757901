"""The claim export: which claim rows go in which report file, with what billing balances.

One lazy plan per call. Parties narrow to sections, sections to contracts,
contracts to claims, each step a semi-join; flag screening, party lookups,
file naming and billing sums then work on the surviving rows only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR, broker, key_parts
from bdxlake.functions.text import fold
from bdxlake.operators import access
from bdxlake.operators.billing import (
    anchor_bounds,
    attach_balances,
    balance_sums,
    balances_at,
    billing_match,
    match_text,
    monthly_balances,
)
from bdxlake.operators.files import FILE_COLUMNS, file_manifest, number_files, with_file_names
from bdxlake.operators.filters import filter_date_range, filter_periods, ordered_range
from bdxlake.operators.parties import (
    attach_canonical_party,
    attach_underwriters,
    canonical_names,
    underwriter_list,
)
from bdxlake.operators.quality import filter_by_flags, worst_flag
from bdxlake.operators.requests import PARTY_PARAMETERS, ROLES
from bdxlake.session import area, exists, tag
from bdxlake.session import materialize as compute_once
from bdxlake.sources.catalogue import project_columns
from bdxlake.sources.tables import Tables, read_table, table_state

PERIOD = "Reporting_Period_End_Date"
DEFAULT_GRAIN = (UMR, PERIOD)
GROUPS = {"COVERHOLDER": "Coverholder", "UNDERWRITER": "Underwriter", "BROKER": "Broker"}


@dataclass(frozen=True)
class ExportMode:
    """One export mode: the export key column, how billing matches, and the file-name shape."""

    key: str
    match: str
    prefix: bool = False
    combined: bool = False


# Named modes (export_by), keyed as the caller writes them.
NAMED_MODES = {
    "umr-risk_code-lloyds_cat_code-section_no-settlement_currency-year_of_account": ExportMode("BDX_Key", "bdx", True),
    "umr-risk_code-lloyds_cat_code-section_no": ExportMode("umr_rc_cc_sn", "computed", True),
    "umr-risk_code-lloyds_cat_code": ExportMode("umr_rc_cc", "computed", True),
    "umr-risk_code": ExportMode("umr_rc", "computed", True),
    "umr-lloyds_cat_code": ExportMode("umr_cc", "computed", True),
    "umr": ExportMode("umr", "computed", True),
    "section_no": ExportMode("sn", "umr_sn"),
    "lloyds_cat_code": ExportMode("cc", "umr_cc"),
    "tpa": ExportMode("TPA", "tpa"),
    "coverholder": ExportMode("Coverholder", "coverholder"),
    "underwriter": ExportMode("Underwriter", "underwriter"),
}

# Blank export_by: the grouping names the key, and billing matches on the BDX key.
BLANK_MODES = {
    "": ExportMode("Combined", "bdx", combined=True),
    "Coverholder": ExportMode("Coverholder", "bdx"),
    "Underwriter": ExportMode("Underwriter", "bdx"),
    "Broker": ExportMode("Broker", "bdx"),
}


MODES = [*NAMED_MODES.values(), *BLANK_MODES.values()]


def match_kind(mode: ExportMode) -> str:
    """Modes of one kind find their billing rows alike."""
    return mode.key if mode.match == "computed" else f"by_{mode.match}"


def stored_balances(spark: SparkSession, source: str) -> DataFrame:
    """Billed amounts to date per match key and month, for every way an export matches billing.

    They are worked out once for each state of the billing table, so that an
    export reads one row per key instead of all its postings.
    """
    location = area(spark, "balances", tag(table_state(spark, source, ["billing_entries"])))
    if not exists(spark, f"{location}/_SUCCESS"):
        matches = {match_kind(m): billing_match(m.match, m.key) for m in MODES}
        balances = monthly_balances(read_table(spark, source, "billing_entries"), matches)
        balances.write.mode("overwrite").partitionBy("kind").parquet(location)
    return spark.read.parquet(location)


def resolve_mode(export_by: str | None, group_by_selection: str | None) -> tuple[ExportMode, str | None]:
    """The mode and group column of a call; unknown values raise ValueError."""
    g = (group_by_selection or "").rstrip()
    if g.upper() in ("", "NONE"):
        group = None
    elif g.upper() in GROUPS:
        group = GROUPS[g.upper()]
    else:
        raise ValueError(f"unknown group_by_selection: {group_by_selection!r}")
    e = (export_by or "").rstrip().lower()
    if e == "":
        return BLANK_MODES[group or ""], group
    if e not in NAMED_MODES:
        raise ValueError(f"unknown export_by: {export_by!r}")
    return NAMED_MODES[e], group


def resolve_role(role: str | None) -> str:
    for r in ROLES:
        if (role or "").rstrip().upper() == r.upper():
            return r
    raise ValueError(f"unknown role: {role!r}")


def as_list(value) -> list[str] | None:
    """A filter value as a list: a list stays, text is split on commas, None stays None."""
    if value is None or isinstance(value, DataFrame):
        return value
    if isinstance(value, str):
        return [p.strip() for p in value.split(",")]
    return [str(v).strip() for v in value]


def export_scope(
    t: Tables,
    role: str,
    role_value: Sequence[str] | None,
    party_filters: Mapping[str, Sequence[str]],
    uw_option: str | None,
) -> tuple[DataFrame | None, dict[str, DataFrame]]:
    """Sections an export may read, and the aliases of each party role in play.

    Sections of every selected role are unioned. A non-admin caller's own
    aliases are the default selection of their role and always bound it, and
    the result never leaves the caller's own sections. Lead/Follow applies when
    underwriters are the only role in play. Returns (None, {}) for an
    unrestricted admin.
    """
    spark = t.parties.sparkSession
    caller = None
    if role != "admin":
        if role_value is None or (not isinstance(role_value, DataFrame) and not role_value):
            raise ValueError("a party caller needs role_value")
        caller = access.expand_parties(
            t.parties, access.selection_frame(spark, {role: role_value}), roots_only=True
        )
    aliases: dict[str, DataFrame] = {}
    for r, names in party_filters.items():
        a = access.expand_parties(t.parties, access.selection_frame(spark, {r: names}), roots_only=True)
        if caller is not None and r == role:
            a = a.join(caller.select("role", "alias_id"), ["role", "alias_id"], "left_semi")
        aliases[r] = a
    if caller is not None and role not in aliases:
        aliases[role] = caller
    if not aliases:
        return None, {}
    bridge = t.bridge
    if set(aliases) == {"Underwriter"}:
        bridge = access.filter_lead_follow(bridge, uw_option)
    sections = None
    for a in aliases.values():
        s = access.bridged_sections(bridge, a)
        sections = s if sections is None else sections.unionByName(s)
    if "TPA" in aliases:
        sections = access.require_lead_underwriter(sections, t.bridge)
    if caller is not None and set(aliases) != {role}:
        # Other roles' selections widen the union; the caller's own sections still bound it.
        own = access.bridged_sections(bridge, caller).select(fold("section_key").alias("_own"))
        sections = sections.join(own, fold("section_key") == F.col("_own"), "left_semi")
    return sections.select("section_key"), aliases


@dataclass(frozen=True)
class PreparedExport:
    """Permitted, screened claim rows with every key an export mode needs."""

    rows: DataFrame
    mode: ExportMode
    group: str | None
    chosen: list[str]


def prepare_export(
    t: Tables,
    columns: Sequence[str],
    filters: Mapping[str, object] | None = None,
    flags: Sequence[str] | None = None,
    flag_grain: Sequence[str] = DEFAULT_GRAIN,
    export_by: str | None = "umr",
    group_by_selection: str | None = "",
    umr_criteria: str | None = "Active",
    role: str | None = "admin",
    role_value: Sequence[str] | str | None = None,
    uw_option: str | None = "Lead",
    row_roles: Sequence[str] = ("TPA", "Coverholder", "Underwriter"),
    materialize: bool = True,
) -> PreparedExport:
    """Claim rows an export may carry, with keys, canonical names and underwriters.

    `flags` is the list of worst-flag labels to keep (see
    `request_flag_labels`); None means no screening. `filters` holds party
    lists (TPA_Name, Coverholder_Name, Underwriter_Name), UMRs, period end
    dates and a `modified_on` range. `row_roles` lists the roles whose party
    selection also filters claim rows.

    With `materialize` (the default), the rows are stored once in the
    session's shared folder, because the anchor, the billing
    sums, the file numbers and the output all read them; storing
    also cuts the lineage, so a lost executor never recomputes the scan.
    """
    filters = dict(filters or {})
    mode, group = resolve_mode(export_by, group_by_selection)
    role = resolve_role(role)
    if isinstance(role_value, str):
        role_value = as_list(role_value)
    chosen = project_columns(list(columns), t.claims.columns)

    party_filters = {
        r: as_list(filters[p]) for p, r in PARTY_PARAMETERS.items() if filters.get(p) is not None
    }
    sections, aliases = export_scope(t, role, role_value, party_filters, uw_option)
    contracts = access.contracts_in_scope(
        t.register, umr_criteria, None, sections, as_list(filters.get(UMR))
    )
    claims = access.claims_in_scope(t.claims, contracts)
    if filters.get("modified_on") is not None:
        start, end = ordered_range(filters["modified_on"])
        claims = filter_date_range(claims, "modified_on", start, end)
    if filters.get(PERIOD) is not None:
        claims = filter_periods(claims, as_list(filters[PERIOD]))
    for r in ("TPA", "Coverholder"):
        if r in aliases and r in row_roles:
            claims = access.filter_party_rows(claims, aliases[r], [r])
    if flags is not None:
        labels = worst_flag(claims, t.checks, list(flag_grain))
        claims = filter_by_flags(claims, labels, list(flag_grain), list(flags))

    # Rows without a period belong to no report file, so their keys must not bring in billing either.
    claims = claims.where(F.col(PERIOD).isNotNull())
    parts = key_parts()
    needed = set(chosen) | {PERIOD, "Coverholder_Name", "TPA_Name", UMR, "UMR_Risk_Section"}
    needed |= {"Risk_Code", "Section_No", "Lloyds_Cat_Code", "Settlement_Currency", "Year_of_Account"}
    rows = claims.select(*[c for c in t.claims.columns if c in needed]).withColumn(
        "BDX_Key", parts["bdx_key"]
    )
    if mode.key in parts and mode.key != "bdx_key":
        rows = rows.withColumn(mode.key, parts[mode.key])
    if mode.key == "Combined":
        rows = rows.withColumn("Combined", F.lit(""))
    if mode.key == "Broker" or group == "Broker":
        rows = rows.withColumn("Broker", broker())

    uses = {mode.key, group}
    if "Underwriter" in uses or ("Underwriter" in aliases and "Underwriter" in row_roles):
        rows = attach_underwriters(rows, underwriter_list(t.register, t.bridge, t.parties))
        if "Underwriter" in aliases and "Underwriter" in row_roles:
            names = aliases["Underwriter"].select(fold("alias_name").alias("_uwn"))
            rows = rows.join(names, fold("Underwriter") == F.col("_uwn"), "left_semi")
    if mode.prefix or "Coverholder" in uses:
        rows = attach_canonical_party(
            rows, canonical_names(t.bridge, t.parties, "Coverholder"), "Coverholder", "Coverholder_Name", "Coverholder"
        )
    if "TPA" in uses:
        rows = attach_canonical_party(
            rows, canonical_names(t.bridge, t.parties, "TPA"), "TPA", "TPA_Name", "TPA"
        )
    if materialize:
        rows = compute_once(rows)
    return PreparedExport(rows, mode, group, chosen)


def finish_export(t: Tables, prepared: PreparedExport, balances: DataFrame | None = None) -> DataFrame:
    """File names, billing balances, file numbers and the final de-duplication.

    With `balances` (see `stored_balances`) no postings are read.
    """
    rows, mode, group = prepared.rows, prepared.mode, prepared.group
    anchor, match = anchor_bounds(rows), billing_match(mode.match, mode.key)
    if balances is None:
        sums = balance_sums(rows, t.billing, mode.key, match, anchor)
    else:
        keys = rows.select(F.col(mode.key).alias("export_key"), match_text(match.export_side).alias("match")).distinct()
        pairs = keys.withColumns({"request_id": F.lit(0), "kind": F.lit(match_kind(mode)), "anchor": anchor[0]})
        sums = balances_at(pairs, balances.where(F.col("kind") == match_kind(mode))).select(
            "export_key", F.col("current_month_sum").alias("current_amount"), F.col("previous_month_sum").alias("previous_amount")
        )
    named = with_file_names(rows, mode.key, group, mode.prefix, mode.combined)
    out = attach_balances(named, sums, mode.key, single_key=mode.combined)
    out = number_files(out)
    return out.select(
        "FileNumber", *FILE_COLUMNS, *prepared.chosen, "BDX_Key", "current_month_sum", "previous_month_sum"
    ).distinct()


def export_rows(t: Tables, columns: Sequence[str], balances: DataFrame | None = None, **options) -> DataFrame:
    """Claim export rows with file assignment and billing balances.

    Options are those of `prepare_export`; for `balances` see `finish_export`. Output: FileNumber, the two
    folders, FileName, the chosen columns in catalogue order, BDX_Key,
    current_month_sum and previous_month_sum, one row per distinct tuple.
    """
    return finish_export(t, prepare_export(t, columns, **options), balances)


def export_manifest(t: Tables, columns: Sequence[str] = (), **options) -> DataFrame:
    """RowsNumber per file (period, group folder, export key and coverholder), before de-duplication."""
    prepared = prepare_export(t, columns, **options)
    mode = prepared.mode
    named = with_file_names(prepared.rows, mode.key, prepared.group, mode.prefix, mode.combined)
    return file_manifest(named, mode.key, with_coverholder="Coverholder" in named.columns)
