"""Facet lists: given a caller and their selections, which filter values remain.

Five facets (TPA, Coverholder, UMR, period, Underwriter) are computed from
the contract periods that survive every selection and stacked into one
(Field, FieldName) frame. Party selections of different roles intersect;
a selection that matches nothing is skipped, and with none left the scope is
unrestricted, decided inside the plan by an EXISTS subquery rather than by
counting on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR
from bdxlake.functions.text import fold
from bdxlake.operators import access
from bdxlake.operators.filters import filter_date_range, filter_periods, ordered_range
from bdxlake.operators.requests import PARTY_PARAMETERS
from bdxlake.session import area, exists, tag
from bdxlake.session import materialize as compute_once
from bdxlake.sources.tables import Tables, read_table, table_state

PERIOD = "Reporting_Period_End_Date"
FACET_FIELDS = ["TPA", "Coverholder", "Unique_Market_Reference_UMR", PERIOD, "Underwriter"]


def _names(value):
    if value is None or isinstance(value, DataFrame):
        return value
    if isinstance(value, str):
        return [p.strip() for p in value.split(",")]
    return [str(v).strip() for v in value]


def caller_sections(t: Tables, role: str, role_value: Sequence[str], uw_option: str | None) -> DataFrame:
    """Sections of a party caller: bridged to children of the named parties (any level).

    Lead/Follow filters underwriter callers; TPA callers only see sections
    that have a lead underwriter.
    """
    spark = t.parties.sparkSession
    aliases = access.expand_parties(t.parties, access.selection_frame(spark, {role: role_value}), roots_only=False)
    bridge = access.filter_lead_follow(t.bridge, uw_option)
    sections = access.bridged_sections(bridge, aliases)
    if role == "TPA":
        sections = access.require_lead_underwriter(sections, t.bridge)
    return sections.select("section_key")


def facet_scope(t: Tables, party_filters: Mapping[str, Sequence[str]]) -> DataFrame | None:
    """(scope, section_key) shared by every selected role that matched something."""
    if not party_filters:
        return None
    spark = t.parties.sparkSession
    aliases = access.expand_parties(t.parties, access.selection_frame(spark, party_filters), roots_only=False)
    return access.bridged_sections(t.bridge, aliases)


def restrict_to_scope(contracts: DataFrame, scoped: DataFrame) -> DataFrame:
    """Keep contracts in the intersected scope, or all of them when no selection matched."""
    inter = access.intersect_scopes(scoped).select(fold("section_key").alias("_isk"))
    unrestricted = ~scoped.exists()
    return (
        contracts.join(inter, fold("umr_rc_sn") == F.col("_isk"), "left")
        .where(F.col("_isk").isNotNull() | unrestricted)
        .drop("_isk")
    )


def contract_periods(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per register key with claims and period, with the key's UMR and section from rows that name them."""
    return scoped_periods(claims, contracts).groupBy("UMR_Risk_Cat_Section", PERIOD).agg(
        F.max(UMR).alias(UMR), F.max("UMR_Risk_Section").alias("UMR_Risk_Section")
    )


def scoped_periods(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct (UMR_Risk_Cat_Section, period, UMR, UMR_Risk_Section) as written on the contracts' claim rows."""
    return access.claims_in_scope(claims, contracts).select(
        "UMR_Risk_Cat_Section", PERIOD, UMR, "UMR_Risk_Section"
    ).distinct()


def stored_contract_periods(spark: SparkSession, source: str) -> DataFrame:
    """What facets need of the claims: one row per contract key and period as written, with the days its rows were loaded.

    It is worked out once for each state of the claim table and takes the
    place of `Tables.claims` in `filter_facets`, so that no selection makes
    it read claims.
    """
    location = area(spark, "contract_periods", tag(table_state(spark, source, ["bdx_rows"])))
    if not exists(spark, f"{location}/_SUCCESS"):
        claims = read_table(spark, source, "bdx_rows")
        periods = claims.groupBy("UMR_Risk_Cat_Section", PERIOD, UMR, "UMR_Risk_Section").agg(
            F.collect_set(F.col("modified_on").cast("date")).alias("modified_on")
        )
        periods.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def party_facet(periods: DataFrame, t: Tables, role: str, selected: Sequence[str] | None = None) -> DataFrame:
    """(Field, FieldName): parent names of the role's parties bridged to surviving sections.

    A party bridged as a root, or whose parent is missing, gives NULL. With
    `selected`, only those names are listed. Names compare ignoring case and
    trailing spaces; the smallest spelling is shown.
    """
    p = t.parties.where(F.col("role") == role)
    child = p.select(F.col("id").alias("party_id"), F.col("parent_id").alias("_pid"))
    parent = p.select(F.col("id").alias("_pid"), F.col("name").alias("FieldName"))
    sections = periods.select(fold("UMR_Risk_Section").alias("_sk")).distinct()
    bridged = (
        t.bridge.where(F.col("role") == role)
        .select("party_id", fold("section_key").alias("_sk"))
        .join(sections, "_sk", "left_semi")
        .select("party_id")
        .distinct()
    )
    names = bridged.join(child, "party_id").join(parent, "_pid", "left").select("FieldName")
    if selected is not None:
        spark = t.parties.sparkSession
        wanted = access.selection_frame(spark, {role: selected}).select(fold("name").alias("_w")).distinct()
        names = names.join(wanted, fold("FieldName") == F.col("_w"), "left_semi")
    return fold_distinct(names.select(F.lit(role).alias("Field"), "FieldName"))


def fold_distinct(facet: DataFrame) -> DataFrame:
    """One row per Field and folded name, showing the smallest spelling."""
    return facet.groupBy("Field", fold("FieldName").alias("_f")).agg(
        F.min("FieldName").alias("FieldName")
    ).select("Field", "FieldName")


def own_role_facet(t: Tables, role: str, role_value: Sequence[str]) -> DataFrame:
    """(Field, FieldName): for each named parent, its smallest bridged child name.

    Unaffected by any other selection. Children count only if the bridge has
    a row of the role naming them.
    """
    p = t.parties.where(F.col("role") == role)
    spark = t.parties.sparkSession
    wanted = access.selection_frame(spark, {role: role_value}).select(fold("name").alias("_parent")).distinct()
    parents = p.select(F.col("id").alias("_pid"), fold("name").alias("_parent")).join(wanted, "_parent")
    bridged = t.bridge.where(F.col("role") == role).select(F.col("party_id").alias("id")).distinct()
    children = p.join(bridged, "id", "left_semi").select(F.col("parent_id").alias("_pid"), "name")
    return (
        children.join(parents, "_pid")
        .groupBy("_parent")
        .agg(F.min("name").alias("FieldName"))
        .select(F.lit(role).alias("Field"), "FieldName")
    )


def value_facets(periods: DataFrame) -> DataFrame:
    """(Field, FieldName): distinct UMRs, and distinct periods as yyyy-MM-dd text (NULL stays NULL)."""
    umrs = periods.select(F.lit(UMR).alias("Field"), F.col(UMR).alias("FieldName"))
    dates = periods.select(F.lit(PERIOD).alias("Field"), F.date_format(PERIOD, "yyyy-MM-dd").alias("FieldName"))
    return umrs.unionByName(dates).distinct()


def filter_facets(
    t: Tables,
    filters: Mapping[str, object] | None = None,
    role: str = "admin",
    role_value: Sequence[str] | str | None = None,
    umr_criteria: str | None = "Active",
    uw_option: str | None = "Lead",
    range_names: Sequence[str] = ("modified_on", PERIOD),
    materialize: bool = True,
) -> DataFrame:
    """(Field, FieldName): the five cross-filtered facet lists for a caller.

    A scalar (text) value of a parameter in `range_names` is read as a date
    range; a list of periods filters by those periods. With `materialize`
    (the default) the surviving contract periods, one row per key and
    period, are checkpointed once to the shared folder for the facets that
    read them.
    """
    from bdxlake.plans.export import resolve_role

    filters = dict(filters or {})
    role = resolve_role(role)
    role_value = _names(role_value)
    party_filters = {r: _names(filters[p]) for p, r in PARTY_PARAMETERS.items() if filters.get(p) is not None}

    contracts = access.contracts_in_scope(t.register, umr_criteria, None, None, _names(filters.get(UMR)))
    if role != "admin":
        if role_value is None or (not isinstance(role_value, DataFrame) and not role_value):
            raise ValueError("a party caller needs role_value")
        own = caller_sections(t, role, role_value, uw_option)
        contracts = contracts.join(
            own.select(fold("section_key").alias("_own")), fold("umr_rc_sn") == F.col("_own"), "left_semi"
        )
    scoped = facet_scope(t, party_filters)
    if scoped is not None:
        contracts = restrict_to_scope(contracts, scoped)

    claims = t.claims
    for name in ("modified_on", PERIOD):
        value = filters.get(name)
        if value is None:
            continue
        if name == "modified_on" or isinstance(value, str) and name in range_names:
            start, end = ordered_range(value)
            claims = filter_date_range(claims, name, start, end)
        elif name == PERIOD:
            claims = filter_periods(claims, _names(value))
    periods = scoped_periods(claims, contracts)
    if materialize:
        # Three facets read the surviving contract periods: compute them once.
        periods = compute_once(periods)

    parts = []
    for r in ("TPA", "Coverholder", "Underwriter"):
        if r == role:
            parts.append(own_role_facet(t, role, role_value))
        else:
            parts.append(party_facet(periods, t, r, party_filters.get(r)))
    parts.append(value_facets(periods))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
