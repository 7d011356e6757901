"""Row-level access: from party names to aliases, sections, contracts and claims.

Every function works on a *scope* column, so one plan serves a single report
call (one scope) or a whole table of saved requests (one scope per request).
Party tables are small and fixed in size; bridges, the register and claims
grow with the data, so they are joined by key and left to adaptive execution
to pick broadcast or shuffle from their measured size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.text import blank_to_zero, fold

SCOPE = "scope"

# Bits used to tell roles apart when intersecting section sets.
ROLE_BITS = {"Coverholder": 1, "TPA": 2, "Underwriter": 4}


def selection_frame(
    spark: SparkSession, names_by_role: Mapping[str, Iterable[str] | DataFrame | None], scope: int = 0
) -> DataFrame:
    """A (scope, role, name) frame of one call's party parameters.

    Each role maps to a list of names or to a DataFrame with a `name` column
    (for a selection that is itself computed from the tables).
    """
    rows, frames = [], []
    for role, names in names_by_role.items():
        if names is None:
            continue
        if isinstance(names, DataFrame):
            frames.append(names.select(F.lit(scope).cast("long").alias(SCOPE), F.lit(role).alias("role"), "name"))
        else:
            rows.extend((scope, role, n) for n in names)
    out = spark.createDataFrame(rows, "scope long, role string, name string")
    for f in frames:
        out = out.unionByName(f)
    return out


def expand_parties(parties: DataFrame, selection: DataFrame, roots_only: bool) -> DataFrame:
    """(scope, role, alias_id, alias_name): direct children of the selected parties.

    A selected name matches parties of the same role ignoring case and trailing
    spaces; with `roots_only` it must also be a root. The selected party itself
    is not an alias, nor are grandchildren.
    """
    named = parties.select(
        "role", F.col("id").alias("parent_key"), fold("name").alias("fname"), "parent_id"
    )
    if roots_only:
        named = named.where(F.col("parent_id").isNull())
    picked = (
        selection.select(SCOPE, "role", fold("name").alias("fname"))
        .where(F.col("fname").isNotNull())
        .join(named, ["role", "fname"])
        .select(SCOPE, "role", "parent_key")
        .distinct()
    )
    children = parties.where(F.col("parent_id").isNotNull()).select(
        "role",
        F.col("parent_id").alias("parent_key"),
        F.col("id").alias("alias_id"),
        F.col("name").alias("alias_name"),
    )
    return picked.join(children, ["role", "parent_key"]).select(SCOPE, "role", "alias_id", "alias_name")


def filter_lead_follow(bridge: DataFrame, uw_option: str | None) -> DataFrame:
    """Underwriter bridge rows by position: 'Lead' keeps lead, 'Follow' keeps follow, else all.

    Rows of the other roles pass unchanged. NULL lead is neither lead nor follow.
    """
    opt = (uw_option or "").rstrip().upper()
    is_uw = F.col("role") == "Underwriter"
    if opt == "LEAD":
        return bridge.where(~is_uw | F.coalesce(F.col("lead"), F.lit(False)))
    if opt == "FOLLOW":
        return bridge.where(~is_uw | F.coalesce(~F.col("lead"), F.lit(False)))
    return bridge


def bridged_sections(bridge: DataFrame, aliases: DataFrame) -> DataFrame:
    """(scope, role, section_key, umr, risk_code, section_no): sections bridged to the aliases.

    Rows may repeat; every consumer either semi-joins or de-duplicates them.
    """
    b = bridge.select(
        "role",
        F.col("party_id").alias("alias_id"),
        "section_key",
        "umr",
        blank_to_zero("risk_code").alias("risk_code"),
        blank_to_zero("section_no").alias("section_no"),
    )
    return (
        aliases.select(SCOPE, "role", "alias_id")
        .join(b, ["role", "alias_id"])
        .select(SCOPE, "role", "section_key", "umr", "risk_code", "section_no")
    )


def lead_sections(bridge: DataFrame) -> DataFrame:
    """(lead_umr, lead_rc, lead_sn): folded section parts that have a lead underwriter."""
    return (
        bridge.where((F.col("role") == "Underwriter") & F.coalesce(F.col("lead"), F.lit(False)))
        .select(
            fold("umr").alias("lead_umr"),
            fold(blank_to_zero("risk_code")).alias("lead_rc"),
            fold(blank_to_zero("section_no")).alias("lead_sn"),
        )
        .distinct()
    )


def require_lead_underwriter(sections: DataFrame, bridge: DataFrame) -> DataFrame:
    """Keep sections that have at least one lead underwriter (UMR, risk, section match)."""
    lead = lead_sections(bridge)
    cond = (
        (fold("umr") == F.col("lead_umr"))
        & (fold(blank_to_zero("risk_code")) == F.col("lead_rc"))
        & (fold(blank_to_zero("section_no")) == F.col("lead_sn"))
    )
    return sections.join(lead, cond, "left_semi")


def party_key(role: Column | str = "role", party: Column | str = "alias_id") -> Column:
    """One text for a role and the id of a party in it."""
    return F.concat_ws(":", role, party)


def _mask(parties: str) -> Column:
    """64 bits, with one set for each party: lists without a common bit have no common party."""
    bit = lambda p: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(p), F.lit(64)).cast("int"))
    return F.aggregate(parties, F.lit(0).cast("long"), lambda mask, p: mask.bitwiseOR(bit(p)))


def _first_met(sections: DataFrame, scopes: DataFrame, by: str) -> DataFrame:
    """Join scopes to the sections of the parties in their list `by`, each pair once.

    `sections` has one row per section with its list `parties`. Scopes times
    sections can be far more rows than either side, so no pair is kept to
    compare it with others: it comes only from the first of the section's
    parties that the scope has. Scopes are spread by count, as few of them
    meet many sections.
    """
    tasks = int(scopes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parties = sections.select("*", F.posexplode("parties").alias("_at", "party")).withColumn(
        "_earlier", F.slice("parties", F.lit(1), F.col("_at"))
    ).withColumn("_earlier_mask", _mask("_earlier"))
    wanted = scopes.withColumn("_mask", _mask(by)).repartition(tasks, SCOPE).withColumn("party", F.explode(by))
    # Most pairs are settled by the masks, without going through the lists.
    apart = F.col("_earlier_mask").bitwiseAND(F.col("_mask")) == 0
    return wanted.join(parties, "party").where(apart | ~F.arrays_overlap("_earlier", by))


def union_scopes(bridge: DataFrame, aliases: DataFrame) -> DataFrame:
    """(scope, section_key): sections bridged to any party of a scope, each once.

    `bridge` has (party, section_key) and `aliases` (scope, party), a party
    being any text that tells it apart, such as its `party_key`.
    """
    sections = bridge.groupBy("section_key").agg(F.sort_array(F.collect_set("party")).alias("parties"))
    scopes = aliases.groupBy(SCOPE).agg(F.collect_set("party").alias("_has"))
    return _first_met(sections, scopes, "_has").select(SCOPE, "section_key")


def shared_sections(bridge: DataFrame, aliases: DataFrame) -> DataFrame:
    """(scope, section_key): what `intersect_scopes` gives for the sections bridged to the aliases, for many scopes at once.

    Keys that differ only in case or trailing spaces are one section, named
    by the least of those bridged to the scope.
    """
    bridged = bridge.select("role", F.col("party_id").alias("alias_id"), "section_key").withColumn("party", party_key())
    written = F.struct("section_key", "party")
    least, most = F.min("section_key"), F.max("section_key")
    sections = bridged.groupBy(fold("section_key").alias("_folded")).agg(
        F.sort_array(F.collect_set("party")).alias("parties"),
        least.alias("section_key"),
        F.when(least != most, F.sort_array(F.collect_set(written))).alias("_written"),
    )
    # A role whose parties are bridged to nothing takes no part.
    matched = aliases.join(bridged, ["role", "alias_id"], "left_semi").withColumn("party", party_key())
    scopes = matched.groupBy(SCOPE).agg(
        *[F.collect_set(F.when(F.col("role") == r, F.col("party"))).alias(f"_{r}") for r in ROLE_BITS]
    )
    lists = [F.col(f"_{r}") for r in ROLE_BITS]
    scopes = scopes.withColumn("_led_by", F.coalesce(*[F.when(F.size(c) > 0, c) for c in lists]))
    shared = _first_met(sections, scopes, "_led_by")
    for c in lists:
        shared = shared.where((F.size(c) == 0) | F.arrays_overlap("parties", c))
    own = F.filter("_written", lambda w: F.array_contains(F.concat(*lists), w["party"]))
    return shared.select(SCOPE, F.coalesce(own[0]["section_key"], "section_key").alias("section_key"))


def intersect_scopes(sections: DataFrame) -> DataFrame:
    """(scope, section_key): sections present for every role that matched something.

    Roles whose section set is empty are absent from `sections` and so do not
    take part; each scope needs as many roles as it actually has.
    """
    bit = F.lit(0)
    for role, b in ROLE_BITS.items():
        bit = F.when(F.col("role") == role, F.lit(b)).otherwise(bit)
    tagged = sections.select(SCOPE, fold("section_key").alias("fkey"), "section_key", bit.alias("bit"))
    need = tagged.groupBy(SCOPE).agg(F.bit_or("bit").alias("need"))
    have = tagged.groupBy(SCOPE, "fkey").agg(
        F.bit_or("bit").alias("have"), F.min("section_key").alias("section_key")
    )
    return (
        have.join(need, SCOPE)
        .where(F.col("have") == F.col("need"))
        .select(SCOPE, "section_key")
    )


def contracts_in_scope(
    register: DataFrame,
    umr_criteria: str | None = "Active",
    fcp_status: str | None = None,
    sections: DataFrame | None = None,
    umrs: list[str] | None = None,
) -> DataFrame:
    """Register rows passing the status filters, inside the sections if given."""
    from bdxlake.operators.filters import filter_contract_status, filter_umrs

    reg = filter_contract_status(register, umr_criteria, fcp_status)
    reg = filter_umrs(reg, umrs, "umr")
    if sections is not None:
        keys = sections.select(fold("section_key").alias("_sk"))
        reg = reg.join(keys, fold("umr_rc_sn") == F.col("_sk"), "left_semi")
    return reg


def contract_keys(contracts: DataFrame) -> DataFrame:
    """Folded register keys, the build side of the claims-to-contracts semi-join."""
    return contracts.select(fold("umr_rc_cc_sn").alias("_ck")).where(F.col("_ck").isNotNull())


def claims_in_scope(
    claims: DataFrame, contracts: DataFrame | None = None, sections: DataFrame | None = None
) -> DataFrame:
    """Claim rows whose stored BDX key is a contract's and/or whose stored section is in scope."""
    if contracts is not None:
        claims = claims.join(
            contract_keys(contracts), fold("UMR_Risk_Cat_Section") == F.col("_ck"), "left_semi"
        )
    if sections is not None:
        keys = sections.select(fold("section_key").alias("_sk"))
        claims = claims.join(keys, fold("UMR_Risk_Section") == F.col("_sk"), "left_semi")
    return claims


def filter_party_rows(claims: DataFrame, aliases: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Keep claim rows whose raw party name is an alias, for each listed role (ANDed).

    Only roles present in `roles` are tested; names compare ignoring case and
    trailing spaces, and NULL never matches.
    """
    column = {"TPA": "TPA_Name", "Coverholder": "Coverholder_Name", "Underwriter": "Underwriter"}
    for role in roles:
        names = aliases.where(F.col("role") == role).select(fold("alias_name").alias(f"_{role}"))
        claims = claims.join(names, fold(column[role]) == F.col(f"_{role}"), "left_semi")
    return claims
