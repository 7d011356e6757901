"""What every party may see, worked out for all of them at once.

Callers are the root parties of each role. Their sections come from the
bridge, under the lead rules; contracts and claims follow from the sections.
Claims are reduced to distinct keys and values before they meet the callers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR
from bdxlake.functions.text import fold
from bdxlake.operators import access
from bdxlake.session import area, materialize, tag
from bdxlake.sources.tables import Tables, load_tables

PERIOD = "Reporting_Period_End_Date"
CALLER = ["role", "party_id"]


def caller_aliases(t: Tables) -> DataFrame:
    """(role, party_id, alias_id, alias_name): the direct children of every root party."""
    people = t.parties.dropDuplicates(["role", "id"])
    roots = people.where(F.col("parent_id").isNull()).select("role", F.col("id").alias("party_id"))
    children = people.select(
        "role", F.col("parent_id").alias("party_id"), F.col("id").alias("alias_id"), F.col("name").alias("alias_name")
    )
    return roots.join(children, CALLER)


def caller_sections(t: Tables, aliases: DataFrame) -> DataFrame:
    """(role, party_id, section): sections each caller may see.

    Underwriters see those they lead, TPAs those that some underwriter leads.
    """
    allowed = access.filter_lead_follow(t.bridge, "Lead")
    of_tpa = F.col("role") == "TPA"
    allowed = allowed.where(~of_tpa).unionByName(access.require_lead_underwriter(allowed.where(of_tpa), t.bridge))
    allowed = allowed.select("role", F.col("party_id").alias("alias_id"), fold("section_key").alias("section"))
    return aliases.join(allowed.where("section is not null").distinct(), ["role", "alias_id"]).select(*CALLER, "section").distinct()


def caller_contracts(t: Tables, sections: DataFrame) -> DataFrame:
    """(role, party_id, contract): keys of active contracts in each caller's sections."""
    active = access.contracts_in_scope(t.register, "Active").select(
        fold("umr_rc_sn").alias("section"), fold("umr_rc_cc_sn").alias("contract")
    )
    return sections.join(active.where("contract is not null").distinct(), "section").select(*CALLER, "contract").distinct()


def party_access_audit(spark: SparkSession, source: str) -> DataFrame:
    """How many aliases, sections, contract keys and claim rows each root party can see."""
    t = load_tables(spark, source)
    aliases = caller_aliases(t)
    sections = materialize(caller_sections(t, aliases))
    # A claim row has one key, so counts per key add up without repeats.
    claims = t.claims.select("id", fold("UMR_Risk_Cat_Section").alias("contract")).dropDuplicates(["id"])
    claims = claims.groupBy("contract").agg(F.count("*").alias("rows"))
    seen = caller_contracts(t, sections).join(claims, "contract", "left").groupBy(*CALLER).agg(
        F.count("*").alias("contract_keys"), F.sum("rows").alias("claim_rows")
    )
    roots = t.parties.where(F.col("parent_id").isNull()).dropDuplicates(["role", "id"])
    out = roots.select("role", F.col("id").alias("party_id"), "name")
    for part in (
        aliases.groupBy(*CALLER).agg(F.count("*").alias("aliases")),
        sections.groupBy(*CALLER).agg(F.count("*").alias("sections")),
        seen,
    ):
        out = out.join(part, CALLER, "left")
    return out.select(*CALLER, "name", "aliases", "sections", "contract_keys", "claim_rows").fillna(0)


def store_caller_facets(spark: SparkSession, source: str) -> str:
    """Store the filter lists of every caller, replacing earlier ones; returns their location.

    Files are laid out by role and sorted by party, so reading one caller's
    lists skips the rest.
    """
    t = load_tables(spark, source)
    aliases = caller_aliases(t)
    contracts = materialize(caller_contracts(t, caller_sections(t, aliases)))
    claims = materialize(
        t.claims.select(
            fold("UMR_Risk_Cat_Section").alias("contract"), fold("UMR_Risk_Section").alias("section"),
            UMR, F.date_format(PERIOD, "yyyy-MM-dd").alias(PERIOD),
        ).join(contracts.select("contract"), "contract", "left_semi").distinct()
    )

    def values(column: str) -> DataFrame:
        held = claims.select("contract", F.col(column).alias("FieldName")).distinct()
        return contracts.join(held, "contract").select(*CALLER, F.lit(column).alias("Field"), "FieldName")

    people = t.parties.dropDuplicates(["role", "id"]).select(F.col("role").alias("Field"), "id", "name", "parent_id")
    parents = people.select("Field", F.col("id").alias("parent_id"), F.col("name").alias("FieldName"))
    bridge = t.bridge.select(F.col("role").alias("Field"), F.col("party_id").alias("id"), fold("section_key").alias("section"))
    named = bridge.distinct().join(people.drop("name"), ["Field", "id"]).join(parents, ["Field", "parent_id"], "left")
    sections = contracts.join(claims.select("contract", "section").distinct(), "contract").select(*CALLER, "section")
    others = sections.distinct().join(named.select("section", "Field", "FieldName").distinct(), "section")
    others = others.where("Field <> role").select(*CALLER, "Field", "FieldName")

    bridged = t.bridge.select("role", F.col("party_id").alias("alias_id"))
    own = aliases.join(bridged, ["role", "alias_id"], "left_semi").groupBy(*CALLER).agg(F.min("alias_name").alias("FieldName"))
    own = own.select(*CALLER, F.col("role").alias("Field"), "FieldName")

    lists = values(UMR).unionByName(values(PERIOD)).unionByName(others).distinct().unionByName(own)
    location = area(spark, "caller_facets", tag(source))
    stored = lists.repartitionByRange("role", "party_id").sortWithinPartitions("role", "party_id")
    stored.write.mode("overwrite").partitionBy("role").parquet(location)
    return location


def read_caller_facets(spark: SparkSession, location: str, role: str | None = None, party_id: int | None = None) -> DataFrame:
    """(role, party_id, Field, FieldName): stored filter lists, of one role or caller if named."""
    lists = spark.read.schema("party_id long, Field string, FieldName string, role string").parquet(location)
    if role is not None:
        lists = lists.where(F.col("role") == role)
    if party_id is not None:
        lists = lists.where(F.col("party_id") == party_id)
    return lists.select(*CALLER, "Field", "FieldName")


def facets_for_every_caller(spark: SparkSession, source: str) -> DataFrame:
    """The stored filter lists of every caller, made anew."""
    return read_caller_facets(spark, store_caller_facets(spark, source))
