"""Facet jobs, each a function of (spark, source folder)."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.operators import access
from bdxlake.operators.filters import filter_date_range, filter_periods, ordered_range
from bdxlake.plans.contract_jobs import smallest_roots
from bdxlake.plans.facets import (
    contract_periods,
    filter_facets,
    own_role_facet,
    party_facet,
    scoped_periods,
    stored_contract_periods,
    value_facets,
)
from bdxlake.sources.tables import load_tables

PERIOD = "Reporting_Period_End_Date"


def facets_admin(spark: SparkSession, source: str) -> DataFrame:
    """Facet lists for an admin with no selections over active contracts."""
    return filter_facets(load_tables(spark, source), role="admin", umr_criteria="Active")


def facets_without_coverholders(spark: SparkSession, source: str) -> DataFrame:
    """Facet lists for an admin whose coverholder selection is an empty list.

    It empties the coverholder facet and narrows no other.
    """
    return filter_facets(load_tables(spark, source), {"Coverholder_Name": []}, role="admin", umr_criteria="Active")


def facets_tpa(spark: SparkSession, source: str) -> DataFrame:
    """Facet lists for a TPA caller (the two roots with the smallest ids) who also selects
    the ten coverholder roots with the smallest ids and the periods from January 2023 to
    December 2024, given as range text in reverse order."""
    t = load_tables(spark, source)
    filters = {
        "Coverholder_Name": smallest_roots(t, "Coverholder", 10),
        PERIOD: "2024-12-31,2023-01-31",
    }
    return filter_facets(
        t, filters, role="TPA", role_value=smallest_roots(t, "TPA", 2), umr_criteria="All", uw_option="All"
    )


def facets_at_every_step(spark: SparkSession, source: str) -> DataFrame:
    """Filter lists of a TPA caller (the two roots with the smallest ids) who narrows the selection step by step.

    Nothing selected; then the periods of 2023 and 2024; then also the ten
    coverholder roots with the smallest ids; then also rows loaded in the
    first half of 2024. All steps read the stored contract periods.
    """
    t = replace(load_tables(spark, source), claims=stored_contract_periods(spark, source))
    caller = smallest_roots(t, "TPA", 2)
    choices = {
        PERIOD: "2024-12-31,2023-01-31",
        "Coverholder_Name": smallest_roots(t, "Coverholder", 10),
        "modified_on": "2024-06-30,2024-01-01",
    }
    steps = []
    for n in range(len(choices) + 1):
        chosen = dict(list(choices.items())[:n])
        lists = filter_facets(t, chosen, role="TPA", role_value=caller, umr_criteria="All", uw_option="All")
        steps.append(lists.select(F.lit(n).alias("step"), "Field", "FieldName"))
    return reduce(DataFrame.unionByName, steps)


def own_role_facet_job(spark: SparkSession, source: str) -> DataFrame:
    """The own-role facet of a TPA caller naming the two TPA roots with the smallest ids."""
    t = load_tables(spark, source)
    return own_role_facet(t, "TPA", smallest_roots(t, "TPA", 2))


def _active_periods(t, claims: DataFrame) -> DataFrame:
    return scoped_periods(claims, access.contracts_in_scope(t.register, "Active"))


def contract_periods_job(spark: SparkSession, source: str) -> DataFrame:
    """Register keys with claims per period, with UMR and section, over active contracts."""
    t = load_tables(spark, source)
    return contract_periods(t.claims, access.contracts_in_scope(t.register, "Active"))


def party_facet_job(spark: SparkSession, source: str) -> DataFrame:
    """Coverholder facet for period 2024-12-31 over active contracts."""
    t = load_tables(spark, source)
    periods = _active_periods(t, filter_periods(t.claims, ["2024-12-31"]))
    return party_facet(periods, t, "Coverholder")


def value_facets_job(spark: SparkSession, source: str) -> DataFrame:
    """UMR and period facets for claims loaded in the first half of 2024, over active contracts."""
    t = load_tables(spark, source)
    start, end = ordered_range("2024-06-30,2024-01-01")
    periods = _active_periods(t, filter_date_range(t.claims, "modified_on", start, end))
    return value_facets(periods)
