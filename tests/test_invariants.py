"""Invariants that must hold whatever the data: file numbering, entitlement, paging, partitioning."""

import dataclasses

from pyspark.sql import functions as F

from bdxlake.functions.keys import bdx_key
from bdxlake.functions.text import fold
from bdxlake.operators import access
from bdxlake.plans.contract_jobs import smallest_roots
from bdxlake.plans.contracts import contract_page, filtered_contracts
from bdxlake.plans.export import export_rows
from bdxlake.plans.facet_jobs import facets_at_every_step
from bdxlake.plans.facets import PERIOD, filter_facets
from bdxlake.sources.tables import load_tables

COLUMNS = ["Coverholder_Name", "Unique_Market_Reference_UMR", "Reporting_Period_End_Date", "Claim_Status"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_file_numbers_are_dense_from_one(spark, small):
    t = load_tables(spark, small)
    for export_by, group in [("umr", ""), ("", "Broker"), ("tpa", "Coverholder"), ("", "")]:
        out = export_rows(t, COLUMNS, export_by=export_by, group_by_selection=group, umr_criteria="All")
        pairs = {(r["FileName"], r["FileNumber"]) for r in out.collect()}
        numbers = sorted({n for _, n in pairs})
        assert numbers == list(range(1, len(numbers) + 1))
        assert len({n for _, n in pairs}) == len({f for f, _ in pairs})


def test_redelivered_copies_change_nothing(spark, small):
    t = load_tables(spark, small)
    doubled = dataclasses.replace(t, claims=t.claims.unionByName(t.claims).repartition(7))
    for mode in ("umr", "section_no"):
        a = export_rows(t, COLUMNS, export_by=mode, umr_criteria="All")
        b = export_rows(doubled, COLUMNS, export_by=mode, umr_criteria="All")
        assert rows(a) == rows(b)


def test_party_caller_stays_inside_entitlement(spark, small):
    t = load_tables(spark, small)
    callers = smallest_roots(t, "Coverholder", 2)
    out = export_rows(t, COLUMNS, export_by="umr", umr_criteria="All", role="Coverholder", role_value=callers)
    aliases = access.expand_parties(t.parties, access.selection_frame(spark, {"Coverholder": callers}), True)
    allowed = access.bridged_sections(t.bridge, aliases).select(fold("section_key").alias("k"))
    visible_keys = t.claims.join(allowed, fold("UMR_Risk_Section") == F.col("k"), "left_semi").select(
        bdx_key().alias("BDX_Key"))
    exported = out.select("BDX_Key").distinct()
    assert exported.count() > 0
    assert exported.join(visible_keys, "BDX_Key", "left_anti").count() == 0


def test_pages_partition_the_filtered_set(spark, small):
    t = load_tables(spark, small)
    everything = {r["id"] for r in filtered_contracts(t, "All", "All", "All", "All").collect()}
    seen = []
    page = 1
    while True:
        _, rows_ = contract_page(t, "All", "All", "All", "All", page=page, page_size=7,
                                 sort=(("claim_status", "desc"), ("umr", "asc")))
        ids = [r["id"] for r in rows_.collect()]
        if not ids:
            break
        seen.extend(ids)
        page += 1
    assert sorted(seen) == sorted(everything)
    total, _ = contract_page(t, "All", "All", "All", "All")
    assert total.collect()[0]["TotalRecords"] == len(everything)


def test_facets_from_stored_periods_equal_those_from_claims(spark, small):
    t = load_tables(spark, small)
    found = facets_at_every_step(spark, small)
    assert "bdx_rows" not in "".join(found.inputFiles())
    rows = [tuple(r) for r in found.collect()]
    chosen = {
        PERIOD: "2023-01-31,2024-12-31",
        "Coverholder_Name": smallest_roots(t, "Coverholder", 10),
        "modified_on": "2024-01-01,2024-06-30",
    }
    for step, filters in ((0, {}), (3, chosen)):
        caller = smallest_roots(t, "TPA", 2)
        want = filter_facets(t, filters, role="TPA", role_value=caller, umr_criteria="All", uw_option="All")
        assert sorted(map(str, (r[1:] for r in rows if r[0] == step))) == sorted(str(tuple(r)) for r in want.collect())
    assert len({r[0] for r in rows}) == 4
