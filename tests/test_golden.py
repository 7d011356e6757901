"""Hand-worked cases over the tiny bordereau in golden.py."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bdxlake.operators.filters import filter_periods
from bdxlake.operators.quality import filter_by_flags
from bdxlake.plans.contracts import contract_page
from bdxlake.plans.export import export_rows
from bdxlake.plans.facets import filter_facets
from golden import golden_tables

COLUMNS = ["Coverholder_Name", "TPA_Name", "Reporting_Period_End_Date"]
GRAIN = ["Unique_Market_Reference_UMR"]


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def files(df):
    return sorted(
        (r["FileNumber"], r["FileName"], r["current_month_sum"], r["previous_month_sum"]) for r in df.collect()
    )


def d(x):
    return Decimal(x).quantize(Decimal("0.01"))


def test_export_by_umr(t):
    out = export_rows(t, COLUMNS, export_by="umr", umr_criteria="All")
    assert files(out) == [
        (1, "Acme-B0001AA-(RptDate-2024-01-31)", d(40), d(30)),
        (2, "Acme-B0001AA-(RptDate-2024-02-29)", d(40), d(30)),
        (3, "Acme-B0002BB-(RptDate-2024-02-29)", d(5), d(0)),
    ]
    assert out.columns[:4] == ["FileNumber", "Reporting_Period_End_Date_Folder", "Group_By_Selection_Folder", "FileName"]
    assert out.columns[4:] == COLUMNS + ["BDX_Key", "current_month_sum", "previous_month_sum"]


def test_clean_groups_only(t):
    out = export_rows(t, COLUMNS, export_by="umr", umr_criteria="All", flags=["No Flag"], flag_grain=GRAIN)
    assert files(out) == [(1, "Acme-B0002BB-(RptDate-2024-02-29)", d(5), d(0))]


def test_both_flags_on_drop_clean_groups(t):
    out = export_rows(t, COLUMNS, export_by="umr", umr_criteria="All",
                      flags=["Critical_Error_Flag", "Non_Critical_Flag"], flag_grain=GRAIN)
    assert files(out) == [
        (1, "Acme-B0001AA-(RptDate-2024-01-31)", d(40), d(30)),
        (2, "Acme-B0001AA-(RptDate-2024-02-29)", d(40), d(30)),
    ]


def test_grouped_by_underwriter_credits_each_underwriter(t):
    out = export_rows(t, COLUMNS, export_by="", group_by_selection="Underwriter", umr_criteria="All")
    assert files(out) == [
        (1, "North 100-(RptDate-2024-01-31)", d(40), d(30)),
        (2, "North 100-(RptDate-2024-02-29)", d(40), d(30)),
        (3, "South 200-(RptDate-2024-01-31)", d(45), d(30)),
        (4, "South 200-(RptDate-2024-02-29)", d(45), d(30)),
        (4, "South 200-(RptDate-2024-02-29)", d(45), d(30)),
    ]
    assert {r["Group_By_Selection_Folder"] for r in out.collect()} == {"North 100", "South 200"}


def test_coverholder_caller_sees_only_own_sections(t):
    out = export_rows(t, COLUMNS, export_by="umr", umr_criteria="All", role="Coverholder", role_value=["Acme"])
    assert len(out.collect()) == 3
    # A TPA selection also requires a lead underwriter on every section: SB has none.
    out = export_rows(t, COLUMNS, export_by="umr", umr_criteria="All", role="Coverholder", role_value=["Acme"],
                      filters={"TPA_Name": ["Tasman"]})
    assert {r["FileName"] for r in out.collect()} == {
        "Acme-B0001AA-(RptDate-2024-01-31)", "Acme-B0001AA-(RptDate-2024-02-29)"}


def test_unknown_mode_and_role_are_refused(t):
    with pytest.raises(ValueError):
        export_rows(t, COLUMNS, export_by="nope")
    with pytest.raises(ValueError):
        export_rows(t, COLUMNS, role="Broker")


def facets(df):
    return sorted((r["Field"], r["FieldName"]) for r in df.collect())


def test_facets_for_tpa_caller(t):
    out = filter_facets(t, role="TPA", role_value=["Tasman"], umr_criteria="All")
    assert facets(out) == sorted([
        ("TPA", "Tasman UK"), ("Coverholder", "Acme"), ("Unique_Market_Reference_UMR", "B0001AA"),
        ("Reporting_Period_End_Date", "2024-01-31"), ("Reporting_Period_End_Date", "2024-02-29"),
        ("Underwriter", "North"), ("Underwriter", "South"),
    ])


def test_facets_for_following_underwriter_with_lead_option(t):
    out = filter_facets(t, role="Underwriter", role_value=["South"], umr_criteria="All", uw_option="Lead")
    assert facets(out) == [("Underwriter", "South 200")]


def test_contract_page(t):
    total, rows = contract_page(t, "All", "All", "All", "All", page=1, page_size=10)
    assert total.collect()[0]["TotalRecords"] == 2
    got = {r["id"]: (r["reserve_status"], r["claim_status"]) for r in rows.collect()}
    assert got == {1: ("1", "1"), 2: ("0", "0")}
    total, rows = contract_page(t, "All", "All", "False", "All", page=1, page_size=10)
    assert total.collect()[0]["TotalRecords"] == 1
    assert [r["id"] for r in rows.collect()] == [2]


def test_billing_of_undated_claims_stays_out_of_export_totals(t):
    """An undated claim on a key of its own, with billing, changes no total. The rows are made up."""
    columns = ["Unique_Market_Reference_UMR"]
    want = sorted(map(tuple, export_rows(t, columns, export_by="").collect()), key=str)
    claims = t.claims.withColumn("Reporting_Period_End_Date", F.lit(None).cast("date"))
    claims = claims.withColumn("id", F.col("id") + 100).withColumn("Year_of_Account", F.lit(1999))
    key = F.regexp_replace("bdx_key", "_[0-9]+$", "_1999")
    more = replace(t, claims=t.claims.union(claims), billing=t.billing.union(t.billing.withColumn("bdx_key", key)))
    got = sorted(map(tuple, export_rows(more, columns, export_by="").collect()), key=str)
    assert got == want


def test_facets_take_a_date_pair_like_text(t):
    text = facets(filter_facets(t, {"modified_on": "2001-01-01,2001-02-01"}))
    assert facets(filter_facets(t, {"modified_on": ("2001-01-01", "2001-02-01")})) == text
    assert text != facets(filter_facets(t, {}))


def test_blank_period_matches_nothing_and_flags_need_a_grain(t):
    assert filter_periods(t.claims, [""]).count() == 0
    with pytest.raises(ValueError):
        filter_by_flags(t.claims, t.claims, [], ["No Flag"])
