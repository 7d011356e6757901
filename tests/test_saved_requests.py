"""Saved requests run together give what each gives alone. All requests here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR
from bdxlake.operators.requests import explode_request_values, request_date_ranges
from bdxlake.plans.export import PERIOD, export_rows
from bdxlake.sources.tables import REQUEST_SCHEMA, SCHEMAS, load_tables

COLUMNS = ["Claim_Status", UMR, PERIOD, "Coverholder_Name", "Patient_Name", "No_Such_Column", UMR, "Total_Incurred"]
ONE_ON = [{"name": "Critical_Error_Flag", "value": 0}, {"name": "Non_Critical_Flag", "value": 1}]
CLEAN = [{"name": "Critical_Error_Flag", "value": 0}, {"name": "Non_Critical_Flag", "value": 0}]


def _requests(spark, t):
    """(id, options of a single export, the same as a saved request); the first options are for `export_rows`."""
    def roots(role, n=3):
        p = t.parties.where(f"role = '{role}'")
        own = p.where("parent_id is null").join(p.selectExpr("parent_id as id").distinct(), "id", "left_semi")
        return [r["name"] for r in own.orderBy("id").limit(n).collect()]

    coverholders, tpas, underwriters = roots("Coverholder", 6), roots("TPA", 6), roots("Underwriter", 8)
    umrs = [r[0] for r in t.register.where("bdx_status").groupBy("umr").count().orderBy(F.desc("count"), "umr").limit(3).collect()]
    dates = [str(r[0]) for r in t.claims.where(f"{PERIOD} is not null").select(PERIOD).distinct().orderBy(PERIOD).collect()]
    cases = [
        dict(export_by="umr", flags=ONE_ON),
        dict(export_by="", group="Broker", criteria="All", filters={UMR: [umrs[0].lower() + " ", umrs[1]], PERIOD: dates[::2]}),
        dict(export_by="", filters={PERIOD: dates[5:30]}, flags=CLEAN, grain=["Risk_Code", "Section_No"]),
        dict(export_by="Section_No ", filters={"modified_on": f"{dates[-8]},{dates[3]}"}),
        dict(export_by="lloyds_cat_code", criteria="Inactive"),
        dict(export_by="TPA", role="TPA", who=tpas),
        dict(export_by="umr-risk_code", group="Coverholder", role="Coverholder", who=coverholders, flags=ONE_ON, grain=[UMR]),
        dict(export_by="umr", role="Coverholder", who=coverholders[:3], filters={"Coverholder_Name": coverholders[2:]}),
        dict(export_by="underwriter", role="Underwriter", who=underwriters, position="Follow"),
        dict(export_by="umr", group="None", role="Underwriter", who=underwriters, filters={"TPA_Name": tpas}, position="All"),
        dict(export_by="umr-lloyds_cat_code", filters={"Underwriter_Name": underwriters, "Coverholder_Name": coverholders}),
        dict(export_by="coverholder", filters={"Coverholder_Name": []}),
    ]
    single, saved = {}, []
    for k, c in enumerate(cases, 101):
        filters, flags = c.get("filters", {}), c.get("flags")
        labels = {None: None, str(ONE_ON): ["No Flag", "Non_Critical_Flag"], str(CLEAN): ["No Flag"]}[flags and str(flags)]
        grain = c.get("grain", [UMR, PERIOD])
        role, who = c.get("role", "admin"), ",".join(c["who"]) if "who" in c else None
        single[k] = dict(
            filters=filters, flags=labels, flag_grain=grain, export_by=c["export_by"], group_by_selection=c.get("group", ""),
            umr_criteria=c.get("criteria", "Active"), role=role, role_value=who, uw_option=c.get("position", "Lead"),
        )
        parameters = [{"name": n, "type": "list", "value": v} for n, v in filters.items()]
        saved.append(
            (k, None, role, who, c["export_by"], c.get("group", ""), c.get("criteria", "Active"), c.get("position", "Lead"),
             json.dumps(parameters), json.dumps(flags or []), json.dumps(COLUMNS), json.dumps(grain))
        )
    return single, saved


@pytest.fixture(scope="module")
def source(spark, small, tmp_path_factory):
    """A copy of the tables with requests of its own, and what each of them is as a single export."""
    folder = str(tmp_path_factory.mktemp("requests"))
    for name in SCHEMAS:
        if name != "export_requests":
            spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    single, saved = _requests(spark, load_tables(spark, small))
    basic = saved[0]
    saved += [
        (201, *basic[1:5], "Region", *basic[6:]),  # an unknown grouping
        (202, *basic[1:11], "[]"),  # flags without a grain
        (203, *basic[1:11], '["No_Such_Column"]'),
    ]
    spark.createDataFrame(saved, REQUEST_SCHEMA).write.parquet(f"{folder}/export_requests.parquet")
    return folder, single


def test_text_that_looks_like_an_array_stays_text(spark):
    values = [["a,b", " c\t"], "[1, 2]", 7.5, [], "", "2024-02-01,2023-01-01"]
    text = json.dumps([{"name": f"p{k}", "value": v} for k, v in enumerate(values)])
    requests = spark.createDataFrame([(1, text)], "request_id long, parameters string")
    got = [(r["name"], r["value"]) for r in explode_request_values(requests).collect()]
    assert sorted(got) == sorted(
        [("p0", "a,b"), ("p0", "c"), ("p1", "[1"), ("p1", "2]"), ("p2", "7.5"), ("p3", ""), ("p4", ""),
         ("p5", "2024-02-01"), ("p5", "2023-01-01")]
    )
    assert [str(r.start) for r in request_date_ranges(requests, ("p5",)).collect()] == ["2023-01-01"]
