"""Month end, version history, payments and name repairs: hand-worked cases and laws. All claims here are made up."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bdxlake.plans import finance, history, month_end, name_repairs
from bdxlake.sources.ingest import newest_versions
from bdxlake.sources.tables import CLAIM_COLUMNS, SCHEMAS, load_tables
from golden import golden_tables


def _rows(df):
    return sorted(map(str, df.collect()))


def _store(spark, folder, **tables):
    """A source folder with these tables; the others are empty."""
    for name, schema in SCHEMAS.items():
        df = tables.get(name)
        df = spark.createDataFrame([], schema) if df is None else df
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _changed(rows, when, **values):
    """The rows as corrected at `when`."""
    types = dict(rows.dtypes)
    values |= {"modified_on": when}
    return rows.withColumns({c: F.lit(v).cast(types[c]) for c, v in values.items()})


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


def test_claims_as_of_any_time(spark, small):
    t = load_tables(spark, small)
    location = history.store_claim_versions(spark, small)
    assert _rows(history.claims_as_of(spark, location)) == _rows(newest_versions(t.claims, t.updates))
    middle = datetime(2024, 6, 30, 12)
    then = [rows.where(F.col("modified_on") <= F.lit("2024-06-30 12:00:00").cast("timestamp_ntz")) for rows in (t.claims, t.updates)]
    stood = _rows(history.claims_as_of(spark, location, middle))
    assert stood and stood == _rows(newest_versions(*then))


def test_versions_name_what_they_changed(spark, golden):
    one = golden.claims.where("id = 1")
    later = _changed(one, datetime(2024, 5, 1), Claim_Status="open ", Notes="late")
    stale = _changed(one, datetime(2024, 1, 1), Claim_Reference=None)
    same_time = one.withColumn("Notes", F.lit("wins"))
    updates = later.union(later).union(stale).union(same_time)
    found = history.claim_versions(golden.claims.where("id < 3").union(one), updates)
    rows = {(r["id"], r["valid_from"]): r for r in found.collect()}
    assert len(rows) == found.count() == 4
    assert rows[1, datetime(2024, 1, 1)]["changed_columns"] is None
    assert rows[1, datetime(2024, 3, 5)]["changed_columns"] == ["Claim_Reference", "Notes"]
    assert rows[1, datetime(2024, 5, 1)]["changed_columns"] == ["Claim_Status", "Notes"]
    assert rows[1, datetime(2024, 3, 5)]["valid_to"] == datetime(2024, 5, 1)
    assert rows[2, datetime(2024, 3, 5)]["valid_to"] is None


def test_closing_a_month_holds_back_failed_and_unchecked_contracts(spark, golden, tmp_path):
    register = golden.register.withColumn("bdx_status", F.lit(True))
    silent = register.where("id = 1").withColumns({"id": F.lit(9).cast("long"), "umr": F.lit("b0009zz ")})
    fresh = golden.claims.where("id = 2").withColumns({"id": F.lit(4).cast("long"), "Unique_Market_Reference_UMR": F.lit("b0001aa ")})
    critical = golden.checks.where("data_row_id = 2").withColumns(
        {"Critical_Error_Flag": F.lit(1), "failed_rules": F.array(F.lit("late"), F.lit("currency"))}
    )

    def close(name, checks, updates=None):
        source = _store(spark, tmp_path / name, bdx_rows=golden.claims.union(golden.claims).union(fresh), bdx_row_updates=updates,
                        integrity_checks=checks, umr_register=register.union(register).union(silent))
        return source, {r["umr"]: tuple(r)[1:] for r in month_end.close_reporting_month(spark, source).collect()}

    february = date(2024, 2, 1)
    source, outcome = close("clean", golden.checks)
    assert outcome == {
        "B0001AA": (february, 2, 0, 1, "issued"), "B0002BB": (february, 1, 0, 0, "issued"), "B0009ZZ": (february, 0, 0, 0, "missing"),
    }
    place = month_end.month_location(spark, source, february)
    assert sorted(r["id"] for r in spark.read.parquet(f"{place}/issued").collect()) == [2, 3, 4]
    assert month_end.close_month(spark, source) == place
    assert spark.read.parquet(f"{place}/issued").count() == 3

    source, outcome = close("failed", golden.checks.where("data_row_id <> 3").union(critical))
    assert outcome["B0001AA"] == (february, 2, 1, 1, "held")
    assert outcome["B0002BB"] == (february, 1, 0, 1, "held")  # never checked
    held = spark.read.parquet(f"{month_end.month_location(spark, source, february)}/held").collect()
    assert [(r["id"], r["failed_rules"]) for r in held] == [(2, ["currency", "late"])]

    # A correction moves a row into a later month, which then is the one to close.
    moved = _changed(golden.claims.where("id = 2"), datetime(2024, 4, 1), Reporting_Period_End_Date=date(2024, 3, 31))
    _, outcome = close("moved", golden.checks, moved)
    assert outcome["B0001AA"] == (date(2024, 3, 1), 1, 0, 0, "issued")
    assert outcome["B0002BB"][-1] == "missing"


def test_payments_carried_forward(spark, golden, tmp_path):
    def listed(id_, month, before, now):
        return golden.claims.where("id = 1").withColumns({
            "id": F.lit(id_).cast("long"), "Reporting_Period_End_Date": F.lit(month),
            "Previously_Paid_Indemnity": F.lit(before).cast("decimal(18,2)"),
            "Paid_This_Month_Indemnity": F.lit(now).cast("decimal(18,2)"),
        })

    january, march, april = date(2024, 1, 31), date(2024, 3, 31), date(2024, 4, 30)
    rows = listed(1, january, None, 10).union(listed(1, january, None, 10)).union(listed(2, march, 10, 5)).union(listed(3, april, 12, 0))
    source = _store(spark, tmp_path / "paid", bdx_rows=rows, billing_entries=golden.billing.where("txn_id < 12"))
    breaks = [tuple(r)[2:] for r in finance.paid_carry_forward_breaks(spark, source).collect()]
    assert breaks == [("C1", april, march, Decimal("-3.00"), Decimal("0.00"))]
    months = sorted(tuple(r)[1:] for r in finance.paid_against_billed(spark, source).collect())
    d = Decimal
    assert months == [
        (date(2023, 12, 1), d(0), d(10), d(0), d(10), d(-10)),
        (date(2024, 1, 1), d(10), d(20), d(10), d(30), d(-20)),
        (date(2024, 3, 1), d(5), d(0), d(15), d(30), d(-15)),
        (date(2024, 4, 1), d(0), d(0), d(15), d(30), d(-15)),
    ]


def test_subtotals_add_up(spark, small):
    rows = finance.portfolio_position(spark, small).collect()
    for wanted, level in ((lambda r: r["broker"] is None, ["currency"]), (lambda r: r["broker"] and r["umr"] is None, ["currency", "broker"])):
        for total in filter(wanted, rows):
            parts = [r for r in rows if r["umr"] is not None and all(r[c] == total[c] for c in level)]
            for c in ("claims", "open_claims", "reserve", "incurred"):
                assert total[c] == sum(r[c] for r in parts)


def test_names_are_repaired_by_the_nearest_bridged_party(spark, golden, tmp_path):
    claims = golden.claims.withColumns({
        "Coverholder_Name": F.expr("CASE id WHEN 1 THEN 'Äcme Ltd' WHEN 2 THEN 'acme ltd' ELSE 'Acme Inc ' END"),
        "TPA_Name": F.expr("CASE id WHEN 1 THEN ' ' WHEN 2 THEN NULL ELSE 'tasman uk' END"),
    })
    nowhere = claims.where("id = 3").withColumns({"id": F.lit(4).cast("long"), "Risk_Code": F.lit("ZZ"), "TPA_Name": F.lit(None).cast("string")})
    source = _store(spark, tmp_path / "names", bdx_rows=claims.union(claims).union(nowhere), party_tree=golden.parties, party_sections=golden.bridge)
    found = sorted(tuple(r) for r in name_repairs.party_name_repairs(spark, source).collect())
    assert found == [
        ("Coverholder", "B0001AA_PR_1", "ÄCME LTD", 1, 1, ["Acme Ltd"]),
        ("Coverholder", "B0002BB_0_0", "ACME INC ", 1, 1, ["Acme Inc"]),
        ("Coverholder", "B0002BB_ZZ_0", "ACME INC ", 1, None, []),
    ]


def test_empty_tables_give_no_rows(spark, tmp_path):
    source = _store(spark, tmp_path / "empty")
    jobs = [history.claim_version_history, month_end.close_reporting_month, finance.paid_against_billed,
            finance.paid_carry_forward_breaks, finance.portfolio_position, name_repairs.party_name_repairs]
    assert [job(spark, source).count() for job in jobs] == [0] * len(jobs)
    assert history.claims_as_of(spark, history.store_claim_versions(spark, source)).columns == CLAIM_COLUMNS
