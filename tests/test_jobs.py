"""Jobs without exact SQL: approximate answers, the model, streams, batch reruns and plan shape."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from bdxlake.jobs import JOBS
from bdxlake.operators.model import critical_flag_model
from bdxlake.plans.data_checks import approx_claims_per_umr, billing_amount_quantiles
from bdxlake.sources.tables import SCHEMAS, load_tables
from bdxlake.streaming import jobs as streams


def test_approx_claims_within_ten_percent(spark, small):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT Unique_Market_Reference_UMR, count(DISTINCT Claim_Reference) FROM '{small}/bdx_rows.parquet' "
        "WHERE Unique_Market_Reference_UMR IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx_claims_per_umr(spark, small).collect()}
    assert set(got) == set(exact)
    for umr, n in exact.items():
        assert abs(got[umr] - n) <= 0.1 * n


def test_quantiles_within_rank_bound(spark, small):
    con = duckdb.connect()
    for r in billing_amount_quantiles(spark, small).collect():
        amounts = [a for (a,) in con.execute(
            f"SELECT amount FROM '{small}/billing_entries.parquet' WHERE amount IS NOT NULL "
            f"AND year(reporting_period_end_date) = {r['year']} ORDER BY amount").fetchall()]
        n = len(amounts)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_model_held_out_auc(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    result = critical_flag_model(t.claims, t.checks)
    assert result.held_out_auc >= 0.8
    scores = result.scores
    assert scores.where((F.col("p_critical") < 0) | (F.col("p_critical") > 1)).count() == 0
    assert scores.count() == scores.select("id").distinct().count()


def test_streams_equal_batch_and_survive_rerun(spark, small):
    pairs = [
        (streams.contract_status_stream, JOBS["bdx_key_status"]),
        (streams.billing_stream_balances, JOBS["monthly_billing_balances"]),
        (streams.flag_label_stream, JOBS["flag_group_labels"]),
        (streams.claim_updates_stream_merge, JOBS["claim_rows_upsert"]),
    ]
    for stream_job, batch_job in pairs:
        want = sorted(map(tuple, batch_job(spark, small).collect()), key=str)
        first = sorted(map(tuple, stream_job(spark, small).collect()), key=str)
        again = sorted(map(tuple, stream_job(spark, small).collect()), key=str)
        assert first == want
        assert again == want


def _small_batch(spark, small, folder):
    """Two runnable requests, and one whose parameters cannot be read as dates, over a copy of the tables."""
    for name in SCHEMAS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    requests = spark.read.parquet(f"{small}/export_requests.parquet")
    one = requests.filter("role = 'admin'").limit(1).drop("request_id", "parameters", "export_by", "group_by_selection")
    kinds = [
        (1, "umr", "[]"),
        (2, "", "[]"),
        (3, "umr", '[{"name": "Reporting_Period_End_Date", "type": "date", "value": []}]'),
    ]
    ids = spark.createDataFrame(kinds, "request_id long, export_by string, parameters string")
    rows = ids.join(one, how="left").withColumn("group_by_selection", F.lit(""))
    rows.select(*requests.columns).write.mode("overwrite").parquet(f"{folder}/export_requests.parquet")


@pytest.mark.parametrize("name", ["claim_export", "contract_page", "filter_facets_tpa", "export_combined"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small, name):
    plan = JOBS[name](spark, small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_period_filter_reaches_the_scan(spark, small):
    plan = JOBS["period_filter"](spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(Reporting_Period_End_Date" in plan or "Reporting_Period_End_Date IN" in plan


@pytest.mark.parametrize("job, same_as, arriving", [
    (streams.contract_status_stream, "bdx_key_status", "bdx_rows"),
    (streams.billing_stream_balances, "monthly_billing_balances", "billing_entries"),
    (streams.flag_label_stream, "flag_group_labels", "integrity_checks"),
    (streams.claim_updates_stream_merge, "claim_rows_upsert", "bdx_row_updates"),
])
def test_stream_takes_in_a_second_delivery(spark, small, tmp_path, job, same_as, arriving):
    source = str(tmp_path)
    spark.read.parquet(f"{small}/bdx_rows.parquet").write.parquet(f"{source}/bdx_rows.parquet")
    first, second = spark.read.parquet(f"{small}/{arriving}.parquet").randomSplit([0.5, 0.5], seed=1)
    first.coalesce(1).write.mode("overwrite").parquet(f"{source}/{arriving}.parquet")
    job(spark, source).collect()
    second.repartition(2).write.mode("append").parquet(f"{source}/{arriving}.parquet")
    after = sorted(map(tuple, job(spark, source, files_per_batch=1).collect()), key=str)
    assert after == sorted(map(tuple, JOBS[same_as](spark, small).collect()), key=str)


def test_repeated_micro_batch_finishes_what_a_stop_left(spark, tmp_path):
    table = str(tmp_path / "table")
    write = streams.merge_batch(table, ["k"], streams.replace_rows(["k"]))
    write(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int"), 0)
    # As after a stop between storing the merged rows and replacing the table's parts.
    spark.createDataFrame([("a", 2), (None, 2)], "k string, v int").write.parquet(f"{table}-pending/1/merged")
    write(spark.createDataFrame([("a", 2), (None, 2)], "k string, v int"), 1)
    assert {(r.k, r.v) for r in spark.read.parquet(table).collect()} == {("a", 2), ("b", 1), (None, 2)}
