"""The stored claim table and contract status under corrections, against a full recomputation."""

import os

import pytest
from pyspark.sql import functions as F

from bdxlake.operators.status import contract_status
from bdxlake.sources import ingest
from bdxlake.sources.ingest import newest_versions
from bdxlake.sources.tables import CLAIM_COLUMNS, load_tables, read_table
from bdxlake.streaming import jobs as streams
from bdxlake.streaming import stored_claims


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(folder):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("fold_at", [0.0, 0.5])
def test_deliveries_equal_a_recomputation(spark, small, tmp_path, fold_at):
    t, table = load_tables(spark, small), str(tmp_path / "table")
    # Made-up corrections that close claims, clear reserves and move rows to another contract.
    closed = t.claims.where("id % 3 = 0").withColumns({"Claim_Status": F.lit("Closed"), "modified_on": F.lit("2030-01-01").cast("timestamp_ntz")})
    moved = t.claims.where("id % 5 = 0").withColumns({"Risk_Code": F.lit("ZZ"), "modified_on": F.lit("2030-01-02").cast("timestamp_ntz")})
    cleared = t.claims.where("id % 4 = 0").withColumns(
        {c: F.lit(0).cast("decimal(18,2)") for c in t.claims.columns if c.startswith("Reserve_")} | {"modified_on": F.lit("2030-01-03").cast("timestamp_ntz")}
    )
    parts = [(t.claims.where("id % 10 < 8"), 0), (t.updates, 1), (closed, 1), (t.claims.where("id % 10 >= 7"), 0), (moved.union(closed), 1), (cleared, 1)]
    write, updates = stored_claims.take_in(table, fold_at), None
    for n, (rows, rank) in enumerate(parts):
        delivered = rows.select(*CLAIM_COLUMNS, F.lit(rank).alias("source_rank"))
        write(delivered, n)
        if n == 4:
            write(delivered, n)  # as after a stop before the stream noted the delivery
        if rank:
            updates = rows if updates is None else updates.unionByName(rows)
    want = newest_versions(t.claims, updates)
    assert _rows(stored_claims.read_claims(spark, table)) == _rows(want)
    assert _rows(stored_claims.read_status(spark, table)) == _rows(contract_status(want))


def test_small_delivery_leaves_the_table_as_it_is(spark, small, tmp_path):
    source = str(tmp_path / "source")
    for name in ("bdx_rows", "bdx_row_updates"):
        spark.read.parquet(f"{small}/{name}.parquet").coalesce(1).write.parquet(f"{source}/{name}.parquet")
    before = streams._stored_claims(spark, source, 1000)
    held = _files(before.removeprefix("file:"))
    few = read_table(spark, source, "bdx_rows").where("id % 100 = 0").withColumn("Notes", F.lit("corrected"))
    few = few.withColumn("modified_on", F.lit("2031-01-01").cast("timestamp_ntz"))
    few.coalesce(1).write.mode("append").parquet(f"{source}/bdx_row_updates.parquet")
    # A new claim file goes into the same table.
    new = few.limit(1).withColumn("id", F.lit(10**9))
    new.write.mode("append").parquet(f"{source}/bdx_rows.parquet")
    after = streams._stored_claims(spark, source, 1000)
    assert after == before
    now = _files(after.removeprefix("file:"))
    assert {f: n for f, n in now.items() if f in held} == held
    assert sum(n for f, n in now.items() if f not in held) < 0.5 * sum(held.values())
    claims = streams.claim_updates_stream_merge(spark, source)
    assert claims.where("Notes = 'corrected'").select("id").distinct().count() == few.select("id").distinct().count() + 1


def test_nothing_stored_yet_gives_no_rows(spark, tmp_path):
    assert stored_claims.read_claims(spark, str(tmp_path)).count() == 0
    assert stored_claims.read_status(spark, str(tmp_path)).count() == 0


def test_newest_rows_compare_only_ids_with_several_versions(spark, small, monkeypatch):
    t = load_tables(spark, small)
    rows = t.claims.withColumn("source_rank", F.lit(0)).unionByName(t.updates.withColumn("source_rank", F.lit(1)))
    rows = rows.unionByName(rows.where("id % 7 = 0"))  # made-up copies
    some = ingest.newest_rows(rows)
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan  # the first passes rows on, the second picks those to compare
    monkeypatch.setattr(ingest, "BROADCAST_IDS", 0)
    every = ingest.newest_rows(rows)
    assert "Join" not in every._jdf.queryExecution().optimizedPlan().toString()
    assert _rows(some) == _rows(every)
    assert some.count() == rows.select("id").distinct().count()


def test_claims_without_changes_are_read_as_stored(spark, small, tmp_path):
    table = str(tmp_path / "table")
    stored_claims.take_in(table)(load_tables(spark, small).claims.withColumn("source_rank", F.lit(0)), 0)
    assert "Exchange hashpartitioning" not in stored_claims.read_claims(spark, table)._jdf.queryExecution().executedPlan().toString()
