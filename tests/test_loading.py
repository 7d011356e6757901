"""Loading jobs: quarantine with reasons, whole coverage, reruns replace rather than append."""

import pytest
from pyspark.sql import functions as F

from bdxlake.session import area
from bdxlake.sources.ingest import ingest_claim_rows, upsert_claim_rows
from bdxlake.sources.sinks import write_export


def test_ingest_splits_every_id_once_and_reruns_replace(spark, small):
    target = area(spark, "ingest-test")
    for _ in range(2):
        clean, held = ingest_claim_rows(spark, small, target)
    clean_df, held_df = spark.read.parquet(clean), spark.read.parquet(held)
    raw_ids = spark.read.parquet(f"{small}/bdx_rows.parquet").select("id").distinct()
    assert clean_df.count() == clean_df.select("id").distinct().count()
    assert held_df.select("reason").distinct().where(~F.col("reason").isin("missing_umr", "missing_period")).count() == 0
    both = clean_df.select("id").unionByName(held_df.select("id"))
    assert both.count() == raw_ids.count()
    assert both.distinct().count() == raw_ids.count()
    assert clean_df.where(F.col("Reporting_Period_End_Date").isNull()).count() == 0


def test_upsert_rerun_gives_the_same_table(spark, small):
    target = area(spark, "upsert-test")
    first = sorted(map(tuple, spark.read.parquet(upsert_claim_rows(spark, small, target)).collect()), key=str)
    again = sorted(map(tuple, spark.read.parquet(upsert_claim_rows(spark, small, target)).collect()), key=str)
    assert first == again
    assert len(first) == len({r[0] for r in first})


@pytest.mark.parametrize("bad", ["../escape", "a/b", ""])
def test_write_export_refuses_unsafe_ids(spark, bad):
    df = spark.createDataFrame([(1,)], "x long")
    with pytest.raises(ValueError):
        write_export(df, bad)
