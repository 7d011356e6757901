"""Loading jobs, each a function of (spark, source) returning what it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bdxlake.sources.ingest import ingest_claim_rows, read_clean_claims, upsert_claim_rows
from bdxlake.sources.tables import CLAIM_COLUMNS


def ingest(spark: SparkSession, source: str) -> DataFrame:
    """Store the clean, de-duplicated claim table (partitioned by period) and return it."""
    clean, _ = ingest_claim_rows(spark, source)
    return read_clean_claims(spark, clean)


def upsert(spark: SparkSession, source: str) -> DataFrame:
    """Store the claim table with the corrections feed applied and return it."""
    location = upsert_claim_rows(spark, source)
    return spark.read.parquet(location).select(*CLAIM_COLUMNS)
