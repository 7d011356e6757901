"""Closing a reporting month: which contracts' reports go out, and which are held back.

Closing stores three tables per month: the claim rows of every issued
contract, the critical rows of held contracts with the rules they failed, and
the outcome per contract. Closing again replaces all three, so the stored
reports are always those of the last close.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR
from bdxlake.functions.text import filled, fold
from bdxlake.session import area, materialize, steps_until_stored, tag
from bdxlake.sources.ingest import newest_versions
from bdxlake.sources.tables import Tables, load_tables

PERIOD = "Reporting_Period_End_Date"
OUTCOME = "umr string, month date, claim_rows long, critical_rows long, unchecked_rows long, status string"


def latest_month_claims(t: Tables) -> tuple[date | None, DataFrame]:
    """The first day of the latest reported month, and its claim rows after all corrections.

    Only rows named by the corrections feed are compared with it. The rest
    are cut down to the month in the scan, before copies are removed.
    """
    ids = t.updates.select("id").distinct()
    corrected = materialize(newest_versions(t.claims.join(ids, "id", "left_semi"), t.updates))
    others = t.claims.join(ids, "id", "left_anti")
    month = others.select(PERIOD).unionByName(corrected.select(PERIOD)).agg(F.trunc(F.max(PERIOD), "month")).first()[0]
    in_month = F.col(PERIOD) >= F.lit(month).cast("date")
    return month, others.where(in_month).dropDuplicates(["id"]).unionByName(corrected.where(in_month))


def with_check_results(claims: DataFrame, checks: DataFrame) -> DataFrame:
    """Add `checked`, `critical` (by any of the row's checks) and the sorted `failed_rules` of all of them."""
    results = (
        checks.select(F.col("data_row_id").alias("id"), "Critical_Error_Flag", "failed_rules")
        .join(claims.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(
            F.coalesce(F.max(F.col("Critical_Error_Flag") == 1), F.lit(False)).alias("critical"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed_rules")))).alias("failed_rules"),
        )
    )
    joined = claims.join(results, "id", "left").withColumn("checked", F.col("critical").isNotNull())
    return joined.fillna(False, ["critical"])


def contract_outcomes(rows: DataFrame, register: DataFrame, month: date | None) -> DataFrame:
    """One row per active contract: issued, held for critical or entirely unchecked rows, or missing."""
    counts = rows.groupBy("umr").agg(
        F.count("*").alias("claim_rows"),
        F.count_if("critical").alias("critical_rows"),
        F.count_if(~F.col("checked")).alias("unchecked_rows"),
    )
    active = register.where(F.col("bdx_status") & filled("umr")).select(fold("umr").alias("umr")).distinct()
    held = (F.col("critical_rows") > 0) | (F.col("unchecked_rows") == F.col("claim_rows"))
    status = F.when(F.col("claim_rows") == 0, "missing").when(held, "held").otherwise("issued")
    return active.join(counts, "umr", "left").fillna(0).select(
        "umr", F.lit(month).cast("date").alias("month"), "claim_rows", "critical_rows", "unchecked_rows", status.alias("status")
    )


def month_location(spark: SparkSession, source: str, month: date | None) -> str:
    return area(spark, "month_end", tag(source), str(month or "no_month"))


def close_month(spark: SparkSession, source: str) -> str:
    """Close the latest month of the source's claims; returns where its tables are.

    Files of issued reports are sorted by contract, so reading one contract
    skips the others, and a large contract spreads over several files.
    """
    t = load_tables(spark, source)
    with steps_until_stored(spark):
        month, claims = latest_month_claims(t)
        location = month_location(spark, source, month)
        rows = materialize(with_check_results(claims.withColumn("umr", fold(UMR)), t.checks))
        outcomes = materialize(contract_outcomes(rows, t.register, month))
        issued = rows.join(outcomes.where("status = 'issued'"), "umr", "left_semi").drop("checked", "critical", "failed_rules")
        issued = issued.repartitionByRange("umr", "id").sortWithinPartitions("umr", "id")
        issued.write.mode("overwrite").parquet(f"{location}/issued")
        held = rows.where("critical").join(outcomes.where("status = 'held'"), "umr", "left_semi").drop("checked", "critical")
        held.write.mode("overwrite").parquet(f"{location}/held")
        # Written last: a month with outcomes is a closed one.
        outcomes.write.mode("overwrite").parquet(f"{location}/outcomes")
    return location


def close_reporting_month(spark: SparkSession, source: str) -> DataFrame:
    """Close the latest reporting month and return the outcome per active contract."""
    return spark.read.schema(OUTCOME).parquet(f"{close_month(spark, source)}/outcomes")
