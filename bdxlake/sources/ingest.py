"""Loading claim rows: declared schema, de-duplication, quarantine, and merging corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR
from bdxlake.session import area, materialize, tag
from bdxlake.sources.tables import CLAIM_COLUMNS, read_table

PERIOD = "Reporting_Period_End_Date"
#: Most ids with several versions that are sent to every executor; beyond it, all rows are compared by shuffle.
BROADCAST_IDS = 5_000_000


def quarantine_reason() -> Column:
    """Why a raw claim row cannot be reported: no contract (UMR) or no period; NULL when fine."""
    return (
        F.when(F.col(UMR).isNull() | (F.rtrim(F.col(UMR)) == ""), F.lit("missing_umr"))
        .when(F.col(PERIOD).isNull(), F.lit("missing_period"))
    )


def ingest_claim_rows(spark: SparkSession, source: str, target: str | None = None) -> tuple[str, str]:
    """Load raw claim rows into a clean table and a quarantine table; returns both locations.

    Rows are read under the declared schema (extra columns ignored),
    re-delivered copies collapse to one row per id, and rows without a UMR
    or period go to quarantine with their reason. The clean table is
    partitioned by reporting period; a rerun replaces both outputs.
    """
    target = target or area(spark, "claims", tag(source))
    raw = read_table(spark, source, "bdx_rows").withColumn("_reason", quarantine_reason())
    clean = f"{target}/clean"
    held = f"{target}/quarantine"
    # Rebalance, not repartition: adaptive execution splits a heavy period
    # over several writers and packs light ones together.
    (
        raw.where(F.col("_reason").isNull())
        .dropDuplicates(["id"])
        .drop("_reason")
        .hint("rebalance", PERIOD)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy(PERIOD)
        .parquet(clean)
    )
    # Copies are equal in every column, so each table drops only its own.
    quarantined = raw.where(F.col("_reason").isNotNull()).dropDuplicates(["id"]).withColumnRenamed("_reason", "reason")
    quarantined.write.mode("overwrite").parquet(held)
    return clean, held


def read_clean_claims(spark: SparkSession, location: str) -> DataFrame:
    """The clean claim table with its columns in the declared order."""
    return spark.read.parquet(location).select(*CLAIM_COLUMNS)


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per id of claim rows with a `source_rank`: the greatest modified_on, then the greatest rank.

    Most ids have a single version. Those rows pass as they are, and only ids
    with several versions are shuffled and compared. The ids alone are read
    first to tell which these are.
    """
    rows = rows.select(*CLAIM_COLUMNS, "source_rank")
    several = materialize(rows.groupBy("id").count().where("count > 1").select("id"))
    if several.count() > BROADCAST_IDS:
        return _newest(rows)
    several = F.broadcast(several)
    same = rows["id"].eqNullSafe(several["id"])
    return rows.join(several, same, "left_anti").unionByName(_newest(rows.join(several, same, "left_semi")))


def _newest(rows: DataFrame) -> DataFrame:
    """`newest_rows` by comparing all rows.

    A single aggregation of max(struct(modified_on, rank, columns...)) picks
    the winner; it combines map-side, so no id's versions are gathered in one
    place before reducing.
    """
    first = ["modified_on", "source_rank"]
    rest = [c for c in CLAIM_COLUMNS if c not in ("id", *first)]
    best = rows.groupBy("id").agg(F.max(F.struct(*first, *rest)).alias("_v"))
    return best.select("id", "_v.*").select(*CLAIM_COLUMNS, "source_rank")


def newest_versions(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    """One row per id: the version with the greatest modified_on; an update wins a tie.

    With no base, the newest of the updates alone.
    """
    versions = updates.select(*CLAIM_COLUMNS, F.lit(1).alias("source_rank"))
    if base is not None:
        versions = base.select(*CLAIM_COLUMNS, F.lit(0).alias("source_rank")).unionByName(versions)
    return newest_rows(versions).drop("source_rank")


def upsert_claim_rows(spark: SparkSession, source: str, target: str | None = None) -> str:
    """Merge the corrections feed into the claim rows and store the merged table; returns its location.

    The merge is a pure function of its inputs and the write replaces the
    stored table as a whole, so rerunning after a stop, or on the same feed,
    leaves the same table.
    """
    target = target or area(spark, "claims_merged", tag(source))
    merged = newest_versions(read_table(spark, source, "bdx_rows"), read_table(spark, source, "bdx_row_updates"))
    merged.write.mode("overwrite").parquet(f"{target}/table")
    return f"{target}/table"
