"""Every version that a claim row has had, and the claim table as it stood at any time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bdxlake.session import area, tag
from bdxlake.sources.tables import CLAIM_COLUMNS, load_tables

CONTENT = sorted(c for c in CLAIM_COLUMNS if c not in ("id", "modified_on"))
SPAN = ["valid_from", "valid_to", "changed_columns"]


def claim_versions(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """All claim columns of every version, when it applied, and which columns it changed.

    A version is one (id, modified_on); where both tables hold it, the
    correction counts. Only ids with corrections can have several, so the
    other rows are neither sorted nor compared. An id's first version has
    NULL changed_columns.
    """
    ids = updates.select("id").distinct()
    single = claims.join(ids, "id", "left_anti").dropDuplicates(["id"]).select(*CLAIM_COLUMNS)
    listed = claims.join(ids, "id", "left_semi").select(*CLAIM_COLUMNS)
    # Corrections are copies of each other where id and time agree; listed rows give way to them.
    corrections = updates.select(*CLAIM_COLUMNS).dropDuplicates(["id", "modified_on"])
    replaced = listed.dropDuplicates(["id"]).join(corrections.select("id", "modified_on"), ["id", "modified_on"], "left_anti")
    by_time = Window.partitionBy("id").orderBy("modified_on")
    compared = corrections.unionByName(replaced.select(*CLAIM_COLUMNS)).withColumns(
        {"valid_to": F.lead("modified_on").over(by_time), "before": F.lag(F.struct(*CONTENT)).over(by_time)}
    )
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CONTENT]))
    compared = compared.withColumn("changed_columns", F.when(F.col("before").isNotNull(), names)).drop("before")
    return compared.unionByName(single, allowMissingColumns=True).withColumn("valid_from", F.col("modified_on"))


def store_claim_versions(spark: SparkSession, source: str) -> str:
    """Store every version of the source's claim rows, replacing the earlier history; returns its location."""
    t = load_tables(spark, source)
    location = area(spark, "claim_versions", tag(source))
    claim_versions(t.claims, t.updates).write.mode("overwrite").parquet(location)
    return location


def claims_as_of(spark: SparkSession, location: str, when: datetime | None = None) -> DataFrame:
    """The claim table as it stood at `when`, or after all corrections; rows loaded later are not in it."""
    versions = spark.read.parquet(location)
    if when is None:
        return versions.where("valid_to is null").select(*CLAIM_COLUMNS)
    at = F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(holds).select(*CLAIM_COLUMNS)


def claim_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Store every version of every claim row and list when each applied and what it changed."""
    return spark.read.parquet(store_claim_versions(spark, source)).select("id", *SPAN)
