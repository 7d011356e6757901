"""The claim table kept current beside its corrections, without rewriting it for each delivery.

The stored table is a base and the changes that came since. A delivery writes
only the rows it brings; readers lay them over the base. Once the changes
exceed a share of the base, both are written together as a new base. Two
folders take turns as the base, and a small record written last says which
one counts, so a stop at any point leaves a whole table, and a repeated
delivery replaces its own earlier changes.

Contract status is kept in the same way, as counts of claim rows per flag
value. Counts go down when a correction changes a row's flags or moves it to
another contract, which a stored minimum or maximum could not follow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from bdxlake.functions.keys import bdx_key, claim_open_flag, reserve_flag
from bdxlake.session import exists
from bdxlake.sources.ingest import newest_rows
from bdxlake.sources.tables import CLAIM_COLUMNS, CLAIM_SCHEMA

#: Changes are folded into the base when they reach this share of its rows.
FOLD_AT = 0.1

VERSIONS = StructType([*CLAIM_SCHEMA.fields]).add("source_rank", IntegerType())
FLAGS = ["unreserved", "reserved", "closed", "open"]
COUNTS = f"bdx_key string, {', '.join(f'{f} long' for f in FLAGS)}"


@dataclass(frozen=True)
class Base:
    """Which folder holds the base, the last delivery it includes, and its number of rows."""

    turn: int
    upto: int
    rows: int


def current_base(spark: SparkSession, table: str) -> Base | None:
    """The base that counts now; None before the first delivery."""
    if not exists(spark, f"{table}/base"):
        return None
    found = spark.read.schema("upto long, rows long, turn int").parquet(f"{table}/base").orderBy(F.desc("upto")).first()
    return Base(found["turn"], found["upto"], found["rows"]) if found else None


def _changes(spark: SparkSession, folder: str, schema: StructType | str, upto: int, before: int | None = None) -> DataFrame:
    """What deliveries after `upto`, and before another, stored in `folder`."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rows = spark.read.schema(StructType([*fields.fields]).add("delivery", "long")).parquet(folder)
    rows = rows.where(F.col("delivery") > upto)
    return (rows if before is None else rows.where(F.col("delivery") < before)).drop("delivery")


def _counts(rows: DataFrame, sign: int) -> DataFrame:
    """Claim rows per BDX key and flag value, times `sign`."""

    def many(test: Column) -> Column:
        return (F.count_if(test) * sign).cast("long")

    reserved, is_open = reserve_flag() == 1, claim_open_flag() == 1
    values = [~reserved, reserved, ~is_open, is_open]
    keyed = rows.select(bdx_key().alias("bdx_key"), *[v.alias(f) for v, f in zip(values, FLAGS, strict=True)])
    return keyed.where("bdx_key is not null").groupBy("bdx_key").agg(*[many(F.col(f)).alias(f) for f in FLAGS])


def _write_base(rows: DataFrame, table: str, turn: int, upto: int) -> None:
    """Make `rows` the base. Until the last write, the earlier base counts."""
    spark, folder = rows.sparkSession, f"{table}/{turn}"
    rows.write.mode("overwrite").parquet(f"{folder}/rows")
    stored = spark.read.schema(VERSIONS).parquet(f"{folder}/rows")
    _counts(stored, 1).write.mode("overwrite").parquet(f"{folder}/counts")
    record = spark.createDataFrame([(upto, stored.count())], "upto long, rows long")
    record.coalesce(1).write.mode("overwrite").parquet(f"{table}/base/turn={turn}")


def take_in(table: str, fold_at: float = FOLD_AT) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer for claim rows with a `source_rank` (0 for listed rows, 1 for corrections)."""

    def write(batch: DataFrame, delivery: int) -> None:
        spark, base = batch.sparkSession, current_base(batch.sparkSession, table)
        if base is None:
            _write_base(newest_rows(batch), table, 0, delivery)
            return
        if delivery <= base.upto:  # folded in before a stop
            return
        folder = f"{table}/{base.turn}"
        newest_rows(batch).write.mode("overwrite").parquet(f"{folder}/changes/delivery={delivery}")
        brought = _changes(spark, f"{folder}/changes", VERSIONS, delivery - 1, delivery + 1)
        ids = brought.select("id")
        stored = spark.read.schema(VERSIONS).parquet(f"{folder}/rows").join(ids, "id", "left_semi")
        earlier = _changes(spark, f"{folder}/changes", VERSIONS, base.upto, delivery).join(ids, "id", "left_semi")
        before = newest_rows(stored.unionByName(earlier))
        moved = _counts(before, -1).unionByName(_counts(newest_rows(before.unionByName(brought)), 1))
        moved.write.mode("overwrite").parquet(f"{folder}/moved/delivery={delivery}")
        if _changes(spark, f"{folder}/changes", VERSIONS, base.upto).count() > fold_at * base.rows:
            _write_base(_versions(spark, table, base), table, 1 - base.turn, delivery)

    return write


def _versions(spark: SparkSession, table: str, base: Base) -> DataFrame:
    """The newest version of every row: the base, with the changes since, if any, laid over it."""
    rows, changes = spark.read.schema(VERSIONS).parquet(f"{table}/{base.turn}/rows"), f"{table}/{base.turn}/changes"
    if not exists(spark, changes):
        return rows
    return newest_rows(rows.unionByName(_changes(spark, changes, VERSIONS, base.upto)))


def read_claims(spark: SparkSession, table: str) -> DataFrame:
    """The claim table with every delivery applied; empty before the first."""
    base = current_base(spark, table)
    return _versions(spark, table, base).select(*CLAIM_COLUMNS) if base else spark.createDataFrame([], CLAIM_SCHEMA)


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """(bdx_key, reserve_status, claim_status) of every key that has claim rows after all deliveries."""
    base = current_base(spark, table)
    if base is None:
        return spark.createDataFrame([], "bdx_key string, reserve_status string, claim_status string")
    folder = f"{table}/{base.turn}"
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts").unionByName(
        _changes(spark, f"{folder}/moved", COUNTS, base.upto)
    )
    now = counts.groupBy("bdx_key").agg(*[F.sum(f).alias(f) for f in FLAGS]).where("unreserved + reserved > 0")

    def status(no: str, yes: str) -> Column:
        return F.when(F.col(no) == 0, "1").when(F.col(yes) == 0, "0").otherwise("0,1")

    return now.select("bdx_key", status("unreserved", "reserved").alias("reserve_status"), status("closed", "open").alias("claim_status"))
