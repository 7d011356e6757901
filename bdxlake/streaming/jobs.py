"""Structured Streaming jobs: the same reports kept current as rows arrive.

Each job reads its table as a file stream under the declared schema and
keeps its progress in a checkpoint below the shared folder, so a restart
resumes after the last committed micro-batch: nothing is lost or counted
twice. A micro-batch brings only the keys that changed. They are merged into
a stored table kept in parts by key, of which only the parts they fall in are
rewritten, so the table is current after every micro-batch and old versions
do not pile up. Progress is kept per source folder, so two sources never
share state.

Jobs run with an available-now trigger: process what has arrived, then stop.
The same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bdxlake.functions.keys import UMR, bdx_key, claim_open_flag, reserve_flag
from bdxlake.operators.quality import label
from bdxlake.operators.status import _status
from bdxlake.plans.data_checks import monthly_amounts, running_balances
from bdxlake.session import area, exists, remove_own, tag
from bdxlake.sources.tables import CLAIM_COLUMNS, SCHEMAS, read_table, table_path, table_state
from bdxlake.streaming import stored_claims

PERIOD = "Reporting_Period_End_Date"
#: Parts of a stored table. A table keeps the number it was first written with.
PARTS = 64
FILES_PER_BATCH = 1000

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table of `source` read as a file stream under its declared schema.

    A table stored as a folder of files streams that folder; a table stored
    as one file streams its parent folder filtered to that file name.
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(source)


def replace_rows(keys: Sequence[str]) -> Merge:
    """A merge in which a changed row takes the place of the stored row with its keys (NULL equals NULL)."""

    def merge(stored: DataFrame, changed: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in changed.columns if c not in keys]).alias("_values")
        both = stored.select(*keys, values, F.lit(0).alias("_turn")).unionByName(
            changed.select(*keys, values, F.lit(1).alias("_turn"))
        )
        return both.groupBy(*keys).agg(F.max_by("_values", "_turn").alias("_values")).select(*keys, "_values.*")

    return merge


def _write_parts(df: DataFrame, keys: Sequence[str], location: str) -> None:
    """Write rows into their parts at `location`; parts that no row falls in stay as they are."""
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
    (
        df.withColumn("part", part)
        .hint("rebalance", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(location)
    )


def _read_parts(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The stored rows with their part; none if nothing was stored yet."""
    with_part = StructType([*schema.fields]).add("part", "integer")
    if not exists(spark, location):
        return spark.createDataFrame([], with_part)
    return spark.read.schema(with_part).parquet(location)


def merge_batch(location: str, keys: Sequence[str], merge: Merge) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that merges changed rows into the table at `location`.

    The merged parts are stored aside before they replace the old ones. If
    the job stops in between, the repeated micro-batch finds them there, so
    the table never loses a part and no batch is applied to half a table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        aside = f"{location}-pending/{batch_id}"
        if not exists(spark, f"{aside}/merged/_SUCCESS"):
            batch.write.mode("overwrite").parquet(f"{aside}/changed")
            changed = spark.read.schema(batch.schema).parquet(f"{aside}/changed")
            part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
            touched = [r[0] for r in changed.select(part).distinct().collect()]  # at most PARTS numbers
            stored = _read_parts(spark, location, batch.schema).where(F.col("part").isin(touched)).select(*columns)
            merge(stored, changed).select(*columns).write.mode("overwrite").parquet(f"{aside}/merged")
        _write_parts(spark.read.schema(batch.schema).parquet(f"{aside}/merged"), keys, location)
        remove_own(spark, aside)

    return write


def _keep_current(stream: DataFrame, folder: str, keys: Sequence[str], merge: Merge, mode: str = "update") -> DataFrame:
    """Run `stream` over what has arrived and return the table it keeps in `folder`."""
    spark, table = stream.sparkSession, f"{folder}/table"
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(merge_batch(table, keys, merge))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_parts(spark, table, stream.schema).select(*stream.columns)


def contract_status_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Reserve and open-claim status per BDX key, kept current as claim rows arrive."""
    rows = read_stream(spark, source, "bdx_rows", files_per_batch).select(
        bdx_key().alias("bdx_key"), reserve_flag().alias("r"), claim_open_flag().alias("c")
    ).where(F.col("bdx_key").isNotNull())
    status = rows.groupBy("bdx_key").agg(
        _status(F.min("r"), F.max("r")).alias("reserve_status"), _status(F.min("c"), F.max("c")).alias("claim_status")
    )
    folder = area(spark, "streams", "contract_status", tag(source))
    return _keep_current(status, folder, ["bdx_key"], replace_rows(["bdx_key"]))


def billing_stream_balances(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per BDX key and period: billed amount, running total and postings, as postings arrive.

    No watermark: a posting a year late still updates its period. The stored
    table holds monthly amounts; running totals are summed when it is read,
    so a late posting rewrites one month and not all that follow.
    """
    keys = ["bdx_key", "reporting_period_end_date"]
    monthly = monthly_amounts(read_stream(spark, source, "billing_entries", files_per_batch))
    folder = area(spark, "streams", "billing_balances", tag(source))
    return running_balances(_keep_current(monthly, folder, keys, replace_rows(keys)))


def flag_label_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Worst-flag label per contract and period, updated as check results arrive.

    Checks stream in and join the contract and period of each claim, stored
    once as a narrow table; a re-check adds its flags to the group rather
    than replacing the earlier result. When the claim table changes, the
    checks are read again from the start.
    """
    folder = area(spark, "streams", "flag_labels", tag(table_state(spark, source, ["bdx_rows"])))
    if not exists(spark, f"{folder}/checkpoint"):
        claims = read_table(spark, source, "bdx_rows").select("id", UMR, PERIOD).dropDuplicates(["id"])
        claims.write.mode("overwrite").parquet(f"{folder}/claims")
    checks = read_stream(spark, source, "integrity_checks", files_per_batch).select(
        F.col("data_row_id").alias("id"), "Critical_Error_Flag", "Non_Critical_Flag"
    )
    worst = label(
        F.max("Critical_Error_Flag"), F.max(F.when(F.col("Critical_Error_Flag") == 0, F.col("Non_Critical_Flag")))
    )
    labels = checks.join(spark.read.parquet(f"{folder}/claims"), "id").groupBy(UMR, PERIOD).agg(worst.alias("Flag"))
    return _keep_current(labels, folder, [UMR, PERIOD], replace_rows([UMR, PERIOD]))


def _stored_claims(spark: SparkSession, source: str, files_per_batch: int) -> str:
    """Take in the claim rows and corrections that have arrived; returns the folder of the stored table.

    New files of either table are taken in as they come. A table kept in a
    single file has no new files, so a changed one starts a new stored table.
    """
    names = ["bdx_rows", "bdx_row_updates"]
    single = [n for n in names if not _is_dir(spark, table_path(source, n))]
    folder = area(spark, "streams", "claims", tag(source + table_state(spark, source, single)))
    rows, updates = (
        read_stream(spark, source, n, files_per_batch).select(*CLAIM_COLUMNS, F.lit(rank).alias("source_rank"))
        for rank, n in enumerate(names)
    )
    query = (
        rows.unionByName(updates)
        .writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(stored_claims.take_in(f"{folder}/table"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return f"{folder}/table"


def claim_updates_stream_merge(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The claim table with the corrections feed applied by newest version, as both arrive."""
    return stored_claims.read_claims(spark, _stored_claims(spark, source, files_per_batch))


def corrected_contract_status(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Reserve and open-claim status per BDX key after corrections, kept current as rows and corrections arrive."""
    return stored_claims.read_status(spark, _stored_claims(spark, source, files_per_batch))
