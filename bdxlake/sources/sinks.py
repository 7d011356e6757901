"""Storing export results: one replaceable result per request id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.session import area, exists, safe_name

LAYOUT = ["Reporting_Period_End_Date_Folder", "Group_By_Selection_Folder", "FileName"]
_PART = {c: f"_part_{i}" for i, c in enumerate(LAYOUT)}
#: Holds the column names of a result stored with others, in a row of its own.
HEADING = "_heading"
#: What a batch records of each request.
RECORD = "version string, status string, reason string, rows long"


def export_location(spark: SparkSession, export_id: object) -> str:
    """Where the export of one request id lives; an id that could name anything else is refused."""
    return f"{area(spark, 'exports')}/request_id={safe_name(export_id)}"


def record_location(spark: SparkSession) -> str:
    """Where batches record, per request id, what they stored or why not."""
    return area(spark, "export_records")


def write_export(df: DataFrame, export_id: object, by_file: bool = False, max_records: int = 5_000_000) -> str:
    """Replace the stored result of `export_id` with `df`; returns its location.

    The write overwrites the id's folder as a whole, so a rerun never appends.
    With `by_file`, files are laid out in folders by period folder, group
    folder and file name. Layout uses copies of those columns, so the
    original values (including '' against NULL) come back unchanged.
    """
    spark = df.sparkSession
    location = export_location(spark, export_id)
    writer_df = df
    if by_file:
        # '' and NULL would share one folder name; a marker keeps them apart in the copy.
        writer_df = df.withColumns(
            {_PART[c]: F.when(F.col(c).isNull(), F.lit("null")).otherwise(F.concat(F.lit("v"), F.col(c))) for c in LAYOUT}
        )
        # Rebalanced by report file: small files get one writer each, and a
        # heavy one is split by adaptive execution instead of landing in one task.
        parts = [_PART[c] for c in LAYOUT]
        writer = (
            writer_df.hint("rebalance", *parts)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", max_records)
            .partitionBy(*parts)
        )
    else:
        writer = writer_df.write.mode("overwrite")
    writer.parquet(location)
    record = f"{record_location(spark)}/request_id={safe_name(export_id)}"
    if exists(spark, record):
        # A batch stored this id before; it must not take the new result for its own.
        replaced = spark.createDataFrame([(None, "replaced", None, None)], RECORD)
        replaced.coalesce(1).write.mode("overwrite").parquet(record)
    return location


def write_exports(rows: DataFrame, columns: DataFrame, max_records: int = 5_000_000) -> None:
    """Replace the stored results of many request ids in one job.

    `rows` holds the rows of all of them with their request_id, and `columns`
    one row (request_id, columns) per id with the names its result has; the
    other columns of `rows` are not part of it. These names are stored as a
    heading beside the rows, so an id without rows loses its old result too.
    """
    headed = rows.withColumn(HEADING, F.lit(None).cast("array<string>")).unionByName(
        columns.select("request_id", F.col("columns").alias(HEADING)), allowMissingColumns=True
    )
    (
        headed.hint("rebalance", "request_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records)
        .partitionBy("request_id")
        .parquet(area(rows.sparkSession, "exports"))
    )


def read_export(spark: SparkSession, export_id: object) -> DataFrame:
    """Read a stored export back with its original columns, whether it was stored alone or with others."""
    df = spark.read.parquet(export_location(spark, export_id))
    if HEADING in df.columns:
        heading = df.where(F.col(HEADING).isNotNull()).select(HEADING).first()[0]
        return df.where(F.col(HEADING).isNull()).select(*heading)
    return df.drop(*[c for c in df.columns if c.startswith("_part_")])


def read_exports(spark: SparkSession, export_ids: Sequence[object]) -> DataFrame:
    """The columns that all exports share, for several stored results, with their request_id."""
    schema = f"FileNumber long, {', '.join(f'{c} string' for c in LAYOUT)}, BDX_Key string"
    schema += f", current_month_sum decimal(28,2), previous_month_sum decimal(28,2), {HEADING} array<string>"
    folder = area(spark, "exports")
    paths = [f"{folder}/request_id={safe_name(i)}" for i in export_ids]
    if not paths:
        return spark.createDataFrame([], f"request_id long, {schema}").drop(HEADING)
    # Results differ in how their folders are laid out below the request id, so only the files are looked up.
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    request = F.regexp_extract("_metadata.file_path", "request_id=([^/]+)/", 1).try_cast("long")
    return rows.where(F.col(HEADING).isNull()).select(request.alias("request_id"), *[c for c in rows.columns if c != HEADING])
