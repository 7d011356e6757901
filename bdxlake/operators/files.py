"""Report files of an export: folder and file names, numbering, manifest, final de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.functions.ranks import dense_number

PERIOD = "Reporting_Period_End_Date"
FILE_COLUMNS = ["Reporting_Period_End_Date_Folder", "Group_By_Selection_Folder", "FileName"]


def file_names(key: Column, group: Column, prefixed: Column, combined: Column) -> dict[str, Column]:
    """The period folder, group folder and file name of a row.

    The period folder is 'RptDate-yyyy-MM-dd'. The group folder is `group`,
    '' when that is NULL or 'None'. The file name is
    '[<Coverholder>-]<key>-(RptDate-yyyy-MM-dd)' with '_' in the key turned
    into '-' and NULL into '0'; where `combined`, it is the period folder's.
    """
    date = F.date_format(PERIOD, "yyyy-MM-dd")
    folder = F.concat(F.lit("RptDate-"), date)
    k = F.replace(F.coalesce(key.cast("string"), F.lit("0")), F.lit("_"), F.lit("-"))
    name = F.concat(k, F.lit("-(RptDate-"), date, F.lit(")"))
    name = F.when(prefixed, F.concat(F.col("Coverholder"), F.lit("-"), name)).otherwise(name)
    return {
        "Reporting_Period_End_Date_Folder": folder,
        "Group_By_Selection_Folder": F.coalesce(F.when(group != "None", group), F.lit("")),
        "FileName": F.when(combined, folder).otherwise(name),
    }


def with_file_names(
    rows: DataFrame, key: str, group: str | None, prefix: bool, combined: bool
) -> DataFrame:
    """Add the folders and file name of every row (see `file_names`).

    Rows without a period belong to no file and are dropped.
    """
    if "Coverholder" not in rows.columns:
        rows = rows.withColumn("Coverholder", F.lit(None).cast("string"))
        return with_file_names(rows, key, group, prefix, combined).drop("Coverholder")
    grouped = F.col(group) if group else F.lit("")
    return rows.where(F.col(PERIOD).isNotNull()).withColumns(
        file_names(F.col(key), grouped, F.lit(prefix), F.lit(combined))
    )


def file_numbers(rows: DataFrame) -> DataFrame:
    """(FileName, FileNumber): dense number of each distinct file name, ignoring folders."""
    return dense_number(rows.select("FileName"), "FileName", "FileNumber")


def number_files_within(rows: DataFrame, scope: str) -> DataFrame:
    """Add FileNumber for many exports at once: a dense number by file name within each value of `scope`."""
    every = dense_number(rows.select(F.struct(scope, "FileName").alias("_file")), "_file", "_n")
    every = every.select(F.col(f"_file.{scope}").alias("_scope"), F.col("_file.FileName").alias("_fn"), "_n")
    first = every.groupBy("_scope").agg(F.min("_n").alias("_first"))
    numbers = every.join(first, "_scope").withColumn("FileNumber", F.col("_n") - F.col("_first") + 1).drop("_n", "_first")
    same = (rows[scope] == numbers["_scope"]) & rows["FileName"].eqNullSafe(numbers["_fn"])
    # The few numbers are looked up from the many rows, never the other way round.
    return rows.join(numbers.hint("shuffle_hash"), same).drop("_scope", "_fn")


def number_files(rows: DataFrame) -> DataFrame:
    """Add FileNumber; the join back is null-safe because a file name can be NULL."""
    numbers = file_numbers(rows).withColumnRenamed("FileName", "_fn")
    return rows.join(numbers, rows["FileName"].eqNullSafe(numbers["_fn"])).drop("_fn")


def file_manifest(rows: DataFrame, key: str, with_coverholder: bool = True) -> DataFrame:
    """RowsNumber per period, group folder, export key and coverholder, before de-duplication."""
    cols = [PERIOD, *FILE_COLUMNS, key] + (["Coverholder"] if with_coverholder and key != "Coverholder" else [])
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("RowsNumber"))


def distinct_export_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows equal on every listed column collapse into one."""
    return rows.select(*columns).distinct()
