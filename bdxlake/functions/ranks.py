"""Distributed dense numbering of distinct values.

A window with no partition key runs in one task. Numbering instead
range-partitions the distinct values, sorts each range, reads each row's
position within its range from the low bits of `monotonically_increasing_id`
(no further shuffle), and adds the count of all earlier ranges, taken from a
table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_number(values: DataFrame, column: str, out: str) -> DataFrame:
    """(column, out): 1-based ascending number of each distinct value, NULL first.

    Strings order by code point. Equal values share one number and there are no gaps.
    """
    distinct = values.select(column).distinct()
    order = F.col(column).asc_nulls_first()
    local = (
        distinct.repartitionByRange(order)
        .sortWithinPartitions(order)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
        # The id holds the partition index in its upper bits and the row's position below bit 33.
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    # One row per range partition: its size, then the count of all earlier ranges.
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + F.col("_local")).cast("long").alias(out)
    )
