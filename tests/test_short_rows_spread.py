"""Jobs whose few short rows grow into many use all cores. All rows here are made up for the tests."""

from pyspark.sql import functions as F
from bdxlake.session import short_rows_spread

SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def _tasks(spark):
    """How many tasks a step over a small shuffled table has."""
    rows = spark.range(150_000).repartition("id")
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_a_small_input_is_dealt_to_several_tasks(spark):
    before = spark.conf.get(SETTING, None)
    alone = _tasks(spark)
    with short_rows_spread(spark):
        assert _tasks(spark) > alone
    assert spark.conf.get(SETTING, None) == before
    assert _tasks(spark) == alone
