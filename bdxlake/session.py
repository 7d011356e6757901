"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Stored exports, merged claim tables, stream progress and checkpoints all
live under the folder the session names in `spark.checkpoint.dir`, so they
survive the loss of any executor.
"""

from __future__ import annotations

import atexit
import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Steps stored within each open `steps_until_stored`, innermost last.
_passing: list[list[str]] = []

_SAFE = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_.-]{0,127}$")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    The configured value is used as is: the context's own checkpoint folder
    adds a per-application suffix, which a restarted job could not find
    again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def safe_name(name: object) -> str:
    """A name that can only ever address one folder below its parent; anything else is refused."""
    text = str(name)
    if not _SAFE.match(text) or ".." in text:
        raise ValueError(f"refused as a storage name: {name!r}")
    return text


def area(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, one safe name per level."""
    return "/".join([shared_dir(spark), "bdxlake", *[safe_name(p) for p in parts]])


def tag(text: str) -> str:
    """A short folder name for any text, such as the location of a source."""
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, store it as parquet in the shared folder and return a frame that reads it.

    Later readers scan only the columns they need instead of re-running the
    plan, and a lost executor never sends them back to the source scan. The
    files are removed at the end of the `steps_until_stored` around the call,
    or else when the Python process that made them ends.
    """
    spark = df.sparkSession
    path = area(spark, "steps", uuid.uuid4().hex)
    if _passing:
        _passing[-1].append(path)
    else:
        atexit.register(remove_own, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def steps_until_stored(spark: SparkSession) -> Iterator[None]:
    """For jobs that store their result inside: what `materialize` kept for them goes at the end."""
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            remove_own(spark, path)


@contextmanager
def short_rows_spread(spark: SparkSession) -> Iterator[None]:
    """For jobs whose few short rows each grow into many: no task takes a whole step because its input is small.

    Steps that are computed inside are dealt out to all cores from 64 KB a
    task on, instead of Spark's 1 MB.
    """
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "64k")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove files that this process wrote, if its session still runs."""
    sc = spark.sparkContext
    if sc._jsc is None:
        return
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)
