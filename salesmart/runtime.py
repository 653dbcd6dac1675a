"""Session-level helpers: the shared folder for checkpoints and intermediate tables.

Long jobs cut their lineage by writing to the folder the cluster names in
``spark.checkpoint.dir`` so that a lost executor does not force recomputation
from the raw extracts.  A session without that setting gets a private folder
only when it runs in local mode (tests, laptops); on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: With this setting Spark deletes the rows that a query has shuffled when the query ends.
DELETE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_watched: list[list[str]] = []


class MissingCheckpointDir(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder shared by all executors before running salesmart jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one intermediate table."""
    return f"{shared_dir(spark).rstrip('/')}/salesmart-{name}-{uuid.uuid4().hex[:12]}"


def _store(df: DataFrame, path: str) -> None:
    """Write ``df`` and free the disk its shuffled rows took: later steps read the stored copy."""
    conf = df.sparkSession.conf
    before = conf.get(DELETE_SHUFFLED)
    conf.set(DELETE_SHUFFLED, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(DELETE_SHUFFLED, before)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the stored copy.

    Used where a result is read more than once (numbering, model fitting): the
    plan above it runs once, and a lost executor re-reads the stored files
    instead of recomputing from the raw extracts.  Parquet keeps the copy
    columnar, so later scans read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    if _watched:
        _watched[-1].append(path)
    _store(df, path)
    return df.sparkSession.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it ends.

    For steps whose results are stored by then.  DataFrames that were built from
    such a table can no longer be read afterwards.
    """
    _watched.append([])
    try:
        yield
    finally:
        for path in _watched.pop():
            fs, found = hadoop_path(spark, path)
            fs.delete(found, True)


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """Store what ``build`` returns, and delete the intermediate tables that it wrote on the way."""
    path = scratch_path(spark, name)
    if _watched:
        _watched[-1].append(path)
    with without_leftovers(spark):
        _store(build(), path)
    return spark.read.parquet(path)
