"""A folder-based warehouse of layered Parquet tables with atomic replacement.

Every table lives under ``<root>/<layer>/<table>/`` as a series of version
folders.  A write goes to a new version folder; the version becomes visible
only when Spark's job commit has written its ``_SUCCESS`` marker.  A version
either holds the whole table or adds rows to the one before it; readers take
the newest committed whole version and the committed additions after it.  A write that stops half way
(lost driver, killed job) therefore never becomes visible, and rerunning the
refresh from the sources brings every table back to a consistent state.

Older versions are left in place.  ``expire`` deletes those that the same
``Warehouse`` object wrote and names the rest for the operator to delete.  The
file system is reached through Hadoop's ``FileSystem`` API, so the root may be any
path the cluster can write (HDFS, object stores, a shared mount).

A ``named`` warehouse also keeps a lasting view ``layer.table`` in Spark's catalog
for every table, always over its current rows, so other sessions find it by name.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.runtime import hadoop_path, scratch_path
from salesmart.sources.schemas import RAW_SCHEMAS, SILVER_SCHEMAS

LAYERS = ("bronze", "silver", "gold")
_SUCCESS = "_SUCCESS"
FOLDER = "folder"


class TableNotFound(LookupError):
    pass


class Warehouse:
    """Layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, named: bool = False):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")
        self.named = named
        self._written: set[str] = set()

    # --- file system -----------------------------------------------------------

    def _children(self, path: str) -> list[str]:
        fs, p = hadoop_path(self.spark, path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        fs, p = hadoop_path(self.spark, f"{path}/{_SUCCESS}")
        return bool(fs.exists(p))

    # --- tables ------------------------------------------------------------------

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Folders of the table's current rows, oldest first: the newest committed
        full version and the committed additions after it."""
        base = self.table_dir(layer, name)
        found = []
        for v in reversed(self._children(base)):
            if not (v.startswith("v=") and self._committed(f"{base}/{v}")):
                continue
            found.append(f"{base}/{v}")
            if not v.endswith("-add"):
                break
        return found[::-1]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        paths = self.versions(layer, name)
        if not paths:
            raise TableNotFound(f"{layer}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(*paths)

    def _next_stamp(self, layer: str, name: str) -> int:
        """The time, but later than every version there, should this clock be behind."""
        stamps = [int(v[2:22]) for v in self._children(self.table_dir(layer, name)) if v[2:22].isdigit() and not v.startswith(f"v={'9' * 20}")]
        return max([time.time_ns(), *(s + 1 for s in stamps)])

    def _write(self, df: DataFrame, layer: str, name: str, schema: T.StructType | None, suffix: str, folders: str | None = None) -> str:
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        path = f"{self.table_dir(layer, name)}/v={self._next_stamp(layer, name):020d}-{uuid.uuid4().hex[:8]}{suffix}"
        self._written.add(path)
        if folders:
            df = df.withColumn(FOLDER, F.col(folders)).hint("rebalance", FOLDER)
        df.write.mode("errorifexists").partitionBy(*[FOLDER] * bool(folders)).parquet(path)
        if folders and not self._children(path):  # without rows there is no file yet to hold the columns
            self.spark.createDataFrame([], df.schema).write.mode("append").parquet(path)
        if self.named:
            self._name(layer, name)
        return path

    def _name(self, layer: str, name: str) -> None:
        """Point the catalog's view ``layer.name`` at the table's current rows."""
        fs, _ = hadoop_path(self.spark, self.root)
        paths = [fs.makeQualified(hadoop_path(self.spark, v)[1]).toString() for v in self.versions(layer, name)]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS " + " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths))

    def tables(self) -> list[tuple[str, str]]:
        """Layer and name of every table with a committed version."""
        found = [(layer, name) for layer in self._children(self.root) for name in self._children(f"{self.root}/{layer}")]
        return [t for t in found if self.exists(*t)]

    def expire(self, layer: str, name: str) -> list[str]:
        """Delete the versions that no longer hold the table's current rows.

        Only folders written by this object are deleted.  Those of earlier runs are
        returned, for the operator to delete.
        """
        base, current = self.table_dir(layer, name), self.versions(layer, name)
        old = [f"{base}/{v}" for v in self._children(base) if v.startswith("v=") and f"{base}/{v}" not in current]
        for path in self._written.intersection(old):
            fs, p = hadoop_path(self.spark, path)
            fs.delete(p, True)
        return [path for path in old if path not in self._written]

    def replace(self, df: DataFrame, layer: str, name: str, schema: T.StructType | None = None, folders: str | None = None) -> str:
        """Fully replace a table with ``df``; the new content appears atomically.

        With ``schema`` the rows are written in that column order and type, so
        the table keeps its declared schema whatever the producing plan.  With
        ``folders`` the rows of each value of that column get a folder of their own,
        named by an extra column ``folder``.
        """
        return self._write(df, layer, name, schema, "", folders)

    def add(self, df: DataFrame, layer: str, name: str, schema: T.StructType | None = None) -> str:
        """Add the rows of ``df`` to a table as one atomic version.

        Only the new rows are written; readers see them together with the
        table's current rows once the write has committed.  ``schema`` defaults
        to the table's current schema, so added rows always line up with it.
        """
        if schema is None and self.exists(layer, name):
            schema = self.read(layer, name).schema
        return self._write(df, layer, name, schema, "-add")

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows to a log-style table (one folder, appended part files)."""
        df.write.mode("append").parquet(f"{self.root}/{layer}/{name}/log")

    def read_log(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{layer}/{name}/log")

    def publish_view(self, layer: str, name: str) -> DataFrame:
        """Register the current version of a table as a temporary view named ``name``."""
        df = self.read(layer, name)
        df.createOrReplaceTempView(name)
        return df

    def create_layers(self) -> list[tuple[str, str]]:
        """Create the empty raw and cleaned tables that do not exist yet."""
        made = []
        for name, schema in RAW_SCHEMAS.items():
            if not self.exists("bronze", name):
                self.replace(self.spark.createDataFrame([], schema), "bronze", name)
                made.append(("bronze", name))
        for name in SILVER_SCHEMAS:
            if not self.exists("silver", name):
                self.replace(self.spark.createDataFrame([], silver_schema(self.spark, name)), "silver", name)
                made.append(("silver", name))
        return made


def silver_schema(spark: SparkSession, name: str) -> T.StructType:
    """The declared schema of a cleaned table as a ``StructType``."""
    return spark.createDataFrame([], SILVER_SCHEMAS[name]).schema
