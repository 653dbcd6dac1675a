"""Reading the raw CRM and ERP extracts with their declared schemas.

Extracts arrive either as Parquet (one file or folder per source) or as headed
CSV.  Nothing is inferred: the file's own columns must match the declared
schema by name and type, otherwise ``SchemaMismatch`` is raised before any
table is written.  Values are kept exactly as received.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.runtime import hadoop_path
from salesmart.sources.schemas import RAW_SCHEMAS, ROLE_GRANTS_SCHEMA


class SchemaMismatch(ValueError):
    pass


def _kind(t: T.DataType) -> str:
    # Landing timestamps may be written with or without a time zone.
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return t.simpleString()


def _check_columns(name: str, found: T.StructType, declared: T.StructType) -> None:
    got = [(f.name.lower(), _kind(f.dataType)) for f in found.fields]
    want = [(f.name.lower(), _kind(f.dataType)) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: columns {got} do not match the declared schema {want}")


LANDED_AT = "load_ts"

# Extracts smaller than this are cleaned fast enough by one task.
SPREAD_MIN_BYTES = 512 * 1024


def _input_bytes(spark: SparkSession, path: str) -> int:
    fs, p = hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def spread(df: DataFrame, path: str) -> DataFrame:
    """Spread a sizeable extract that arrives in fewer input splits than the cluster has cores.

    Cleaning parses every text column, so it is CPU bound: a large source landed
    as one file would otherwise be cleaned by a single task.  Sources with
    enough splits (the normal case for large extracts) and small sources are
    left untouched and cost no shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores and _input_bytes(spark, path) >= SPREAD_MIN_BYTES:
        return df.repartition(cores)
    return df


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{'parquet' if fmt == 'parquet' else 'csv'}")


def csv_headers(spark: SparkSession, path: str) -> list[list[str]]:
    """The column names, in lower case, that each CSV file at ``path`` starts with."""
    jvm = spark.sparkContext._jvm
    fs, p = hadoop_path(spark, path)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for file in sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "._"):
        _, file = hadoop_path(spark, file)
        stream, codec = fs.open(file), codecs.getCodec(file)
        try:
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
            found.append([c.lower() for c in next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), [])])
        finally:
            stream.close()
    return found


def _read_csv(spark: SparkSession, path: str, name: str, declared: T.StructType) -> DataFrame:
    """Headed CSV as most tools write it: quotes are doubled inside quoted fields, which may span lines.

    Such a file can only be read from its start, so each is one task; large extracts
    should be delivered as several files.  Where rows end in CR LF, such a break inside
    a field becomes LF.
    """
    headers = csv_headers(spark, path)
    # Exports of the source system do not say when a line landed; it is then unknown (null).
    found = [f for f in declared.fields if f.name != LANDED_AT or all(LANDED_AT in h for h in headers)]
    for header in headers or [[]]:
        if header != [f.name.lower() for f in found]:
            raise SchemaMismatch(f"{name}: CSV header {header} does not match {declared.fieldNames()}")
    options = {"header": True, "multiLine": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows = spark.read.schema(T.StructType(found)).options(**options).csv(path)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in declared.fields if f not in found}
    return spread(rows.withColumns(missing) if missing else rows, path)


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared all-text schema, checking its columns."""
    declared = RAW_SCHEMAS[name] if name in RAW_SCHEMAS else ROLE_GRANTS_SCHEMA
    if fmt == "parquet":
        # The footer alone gives the file's schema; no data is read here.
        df = spark.read.parquet(path)
        _check_columns(name, df.schema, declared)
        return spread(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields]), path)
    if fmt == "csv":
        return _read_csv(spark, path, name, declared)
    raise ValueError(f"unsupported extract format {fmt!r}")


def read_extracts(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All raw extracts under ``root`` (``<name>.parquet`` or ``<name>.csv``), validated first."""
    names = list(names or RAW_SCHEMAS)
    return {n: read_extract(spark, source_path(root, n, fmt), n, fmt) for n in names}


def read_role_grants(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, source_path(root, "role_grants"), "role_grants")
