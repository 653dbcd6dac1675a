"""Warehouse refresh: raw extracts -> bronze -> silver -> gold -> validation.

Each step writes whole tables through ``Warehouse.replace``, so a table is
either its previous committed version or the new one, never a mixture.  A
failed ingest or silver load stops the run; an empty or unreadable gold table
only warns.  Every run appends one audit row per step.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import warnings
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import reports, star
from salesmart.plans import silver as S
from salesmart.runtime import without_leftovers
from salesmart.sources.extracts import read_extracts
from salesmart.sources.schemas import GOLD_TABLES, RAW_SCHEMAS, SOURCE_TABLES
from salesmart.sources.warehouse import Warehouse, silver_schema

INGEST_SCHEMA = "table_name string, row_count bigint"
SILVER_LOAD_SCHEMA = "table_name string, rows_in bigint, rows_out bigint"
GOLD_SCHEMA = "table_name string, row_count bigint"
VALIDATION_SCHEMA = "table_name string, row_count bigint, status string"
AUDIT_SCHEMA = "step string, status string, rows_written bigint, started_at timestamp, seconds double"
LOAD_LOG_SCHEMA = "table_name string, rows_in bigint, rows_out bigint, started_at timestamp, seconds double"
LAYER_COUNTS_SCHEMA = "layer string, table_name string, row_count bigint"
REPORT_SCHEMA = "report_name string, row_count bigint"
log = logging.getLogger(__name__)

LAYER_TABLES = {"bronze": SOURCE_TABLES, "silver": SOURCE_TABLES, "gold": GOLD_TABLES}
REPORTS = ["report_customers", "report_products"]
REFRESH_STEPS = ["ingest_bronze", "load_silver", "publish_gold", "validate_gold"]


class LoadFailed(RuntimeError):
    """A table could not be written; ``results`` holds the rows of those written before it."""

    def __init__(self, message: str, results: list):
        super().__init__(message)
        self.results = results


@dataclass
class StepResult:
    rows: list = field(default_factory=list)
    rows_written: int = 0
    seconds: float = 0.0


def _count(wh: Warehouse, layer: str, name: str) -> int:
    # Counting a committed Parquet version reads footers only.
    return wh.read(layer, name).count()


def ingest_bronze(spark: SparkSession, wh: Warehouse, source_dir: str, fmt: str = "parquet") -> StepResult:
    """Land the six extracts unchanged into bronze.

    All six sources are opened and their columns checked against the declared
    schemas before the first table is written.
    """
    t0 = time.perf_counter()
    raw = read_extracts(spark, source_dir, fmt=fmt)
    out = StepResult()
    for name in SOURCE_TABLES:
        try:
            wh.replace(raw[name], "bronze", name, RAW_SCHEMAS[name])
            n = _count(wh, "bronze", name)
        except Exception as exc:
            raise LoadFailed(f"ingest of {name} failed: {exc}", out.rows) from exc
        out.rows.append((name, n))
        out.rows_written += n
    out.seconds = time.perf_counter() - t0
    return out


def load_silver(wh: Warehouse, as_of) -> StepResult:
    """Rebuild the six cleaned tables from bronze in source order.

    The first failing load raises ``LoadFailed``; tables after it keep their
    previous version.  Per-load durations go to the ``silver_load_log`` table.
    """
    out = StepResult()
    t0 = time.perf_counter()
    loads = []
    for name in SOURCE_TABLES:
        started = dt.datetime.now()
        t = time.perf_counter()
        try:
            raw = wh.read("bronze", name)
            wh.replace(S.clean_table(name, raw, as_of), "silver", name, silver_schema(wh.spark, name))
            rows_in, rows_out = raw.count(), _count(wh, "silver", name)
        except Exception as exc:
            _log_loads(wh, loads)
            raise LoadFailed(f"silver load of {name} failed: {exc}", out.rows) from exc
        out.rows.append((name, rows_in, rows_out))
        out.rows_written += rows_out
        loads.append((name, rows_in, rows_out, started, time.perf_counter() - t))
    _log_loads(wh, loads)
    out.seconds = time.perf_counter() - t0
    return out


def _log_loads(wh: Warehouse, loads: list) -> None:
    wh.append(wh.spark.createDataFrame(loads, LOAD_LOG_SCHEMA), "audit", "silver_load_log")


def publish_gold(wh: Warehouse) -> StepResult:
    """Build both dimensions, store them, then build the fact from the stored
    dimensions so its keys are those published; register all three as views."""
    t0 = time.perf_counter()
    silver = {name: wh.read("silver", name) for name in SOURCE_TABLES}
    build = {
        "dim_customers": lambda: star.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda: star.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": lambda: star.fact_sales(
            silver["crm_sales_details"], wh.read("gold", "dim_products"), wh.read("gold", "dim_customers")
        ),
    }
    out = StepResult()
    for name, table in build.items():
        try:
            with without_leftovers(wh.spark):
                wh.replace(table(), "gold", name)
            n = _count(wh, "gold", name)
        except Exception as exc:
            raise LoadFailed(f"publishing {name} failed: {exc}", out.rows) from exc
        out.rows.append((name, n))
        out.rows_written += n
    for name in build:
        wh.publish_view("gold", name)
    out.seconds = time.perf_counter() - t0
    return out


def validate_gold(wh: Warehouse) -> StepResult:
    """Count each gold table independently: OK, EMPTY, or FAILED when unreadable."""
    t0 = time.perf_counter()
    out = StepResult()
    for name in GOLD_TABLES:
        try:
            n = wh.read("gold", name).count()
            out.rows.append((name, n, "OK" if n > 0 else "EMPTY"))
        except Exception:
            out.rows.append((name, None, "FAILED"))
    bad = [r[0] for r in out.rows if r[2] != "OK"]
    if bad:
        warnings.warn(f"gold tables empty or unreadable: {', '.join(bad)}", stacklevel=2)
    out.seconds = time.perf_counter() - t0
    return out


def refresh(spark: SparkSession, wh: Warehouse, source_dir: str, as_of, fmt: str = "parquet") -> DataFrame:
    """Run the four refresh steps in order and append their audit rows.

    Returns this run's audit rows (step, status, rows_written, started_at, seconds).
    A failed step reports the rows of the tables it wrote before it failed, and
    logs the reason.
    """
    audit = []
    stopped = False
    for step in REFRESH_STEPS:
        started = dt.datetime.now()
        if stopped:
            audit.append((step, "SKIPPED", 0, started, 0.0))
            continue
        t = time.perf_counter()
        try:
            if step == "ingest_bronze":
                r = ingest_bronze(spark, wh, source_dir, fmt)
            elif step == "load_silver":
                r = load_silver(wh, as_of)
            elif step == "publish_gold":
                r = publish_gold(wh)
            else:
                r = validate_gold(wh)
                status = "OK" if all(row[2] == "OK" for row in r.rows) else "WARN"
                audit.append((step, status, 0, started, time.perf_counter() - t))
                continue
            audit.append((step, "OK", r.rows_written, started, time.perf_counter() - t))
        except Exception as exc:
            log.exception("%s failed", step)
            written = sum(r[-1] for r in exc.results) if isinstance(exc, LoadFailed) else 0
            audit.append((step, "FAILED", written, started, time.perf_counter() - t))
            # A failed load stops the run; a failed publish leaves validation
            # to report the unreadable tables.
            stopped = step in ("ingest_bronze", "load_silver")
    df = spark.createDataFrame(audit, AUDIT_SCHEMA)
    wh.append(df, "audit", "refresh_log")
    return df


def complete_refresh(spark: SparkSession, wh: Warehouse, source_dir: str, as_of, fmt: str = "parquet") -> None:
    """Run all steps; raise ``LoadFailed`` if one has failed."""
    failed = [r.step for r in refresh(spark, wh, source_dir, as_of, fmt).collect() if r.status == "FAILED"]
    if failed:
        raise LoadFailed(f"refresh failed at {failed[0]}", [])


def layer_counts(wh: Warehouse, layers=("bronze", "silver", "gold")) -> DataFrame:
    """Row count of the current version of every layer table."""
    rows = [(layer, name, _count(wh, layer, name)) for layer in layers for name in LAYER_TABLES[layer]]
    return wh.spark.createDataFrame(rows, LAYER_COUNTS_SCHEMA)


def restart_refresh(spark: SparkSession, wh: Warehouse, source_dir: str, as_of) -> DataFrame:
    """Bring a warehouse left by an interrupted refresh back to a consistent state.

    Every layer is rebuilt from the sources into new versions; half-written
    versions of the stopped run have no commit marker and stay invisible.
    """
    complete_refresh(spark, wh, source_dir, as_of)
    return layer_counts(wh)


def filled_values(wh: Warehouse, layers=("silver", "gold")) -> DataFrame:
    """Rows of every table, and how many of its values are neither NULL nor empty text."""
    found = []
    for layer, name in [(layer, name) for layer in layers for name in LAYER_TABLES[layer]]:
        table = wh.read(layer, name)
        filled = reduce(add, (F.count(F.nullif(F.col(c).cast("string"), F.lit(""))) for c in table.columns))
        names = F.lit(layer).alias("layer"), F.lit(name).alias("table_name")
        found.append(table.agg(F.count("*").alias("row_count"), filled.alias("filled_values")).select(*names, "row_count", "filled_values"))
    return reduce(DataFrame.union, found)


def named_columns(spark: SparkSession) -> DataFrame:
    """Every column of the layers' tables and reports, read by their names in Spark's catalog.

    Gives its place from 1, its type (timestamps with and without time zone are both
    ``timestamp``), the table's rows and those where the column is not NULL.
    """
    found = []
    for layer, name in [(layer, name) for layer in LAYER_TABLES for name in LAYER_TABLES[layer]] + [("gold", r) for r in REPORTS]:
        table = spark.table(f"{layer}.{name}")
        counts = table.agg(F.count("*").alias("row_count"), *(F.count(c).alias(c) for c in table.columns))
        columns = [
            F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().removesuffix("_ntz")).alias("column_type"), F.col(f.name).alias("filled_rows"),
            )
            for i, f in enumerate(table.schema, 1)
        ]
        listed = counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", F.explode(F.array(*columns)).alias("c"))
        found.append(listed.select("layer", "table_name", "c.position", "c.column_name", "c.column_type", "row_count", "c.filled_rows"))
    return reduce(DataFrame.union, found)


def publish_reports(wh: Warehouse, as_of) -> DataFrame:
    """Store both KPI reports over the current gold tables and register them as views."""
    fact = wh.read("gold", "fact_sales")
    rc = reports.report_customers(fact, wh.read("gold", "dim_customers"), as_of)
    rp = reports.report_products(fact, wh.read("gold", "dim_products"), as_of)
    rows = []
    for name, df in (("report_customers", rc), ("report_products", rp)):
        wh.replace(df, "gold", name)
        rows.append((name, wh.publish_view("gold", name).count()))
    return wh.spark.createDataFrame(rows, REPORT_SCHEMA)
