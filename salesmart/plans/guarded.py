"""Taking in a delivery without letting a damaged extract wipe good data."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cleansing as C
from salesmart.plans import refresh
from salesmart.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES
from salesmart.sources.warehouse import Warehouse

MAX_MISSING = 0.1


def missing_keys(known: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, its ``known_keys`` and how many of them the delivery lacks (``missing_keys``).

    A table's keys are the distinct values of its first column, trimmed and ignoring
    case; blank ones don't count.
    """

    def keys(name: str, rows: DataFrame, is_known: bool) -> DataFrame:
        key = F.upper(C.blank_to_null(RAW_SCHEMAS[name].fieldNames()[0]))
        return rows.select(F.lit(name).alias("table_name"), key.alias("key"), F.lit(is_known).alias("known"))

    every = [keys(name, tables[name], tables is known) for name in SOURCE_TABLES for tables in (known, delivered)]
    found = reduce(DataFrame.union, every).groupBy("table_name", "key").agg(
        F.bool_or("known").alias("known"), F.bool_and("known").alias("missing")
    )
    counted = F.col("key").isNotNull()
    return found.groupBy("table_name").agg(
        F.count_if(counted & F.col("known")).alias("known_keys"), F.count_if(counted & F.col("missing")).alias("missing_keys")
    )


def guarded_refresh(wh: Warehouse, delivered: Mapping[str, DataFrame], as_of, max_missing: float = MAX_MISSING) -> DataFrame:
    """Replace the raw tables by a delivery, but keep each one that would lose too many keys.

    A table is held back if the delivery lacks more than ``max_missing`` of its keys.  All
    tables are compared before the first is replaced.  The cleaned and business tables are
    then rebuilt.  Returns a row per raw table with its keys, whether it was held back, and
    its rows afterwards.
    """
    known = {name: wh.read("bronze", name) for name in SOURCE_TABLES}
    compared = {r.table_name: r for r in missing_keys(known, delivered).collect()}
    rows = []
    for name in SOURCE_TABLES:
        keys, missing = compared[name][1:] if name in compared else (0, 0)
        held = missing > Decimal(str(max_missing)) * keys
        if not held:
            wh.replace(delivered[name], "bronze", name, RAW_SCHEMAS[name])
        rows.append((name, keys, missing, held, wh.read("bronze", name).count()))
    refresh.load_silver(wh, as_of)
    refresh.publish_gold(wh)
    return wh.spark.createDataFrame(rows, "table_name string, known_keys bigint, missing_keys bigint, held boolean, row_count bigint")
