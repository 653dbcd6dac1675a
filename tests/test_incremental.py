"""The merge of landed order lines against a brute-force merge."""

import datetime as dt
import os
import tempfile

import pandas as pd

from salesmart.plans import silver as S
from salesmart.plans import refresh
from salesmart.sources.extracts import read_extracts
from salesmart.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import incremental


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def _line(ord_num, prd_key, cust, sales, load_ts):
    return (ord_num, prd_key, cust, "20250301", "20250305", "20250310", sales, "1", sales, load_ts)


# Made-up order lines: repeated keys in different letter case, a missing order
# number, a blank product key, exact duplicates and a tie on load_ts.
BATCHES = [
    [
        _line("SO1", "BK-1", "11", "10", _ts(1)),
        _line("SO1", "BK-2", "11", "20", _ts(1)),
        _line("SO2", "BK-1", "12", "30", _ts(1)),
        _line(None, "BK-1", "13", "40", _ts(1)),
        _line("SO3", "  ", "13", "50", _ts(1)),
    ],
    [
        _line("so1", "bk-1", "11", "15", _ts(2)),
        _line("SO4", "BK-3", "14", "60", _ts(2)),
        _line("SO4", "BK-3", "14", "60", _ts(2)),
        _line("SO5", "BK-1", "15", "70", _ts(2)),
    ],
    [
        _line("SO2", "BK-1", "12", "31", _ts(3)),
        _line("SO2", "BK-1", "12", "32", _ts(3)),
        _line("SO1", "BK-2", "11", "5", _ts(1, 1)),
        _line("SO6", "BK-4", "16", "80", _ts(3)),
    ],
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["crm_sales_details"])


def _brute_force(spark, batches) -> pd.DataFrame:
    rows = [r for b in batches for r in b]
    lines = S.clean_sales(_raw(spark, rows), keep_load_ts=True).toPandas()
    lines = lines[lines["sls_ord_num"].notna() & lines["sls_prd_key"].notna()].copy()
    lines["_k"] = lines["sls_ord_num"].str.upper() + "|" + lines["sls_prd_key"].str.upper()
    latest = lines.groupby("_k")["load_ts"].transform("max")
    kept = lines[lines["load_ts"] == latest].drop(columns="_k").drop_duplicates()
    return _sorted(kept)


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    df = df[incremental.MERGED_COLUMNS].astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="wh-"), "warehouse"))


def test_merge_in_any_order_and_repeated_equals_brute_force(spark):
    wh = _warehouse(spark)
    for i in [2, 0, 1, 0, 2]:
        result = incremental.upsert_sales(wh, _raw(spark, BATCHES[i]))
    want = _brute_force(spark, BATCHES)
    pd.testing.assert_frame_equal(_sorted(result.toPandas()), want)


def test_empty_table_reads_as_empty(spark):
    wh = _warehouse(spark)
    df = incremental.read_merged_sales(wh)
    assert df.columns == incremental.MERGED_COLUMNS and df.count() == 0


def test_added_versions_are_read_until_the_next_whole_version(spark):
    wh = _warehouse(spark)
    wh.replace(spark.range(3), "gold", "t")
    wh.add(spark.range(10, 12), "gold", "t")
    # A write that never committed (no success marker) stays invisible.
    unfinished = f"{wh.table_dir('gold', 't')}/v={'9' * 20}-00000000-add"
    spark.range(100, 105).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert sorted(r.id for r in wh.read("gold", "t").collect()) == [0, 1, 2, 10, 11]
    wh.replace(spark.range(20, 21), "gold", "t")
    wh.add(spark.range(30, 31), "gold", "t")
    assert sorted(r.id for r in wh.read("gold", "t").collect()) == [20, 30]


def test_compaction_keeps_the_rows_in_one_version(spark):
    wh = _warehouse(spark)
    for batch in BATCHES:
        incremental.upsert_sales(wh, _raw(spark, batch))
    assert len(wh.versions("silver", incremental.MERGED_TABLE)) == 3
    after = incremental.compact_merged_sales(wh)
    pd.testing.assert_frame_equal(_sorted(after.toPandas()), _brute_force(spark, BATCHES))
    assert len(wh.versions("silver", incremental.MERGED_TABLE)) == 1
    # A batch landed before stays without effect when it lands again.
    again = incremental.upsert_sales(wh, _raw(spark, BATCHES[0]))
    pd.testing.assert_frame_equal(_sorted(again.toPandas()), _brute_force(spark, BATCHES))


def test_refresh_finds_late_tied_and_repeated_lines_and_recovers_from_a_stop(spark, data_dir):
    source = read_extracts(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="late-")
    lines = source["crm_sales_details"]
    early = lines.where("pmod(xxhash64(sls_ord_num, sls_prd_key), 10) > 0")  # held back whatever their load_ts
    for name in SOURCE_TABLES:
        (early if name == "crm_sales_details" else source[name]).write.parquet(f"{root}/early/{name}.parquet")
        (lines.union(lines.limit(3)) if name == "crm_sales_details" else source[name]).write.parquet(f"{root}/all/{name}.parquet")
    wh, full = _warehouse(spark), _warehouse(spark)
    refresh.refresh(spark, wh, f"{root}/early", "2026-01-01")
    incremental.incremental_refresh(spark, wh, f"{root}/all", "2026-01-01")
    refresh.refresh(spark, full, f"{root}/all", "2026-01-01")

    def assert_equal():
        for layer, name in [("silver", "crm_sales_details"), ("gold", "fact_sales"), ("gold", "dim_customers")]:
            a, b = wh.read(layer, name), full.read(layer, name)
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name

    assert_equal()
    # A run that stopped after landing lines: they are in bronze, not yet in silver.
    incremental._mark(wh, complete=False)
    wh.replace(wh.read("silver", "crm_sales_details").limit(10), "silver", "crm_sales_details")
    incremental.incremental_refresh(spark, wh, f"{root}/all", "2026-01-01")
    assert_equal()


def test_merged_lines_are_not_moved_again(spark):
    lines = S.clean_sales(_raw(spark, BATCHES[0]), keep_load_ts=True)
    plan = incremental.merge_latest(lines.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange")
    wh = _warehouse(spark)
    incremental.upsert_sales(wh, _raw(spark, BATCHES[0]))
    assert "Exchange" not in incremental.compact_merged_sales(wh)._jdf.queryExecution().executedPlan().toString()
