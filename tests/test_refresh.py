"""Warehouse refresh: step order, failure handling, validation and idempotence."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import refresh
from salesmart.plans.layers import DEFAULT_AS_OF
from salesmart.sources.schemas import GOLD_TABLES, SOURCE_TABLES
from salesmart.sources.warehouse import Warehouse


def _wh(spark):
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="salesmart-wh-"), "wh"))


def test_refresh_twice_gives_identical_tables(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    wh = _wh(spark)
    first = {r.step: r for r in refresh.refresh(spark, wh, src, DEFAULT_AS_OF).collect()}
    assert [first[s].status for s in refresh.REFRESH_STEPS] == ["OK", "OK", "OK", "OK"]
    snapshot = {(l, n): wh.read(l, n) for l in ("bronze", "silver") for n in SOURCE_TABLES}
    snapshot.update({("gold", n): wh.read("gold", n) for n in GOLD_TABLES})
    frozen = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in snapshot.items()}
    second = {r.step: r for r in refresh.refresh(spark, wh, src, DEFAULT_AS_OF).collect()}
    assert {s: second[s].rows_written for s in second} == {s: first[s].rows_written for s in first}
    for (layer, name), rows in frozen.items():
        assert sorted(map(tuple, wh.read(layer, name).collect()), key=repr) == rows, (layer, name)
    assert wh.read_log("audit", "refresh_log").count() == 8
    assert spark.table("fact_sales").count() == wh.read("gold", "fact_sales").count()


def test_bad_source_stops_the_run_before_any_write(spark, data_dir):
    src = tempfile.mkdtemp(prefix="salesmart-src-")
    for name in SOURCE_TABLES:
        if name != "erp_loc_a101":
            spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(
                os.path.join(src, f"{name}.parquet")
            )
    bad = os.path.join(src, "erp_loc_a101.parquet")
    spark.createDataFrame([("1", "DE", "x")], "cid string, cntry string, extra string").coalesce(1).write.parquet(bad)
    wh = _wh(spark)
    audit = {r.step: r.status for r in refresh.refresh(spark, wh, src, DEFAULT_AS_OF).collect()}
    assert audit == {"ingest_bronze": "FAILED", "load_silver": "SKIPPED", "publish_gold": "SKIPPED", "validate_gold": "SKIPPED"}
    assert not any(wh.exists("bronze", n) for n in SOURCE_TABLES)


def test_validation_reports_every_table(spark):
    wh = _wh(spark)
    wh.replace(spark.range(2), "gold", "dim_customers")
    wh.replace(spark.range(0), "gold", "dim_products")
    with pytest.warns(UserWarning, match="dim_products, fact_sales"):
        result = refresh.validate_gold(wh)
    assert {t: (c, s) for t, c, s in result.rows} == {
        "dim_customers": (2, "OK"), "dim_products": (0, "EMPTY"), "fact_sales": (None, "FAILED"),
    }


def test_create_layers_makes_missing_empty_tables_only(spark):
    wh = _wh(spark)
    wh.replace(spark.createDataFrame([("x",)], "id string").select(
        F.col("id"), F.lit("c").alias("cat"), F.lit("s").alias("subcat"), F.lit("Yes").alias("maintenance")),
        "bronze", "erp_px_cat_g1v2")
    made = wh.create_layers()
    assert ("bronze", "erp_px_cat_g1v2") not in made and len(made) == 11
    assert wh.read("silver", "crm_sales_details").count() == 0
    assert wh.read("bronze", "erp_px_cat_g1v2").count() == 1


def test_failed_step_reports_the_rows_it_wrote(spark, data_dir, monkeypatch):
    wh = _wh(spark)
    clean = refresh.S.clean_table

    def failing(name, raw, as_of):
        if name == SOURCE_TABLES[2]:
            raise ValueError("made up for the test")
        return clean(name, raw, as_of)

    monkeypatch.setattr(refresh.S, "clean_table", failing)
    audit = {r.step: r for r in refresh.refresh(spark, wh, os.path.join(data_dir, "sf0.001"), DEFAULT_AS_OF).collect()}
    written = [wh.read("silver", n).count() for n in SOURCE_TABLES[:2]]
    assert (audit["load_silver"].status, audit["load_silver"].rows_written) == ("FAILED", sum(written))
    assert wh.read_log("audit", "silver_load_log").count() == 2


def test_refresh_from_csv_without_landing_times(spark, data_dir):
    root, src = tempfile.mkdtemp(prefix="salesmart-csv-"), os.path.join(data_dir, "sf0.001")
    for name in SOURCE_TABLES:
        rows = spark.read.parquet(os.path.join(src, f"{name}.parquet")).drop("load_ts")
        rows.write.option("header", True).option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(os.path.join(root, f"{name}.csv"))
    from_csv, from_parquet = _wh(spark), _wh(spark)
    audit = jobs.refresh_warehouse(spark, root, from_csv, fmt="csv").collect()
    jobs.refresh_warehouse(spark, src, from_parquet)
    assert [r.status for r in audit] == ["OK"] * 4
    for name in GOLD_TABLES:
        a, b = from_csv.read("gold", name), from_parquet.read("gold", name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
