"""Deliveries as CSV, lasting names, lasting customer keys and erasure, on a small shop."""

import csv
import os

import pytest

from salesmart import jobs
from salesmart.plans import churn, customer_keys, erasure, guarded, refresh
from salesmart.plans.layers import DEFAULT_AS_OF
from salesmart.sources.extracts import SchemaMismatch, read_extract
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.sources.warehouse import Warehouse
from tests.test_scenario import EXTRACTS

# Made up for the test: quotes, commas, line breaks and outer spaces inside fields.
ODD_CUSTOMERS = [
    ("200", "AW200", 'Ann "Annie"', "Lee, MD", "S", "F", "01-01-2019"),
    ("201", "AW201", "two\nlines", " back\\slash ", "M", "M", "02-01-2019"),
    ("202", "aw001", '"', "x\r\ny", "M", "M", ""),
]


@pytest.fixture(scope="module")
def extracts():
    return EXTRACTS | {"crm_cust_info": EXTRACTS["crm_cust_info"] + ODD_CUSTOMERS}


@pytest.fixture(scope="module")
def parquet_shop(spark, extracts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in extracts.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _write_csv(folder, extracts) -> str:
    for name, rows in extracts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as file:
            columns = [c.upper() for c in RAW_SCHEMAS[name].fieldNames() if c != "load_ts"]
            csv.writer(file, lineterminator="\n" if name == "crm_cust_info" else "\r\n").writerows([columns, *(r[: len(columns)] for r in rows)])
    return str(folder)


def _rows(table) -> list:
    return sorted(map(repr, table.collect()))


def test_csv_from_another_writer_gives_the_same_layers(spark, extracts, parquet_shop, tmp_path):
    from_csv, from_parquet = Warehouse(spark), Warehouse(spark)
    found = jobs.refresh_from_csv(spark, _write_csv(tmp_path, extracts), from_csv).collect()
    refresh.complete_refresh(spark, from_parquet, parquet_shop, DEFAULT_AS_OF)
    for layer, names in refresh.LAYER_TABLES.items():
        for name in names if layer != "bronze" else []:
            assert _rows(from_csv.read(layer, name)) == _rows(from_parquet.read(layer, name)), name
    landed = {r.cst_id: (r.cst_firstname, r.cst_lastname) for r in from_csv.read("bronze", "crm_cust_info").collect()}
    assert all(landed[r[0]] == r[2:4] for r in ODD_CUSTOMERS)
    locations = [r for r in found if r.table_name == "erp_loc_a101"]
    assert [(r.row_count, r.filled_values) for r in locations] == [(2, 4)]


def test_csv_lacking_a_column_stops_before_any_write(spark, extracts, tmp_path):
    folder = _write_csv(tmp_path, extracts)
    os.mkdir(tmp_path / "parts.csv")
    for part, header in (("a", "cid,cntry"), ("b", "cid")):  # only the second file lacks one
        (tmp_path / "parts.csv" / f"{part}.csv").write_text(f"{header}\nx,DE\n")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, str(tmp_path / "parts.csv"), "erp_loc_a101", "csv")
    (tmp_path / "erp_px_cat_g1v2.csv").write_text("id,cat,subcat\na,b,c\n")
    wh = Warehouse(spark)
    with pytest.raises(refresh.LoadFailed):
        jobs.refresh_from_csv(spark, folder, wh)
    assert wh.tables() == []


def test_other_sessions_find_tables_by_name(spark, parquet_shop, tmp_path):
    for _ in range(2):
        listed = _rows(jobs.warehouse_catalog(spark, parquet_shop, str(tmp_path / "wh")))
        other = spark.newSession()
        assert other.table("silver.crm_cust_info").count() == 6
        assert other.table("gold.fact_sales").count() == 6
        assert {t.name for t in other.catalog.listTables("gold")} == {*refresh.LAYER_TABLES["gold"], *refresh.REPORTS}
    assert listed == _rows(refresh.named_columns(other))
    columns = {(r.table_name, r.column_name): r[4:] + (r.position,) for r in refresh.named_columns(other).where("layer != 'silver'").collect()}
    assert columns["crm_sales_details", "load_ts"] == ("timestamp", 6, 6, 10)
    assert columns["fact_sales", "customer_key"] == ("bigint", 6, 5, 3)
    assert columns["fact_sales", "sales_amount"] == ("decimal(10,2)", 6, 6, 7)


def test_customer_keys_never_change(spark):
    wh = Warehouse(spark)
    customers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "cst_id int")
    keys = lambda: {r.customer_id: (r.customer_key, r.first_year) for r in customer_keys.read_keys(wh).collect()}
    assert customer_keys.add_new_customers(wh, customers(), 2019) == 0 and keys() == {}
    assert customer_keys.add_new_customers(wh, customers(30, 10, 30, None), 2020) == 2
    assert customer_keys.add_new_customers(wh, customers(5, 10, 30, 20)) == 2
    expected = {10: (1, 2020), 30: (2, 2020), 5: (3, None), 20: (4, None)}
    assert keys() == expected
    assert customer_keys.add_new_customers(wh, customers(20, 5), 2022) == 0 and keys() == expected


def test_erased_customers_leave_no_trace(spark, parquet_shop):
    wh = Warehouse(spark)
    refresh.complete_refresh(spark, wh, parquet_shop, DEFAULT_AS_OF)
    refresh.publish_reports(wh, DEFAULT_AS_OF)
    customer_keys.add_new_customers(wh, wh.read("silver", "crm_cust_info"), 2020)
    sales = wh.read("silver", "crm_sales_details").agg({"sls_sales": "sum"}).first()[0]
    requested = spark.createDataFrame([(1,), (1,), (77,), (None,)], "customer_id int")
    counts = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in erasure.erase_customers(wh, requested, DEFAULT_AS_OF).collect()}
    # Customer 202 goes too: it has the same customer number in lower case.
    assert counts["bronze", "crm_cust_info"] == (8, 5) and counts["gold", "dim_customers"] == (6, 4)
    assert counts["bronze", "erp_cust_az12"] == (3, 2) and counts["bronze", "erp_loc_a101"] == (2, 1)
    assert counts["silver", "crm_sales_details"] == (6, 6)
    assert wh.read("silver", "crm_sales_details").agg({"sls_sales": "sum"}).first()[0] == sales
    assert wh.read("bronze", "crm_sales_details").where("trim(sls_cust_id) = '1'").isEmpty()
    assert customer_keys.read_keys(wh).where("customer_id = 1").isEmpty() and customer_keys.read_keys(wh).count() == 6
    # Every stored file, not only the current versions.
    for layer, name in wh.tables():
        stored = spark.read.option("recursiveFileLookup", True).parquet(wh.table_dir(layer, name))
        text = stored.selectExpr("upper(replace(to_json(struct(*)), '-', '')) AS row")
        assert text.where("row LIKE '%AW001%'").isEmpty(), name
    again = erasure.erase_customers(wh, requested, DEFAULT_AS_OF)
    assert again.where("rows_before != rows_after").isEmpty()


def test_versions_of_earlier_runs_are_named_but_kept(spark):
    wh = Warehouse(spark)
    first = wh.replace(spark.range(3), "gold", "t")
    later = Warehouse(spark, wh.root)
    second = later.replace(spark.range(2), "gold", "t")
    later.replace(spark.range(1), "gold", "t")
    assert later.expire("gold", "t") == [first]
    stored = [os.path.isdir(path.removeprefix("file:")) for path in (first, second)]
    assert stored == [True, False]


def test_churn_rate_without_customers(spark):
    labels = spark.createDataFrame([], "customer_key long, churned int, complete boolean")
    assert tuple(churn.churn_rate(labels).first()) == (0, 0, None, 0)


def test_damaged_delivery_leaves_the_good_table(spark, parquet_shop):
    wh = Warehouse(spark)
    refresh.complete_refresh(spark, wh, parquet_shop, DEFAULT_AS_OF)
    delivered = {name: read_extract(spark, os.path.join(parquet_shop, f"{name}.parquet"), name) for name in RAW_SCHEMAS}
    # One of six customers is gone, and one of two locations; order numbers differ in case only.
    delivered["crm_cust_info"] = delivered["crm_cust_info"].where("cst_id != '2'")
    delivered["erp_loc_a101"] = delivered["erp_loc_a101"].where("cid != 'AW-001'")
    delivered["crm_sales_details"] = delivered["crm_sales_details"].selectExpr("lower(sls_ord_num) sls_ord_num", "* EXCEPT (sls_ord_num)")
    for known, missing in ((6, 1), (5, 0)):
        found = {r.table_name: tuple(r)[1:] for r in guarded.guarded_refresh(wh, delivered, DEFAULT_AS_OF, max_missing=0.2).collect()}
        assert found["crm_cust_info"] == (known, missing, False, 7)
        assert found["erp_loc_a101"] == (2, 1, True, 2)
        assert found["crm_sales_details"] == (5, 0, False, 6)
        assert sorted(r.customer_id for r in wh.read("gold", "dim_customers").collect()) == [1, 3, 200, 201, 202]
        assert wh.read("gold", "dim_customers").where("country = 'Germany'").count() > 0
