"""Extract reading, schema checks and atomic table replacement."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.sources.extracts import SchemaMismatch, read_extract, source_path
from salesmart.sources.warehouse import Warehouse


def test_csv_extract_keeps_text_exactly(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    pq = read_extract(spark, source_path(src, "crm_cust_info"), "crm_cust_info")
    out = os.path.join(tempfile.mkdtemp(prefix="salesmart-csv-"), "crm_cust_info.csv")
    (
        pq.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    csv = read_extract(spark, out, "crm_cust_info", fmt="csv")
    assert csv.schema == pq.schema
    # CSV cannot tell an empty field from a missing one: both read as NULL,
    # which cleaning treats alike.  Spaces and case are kept.
    pq = pq.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in pq.columns])
    assert csv.exceptAll(pq).count() == 0 and pq.exceptAll(csv).count() == 0


def test_schema_mismatch_is_rejected(spark):
    bad = os.path.join(tempfile.mkdtemp(prefix="salesmart-bad-"), "erp_loc_a101.parquet")
    spark.createDataFrame([("1", "DE", "x")], "cid string, cntry string, extra string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_extract(spark, bad, "erp_loc_a101")


def test_replace_is_atomic_and_uncommitted_versions_stay_hidden(spark):
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="salesmart-wh-"), "wh"))
    wh.replace(spark.range(3), "silver", "t")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        wh.replace(spark.range(10), "silver", "t")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert wh.read("silver", "t").count() == 3
    wh.replace(spark.range(5).where(F.col("id") > 0), "silver", "t")
    assert wh.read("silver", "t").count() == 4
