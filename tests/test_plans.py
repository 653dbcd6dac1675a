"""Physical plans: no Python UDFs, no whole-table single-partition windows, and
filters and column pruning reaching the Parquet scan."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import marts, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    return jobs.Context(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        lambda c: c.star.fact_sales,
        lambda c: c.report_customers,
        lambda c: c.report_products,
        lambda c: marts.order_summary(c.star.fact_sales),
        lambda c: marts.cohort_retention(c.star.fact_sales),
        lambda c: marts.top_products_per_category(c.report_products),
        lambda c: quality.fact_sales_as_of_version(c.silver["crm_sales_details"], c.silver["crm_prd_info"]),
        lambda c: c.churn.labels,
    ],
)
def test_no_python_udf_and_no_single_partition_window(ctx, build):
    plan = plan_of(build(ctx))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window" in line and "[]" in line.split("Window", 1)[1][:80]:
            pytest.fail(f"unpartitioned window: {line}")


def test_scan_prunes_columns(ctx):
    df = ctx.raw["crm_sales_details"].select("sls_ord_num").where(F.col("sls_ord_num").startswith("SO"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sls_ord_num:string>" in plan
    assert "PushedFilters: [IsNotNull(sls_ord_num), StringStartsWith(sls_ord_num,SO)]" in plan


def test_ranked_marts_limit_before_the_shuffle(ctx):
    plan = plan_of(marts.top_customers_by_country(ctx.report_customers, ctx.star.dim_customers))
    assert "WindowGroupLimit" in plan


def test_each_table_reads_only_its_sources(spark, data_dir):
    for build, tables in [
        (lambda c: c.star.dim_products, {"crm_prd_info", "erp_px_cat_g1v2"}),
        (lambda c: c.star.dim_customers, {"crm_cust_info", "erp_cust_az12", "erp_loc_a101"}),
    ]:
        fresh = jobs.Context(spark, os.path.join(data_dir, "sf0.001"))
        build(fresh)
        assert set(fresh.raw._made) == tables
    dates = jobs.date_dimension(spark, os.path.join(data_dir, "sf0.001"))
    assert "Join" not in plan_of(dates)
