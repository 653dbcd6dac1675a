"""Sketch-based queries stay within their stated bounds of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import approx, marts
from salesmart.plans.reports import dated_sales


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    return jobs.Context(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_buyers_within_five_percent(ctx):
    fact = ctx.star.fact_sales
    est = {r["month"]: r for r in approx.approx_distinct_buyers_monthly(fact).collect()}
    exact = (
        dated_sales(fact).where(F.col("customer_key").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_key").alias("buyers")).collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["month"]]
        assert e["lines"] == r["lines"]
        assert abs(e["buyers_estimate"] - r["buyers"]) <= 0.05 * r["buyers"]


def test_quantiles_within_rank_error(ctx):
    fact, dp = ctx.star.fact_sales, ctx.star.dim_products
    got = approx.approx_line_amount_quantiles(fact, dp).collect()
    lines = marts.with_product_category(
        dated_sales(fact).where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount"), dp
    )
    by_cat = {}
    for r in lines.select("category", "sales_amount").collect():
        by_cat.setdefault(r["category"], []).append(r["sales_amount"])
    assert len(got) == len(by_cat)
    for r in got:
        values = sorted(by_cat[r["category"]])
        n = len(values)
        assert r["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert ranks and any(lo <= k <= hi for k in ranks), (r["category"], col, v)


def test_heavy_products(ctx):
    s = ctx.silver["crm_sales_details"].where(F.col("sls_prd_key").isNotNull())
    n = s.count()
    exact = {r[0]: r[1] for r in s.groupBy(F.upper("sls_prd_key")).count().collect()}
    got = {r["product_number"]: r for r in approx.approx_top_products(ctx.silver["crm_sales_details"]).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k]["lines_estimate"] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got
