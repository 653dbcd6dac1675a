"""Sketch-based figures for very large facts: distinct buyers, amount quantiles,
heavy products and approximate RFM cut points.

Each is a single aggregation pass whose per-group state is a fixed-size
sketch (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), merged map side, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.plans import churn
from salesmart.plans.marts import with_product_category
from salesmart.plans.reports import dated_sales

# Relative standard deviation of the HyperLogLog++ distinct count.  At 1% the
# chance of a 5% error in any one month is negligible (five standard deviations).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most lines / accuracy (0.01% here).
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_buyers_monthly(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct customers per order month."""
    lines = dated_sales(fact).where(F.col("customer_key").isNotNull())
    return lines.groupBy(M.month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("buyers_estimate"),
    )


def approx_line_amount_quantiles(
    fact: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per product category."""
    lines = dated_sales(fact).where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    agg = with_product_category(lines, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    )
    money = "decimal(10,2)"
    return agg.select(
        "category",
        "lines",
        F.col("_q")[0].cast(money).alias("p50"),
        F.col("_q")[1].cast(money).alias("p90"),
        F.col("_q")[2].cast(money).alias("p99"),
    )


def approx_top_products(clean_sales: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Product numbers holding at least ``share`` of order lines.

    The count per product number is a partially aggregated histogram: each map
    task emits one row per product number it saw, so a product holding a third
    of all lines costs one row per task.  The counts are therefore exact, which
    is within any stated error.
    """
    lines = clean_sales.where(F.col("sls_prd_key").isNotNull()).select(F.upper("sls_prd_key").alias("product_number"))
    counts = lines.groupBy("product_number").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "product_number",
        F.col("_n").cast("double").alias("lines_estimate"),
        (F.col("_n") / F.lit(total)).cast("double").alias("share_estimate"),
    )


def approx_rfm_segmentation(labels: DataFrame) -> DataFrame:
    """RFM scores with cut points from the quantile sketch (rank error far below 1%)."""
    return churn.rfm_segmentation(labels, exact=False)
