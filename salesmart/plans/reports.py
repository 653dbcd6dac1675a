"""Customer and product KPI reports over the star schema.

Lines are aggregated by surrogate key first and joined to the dimension
afterwards (keys are unique), so the wide dimension attributes never travel
through the aggregation shuffle.  Undated lines are left out; lines without a
key pool into one NULL-key row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M

REPORT_CUSTOMER_COLUMNS = [
    "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment",
    "last_order_date", "recency", "total_orders", "total_sales", "total_quantity", "total_products",
    "lifespan", "avg_order_value", "avg_monthly_spend",
]
REPORT_PRODUCT_COLUMNS = [
    "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
    "recency_in_months", "product_segment", "lifespan", "total_orders", "total_sales", "total_quantity",
    "total_customers", "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
]


def dated_sales(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer key over dated lines: orders, sales, quantity, products, first and last order."""
    return dated_sales(fact).groupBy("customer_key").agg(
        F.count_distinct(F.upper("order_number")).alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def report_customers(fact: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    as_of_date = F.lit(as_of).cast("date")
    dim = customers.select(
        F.col("customer_key").alias("_key"), "customer_number", "first_name", "last_name", "birthdate"
    )
    t = customer_totals(fact)
    t = t.join(dim, t["customer_key"] == dim["_key"], "left")
    lifespan = M.months_between_completed(F.col("first_order_date"), F.col("last_order_date"))
    age = M.years_between_completed(F.col("birthdate"), as_of_date)
    out = t.select(
        "customer_key",
        "customer_number",
        M.customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        age.alias("age"),
        "last_order_date",
        M.months_between_completed(F.col("last_order_date"), as_of_date).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
    )
    return out.select(
        "customer_key", "customer_number", "customer_name", "age",
        M.age_group(F.col("age")).alias("age_group"),
        M.customer_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_segment"),
        "last_order_date", "recency", "total_orders", "total_sales", "total_quantity", "total_products",
        "lifespan",
        M.sales_per_order(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
        M.sales_per_month(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_spend"),
    )


def product_totals(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    unit_price = F.try_divide(F.col("sales_amount").cast("decimal(18,4)"), F.col("quantity"))
    return dated_sales(fact).groupBy(*by, "product_key").agg(
        F.count_distinct(F.upper("order_number")).alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        # Cut-off thirds miss exact halves by a trace; the first rounding restores them.
        F.round(F.round(F.avg(F.when(F.col("quantity") != 0, unit_price)), 12), 1).cast("decimal(18,1)").alias("avg_selling_price"),
    )


def report_products(fact: DataFrame, products: DataFrame, as_of, by: Sequence[str] = ()) -> DataFrame:
    """Measures of each product, within each group of ``by`` if given."""
    as_of_date = F.lit(as_of).cast("date")
    dim = products.select(F.col("product_key").alias("_key"), "product_name", "category", "subcategory", "cost")
    t = product_totals(fact, by)
    t = t.join(dim, t["product_key"] == dim["_key"], "left")
    lifespan = M.months_between_completed(F.col("first_sale_date"), F.col("last_sale_date"))
    out = t.select(
        "*",
        lifespan.alias("lifespan"),
        M.months_between_completed(F.col("last_sale_date"), as_of_date).alias("recency_in_months"),
    )
    return out.select(
        *by, "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        "recency_in_months",
        M.product_segment(F.col("total_sales")).alias("product_segment"),
        "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
        "avg_selling_price",
        M.sales_per_order(F.col("total_sales"), F.col("total_orders")).alias("avg_order_revenue"),
        M.sales_per_month(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_revenue"),
    )
