"""Business (gold) layer: the customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys 1..N in a documented order.  Keys shift
when data changes, so the fact is always rebuilt from the same dimension build
that is published with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cleansing as C
from salesmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, left_lookup
from salesmart.operators.numbering import dense_sequence

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Cleaned customers enriched with ERP birthdate, gender and country.

    Both ERP tables join on the customer number ignoring case; several matches
    multiply a customer.  Keys follow customer_id, then the other columns.
    """
    base = customers.withColumn("_ck", F.upper("cst_key"))
    demo = demographics.select(F.upper("cid").alias("_dk"), F.col("bdate").alias("_bdate"), F.col("gen").alias("_gen"))
    loc = locations.select(F.upper("cid").alias("_lk"), F.col("cntry").alias("_cntry"))
    joined = left_lookup(base, demo, "_ck", "_dk", max_broadcast_rows)
    joined = left_lookup(joined, loc, "_ck", "_lk", max_broadcast_rows)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        C.resolve_gender(F.col("cst_gndr"), F.col("_gen")).alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS[1:]]
    return dense_sequence(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def dim_products(
    products: DataFrame, categories: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Current product versions (no end date) with their category hierarchy."""
    current = products.where(F.col("prd_end_dt").isNull()).withColumn("_pk", F.upper("cat_id"))
    cats = categories.select(
        F.upper("id").alias("_gk"), F.col("cat").alias("_cat"), F.col("subcat").alias("_subcat"),
        F.col("maintenance").alias("_maintenance"),
    )
    joined = left_lookup(current, cats, "_pk", "_gk", max_broadcast_rows)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = (
        [F.col("start_date").asc_nulls_first(), F.upper("product_number").asc_nulls_first()]
        + [F.col(c).asc_nulls_first() for c in DIM_PRODUCT_COLUMNS[1:-1] if c != "product_number"]
        + [F.col("product_number").asc_nulls_first()]
    )
    return dense_sequence(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Order lines with product and customer surrogate keys; unmatched lines kept.

    The product match is on the product number ignoring case and uses the
    current version whatever the order date.
    """
    lines = sales.withColumn("_spk", F.upper("sls_prd_key"))
    prod = products.select(F.upper("product_number").alias("_ppk"), "product_key")
    cust = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = left_lookup(lines, prod, "_spk", "_ppk", max_broadcast_rows)
    joined = left_lookup(joined, cust, "sls_cust_id", "_cid", max_broadcast_rows)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
