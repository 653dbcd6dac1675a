"""Cleaned (silver) layer: one typed table per raw extract.

Each function is a pure DataFrame transform of the raw table.  Only customers
lose rows (blank ids and older versions); every other table keeps one output
row per input row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import cleansing as C

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
]


def customer_versions(raw: DataFrame) -> DataFrame:
    """Every raw customer row cleaned and typed, before one row per id is kept.

    Rows whose id is blank or not a non-negative integer are dropped.
    """
    return raw.select(
        C.parse_unsigned("cst_id").alias("cst_id"),
        C.blank_to_null("cst_key").alias("cst_key"),
        C.blank_to_null("cst_firstname").alias("cst_firstname"),
        C.blank_to_null("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        C.parse_dmy_date("cst_create_date").alias("cst_create_date"),
    ).where(F.col("cst_id").isNotNull())


def latest_version_order() -> list[Column]:
    """Which version of a customer wins: latest create date (a date beats NULL),
    then the smallest key, names, status and gender, NULLs last."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    ]


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per parsed customer id: its latest version.

    ``row_number() == 1`` over a window per id plans as a partial top-1 before
    the shuffle (WindowGroupLimit), so an id repeated many times is reduced map
    side.
    """
    w = Window.partitionBy("cst_id").orderBy(*latest_version_order())
    return (
        customer_versions(raw)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*CUSTOMER_COLUMNS)
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """All product versions: category code split off, cost and dates typed, line decoded."""
    return raw.select(
        C.parse_unsigned("prd_id").alias("prd_id"),
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        C.blank_to_null("prd_nm").alias("prd_nm"),
        C.non_negative(C.parse_money("prd_cost")).alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        C.parse_dmy_date("prd_start_dt").alias("prd_start_dt"),
        C.parse_dmy_date("prd_end_dt").alias("prd_end_dt"),
    )


SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
    "sls_quantity", "sls_price",
]


def sales_rules() -> dict[str, Column]:
    """The cleaned value of each order-line column, as expressions over the raw columns."""
    quantity = C.parse_unsigned("sls_quantity")
    price = F.abs(C.parse_money("sls_price"))
    return {
        "sls_ord_num": C.blank_to_null("sls_ord_num"),
        "sls_prd_key": C.blank_to_null("sls_prd_key"),
        "sls_cust_id": C.parse_unsigned("sls_cust_id"),
        "sls_order_dt": C.parse_compact_date("sls_order_dt"),
        "sls_ship_dt": C.parse_compact_date("sls_ship_dt"),
        "sls_due_dt": C.parse_compact_date("sls_due_dt"),
        "sls_sales": C.repair_sales(C.parse_money("sls_sales"), quantity, price),
        "sls_quantity": quantity,
        "sls_price": price,
    }


def clean_sales(raw: DataFrame, keep_load_ts: bool = False) -> DataFrame:
    """Order lines with parsed ids, dates, quantity and money; amounts repaired.

    A missing, zero or negative amount becomes quantity x absolute price; a
    positive amount is kept even if it disagrees.  ``keep_load_ts`` keeps the
    landing timestamp for incremental and streaming loads.
    """
    cols = [c.alias(n) for n, c in sales_rules().items()]
    if keep_load_ts:
        cols.append(F.col("load_ts"))
    return raw.select(*cols)


def clean_demographics(raw: DataFrame, as_of) -> DataFrame:
    """ERP demographics: legacy 'NAS' prefix removed, future birthdates dropped."""
    return raw.select(
        C.strip_id_prefix("cid").alias("cid"),
        C.null_after(C.parse_dmy_date("bdate"), as_of).alias("bdate"),
        C.decode_erp_gender("gen").alias("gen"),
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    return raw.select(
        C.strip_id_separators("cid").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    return raw.select(*[C.blank_to_null(c).alias(c) for c in ["id", "cat", "subcat", "maintenance"]])


def clean_table(name: str, raw: DataFrame, as_of) -> DataFrame:
    """The cleaning rule of one raw extract, by its source name."""
    rules = {
        "crm_cust_info": clean_customers,
        "crm_prd_info": clean_products,
        "crm_sales_details": clean_sales,
        "erp_cust_az12": lambda df: clean_demographics(df, as_of),
        "erp_loc_a101": clean_locations,
        "erp_px_cat_g1v2": clean_categories,
    }
    return rules[name](raw)
