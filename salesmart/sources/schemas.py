"""Declared schemas of the raw extracts (bronze) and of the cleaned tables (silver).

Raw extracts are landed as received: every business column is nullable text.
Nothing is inferred; a source whose columns differ from its declared schema is
rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str, extra: list[T.StructField] | None = None) -> T.StructType:
    fields = [T.StructField(n, T.StringType(), True) for n in names]
    return T.StructType(fields + (extra or []))


RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _text(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"
    ),
    "crm_prd_info": _text("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"),
    "crm_sales_details": _text(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        "sls_sales", "sls_quantity", "sls_price",
        extra=[T.StructField("load_ts", T.TimestampNTZType(), True)],
    ),
    "erp_cust_az12": _text("cid", "bdate", "gen"),
    "erp_loc_a101": _text("cid", "cntry"),
    "erp_px_cat_g1v2": _text("id", "cat", "subcat", "maintenance"),
}

# Load order of the cleaned layer.
SOURCE_TABLES = list(RAW_SCHEMAS)

ROLE_GRANTS_SCHEMA = _text("role", "country")

SILVER_SCHEMAS: dict[str, str] = {
    "crm_cust_info": "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost decimal(10,2), "
    "prd_line string, prd_start_dt date, prd_end_dt date",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales decimal(10,2), sls_quantity int, sls_price decimal(10,2)",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]
