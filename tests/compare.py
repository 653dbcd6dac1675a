"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from salesmart import jobs
from salesmart.plans import silver

SOURCE_TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
    "role_grants",
]


def write_layers(spark, source_dir: str, folder: str) -> str:
    """Store the cleaned and business tables over the extracts for statements that read them."""
    ctx = jobs.Context(spark, source_dir)
    tables = {
        "s_customer_versions": silver.customer_versions(ctx.raw["crm_cust_info"]),
        "s_customers": ctx.silver["crm_cust_info"],
        "s_products": ctx.silver["crm_prd_info"],
        "s_sales": ctx.silver["crm_sales_details"],
        "s_sales_ts": silver.clean_sales(ctx.raw["crm_sales_details"], keep_load_ts=True),
        "s_demographics": ctx.silver["erp_cust_az12"],
        "s_locations": ctx.silver["erp_loc_a101"],
        "s_categories": ctx.silver["erp_px_cat_g1v2"],
        "g_dim_customers": ctx.star.dim_customers,
        "g_dim_products": ctx.star.dim_products,
        "g_fact_sales": ctx.star.fact_sales,
        "g_dated": ctx.star.fact_sales.where("order_date IS NOT NULL"),
        "g_report_customers_out": ctx.report_customers,
        "g_report_products_out": ctx.report_products,
        "g_churn_labels": ctx.churn.labels,
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, name))
    return folder


def duckdb_rows(sql: str, source_dir: str, layers: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in os.listdir(layers) if layers else []:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{layers}/{t}/*.parquet')")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = []
        for v in r:
            n = _norm(v)
            if isinstance(n, decimal.Decimal):
                n = float(n) if n != n.to_integral_value() else int(n)
            vals.append(n)
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, source_dir: str, layers: str | None = None) -> None:
    cols, expected = duckdb_rows(sql, source_dir, layers)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got: {g}\nwant: {w}"
