"""Erasing customers from every layer while their order lines stay in the figures."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cleansing as C
from salesmart.plans import churn, refresh
from salesmart.plans.customer_keys import KEY_MAP
from salesmart.runtime import materialize, without_leftovers
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.incremental import MERGED_TABLE

log = logging.getLogger(__name__)


def _without_id(table: DataFrame, column: str, customer_id: Column, ids: DataFrame) -> DataFrame:
    """The table with ``column`` emptied where ``customer_id`` is one of the ids."""
    kept = F.when(F.col("erased_id").isNull(), F.col(column)).alias(column)
    return table.join(ids, customer_id == ids["erased_id"], "left").select(*(kept if c == column else c for c in table.columns))


def erase_customers(wh: Warehouse, requested: DataFrame, as_of) -> DataFrame:
    """Remove the customers whose ``customer_id`` is requested from all stored tables.

    A request also covers every customer number that the raw CRM rows give this id.
    CRM rows, demographics and locations with such an id or number go; order lines stay
    without a customer.  The cleaned and business tables, and reports and churn scores
    if there are any, are rebuilt.  Kept customer keys stay taken but lose their id.

    Older versions of the tables are deleted if ``wh`` wrote them itself.  A warning
    lists those of earlier runs: delete them to complete the erasure.  Returns each
    table's rows before and after.
    """
    before = refresh.layer_counts(wh)
    with without_leftovers(wh.spark):
        customers, sales = wh.read("bronze", "crm_cust_info"), wh.read("bronze", "crm_sales_details")
        ids = materialize(requested.select(F.col("customer_id").alias("erased_id")).where("erased_id IS NOT NULL").distinct(), "erased-ids")
        of_request = C.parse_unsigned("cst_id") == ids["erased_id"]
        numbers = customers.join(ids, of_request, "left_semi").select(F.upper(C.blank_to_null("cst_key")).alias("erased_number"))
        numbers = materialize(numbers.where("erased_number IS NOT NULL").distinct(), "erased-numbers")

        def others(table: DataFrame, number: Column) -> DataFrame:
            return table.join(numbers, F.upper(number) == numbers["erased_number"], "left_anti")

        wh.replace(others(customers.join(ids, of_request, "left_anti"), C.blank_to_null("cst_key")), "bronze", "crm_cust_info")
        wh.replace(others(wh.read("bronze", "erp_cust_az12"), C.strip_id_prefix("cid")), "bronze", "erp_cust_az12")
        wh.replace(others(wh.read("bronze", "erp_loc_a101"), C.strip_id_separators("cid")), "bronze", "erp_loc_a101")
        wh.replace(_without_id(sales, "sls_cust_id", C.parse_unsigned("sls_cust_id"), ids), "bronze", "crm_sales_details")
        for table, column in ((("silver", MERGED_TABLE), "sls_cust_id"), (KEY_MAP, "customer_id")):
            if wh.exists(*table):
                wh.replace(_without_id(wh.read(*table), column, F.col(column), ids), *table)
    refresh.load_silver(wh, as_of)
    refresh.publish_gold(wh)
    if wh.exists("gold", "report_customers"):
        refresh.publish_reports(wh, as_of)
    if wh.exists("gold", "customer_churn_scores"):
        churn.run_churn_scores(churn.ChurnRun(wh.read("gold", "fact_sales")), wh)
    left = [path for table in wh.tables() for path in wh.expire(*table)]
    if left:
        log.warning("these older versions may still hold erased customers, delete them: %s", ", ".join(left))
    after = refresh.layer_counts(wh).withColumnRenamed("row_count", "rows_after")
    return before.withColumnRenamed("row_count", "rows_before").join(after, ["layer", "table_name"])
