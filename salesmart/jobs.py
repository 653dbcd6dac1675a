"""Runnable jobs: each takes a session and the folder holding the raw extracts.

Every job reads the extracts (``<folder>/<table>.parquet``), derives what it
needs with Spark and returns a DataFrame.  Jobs that publish tables write them
into a fresh warehouse folder inside the session's shared checkpoint folder
unless a ``Warehouse`` is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import (
    approx, backtest, baskets, churn, customer_value, demand, layers, marts, migration, quality, recommendations, refresh, reports,
    restatement, risk_changes, role_pages, silver,
)
from salesmart.plans.layers import DEFAULT_AS_OF
from salesmart.runtime import scratch_path
from salesmart.sources.extracts import read_extract, read_role_grants, source_path
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.sources.warehouse import Warehouse

DEFAULT_ROLE = "emea_sales"
TOP_PRODUCTS = 5
TOP_CUSTOMERS = 10


class Context:
    """Lazily built layers over one folder of extracts, shared by a job's steps."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    @cached_property
    def raw(self) -> layers.LazyTables:
        return layers.LazyTables(
            RAW_SCHEMAS, lambda name: read_extract(self.spark, source_path(self.source_dir, name), name)
        )

    @cached_property
    def silver(self) -> layers.LazyTables:
        return layers.build_silver(self.raw, self.as_of)

    @cached_property
    def star(self) -> layers.Star:
        return layers.Star(self.silver)

    @cached_property
    def report_customers(self) -> DataFrame:
        return reports.report_customers(self.star.fact_sales, self.star.dim_customers, self.as_of)

    @cached_property
    def report_products(self) -> DataFrame:
        return reports.report_products(self.star.fact_sales, self.star.dim_products, self.as_of)

    @cached_property
    def churn(self) -> churn.ChurnRun:
        return churn.ChurnRun(self.star.fact_sales)


_shared: dict | None = None


@contextmanager
def shared_contexts() -> Iterator[None]:
    """Within this block, jobs over the same folder reuse one Context (and so one
    build of the layers); outside it every job builds its own."""
    global _shared
    _shared = {}
    try:
        yield
    finally:
        _shared = None


def _ctx(spark: SparkSession, source_dir: str) -> Context:
    if _shared is None:
        return Context(spark, source_dir)
    return _shared.setdefault((id(spark), source_dir), Context(spark, source_dir))


# --- warehouse refresh -------------------------------------------------------------


def ingest_bronze(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or Warehouse(spark)
    return spark.createDataFrame(refresh.ingest_bronze(spark, wh, source_dir).rows, refresh.INGEST_SCHEMA)


def load_silver(spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = wh or Warehouse(spark)
    if not wh.exists("bronze", "crm_cust_info"):
        refresh.ingest_bronze(spark, wh, source_dir)
    return spark.createDataFrame(refresh.load_silver(wh, as_of).rows, refresh.SILVER_LOAD_SCHEMA)


def publish_gold(spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = wh or Warehouse(spark)
    if not wh.exists("silver", "crm_sales_details"):
        refresh.ingest_bronze(spark, wh, source_dir)
        refresh.load_silver(wh, as_of)
    return spark.createDataFrame(refresh.publish_gold(wh).rows, refresh.GOLD_SCHEMA)


def validate_gold(spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    if wh is None:  # a given warehouse is judged as it is, missing tables included
        wh = Warehouse(spark)
        refresh.refresh(spark, wh, source_dir, as_of)
    return spark.createDataFrame(refresh.validate_gold(wh).rows, refresh.VALIDATION_SCHEMA)


def refresh_warehouse(
    spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of=DEFAULT_AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Rebuild every layer from ``<table>.parquet`` or, with ``fmt="csv"``, headed ``<table>.csv`` extracts."""
    return refresh.refresh(spark, wh or Warehouse(spark), source_dir, as_of, fmt)


def publish_reports(spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = wh or Warehouse(spark)
    if not wh.exists("gold", "fact_sales"):
        refresh.refresh(spark, wh, source_dir, as_of)
    return refresh.publish_reports(wh, as_of)


def refresh_from_csv(spark: SparkSession, csv_dir: str, wh: Warehouse | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every layer from headed ``<table>.csv`` files; rows and filled values of the cleaned and business tables."""
    wh = wh or Warehouse(spark)
    refresh.complete_refresh(spark, wh, csv_dir, as_of, fmt="csv")
    return refresh.filled_values(wh)


def warehouse_catalog(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Create and fill the layers under lasting names (``silver.crm_cust_info``) and list all their columns."""
    wh = Warehouse(spark, root, named=True)
    wh.create_layers()
    refresh.complete_refresh(spark, wh, source_dir, as_of)
    refresh.publish_reports(wh, as_of)
    return refresh.named_columns(spark)


# --- cleaned layer -----------------------------------------------------------


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).silver["crm_cust_info"]


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).silver["crm_prd_info"]


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).silver["crm_sales_details"]


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).silver["erp_cust_az12"]


def clean_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).silver["erp_loc_a101"]


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).silver["erp_px_cat_g1v2"]


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quarantine_sales(Warehouse(spark), _ctx(spark, source_dir).raw["crm_sales_details"])


def customer_versions_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_versions_history(_ctx(spark, source_dir).raw["crm_cust_info"])


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_version_history(_ctx(spark, source_dir).raw["crm_prd_info"])


def country_normalization_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.country_normalization_review(_ctx(spark, source_dir).raw["erp_loc_a101"])


def customer_country_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_country_changes(_ctx(spark, source_dir).silver["erp_loc_a101"])


# --- star schema and reports ---------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).star.dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).star.dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).star.fact_sales


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _ctx(spark, source_dir).silver
    return quality.fact_sales_as_of_version(s["crm_sales_details"], s["crm_prd_info"])


def product_margin_by_version_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.product_margin_by_version_monthly(fact_sales_as_of_version(spark, source_dir))


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).report_customers


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).report_products


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = _ctx(spark, source_dir).silver["crm_sales_details"]  # the fact keeps every line and its date
    return marts.date_dimension(sales.withColumnRenamed("sls_order_dt", "order_date"))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_summary(_ctx(spark, source_dir).star.fact_sales)


def rows_for_role(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.rows_for_role(c.star.fact_sales, c.star.dim_customers, read_role_grants(spark, source_dir), role)


def publish_role_reports(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Write the report pages of every role; one row per role and page."""
    c = _ctx(spark, source_dir)
    scores, segments = c.churn.scores.select(*churn.SCORE_COLUMNS), churn.rfm_segmentation(c.churn.labels)
    grants = read_role_grants(spark, source_dir)
    return role_pages.publish_role_pages(
        wh or Warehouse(spark), c.star.fact_sales, c.star.dim_customers, c.star.dim_products, scores, segments, grants, c.as_of
    )


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.customer_360(c.star.dim_customers, c.report_customers, c.churn.scores, c.as_of)


def gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.gold_reconciliation(
        c.silver["crm_sales_details"], c.star.fact_sales, c.report_customers, c.report_products
    )


# --- marts ---------------------------------------------------------------------


def monthly_sales_time_intelligence(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_sales_time_intelligence(_ctx(spark, source_dir).star.fact_sales)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.executive_summary(c.star.fact_sales, c.star.dim_customers)


def top_products_per_category(spark: SparkSession, source_dir: str, n: int = TOP_PRODUCTS) -> DataFrame:
    return marts.top_products_per_category(_ctx(spark, source_dir).report_products, n)


def customer_segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.customer_segment_mix(c.report_customers, c.star.dim_customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.cohort_retention(_ctx(spark, source_dir).star.fact_sales)


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.new_vs_returning_customers(_ctx(spark, source_dir).star.fact_sales)


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.shipping_performance(_ctx(spark, source_dir).star.fact_sales)


def category_sales_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.category_sales_yoy(c.star.fact_sales, c.star.dim_products)


def customer_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.customer_age_profile(c.star.dim_customers, c.as_of)


def top_customers_by_country(spark: SparkSession, source_dir: str, n: int = TOP_CUSTOMERS) -> DataFrame:
    c = _ctx(spark, source_dir)
    return marts.top_customers_by_country(c.report_customers, c.star.dim_customers, n)


# --- churn -----------------------------------------------------------------------


def rfm_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.rfm_features(_ctx(spark, source_dir).star.fact_sales)


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).churn.labels


def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_rate(_ctx(spark, source_dir).churn.labels)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.stratified_split(_ctx(spark, source_dir).churn.split)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _ctx(spark, source_dir).churn
    return churn.standardize_features(run.split, run.scaler)


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).churn.weights


def rfm_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.rfm_segmentation(_ctx(spark, source_dir).churn.labels)


def fit_churn_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _ctx(spark, source_dir).churn
    return churn.logistic_terms(churn.fit_logistic(run.split, run.scaler, run.weights), spark)


def fit_churn_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _ctx(spark, source_dir).churn
    return churn.forest_importances(churn.fit_forest(run.split, run.weights, run.forest_depth, run.trees), spark)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).churn.roc_auc


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.confusion_matrix(_ctx(spark, source_dir).churn.test_scores)


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.classification_report(churn.confusion_matrix(_ctx(spark, source_dir).churn.test_scores))


def select_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.select_best_model(_ctx(spark, source_dir).churn.roc_auc)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _ctx(spark, source_dir).churn
    return churn.feature_importance(churn.forest_importances(run.fitted.forest, spark))


def score_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ctx(spark, source_dir).churn.scores


def churn_scores(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    c = _ctx(spark, source_dir)
    return churn.run_churn_scores(c.churn, wh or Warehouse(spark))


def churn_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return churn.churn_risk_summary(c.churn.scores, c.star.dim_customers)


# --- quality ---------------------------------------------------------------------


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return quality.data_quality_report(c.raw, c.silver, c.star.dim_customers, c.star.dim_products, c.as_of)


def duplicate_customer_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_customer_conflicts(_ctx(spark, source_dir).raw["crm_cust_info"])


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _ctx(spark, source_dir).silver
    return quality.orphan_sales(s["crm_sales_details"], s["crm_prd_info"], s["crm_cust_info"])


def amount_mismatch_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.amount_mismatch_lines(_ctx(spark, source_dir).raw["crm_sales_details"])


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrival_profile(_ctx(spark, source_dir).raw["crm_sales_details"])


def key_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return quality.key_integrity_check(c.star.dim_customers, c.star.dim_products)


# --- sketches --------------------------------------------------------------------


def approx_distinct_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(_ctx(spark, source_dir).star.fact_sales)


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _ctx(spark, source_dir)
    return approx.approx_line_amount_quantiles(c.star.fact_sales, c.star.dim_products)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(_ctx(spark, source_dir).silver["crm_sales_details"])


def approx_rfm_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_rfm_segmentation(_ctx(spark, source_dir).churn.labels)


# --- looking back and ahead ----------------------------------------------------------


def churn_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well churn could have been foretold at the start of each past quarter."""
    return backtest.churn_backtest(_ctx(spark, source_dir).star.fact_sales)


def rfm_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between RFM segments per quarter."""
    return migration.rfm_segment_migration(_ctx(spark, source_dir).star.fact_sales)


def monthly_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order month's sales as known at later month ends."""
    lines = silver.clean_sales(_ctx(spark, source_dir).raw["crm_sales_details"], keep_load_ts=True)
    return restatement.monthly_sales_restatement(lines)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders."""
    return baskets.products_bought_together(_ctx(spark, source_dir).silver["crm_sales_details"])


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per current product for the next three months, and a test on the last three."""
    cleaned = _ctx(spark, source_dir).silver
    return demand.product_demand_forecast(cleaned["crm_sales_details"], cleaned["crm_prd_info"])


def crm_erp_customer_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers on whom the CRM and ERP extracts disagree."""
    cleaned = _ctx(spark, source_dir).silver
    return quality.crm_erp_customer_conflicts(cleaned["crm_cust_info"], cleaned["erp_cust_az12"], cleaned["erp_loc_a101"])


def churn_risk_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and store a churn model on what was known 30 days ago, then score customers with the stored one."""
    sales = risk_changes.known_customers_sales(_ctx(spark, source_dir).star.fact_sales)
    path = scratch_path(spark, "churn-model")
    risk_changes.store_model(churn.ChurnRun(risk_changes.sales_before(sales)), path)
    return risk_changes.churn_risk_changes(sales, *risk_changes.load_model(spark, path))


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's expected sales of the next year, and a test on the last one."""
    return customer_value.customer_value_forecast(_ctx(spark, source_dir).star.fact_sales)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products for every customer, and a test on the purchases of the last 90 days."""
    return recommendations.product_recommendations(_ctx(spark, source_dir).star.fact_sales)
