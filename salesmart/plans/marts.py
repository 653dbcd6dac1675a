"""Business marts over the star schema and the KPI reports.

Calendar, monthly time intelligence, executive roll-ups, product and customer
rankings, cohorts and shipping figures.  Lines are aggregated on narrow keys
first (map-side partial aggregation does most of the work) and only the small
aggregated result meets the dimensions.  Rankings use ``row_number() <= n``
over a window, which Spark plans as a per-partition top-n before the shuffle
(WindowGroupLimit), so a category or country holding most rows costs no more
than n rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.operators.joins import left_lookup
from salesmart.plans.reports import dated_sales

TOTAL = M.TOTAL_TYPE


def _order_key() -> Column:
    """Order numbers are compared ignoring case."""
    return F.upper(F.col("order_number"))


def _growth(current: Column, prior: Column) -> Column:
    """current / prior - 1 as a double; NULL when prior is NULL or 0."""
    return F.when(prior != 0, current.cast("double") / prior.cast("double") - 1)


def _month_number(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def with_customer_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the dimension country of each row's customer_key (NULL when unmatched)."""
    dim = customers.select(F.col("customer_key").alias("_dck"), F.col("country"))
    return left_lookup(df, dim, "customer_key", "_dck").drop("_dck")


def with_product_category(df: DataFrame, products: DataFrame) -> DataFrame:
    dim = products.select(F.col("product_key").alias("_dpk"), F.col("category"))
    return left_lookup(df, dim, "product_key", "_dpk").drop("_dpk")


# --- calendar ---------------------------------------------------------------------

DATE_DIMENSION_COLUMNS = [
    "date_key", "date", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "is_weekend",
]


def date_dimension(sales: DataFrame) -> DataFrame:
    """One row per day from 1 January of the first order year to 31 December of the last."""
    span = dated_sales(sales).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31))
            )
        ).alias("date")
    )
    d = F.col("date")
    # Spark numbers weekdays 1 = Sunday .. 7 = Saturday; shift to 1 = Monday .. 7 = Sunday.
    iso_weekday = (F.dayofweek(d) + 5) % 7 + 1
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        iso_weekday.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (iso_weekday >= 6).alias("is_weekend"),
    )


# --- time intelligence ------------------------------------------------------------


def monthly_sales_time_intelligence(fact: DataFrame) -> DataFrame:
    """Gap-free monthly sales and orders with year-to-date, prior month, prior year and growth.

    The monthly grid is bounded by the date span (about a hundred rows), so the
    ordered windows over it are cheap whatever the size of the fact.
    """
    lines = dated_sales(fact).withColumn("_m", M.month_start(F.col("order_date")))
    monthly = lines.groupBy("_m").agg(
        F.sum("sales_amount").alias("_sales"), F.count_distinct(_order_key()).alias("_orders")
    )
    grid = monthly.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )
    filled = grid.join(monthly, "_m", "left").select(
        F.year("_m").alias("year"),
        F.month("_m").alias("month"),
        F.coalesce(F.col("_sales"), F.lit(0)).cast(TOTAL).alias("sales"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
    )
    in_year = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    timeline = Window.orderBy("year", "month")
    out = filled.select(
        "year",
        "month",
        "sales",
        "orders",
        F.sum("sales").over(in_year).cast(TOTAL).alias("ytd_sales"),
        F.lag("sales", 1).over(timeline).alias("prior_month_sales"),
        F.lag("sales", 12).over(timeline).alias("prior_year_sales"),
    )
    return out.select(
        "*",
        _growth(F.col("sales"), F.col("prior_month_sales")).alias("mom_growth"),
        _growth(F.col("sales"), F.col("prior_year_sales")).alias("yoy_growth"),
    )


# --- executive summary ----------------------------------------------------------------

_LEVELS = {0: "year_country", 1: "year", 3: "all"}


def executive_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, orders, buyers, units and order value by (year, country), by year and overall."""
    return summary_by_year_and_country(with_customer_country(dated_sales(fact), customers))


def summary_by_year_and_country(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The executive summary of lines that carry their customer's ``country``, one for each group of ``by``."""
    lines = dated_sales(lines).select(
        *by, F.year("order_date").alias("year"), "country", "customer_key", _order_key().alias("_order"), "sales_amount", "quantity"
    )
    levels = [[*by, "year", "country"], [*by, "year"], [*by]]
    agg = lines.groupingSets(levels, *by, "year", "country").agg(
        F.grouping_id().alias("_gid"),
        F.sum("sales_amount").cast(TOTAL).alias("sales"),
        F.count_distinct("_order").alias("orders"),
        F.count_distinct("customer_key").alias("buyers"),
        F.sum("quantity").cast("long").alias("units"),
    )
    level = F.when(F.col("_gid") == 0, F.lit(_LEVELS[0])).when(F.col("_gid") == 1, F.lit(_LEVELS[1])).otherwise(
        F.lit(_LEVELS[3])
    )
    return agg.select(
        *by,
        level.alias("level"),
        "year",
        "country",
        "sales",
        "orders",
        "buyers",
        "units",
        F.when(F.col("orders") > 0, F.round(F.col("sales") / F.col("orders"), 2)).cast("decimal(22,2)").alias(
            "avg_order_value"
        ),
    )


# --- rankings ---------------------------------------------------------------------


def top_products_per_category(report_products: DataFrame, n: int = 5) -> DataFrame:
    """Top n products by sales per category with revenue share and margin at current cost."""
    rp = report_products.where(F.col("product_key").isNotNull())
    # One row per category: bounded by the category lookup, so it is broadcast.
    totals = rp.groupBy(F.col("category").alias("_tc")).agg(F.sum("total_sales").alias("_category_sales"))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_key").asc())
    ranked = rp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    joined = ranked.join(F.broadcast(totals), F.col("category").eqNullSafe(F.col("_tc")), "left")
    margin = (F.col("total_sales") - F.col("cost") * F.col("total_quantity")).cast("double") / F.col(
        "total_sales"
    ).cast("double")
    return joined.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "product_key",
        "product_name",
        "total_sales",
        F.when(F.col("_category_sales") != 0, F.col("total_sales").cast("double") / F.col("_category_sales").cast("double")).alias(
            "revenue_share"
        ),
        F.when(F.col("cost").isNotNull() & (F.col("total_sales") != 0), margin).alias("margin"),
    )


def top_customers_by_country(report_customers: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Top n customers by sales in each dimension country."""
    rc = with_customer_country(report_customers.where(F.col("customer_key").isNotNull()), customers)
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_key").asc())
    return (
        rc.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "country", F.col("rank").cast("int").alias("rank"), "customer_key", "customer_name", "total_sales",
            "customer_segment",
        )
    )


# --- customer mixes ---------------------------------------------------------------


def customer_segment_mix(report_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and sales per (country, segment, age group) with the share of the country."""
    rc = with_customer_country(report_customers.where(F.col("customer_key").isNotNull()), customers)
    cells = rc.groupBy("country", "customer_segment", "age_group").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_sales").cast(TOTAL).alias("total_sales")
    )
    # The cell table is small (countries x 3 segments x 5 age groups).
    per_country = Window.partitionBy("country")
    return cells.select(
        "*", (F.col("customers") / F.sum("customers").over(per_country)).cast("double").alias("customer_share")
    )


def customer_age_profile(customers: DataFrame, as_of) -> DataFrame:
    """Dimension customers per (country, gender, age group) with their mean age."""
    age = M.years_between_completed(F.col("birthdate"), F.lit(as_of).cast("date"))
    return (
        customers.select("country", "gender", age.alias("_age"))
        .groupBy("country", "gender", M.age_group(F.col("_age")).alias("age_group"))
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("_age").cast("double").alias("avg_age"))
    )


# --- cohorts ----------------------------------------------------------------------


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) with the month's sales, plus the first order month."""
    lines = dated_sales(fact).where(F.col("customer_key").isNotNull())
    per_month = lines.groupBy("customer_key", M.month_start(F.col("order_date")).alias("month")).agg(
        F.sum("sales_amount").alias("sales")
    )
    first = per_month.groupBy("customer_key").agg(F.min("month").alias("first_month"))
    return per_month.join(first, "customer_key")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    cm = _customer_months(fact).withColumnRenamed("first_month", "cohort_month")
    index = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    active = cm.groupBy("cohort_month", index.alias("month_index")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cm.where(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_index",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month: first-time versus returning customers and the sales of each group."""
    cm = _customer_months(fact)
    is_new = F.col("month") == F.col("first_month")
    return cm.groupBy("month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("sales"))).cast(TOTAL).alias("new_sales"),
        F.sum(F.when(~is_new, F.col("sales"))).cast(TOTAL).alias("returning_sales"),
    )


# --- operations -------------------------------------------------------------------


def shipping_performance(fact: DataFrame) -> DataFrame:
    """Monthly lines, shipped lines, mean days to ship, late, impossible and missing ship dates."""
    ship, order, due = F.col("shipping_date"), F.col("order_date"), F.col("due_date")
    return (
        dated_sales(fact)
        .groupBy(M.month_start(order).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(ship).alias("shipped_lines"),
            F.avg(F.datediff(ship, order)).cast("double").alias("avg_ship_days"),
            F.count_if(due.isNotNull() & (ship > due)).alias("late_lines"),
            F.count_if(ship < order).alias("ship_before_order"),
            F.count_if(ship.isNull()).alias("missing_ship"),
        )
    )


def category_sales_yoy(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales and units per category with the previous year's sales and growth."""
    per_product = dated_sales(fact).groupBy("product_key", F.year("order_date").alias("year")).agg(
        F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_u")
    )
    yearly = (
        with_product_category(per_product, products)
        .groupBy("category", "year")
        .agg(F.sum("_s").cast(TOTAL).alias("sales"), F.sum("_u").cast("long").alias("units"))
    )
    prior = yearly.select(
        F.col("category").alias("_pc"), (F.col("year") + 1).alias("_py"), F.col("sales").alias("prior_year_sales")
    )
    joined = yearly.join(
        prior, yearly["category"].eqNullSafe(prior["_pc"]) & (yearly["year"] == prior["_py"]), "left"
    )
    return joined.select(
        "category",
        F.col("year").cast("int").alias("year"),
        "sales",
        "units",
        "prior_year_sales",
        _growth(F.col("sales"), F.col("prior_year_sales")).alias("growth"),
    )


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order number (ignoring case) with customer, dates, amounts and unmatched lines."""
    return fact.groupBy(_order_key().alias("order_number")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("customer_key").alias("customer_key"),
        F.count_distinct("customer_key").alias("n_customers"),
        F.min("order_date").alias("order_date"),
        F.datediff(F.min("shipping_date"), F.min("order_date")).cast("int").alias("ship_days"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sales_amount").cast(TOTAL).alias("amount"),
        F.count_distinct("product_key").alias("n_products"),
        F.count_if(F.col("product_key").isNull() | F.col("customer_key").isNull()).alias("unmatched_lines"),
    )


# --- row filters ------------------------------------------------------------------


def rows_for_role(fact: DataFrame, customers: DataFrame, grants: DataFrame, role: str) -> DataFrame:
    """Fact lines of customers living in a country granted to ``role``.

    Countries compare trimmed and ignoring case.  A data filter, not access
    control: the result is what a report filtered for that role shows.
    """
    granted = (
        grants.where(F.trim(F.col("role")) == F.trim(F.lit(role)))
        .select(F.upper(F.trim(F.col("country"))).alias("_gc"))
        .distinct()
    )
    allowed = (
        customers.where(F.col("customer_key").isNotNull())
        .select("customer_key", F.upper(F.trim(F.col("country"))).alias("_cc"))
        .join(F.broadcast(granted), F.col("_cc") == F.col("_gc"), "left_semi")
        .select(F.col("customer_key").alias("_ak"))
    )
    lines = fact.where(F.col("customer_key").isNotNull())
    return lines.join(allowed, lines["customer_key"] == allowed["_ak"], "left_semi")


# --- reconciliation ---------------------------------------------------------------


def gold_reconciliation(
    clean_sales: DataFrame, fact: DataFrame, report_customers: DataFrame, report_products: DataFrame
) -> DataFrame:
    """Cross-checks between cleaned sales, the fact and both reports, one row per check.

    Each side is one global aggregate; only those few numbers reach the driver.
    """
    f = dated_sales(fact).agg(
        F.sum("sales_amount").alias("dated_sales"),
        F.count_distinct(F.struct(_order_key(), F.col("customer_key"))).alias("pairs"),
    ).first()
    rc = report_customers.agg(F.sum("total_sales").alias("sales"), F.sum("total_orders").alias("orders")).first()
    rp = report_products.agg(F.sum("total_sales").alias("sales")).first()
    rows = [
        ("customer_sales", f["dated_sales"], rc["sales"]),
        ("product_sales", f["dated_sales"], rp["sales"]),
        ("customer_orders", f["pairs"], rc["orders"]),
        ("fact_rows", clean_sales.count(), fact.count()),
    ]
    out = fact.sparkSession.createDataFrame(
        [(c, None if e is None else str(e), None if a is None else str(a)) for c, e, a in rows],
        "check string, expected string, actual string",
    )
    return out.select(
        "check",
        F.col("expected").cast(TOTAL).alias("expected"),
        F.col("actual").cast(TOTAL).alias("actual"),
    ).withColumn("ok", F.col("expected").eqNullSafe(F.col("actual")))


def customer_360(customers: DataFrame, report_customers: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """One row per dimension customer with demographics, sales KPIs and churn risk.

    Both right sides hold at most one row per customer_key, so the row count
    is that of the dimension.
    """
    age = M.years_between_completed(F.col("birthdate"), F.lit(as_of).cast("date"))
    rc = report_customers.where(F.col("customer_key").isNotNull()).select(
        F.col("customer_key").alias("_rk"), "customer_segment", "total_sales", "total_orders", "last_order_date"
    )
    sc = scores.where(F.col("customer_key").isNotNull()).select(
        F.col("customer_key").alias("_sk"), "churn_probability", "risk_segment"
    )
    out = customers.join(rc, customers["customer_key"] == rc["_rk"], "left").join(
        sc, customers["customer_key"] == sc["_sk"], "left"
    )
    return out.select(
        "customer_key", "customer_number", "country", "gender", age.alias("age"), "customer_segment",
        "total_sales", "total_orders", "last_order_date", "churn_probability", "risk_segment",
    )


# --- margin at historical cost -----------------------------------------------------


def product_margin_by_version_monthly(as_of_lines: DataFrame) -> DataFrame:
    """Monthly sales, cost and margin per product number, each line costed at the
    product version valid on its order date (``fact_sales_as_of_version``).

    Product numbers group ignoring case.  Lines without an order date or
    product number are left out; lines no version covers count as unpriced and
    add to ``sales`` but not to ``priced_sales``, ``cost`` or ``margin``, so
    ``margin_pct`` is the margin share of priced sales.  One partially
    aggregated group-by, so a heavily sold product does not gather in one task.
    """
    lines = as_of_lines.where(F.col("order_date").isNotNull() & F.col("product_number").isNotNull())
    priced = F.col("unit_cost").isNotNull()
    cost = F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")
    agg = lines.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.upper("product_number").alias("product_number"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~priced).alias("unpriced_lines"),
        F.count_distinct("product_id").alias("versions"),
        F.sum("sales_amount").cast(TOTAL).alias("sales"),
        F.sum(F.when(priced, F.col("sales_amount"))).cast(TOTAL).alias("priced_sales"),
        F.sum(cost).cast(TOTAL).alias("cost"),
        F.sum("line_margin").cast(TOTAL).alias("margin"),
    )
    return agg.select(
        "*",
        F.when(
            F.col("priced_sales") != 0,
            F.round(F.lit(100.0) * F.col("margin").cast("double") / F.col("priced_sales").cast("double"), 2),
        )
        .cast("double")
        .alias("margin_pct"),
    )
