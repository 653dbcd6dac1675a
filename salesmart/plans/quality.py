"""Data quality: quarantines, histories, rule-violation counts and key checks.

All checks are aggregates over whole tables.  Membership tests (does a sale's
product exist?) are left joins against the distinct keys of the smaller side,
through ``left_lookup`` so that hot product numbers and NULL ids do not pile
into one task.  Per-id conflicts use min/max comparisons, which aggregate
partially on the map side, instead of collecting the values of an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import cleansing as C
from salesmart.functions import measures as M
from salesmart.operators.joins import left_lookup
from salesmart.plans import silver as S
from salesmart.sources.warehouse import Warehouse, silver_schema

TOTAL = M.TOTAL_TYPE

RAW_SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
    "sls_quantity", "sls_price", "load_ts",
]

# Checks of a raw order line, in the order they are tried; the first failing
# one is the line's quarantine reason.
QUARANTINE_CHECKS = [
    ("bad_order_number", "sls_ord_num"),
    ("bad_product_key", "sls_prd_key"),
    ("bad_customer_id", "sls_cust_id"),
    ("bad_order_date", "sls_order_dt"),
    ("bad_quantity", "sls_quantity"),
    ("bad_amount", "sls_sales"),
]


def _with_clean_sales(raw: DataFrame) -> DataFrame:
    """Raw order lines plus their cleaned values (prefixed ``c_``), from one scan."""
    return raw.select(*RAW_SALES_COLUMNS, *[c.alias(f"c_{n}") for n, c in S.sales_rules().items()])


def _quarantine_reason() -> Column:
    out = None
    for reason, col in QUARANTINE_CHECKS:
        cond = F.col(f"c_{col}").isNull()
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def split_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing cleaned lines with load_ts, quarantined raw lines with a reason)."""
    checked = _with_clean_sales(raw).withColumn("reason", _quarantine_reason())
    passing = checked.where(F.col("reason").isNull()).select(
        *[F.col(f"c_{n}").alias(n) for n in S.SALES_COLUMNS], "load_ts"
    )
    quarantined = checked.where(F.col("reason").isNotNull()).select(*RAW_SALES_COLUMNS, "reason")
    return passing, quarantined


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Raw order lines that cleansing cannot make usable, with the first failing check."""
    return split_sales(raw)[1]


def quarantine_sales(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Store the passing lines as the cleaned sales table and the others as ``sales_quarantine``; returns the latter."""
    passing, quarantined = split_sales(raw)
    wh.replace(passing, "silver", "crm_sales_details", silver_schema(wh.spark, "crm_sales_details"))
    wh.replace(quarantined, "silver", "sales_quarantine")
    return wh.read("silver", "sales_quarantine")


# --- histories --------------------------------------------------------------------


def customer_versions_history(raw: DataFrame) -> DataFrame:
    """Every dated version of each customer with its validity range.

    Per (id, create date) the version clean_customers' tie rule prefers is kept
    (a top-1 that Spark reduces map side).  After that an id has at most one
    row per calendar day, so the per-id window below is bounded.
    """
    versions = S.customer_versions(raw).where(F.col("cst_create_date").isNotNull())
    same_day = Window.partitionBy("cst_id", "cst_create_date").orderBy(*S.latest_version_order())
    one_per_day = versions.withColumn("_rn", F.row_number().over(same_day)).where(F.col("_rn") == 1)
    by_date = Window.partitionBy("cst_id").orderBy("cst_create_date")
    next_from = F.lead("cst_create_date").over(by_date)
    return one_per_day.select(
        "cst_id",
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(next_from, 1).alias("valid_to"),
        F.row_number().over(by_date).cast("int").alias("version"),
        next_from.isNull().alias("is_current"),
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    )


def product_version_history(raw: DataFrame) -> DataFrame:
    """Each product number's versions in start order with cost changes and date anomalies."""
    p = S.clean_products(raw).where(
        F.col("prd_key").isNotNull() & (F.col("prd_key") != "") & F.col("prd_start_dt").isNotNull()
    )
    w = Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_id")
    previous_cost = F.lag("prd_cost").over(w)
    return p.select(
        "prd_key",
        F.row_number().over(w).cast("int").alias("version"),
        "prd_id",
        "prd_start_dt",
        "prd_end_dt",
        F.lead("prd_start_dt").over(w).alias("next_start_dt"),
        "prd_cost",
        previous_cost.alias("previous_cost"),
        (F.col("prd_cost") - previous_cost).cast("decimal(11,2)").alias("cost_change"),
        F.col("prd_end_dt").isNull().alias("is_open"),
        F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)).alias("end_before_start"),
    )


def country_normalization_review(raw: DataFrame) -> DataFrame:
    """Each raw country spelling, its normalised value, rows and distinct customers."""
    return raw.groupBy(F.col("cntry").alias("raw_value")).agg(
        F.first(C.normalize_country(F.col("cntry"))).alias("clean_value"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(C.strip_id_separators("cid")).alias("customer_count"),
    )


def customer_country_changes(locations: DataFrame) -> DataFrame:
    """Cleaned location rows of every customer number holding more than one country.

    Customer numbers compare ignoring case, as the customer dimension joins
    them; a missing country counts as a value of its own.  Such customers
    appear once per location row in the dimension, so each row is listed with
    how many countries and rows its customer has.  The per-customer counts are
    one partially aggregated group-by, and the rows are matched back with the
    skew-safe lookup join, so a customer with very many rows stays spread out.
    """
    rows = locations.where(F.col("cid").isNotNull()).select(
        F.upper("cid").alias("customer_number"), "cid", F.col("cntry").alias("country")
    )
    per_customer = (
        rows.groupBy(F.col("customer_number").alias("_ck"))
        .agg(
            (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).alias("countries"),
            F.count(F.lit(1)).alias("location_rows"),
        )
        .where(F.col("countries") > 1)
    )
    matched = left_lookup(rows, per_customer, "customer_number", "_ck")
    return matched.where(F.col("_ck").isNotNull()).select(
        "customer_number", "cid", "country", "countries", "location_rows"
    )


# --- violation counts --------------------------------------------------------------


def _match_flag(df: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` occurs among ``keys`` (one column of keys)."""
    k = keys.select(F.col(keys.columns[0]).alias("_mk")).where(F.col("_mk").isNotNull()).distinct()
    k = k.withColumn(flag, F.lit(True))
    with_key = df.withColumn("_lk", key)
    return left_lookup(with_key, k, "_lk", "_mk").drop("_lk", "_mk").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _checks(table: str, agg_row: DataFrame) -> list[tuple[str, str, int]]:
    """(table, check, violations) from a one-row aggregate with one column per check."""
    row = agg_row.first().asDict()
    return [(table, check, int(v or 0)) for check, v in row.items()]


def data_quality_report(
    raw: dict[str, DataFrame], silver: dict[str, DataFrame], dim_customers: DataFrame, dim_products: DataFrame, as_of
) -> DataFrame:
    """Rule violations across raw, cleaned and business layers; 0 when clean.

    Every check is a global aggregate over a whole table; only the counts
    reach the driver.
    """
    rows: list[tuple[str, str, int]] = []
    cust = raw["crm_cust_info"]
    blank_id = C.blank_to_null("cst_id").isNull()
    parsed_id = C.parse_unsigned("cst_id")
    create = C.blank_to_null("cst_create_date")
    rows += _checks(
        "crm_cust_info",
        cust.agg(
            F.count_if(blank_id).alias("blank_id"),
            F.count_if(~blank_id & parsed_id.isNull()).alias("bad_id"),
            (F.count(parsed_id) - F.count_distinct(parsed_id)).alias("duplicate_id"),
            F.count_if(create.isNotNull() & C.parse_dmy_date("cst_create_date").isNull()).alias("bad_create_date"),
        ),
    )

    prods = silver["crm_prd_info"]
    rows += _checks(
        "crm_prd_info", prods.agg(F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("end_before_start"))
    )
    per_number = prods.groupBy("prd_key").agg(F.count_if(F.col("prd_end_dt").isNull()).alias("_open"))
    rows += _checks(
        "crm_prd_info",
        per_number.agg(
            F.count_if(F.col("_open") == 0).alias("no_open_version"),
            F.count_if(F.col("_open") >= 2).alias("many_open_versions"),
        ),
    )
    cats = silver["erp_px_cat_g1v2"].select(F.upper("id").alias("id"))
    prod_cat = _match_flag(prods, F.upper("cat_id"), cats, "_known_cat")
    rows += _checks("crm_prd_info", prod_cat.agg(F.count_if(~F.col("_known_cat")).alias("unknown_category")))

    sales_raw = raw["crm_sales_details"]
    amount = C.parse_money("sls_sales")
    qty = C.parse_unsigned("sls_quantity")
    price = F.abs(C.parse_money("sls_price"))
    mismatch = (amount > 0) & qty.isNotNull() & price.isNotNull() & (amount != qty.cast("decimal(10,0)") * price)
    rows += _checks(
        "crm_sales_details",
        sales_raw.agg(
            F.count_if(C.parse_compact_date("sls_order_dt").isNull()).alias("bad_order_date"),
            F.count_if(qty.isNull()).alias("bad_quantity"),
            F.count_if(mismatch).alias("amount_mismatch"),
        ),
    )
    sales = silver["crm_sales_details"].select("sls_prd_key", "sls_cust_id")
    sales = _match_flag(sales, F.upper("sls_prd_key"), dim_products.select(F.upper("product_number")), "_kp")
    sales = _match_flag(sales, F.col("sls_cust_id"), dim_customers.select("customer_id"), "_kc")
    rows += _checks(
        "crm_sales_details",
        sales.agg(
            F.count_if(~F.col("_kp")).alias("unknown_product"), F.count_if(~F.col("_kc")).alias("unknown_customer")
        ),
    )
    rows += _checks(
        "erp_cust_az12",
        raw["erp_cust_az12"].agg(
            F.count_if(C.parse_dmy_date("bdate") > F.lit(as_of).cast("date")).alias("future_birthdate")
        ),
    )
    rows += _checks(
        "erp_loc_a101", raw["erp_loc_a101"].agg(F.count_if(C.blank_to_null("cntry").isNull()).alias("blank_country"))
    )
    return cust.sparkSession.createDataFrame(rows, "table_name string, check string, violations bigint")


# --- conflicts and orphans ----------------------------------------------------------

CONFLICT_COLUMNS = sorted(c for c in S.CUSTOMER_COLUMNS if c != "cst_id")


def duplicate_customer_conflicts(raw: DataFrame) -> DataFrame:
    """Per customer id with several raw rows: rows, distinct rows, kept date, conflicting columns.

    A column conflicts when its min and max differ or when it is NULL in some
    rows only; both tests aggregate partially, so a much repeated id costs no
    more than any other.
    """
    versions = S.customer_versions(raw)
    stats = versions.groupBy("cst_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[
            (
                (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_x_{c}")
            for c in CONFLICT_COLUMNS
        ],
    ).where(F.col("raw_rows") > 1)
    distinct_rows = versions.dropDuplicates().groupBy(F.col("cst_id").alias("_d_id")).agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    kept = S.clean_customers(raw).select(F.col("cst_id").alias("_k_id"), F.col("cst_create_date").alias("kept_create_date"))
    conflicts = F.filter(
        F.array(*[F.when(F.col(f"_x_{c}"), F.lit(c)) for c in CONFLICT_COLUMNS]), lambda x: x.isNotNull()
    )
    return (
        stats.join(distinct_rows, stats["cst_id"] == distinct_rows["_d_id"])
        .join(kept, stats["cst_id"] == kept["_k_id"])
        .select("cst_id", "raw_rows", "distinct_rows", "kept_create_date", conflicts.alias("conflicting_columns"))
    )


ORPHAN_REASONS = ["blank_customer", "unknown_customer", "unknown_product", "retired_product", "undated"]


def orphan_sales(clean_sales: DataFrame, clean_products: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Lines and sales per orphan reason; a line counts under every reason it meets."""
    status = clean_products.groupBy(F.upper("prd_key").alias("_pk")).agg(
        F.lit(True).alias("_has_version"), F.max(F.col("prd_end_dt").isNull()).alias("_has_open")
    )
    lines = clean_sales.select("sls_cust_id", F.upper("sls_prd_key").alias("_spk"), "sls_order_dt", "sls_sales")
    lines = left_lookup(lines, status, "_spk", "_pk")
    lines = _match_flag(lines, F.col("sls_cust_id"), clean_customers.select("cst_id"), "_known_customer")
    conds = {
        "blank_customer": F.col("sls_cust_id").isNull(),
        "unknown_customer": F.col("sls_cust_id").isNotNull() & ~F.col("_known_customer"),
        "unknown_product": F.col("_has_version").isNull(),
        "retired_product": F.col("_has_version") & ~F.col("_has_open"),
        "undated": F.col("sls_order_dt").isNull(),
    }
    agg = lines.agg(
        *[F.count_if(c).alias(f"{r}_lines") for r, c in conds.items()],
        *[F.sum(F.when(c, F.col("sls_sales"))).alias(f"{r}_sales") for r, c in conds.items()],
    )
    pairs = ", ".join(f"'{r}', `{r}_lines`, `{r}_sales`" for r in ORPHAN_REASONS)
    return agg.selectExpr(f"stack({len(ORPHAN_REASONS)}, {pairs}) as (reason, lines, sales)").select(
        "reason", F.col("lines").cast("long").alias("lines"), F.col("sales").cast(TOTAL).alias("sales")
    )


def amount_mismatch_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines whose kept amount differs from quantity x price."""
    s = S.clean_sales(raw)
    expected = (F.col("sls_quantity").cast("decimal(10,0)") * F.col("sls_price")).cast("decimal(21,2)")
    return (
        s.where(
            F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("sls_price").isNotNull()
        )
        .withColumn("expected", expected)
        .where(F.col("sls_sales") != F.col("expected"))
        .select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price",
            "expected", (F.col("sls_sales") - F.col("expected")).cast("decimal(22,2)").alias("difference"),
        )
    )


LATE_AFTER_DAYS = 7


def late_arrival_profile(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: lines, late landings, longest delay, and re-sent lines."""
    key = [F.upper(F.trim("sls_ord_num")).alias("_ko"), F.upper(F.trim("sls_prd_key")).alias("_kp")]
    lines = raw.select(*key, C.parse_compact_date("sls_order_dt").alias("_od"), "load_ts")
    first_landing = lines.groupBy("_ko", "_kp").agg(F.min("load_ts").alias("_first_ts"))
    dated = lines.where(F.col("_od").isNotNull())
    joined = dated.join(first_landing, ["_ko", "_kp"], "left")
    delay = F.datediff(F.to_date("load_ts"), F.col("_od"))
    return joined.groupBy(M.month_start(F.col("_od")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > late_after_days).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count_if(F.col("load_ts") > F.col("_first_ts")).alias("resent_lines"),
    )


KEY_CHECK_SCHEMA = (
    "table_name string, row_count bigint, min_key bigint, max_key bigint, distinct_keys bigint, dense boolean, "
    "shared_natural_keys bigint"
)


def key_integrity_check(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Density and uniqueness of both surrogate keys, and natural keys held by several rows."""

    def one(name: str, dim: DataFrame, key: str, natural: Column) -> tuple:
        s = dim.agg(
            F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
            F.count_distinct(key).alias("d"),
        ).first()
        shared = dim.groupBy(natural.alias("_n")).count().where(F.col("count") > 1).count()
        dense = s["n"] == 0 or (s["lo"] == 1 and s["hi"] == s["n"] and s["d"] == s["n"])
        return (name, s["n"], s["lo"], s["hi"], s["d"], dense, shared)

    rows = [
        one("dim_customers", dim_customers, "customer_key", F.col("customer_id")),
        one("dim_products", dim_products, "product_key", F.upper("product_number")),
    ]
    return dim_customers.sparkSession.createDataFrame(rows, KEY_CHECK_SCHEMA)


# --- as-of product versions ---------------------------------------------------------


def fact_sales_as_of_version(clean_sales: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date and its margin.

    Versions of a product number become validity intervals [start, next start):
    per start date the largest prd_id wins, and end dates are ignored.  A line
    then matches at most one interval, by an equality join on the product
    number plus a range condition, so no line-level ranking is needed.
    """
    versions = clean_products.where(F.col("prd_start_dt").isNotNull()).select(
        F.upper("prd_key").alias("_vk"), "prd_start_dt", "prd_id", "prd_cost"
    )
    per_start = Window.partitionBy("_vk", "prd_start_dt").orderBy(F.col("prd_id").desc_nulls_last())
    starts = versions.withColumn("_rn", F.row_number().over(per_start)).where(F.col("_rn") == 1)
    by_start = Window.partitionBy("_vk").orderBy("prd_start_dt")
    intervals = starts.select(
        "_vk",
        F.col("prd_start_dt").alias("_from"),
        F.lead("prd_start_dt").over(by_start).alias("_until"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("unit_cost"),
    )
    lines = clean_sales.withColumn("_sk", F.upper("sls_prd_key"))
    within = (F.col("_from") <= F.col("sls_order_dt")) & (
        F.col("_until").isNull() | (F.col("sls_order_dt") < F.col("_until"))
    )
    joined = left_lookup(lines, intervals, "_sk", "_vk", extra=within)
    margin = F.col("sls_sales") - F.col("sls_quantity").cast("decimal(10,0)") * F.col("unit_cost")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        "product_id",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        "unit_cost",
        margin.cast("decimal(22,2)").alias("line_margin"),
    )


def crm_erp_customer_conflicts(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers on which the cleaned CRM and ERP tables disagree.

    A number is listed if one of the three tables lacks it, if CRM and ERP give opposite
    genders, or if it has several birthdates.  Numbers are compared in upper case; blank
    ones are left out.
    """

    def per_number(table: DataFrame, number: str, *facts: Column) -> DataFrame:
        rows = table.withColumn("customer_number", F.upper(number)).where("customer_number != ''")
        return rows.groupBy("customer_number").agg(*facts)

    says = lambda column, gender, name: F.coalesce(F.bool_or(F.col(column) == gender), F.lit(False)).alias(name)
    crm = per_number(customers, "cst_key", F.count("*").alias("crm_rows"), says("cst_gndr", "Male", "crm_male"), says("cst_gndr", "Female", "crm_female"))
    erp = per_number(
        demographics, "cid", F.count("*").alias("demographic_rows"), says("gen", "Male", "erp_male"), says("gen", "Female", "erp_female"),
        F.count_distinct("bdate").alias("birthdates"),
    )
    places = per_number(locations, "cid", F.count("*").alias("location_rows"))
    numbers = ["crm_rows", "demographic_rows", "location_rows"]
    opposite = (F.col("crm_male") & F.col("erp_female")) | (F.col("crm_female") & F.col("erp_male"))
    found = crm.join(erp, "customer_number", "full").join(places, "customer_number", "full").select(
        "customer_number", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce(opposite, F.lit(False)).alias("gender_conflict"), F.coalesce("birthdates", F.lit(0)).alias("birthdates"),
    )
    return found.where((F.least(*numbers) == 0) | F.col("gender_conflict") | (F.col("birthdates") > 1))
