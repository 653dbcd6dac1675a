"""How a month's sales change after its close, as late and corrected order lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.silver import SALES_COLUMNS

MONTHLY_TOTAL = "decimal(20,2)"


def line_versions(sales: DataFrame) -> DataFrame:
    """What was known of each order line, and when: its rows with ``known_from`` and ``known_until``.

    Takes cleaned lines with ``load_ts``.  At the end of a month a line has the rows of
    its latest landing until then, repeats once.  ``known_from`` is the first month that
    ends with these rows and ``known_until`` the first that no longer does (NULL: they
    are the latest).  Landings of a line within one month are reduced to the last
    before any are compared, so a line sent very often does no harm.
    """
    keys = ["order_key", "product_key", "month"]
    lines = sales.select(
        *SALES_COLUMNS, "load_ts", F.upper("sls_ord_num").alias(keys[0]), F.upper("sls_prd_key").alias(keys[1]),
        F.trunc("load_ts", "month").alias(keys[2]),
    ).where("order_key IS NOT NULL AND product_key IS NOT NULL")
    landings = lines.groupBy(*keys).agg(F.max("load_ts").alias("load_ts"))
    following = F.lead("month").over(Window.partitionBy(*keys[:2]).orderBy("month"))
    landings = landings.withColumn("known_until", following)
    # Repeats meet where the join has put them, so long as its keys are among the columns.
    latest = lines.join(landings, [*keys, "load_ts"]).distinct().withColumnRenamed("month", "known_from")
    return latest.select(*SALES_COLUMNS, "known_from", "known_until")


def monthly_sales_restatement(sales: DataFrame) -> DataFrame:
    """Lines and sales of every order month as known at its own and each later month's end."""
    last = F.lit(sales.agg(F.trunc(F.max("load_ts"), "month")).first()[0]).cast("date")
    versions = line_versions(sales).where("sls_order_dt IS NOT NULL").withColumn("order_month", F.trunc("sls_order_dt", "month"))
    # Each version adds to its order month when it becomes known, and takes away when it is replaced.
    # Replaced before the order month's own end, it takes away just what it has added.
    changes = F.array(
        F.struct(F.greatest("known_from", "order_month").alias("known_month"), F.lit(1).alias("sign")),
        F.struct(F.greatest("known_until", "order_month").alias("known_month"), F.lit(-1).alias("sign")),
    )
    changes = F.filter(changes, lambda c: (c["sign"] > 0) | F.col("known_until").isNotNull())
    moved = versions.select("order_month", "sls_sales", F.explode(changes).alias("c")).groupBy("order_month", "c.known_month").agg(
        F.sum("c.sign").alias("lines"),
        F.sum(F.when(F.col("sls_sales").isNotNull(), F.col("c.sign"))).alias("priced"),
        F.sum(F.col("sls_sales") * F.col("c.sign")).alias("sales"),
    )
    months = moved.select("order_month").distinct().where(F.col("order_month") <= last).select(
        "order_month", F.explode(F.sequence("order_month", last, F.expr("INTERVAL 1 MONTH"))).alias("known_month")
    )
    so_far = Window.partitionBy("order_month").orderBy("known_month")  # one row per month
    known = months.join(moved, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("lines", "priced", "sales"))
    )
    sales_then = F.when(F.col("priced") > 0, F.col("sales")).cast(MONTHLY_TOTAL)
    known = known.select("order_month", "known_month", F.col("lines").cast("long").alias("lines"), F.when(F.col("lines") > 0, sales_then).alias("sales"))
    at_close = F.max(F.when(F.col("known_month") == F.col("order_month"), F.col("sales"))).over(Window.partitionBy("order_month"))
    return known.withColumn("change_since_close", (F.col("sales") - at_close).cast("decimal(21,2)")).where("lines > 0")
