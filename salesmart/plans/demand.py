"""Units each product will sell in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TESTED_MONTHS = 3
FUTURE_MONTHS = 3
HISTORY_MONTHS = 12


def product_demand_forecast(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast every current product's units for the next three months and, as a test, the last three.

    Takes cleaned order lines and product versions.  The forecast is the product's mean
    over twelve months, quiet ones included: those before the tested months for the test,
    the latest ones for what comes.  A mean over a whole year is not moved by the season,
    and single months of single products are mostly chance.
    """
    dated = sales.where("sls_order_dt IS NOT NULL")
    last = F.lit(dated.agg(F.trunc(F.max("sls_order_dt"), "month")).first()[0]).cast("date")
    # Months back from the latest: 0 is the latest, 1 the one before.
    back = F.months_between(last, F.trunc("sls_order_dt", "month")).cast("int")
    recent = dated.where(F.col("sls_order_dt") >= F.add_months(last, -(TESTED_MONTHS + HISTORY_MONTHS)))
    units = recent.groupBy(F.upper("sls_prd_key").alias("product_number"), back.alias("back")).agg(F.sum("sls_quantity").alias("units"))
    of = lambda first, n: F.coalesce(F.sum(F.when(F.col("back").between(first, first + n - 1), F.col("units"))), F.lit(0))
    sold = units.groupBy("product_number").agg(
        (of(TESTED_MONTHS, HISTORY_MONTHS) / HISTORY_MONTHS).alias("tested"),
        (of(0, HISTORY_MONTHS) / HISTORY_MONTHS).alias("coming"),
        *(of(b, 1).alias(f"units_{b}") for b in range(TESTED_MONTHS)),
    )
    known = [(-b, F.coalesce(F.col(f"units_{b}"), F.lit(0)), "tested") for b in range(TESTED_MONTHS)]
    coming = [(b, F.lit(None), "coming") for b in range(1, FUTURE_MONTHS + 1)]
    months = F.array(*(
        F.struct(F.add_months(last, at).alias("month"), actual.cast("long").alias("units_actual"), F.coalesce(F.col(mean), F.lit(0)).cast("double").alias("units_forecast"))
        for at, actual, mean in known + coming
    ))
    current = products.where("prd_end_dt IS NULL AND prd_key != ''").select(F.upper("prd_key").alias("product_number")).distinct()
    found = current.join(sold, "product_number", "left").select("product_number", F.explode(months).alias("m"))
    return found.select("product_number", "m.*").where("month IS NOT NULL")
