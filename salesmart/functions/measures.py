"""Report measures, segments and calendar arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(20,2)"

# Age bands of the customer report: (label, lowest age, highest age).
AGE_GROUPS = [("Under 20", None, 19), ("20-29", 20, 29), ("30-39", 30, 39), ("40-49", 40, 49)]
AGE_GROUP_OTHER = "50 and above"

# Customer segment thresholds: lifespan in months and total sales.
VIP_MIN_LIFESPAN = 12
VIP_MIN_SALES = 5000
# Product segment thresholds on total sales.
HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000


def months_between_completed(start: Column, end: Column) -> Column:
    """Completed calendar months from ``start`` to ``end``, counted toward zero.

    No month-end rule: 31 January to 28 February is 0 months.
    """
    return F.timestamp_diff("MONTH", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def years_between_completed(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (an age)."""
    return F.timestamp_diff("YEAR", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def customer_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def age_group(age: Column) -> Column:
    out = None
    for label, lo, hi in AGE_GROUPS:
        cond = age <= hi if lo is None else age.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(AGE_GROUP_OTHER))


def customer_segment(lifespan: Column, sales: Column) -> Column:
    """'VIP' or 'Regular' for customers of 12+ months by sales; else 'New'."""
    return (
        F.when((lifespan >= VIP_MIN_LIFESPAN) & (sales > VIP_MIN_SALES), F.lit("VIP"))
        .when((lifespan >= VIP_MIN_LIFESPAN) & (sales <= VIP_MIN_SALES), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def product_segment(sales: Column) -> Column:
    return (
        F.when(sales > HIGH_PERFORMER_SALES, F.lit("High-Performer"))
        .when(sales >= MID_RANGE_SALES, F.lit("Mid-Range"))
        .otherwise(F.lit("Low-Performer"))
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    # decimal(22,2) / decimal(20,0) divides at scale 18; rounding that half up
    # to six places gives the exact half-up quotient.
    q = F.try_divide(numerator.cast("decimal(22,2)"), denominator.cast("decimal(20,0)"))
    return F.round(q, 6).cast(RATIO_TYPE)


def sales_per_order(sales: Column, orders: Column) -> Column:
    """Average order value: sales / orders, 0 without orders, six places."""
    return F.when(orders == 0, F.lit(0).cast(RATIO_TYPE)).otherwise(_ratio(sales, orders))


def sales_per_month(sales: Column, months: Column) -> Column:
    """Monthly spend: sales / months, the whole total when months is 0."""
    return F.when(months == 0, sales.cast(RATIO_TYPE)).otherwise(_ratio(sales, months))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
