"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.runtime import materialize

#: Products of one order that a task pairs with as many others.
PART = 1000


def products_bought_together(sales: DataFrame, part: int = PART) -> DataFrame:
    """How often two products share an order, and how much more often than chance (``lift``).

    Takes cleaned order lines.  A product counts once per order, in any case.  The
    products of a very large order are dealt into parts of about ``part``, and each pair
    of parts is joined by itself.
    """
    lines = sales.select(F.upper("sls_ord_num").alias("order"), F.upper("sls_prd_key").alias("product"))
    bought = materialize(lines.where("order IS NOT NULL AND product IS NOT NULL").distinct(), "bought")
    n_orders = bought.agg(F.count_distinct("order")).first()[0]
    sizes = bought.groupBy("order").agg(F.count("*").alias("n")).where("n > 1")
    dealt = bought.join(sizes, "order").withColumn("parts", F.ceil(F.col("n") / part).cast("int"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    first = dealt.select("order", "part", F.explode(every).alias("other"), F.col("product").alias("product_a"))
    second = dealt.select("order", F.explode(every).alias("part"), F.col("part").alias("other"), F.col("product").alias("product_b"))
    pairs = first.join(second, ["order", "part", "other"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = materialize(bought.groupBy("product").agg(F.count("*").alias("n")), "orders-of-products")
    found = together.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    both, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return found.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * n_orders / (a * b)).alias("lift"),
    )
