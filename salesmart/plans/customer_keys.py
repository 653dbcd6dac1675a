"""Customer keys that last from refresh to refresh.

The dimension's own keys are dense in the order of the ids, so they shift whenever a
customer is added.  The map kept here gives a number to each new customer and never
changes it, so that exports, scores and downstream tables keep their meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.numbering import dense_sequence
from salesmart.runtime import materialize, without_leftovers
from salesmart.sources.warehouse import Warehouse

KEY_MAP = ("gold", "customer_keys")
KEY_MAP_SCHEMA = "customer_id int, customer_key bigint, first_year int"


def read_keys(wh: Warehouse) -> DataFrame:
    """The map: ``customer_id``, ``customer_key`` and the year of the refresh that brought the customer."""
    return wh.read(*KEY_MAP) if wh.exists(*KEY_MAP) else wh.spark.createDataFrame([], KEY_MAP_SCHEMA)


def add_new_customers(wh: Warehouse, customers: DataFrame, year: int | None = None) -> int:
    """Number the customers (cleaned, by ``cst_id``) that the map lacks; return how many there were.

    New ids are numbered in ascending order from one above the highest key so far.
    Only they are written, so a repeated refresh writes nothing.  One refresh may run
    at a time.
    """
    known = read_keys(wh)
    with without_leftovers(wh.spark):
        new = customers.select(F.col("cst_id").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
        new = materialize(new.join(known, "customer_id", "left_anti"), "new-customers")
        n_new = new.count()
        if n_new:
            highest = known.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
            numbered = dense_sequence(new, [F.col("customer_id")], "turn")
            keys = numbered.select("customer_id", (F.lit(highest) + F.col("turn")).alias("customer_key"), F.lit(year).cast("int").alias("first_year"))
            wh.add(keys, *KEY_MAP)
    return n_new
