"""Customers moving between RFM segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.totals import running_totals
from salesmart.plans.churn import RFM_MEASURES, TOTAL, rfm_scores
from salesmart.runtime import materialize


def _last_day(quarter: Column) -> Column:
    return F.last_day(F.make_date(F.floor(quarter / 4).cast("int"), (quarter % 4 * 3 + 3).cast("int"), F.lit(1)))


def customers_by_quarter(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer at each quarter's end since their first order.

    ``quarter`` counts quarters (four times the year, plus 0 to 3); ``spent`` is what the
    customer spent in it.
    """
    sales = fact.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
    quarter = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")
    by_order = sales.groupBy("customer_key", F.upper("order_number").alias("order"), quarter).agg(
        F.max("order_date").alias("last"), F.sum("sales_amount").alias("spent")
    )
    # An order with lines in several quarters counts from the first.
    new = (F.row_number().over(Window.partitionBy("customer_key", "order").orderBy("quarter")) == 1) & F.col("order").isNotNull()
    active = by_order.withColumn("new", new.cast("long")).groupBy("customer_key", "quarter").agg(
        F.sum("new").alias("orders"), F.max("last").alias("last"), F.coalesce(F.sum("spent"), F.lit(0)).cast(TOTAL).alias("spent")
    )
    latest = active.agg(F.max("quarter")).first()[0]
    turns = Window.partitionBy("customer_key").orderBy("quarter")  # one row per quarter
    state = active.select(
        "customer_key", F.col("quarter").alias("active"), "spent", F.max("last").over(turns).alias("last"),
        F.sum("orders").over(turns).alias("frequency"), F.sum("spent").over(turns).cast(TOTAL).alias("monetary"),
        F.coalesce(F.lead("quarter").over(turns) - 1, F.lit(latest)).alias("until"),
    )
    lasting = state.withColumn("quarter", F.explode(F.sequence("active", "until")))
    spent = F.when(F.col("quarter") == F.col("active"), F.col("spent")).otherwise(0).cast(TOTAL)
    return lasting.select("quarter", "customer_key", F.datediff(_last_day(F.col("quarter")), "last").alias("recency_days"), "frequency", "monetary", spent.alias("spent"))


def cut_points(customers: DataFrame, parts: int = 5) -> DataFrame:
    """Per quarter, one array of exact cut points for each measure, named after it."""
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast(TOTAL).alias("value")) for m in RFM_MEASURES)))
    counts = customers.select("quarter", values.alias("v")).groupBy("quarter", "v.measure", "v.value").agg(F.count("*").alias("n"))
    ranked = running_totals(counts, ["quarter", "measure"], "value", "n", "upto")
    sizes = customers.groupBy("quarter").agg(F.count("*").alias("customers"))
    reached = lambda k: F.min(F.when(parts * F.col("upto") >= k * F.col("customers"), F.col("value")))
    cuts = ranked.join(sizes, "quarter").groupBy("quarter", "measure").agg(F.array(*map(reached, range(1, parts))).alias("cuts"))
    return cuts.groupBy("quarter").pivot("measure", RFM_MEASURES).agg(F.first("cuts")).toDF("quarter", *(f"{m}_cuts" for m in RFM_MEASURES))


def rfm_segment_migration(fact: DataFrame) -> DataFrame:
    """Per quarter and pair of segments, how many customers moved or stayed, and what they spent in it.

    Customers without an earlier order come from segment 'None'.
    """
    customers = materialize(customers_by_quarter(fact), "customers-by-quarter")
    cuts = {m: [F.get(f"{m}_cuts", F.lit(k)) for k in range(4)] for m in RFM_MEASURES}
    scored = rfm_scores(customers.join(cut_points(customers), "quarter"), cuts, keep=("customer_key", "quarter", "spent"))
    before = F.lag("rfm_segment", 1, "None").over(Window.partitionBy("customer_key").orderBy("quarter"))
    return scored.withColumn("from_segment", before).groupBy("quarter", "from_segment", F.col("rfm_segment").alias("to_segment")).agg(
        F.count("*").alias("customers"), F.sum("spent").cast(TOTAL).alias("sales")
    ).select(_last_day(F.col("quarter")).alias("quarter_end"), "from_segment", "to_segment", "customers", "sales")
