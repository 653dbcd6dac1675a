"""What each customer will spend in the coming year."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.runtime import materialize

YEAR = 365
FEATURES = ["latest", "before", "earlier", "started"]


def _customers(yearly: DataFrame, ago: int) -> DataFrame:
    """Customers as known ``ago`` years before the latest order date, and what they ``spent`` in the year after.

    Features: sales of the latest year, of the one before and of all earlier ones, and the
    years since the first order.
    """
    back = F.col("back")
    amount = lambda years: F.coalesce(F.sum(F.when(years, F.col("amount"))), F.lit(0)).cast("double")
    return yearly.groupBy("customer_key").agg(
        amount(back == ago).alias("latest"), amount(back == ago + 1).alias("before"), amount(back > ago + 1).alias("earlier"),
        (F.max("back") - ago).cast("double").alias("started"), amount(back == ago - 1).alias("spent"),
    ).where("started >= 0")


def _forecast(yearly: DataFrame, ago: int) -> Column:
    """The year after ``ago``, from a linear model of how the year before it followed from those before.

    Where nobody was known so early, a customer is expected to repeat the latest year.
    """
    training = _customers(yearly, ago + 1)
    if training.isEmpty():
        return F.greatest(F.lit(0.0), F.col("latest"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training)
    model = LinearRegression(labelCol="spent", regParam=1e-3, elasticNetParam=0.0).fit(rows)
    expected = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        expected = expected + F.lit(float(weight)) * F.col(name)
    return F.greatest(F.lit(0.0), expected)


def customer_value_forecast(fact: DataFrame) -> DataFrame:
    """Sales per customer in the last year, as forecast before it, and as expected for the next year.

    A year is 365 days; the last one ends with the latest order date.  The test forecast
    uses no row of the year that it foretells, neither for the customer nor for the model.
    """
    sales = fact.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
    last = F.lit(sales.agg(F.max("order_date")).first()[0]).cast("date")
    back = F.floor(F.datediff(last, "order_date") / YEAR).cast("int")
    yearly = materialize(sales.groupBy("customer_key", back.alias("back")).agg(F.sum("sales_amount").alias("amount")), "yearly-sales")
    spent = yearly.groupBy("customer_key").agg(
        F.coalesce(F.sum(F.when(F.col("back") == 0, F.col("amount"))), F.lit(0)).cast(M.TOTAL_TYPE).alias("sales_last_year")
    )
    tested = _customers(yearly, 1).select("customer_key", _forecast(yearly, 1).alias("predicted_last_year"))
    coming = _customers(yearly, 0).select("customer_key", _forecast(yearly, 0).alias("forecast_next_year"))
    return spent.join(tested, "customer_key", "left").join(coming, "customer_key")
