"""Scoring customers with a stored churn model, and how their risk has changed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import churn
from salesmart.runtime import materialize

DAYS = 30


def known_customers_sales(fact: DataFrame) -> DataFrame:
    """What scoring needs of the dated lines of known customers, stored as several steps read it."""
    known = fact.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
    return materialize(known.select("order_number", "customer_key", "order_date", "sales_amount"), "known-sales")


def sales_before(sales: DataFrame, days: int = DAYS) -> DataFrame:
    """The rows dated at least ``days`` before the latest order date."""
    return sales.where(F.col("order_date") <= F.date_sub(F.lit(churn.snapshot_date(sales)).cast("date"), days))


def store_model(run: churn.ChurnRun, path: str) -> None:
    """Store the run's selected model, with the scaling of its features, in the new folder ``path``."""
    model = run.fitted.logistic if run.best_model == "logistic_regression" else run.fitted.forest
    model.save(f"{path}/model")
    row = (run.best_model, run.scaler.mean, run.scaler.sd)
    run.spark.createDataFrame([row], "name string, mean map<string,double>, sd map<string,double>").write.parquet(f"{path}/scaling")


def load_model(spark: SparkSession, path: str) -> tuple[str, churn.Fitted]:
    """Name and model as stored by ``store_model``."""
    stored = spark.read.parquet(f"{path}/scaling").first()
    kind = LogisticRegressionModel if stored["name"] == "logistic_regression" else RandomForestClassificationModel
    model = kind.load(f"{path}/model")
    return stored["name"], churn.Fitted(logistic=model, forest=model, scaler=churn.Scaler(stored["mean"], stored["sd"]))


def churn_risk_changes(sales: DataFrame, name: str, fitted: churn.Fitted, days: int = DAYS) -> DataFrame:
    """Every customer's features, churn probability and risk band, and those of ``days`` before.

    The earlier score uses only what was known then; it is NULL for customers who had not
    ordered yet.
    """

    def scored(rows: DataFrame, when: str) -> DataFrame:
        found = churn.score(name, fitted, churn.rfm_features(rows)).withColumn(f"probability_{when}", F.bround("p", 4))
        return found.withColumn(f"risk_{when}", churn.risk_segment(F.col(f"probability_{when}"))).drop("p")

    before = scored(sales_before(sales, days), "before").select("customer_key", "probability_before", "risk_before")
    return scored(sales, "now").join(before, "customer_key", "left").select(
        "customer_key", "recency_days", "frequency", "monetary", "tenure_days",
        "probability_before", "probability_now", "risk_before", "risk_now",
    )
