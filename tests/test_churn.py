"""Churn modelling: exact pieces against brute force, fitted pieces against their laws."""

import datetime as dt
import os
import random
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.plans import churn, risk_changes
from salesmart.sources.warehouse import Warehouse


def _fact(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_number string, product_key long, customer_key long, order_date date, shipping_date date, "
        "due_date date, sales_amount decimal(10,2), quantity int, price decimal(10,2)",
    )


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "churned int, p double")
    assert churn.auc(df) == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.1), (1, 0.5)], "churned int, p double")
    assert churn.auc(one_class) is None


def test_auc_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert churn.auc(spark.createDataFrame(rows, "churned int, p double")) == pytest.approx(brute, abs=1e-12)


def test_features_labels_and_rate(spark):
    d = dt.date
    fact = _fact(spark, [
        ("SO1", 1, 1, d(2024, 1, 1), None, None, Decimal("10.00"), 1, Decimal("10.00")),
        ("so1", 2, 1, d(2024, 1, 1), None, None, Decimal("5.00"), 1, Decimal("5.00")),
        ("SO2", 1, 1, d(2024, 6, 1), None, None, Decimal("7.00"), 1, Decimal("7.00")),
        ("SO3", 1, 2, d(2024, 3, 3), None, None, None, 1, None),
        ("SO4", 1, 3, None, None, None, Decimal("2.00"), 1, Decimal("2.00")),
        ("SO5", 1, None, d(2024, 5, 1), None, None, Decimal("1.00"), 1, Decimal("1.00")),
    ])
    labels = {r["customer_key"]: r for r in churn.churn_labels(churn.rfm_features(fact)).collect()}
    assert labels[1]["frequency"] == 2 and labels[1]["monetary"] == Decimal("22.00")
    assert labels[1]["recency_days"] == 0 and labels[1]["tenure_days"] == 152 and labels[1]["churned"] == 0
    assert labels[2]["monetary"] == Decimal("0.00") and labels[2]["recency_days"] == 90 and labels[2]["churned"] == 0
    assert labels[3]["recency_days"] is None and labels[3]["churned"] == 0 and not labels[3]["complete"]
    assert labels[None]["recency_days"] == 31 and labels[None]["complete"]
    rate = churn.churn_rate(churn.churn_labels(churn.rfm_features(fact))).first()
    assert (rate["customers"], rate["churned"], rate["churn_rate_pct"], rate["dropped"]) == (4, 0, 0.0, 1)


def _labels(spark, n=400, seed=3):
    """Made-up labelled customers: churned ones have few orders and low spend."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        y = 1 if rng.random() < 0.3 else 0
        freq = rng.randint(1, 3) if y else rng.randint(3, 12)
        money = Decimal(str(round(rng.uniform(10, 200) if y else rng.uniform(150, 900), 2)))
        tenure = rng.randint(100, 2000)
        rows.append((k, 200 if y else 10, freq, money, tenure, y, True))
    rows.append((None, 50, 4, Decimal("80.00"), 400, 0, True))
    return spark.createDataFrame(
        rows, "customer_key long, recency_days int, frequency long, monetary decimal(20,2), tenure_days int, "
        "churned int, complete boolean",
    )


def test_split_quotas_are_exact_and_independent_of_partitioning(spark):
    labels = _labels(spark)
    a = churn.split_rows(labels)
    b = churn.split_rows(labels.repartition(7))
    per_class = {r["churned"]: (r["n"], r["t"]) for r in a.groupBy("churned").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    for n, t in per_class.values():
        assert t == int(n * 0.25 + 0.5)
    key = F.coalesce(F.col("customer_key"), F.lit(-1))
    assert sorted(a.select(key, "is_test").collect()) == sorted(b.select(key, "is_test").collect())
    assert churn.split_rows(labels, seed=43).where("is_test").select(key).collect() != a.where("is_test").select(key).collect()


def test_weights_scaler_logistic_optimum_and_forest_laws(spark):
    split = churn.split_rows(_labels(spark))
    weights = churn.class_weights(split)
    w = {r["churned"]: r for r in weights.collect()}
    assert w[0]["n"] * w[0]["weight"] == pytest.approx(w[1]["n"] * w[1]["weight"])
    scaler = churn.Scaler.fit(split)
    model = churn.fit_logistic(split, scaler, weights)

    train = split.where(~F.col("is_test")).select(*scaler.columns(), "churned").collect()
    X = np.array([[1.0, r["frequency_z"], r["monetary_z"], r["tenure_z"]] for r in train])
    y = np.array([r["churned"] for r in train], dtype=float)
    sw = np.array([w[int(v)]["weight"] for v in y])
    beta = np.zeros(4)
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (sw * (p - y)) + np.r_[0.0, beta[1:]]
        hess = X.T @ (X * (sw * p * (1 - p))[:, None]) + np.diag([0.0, 1.0, 1.0, 1.0])
        beta -= np.linalg.solve(hess, grad)
    fitted = np.r_[model.intercept, model.coefficients.toArray()]
    assert np.allclose(fitted, beta, rtol=1e-4, atol=1e-6)

    forest = churn.fit_forest(split, weights, max_depth=4, trees=20)
    imp = forest.featureImportances.toArray()
    assert (imp >= 0).all() and imp.sum() == pytest.approx(1.0, abs=1e-6)


def test_planted_signal_is_found_and_scores_agree_with_bands(spark):
    run = churn.ChurnRun.__new__(churn.ChurnRun)
    labels = _labels(spark, n=600)
    run.spark, run.days, run.test_share, run.seed, run.forest_depth, run.trees = spark, 90, 0.25, 42, 5, 30
    run.__dict__["labels"] = labels
    aucs = {r["model"]: r for r in run.roc_auc.collect()}
    assert aucs["logistic_regression"]["auc"] > 0.9 and aucs["random_forest"]["auc"] > 0.9
    n_test = run.split.where("is_test").count()
    assert all(r["n_test"] == n_test for r in aucs.values())
    cm = churn.confusion_matrix(run.test_scores)
    assert cm.count() == 8
    assert {r["model"]: r["n"] for r in cm.groupBy("model").agg(F.sum("count").alias("n")).collect()} == {
        "logistic_regression": n_test, "random_forest": n_test,
    }
    scores = run.scores
    assert scores.count() == labels.count()
    bad = scores.where(churn.risk_segment(F.col("churn_probability")) != F.col("risk_segment")).count()
    assert bad == 0


def test_risk_band_uses_rounded_probability(spark):
    df = spark.createDataFrame([(0.69996,), (0.39994,), (0.4,)], "p double")
    got = [r[0] for r in df.select(churn.risk_segment(F.bround("p", 4))).collect()]
    assert got == ["High Risk", "Low Risk", "Medium Risk"]


def test_classification_report_from_fixed_matrix(spark):
    cm = spark.createDataFrame(
        [("m", 0, 0, 50), ("m", 0, 1, 10), ("m", 1, 0, 5), ("m", 1, 1, 35)],
        "model string, actual int, predicted int, count long",
    )
    got = {r["label"]: r for r in churn.classification_report(cm).collect()}
    assert got["1"]["precision"] == pytest.approx(round(35 / 45, 3))
    assert got["1"]["recall"] == pytest.approx(0.875)
    assert got["0"]["support"] == 60 and got["1"]["support"] == 40
    assert got["accuracy"]["f1"] == pytest.approx(0.85) and got["accuracy"]["precision"] is None
    p0, r0, p1, r1 = 50 / 55, 50 / 60, 35 / 45, 35 / 40
    f0, f1 = 2 * p0 * r0 / (p0 + r0), 2 * p1 * r1 / (p1 + r1)
    assert got["macro avg"]["f1"] == pytest.approx(round((f0 + f1) / 2, 3))
    assert got["weighted avg"]["recall"] == pytest.approx(round((r0 * 60 + r1 * 40) / 100, 3))


def test_single_class_fails_before_fitting(spark):
    rows = [(k, 10, 3, Decimal("5.00"), 100, 0, True) for k in range(20)]
    labels = spark.createDataFrame(
        rows, "customer_key long, recency_days int, frequency long, monetary decimal(20,2), tenure_days int, "
        "churned int, complete boolean",
    )
    with pytest.raises(churn.SingleClassError):
        churn.class_weights(churn.split_rows(labels))


def test_exact_and_approximate_rfm_agree(spark, data_dir):
    from salesmart import jobs

    src = os.path.join(data_dir, "sf0.01")
    labels = jobs.churn_labels(spark, src)
    exact = churn.rfm_segmentation(labels).select("customer_key", F.col("rfm_segment").alias("e"))
    approx = churn.rfm_segmentation(labels, exact=False).select(F.col("customer_key").alias("k"), F.col("rfm_segment").alias("a"))
    joined = exact.join(approx, exact["customer_key"].eqNullSafe(approx["k"]))
    n = labels.where("complete").count()
    assert joined.count() == n
    assert joined.where(F.col("e") == F.col("a")).count() >= 0.97 * n


@pytest.mark.parametrize("hot", [0, 900])
def test_cut_points_are_exact_with_a_value_that_most_rows_share(spark, hot):
    values = [(7 * i) % 101 for i in range(1000 - hot)] + [50] * hot
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v int")
    ordered = sorted(values)
    assert churn.exact_cut_points(df, "v") == [ordered[-(-k * len(values) // 5) - 1] for k in range(1, 5)]
    assert churn.exact_cut_points(df.where("v IS NULL"), "v") == []


def test_whole_job_replaces_the_score_table_and_writes_a_headed_file(spark, tmp_path):
    labels = _labels(spark)
    run = churn.ChurnRun(labels, forest_depth=3, trees=5)
    run.labels = labels
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(spark.range(3), "gold", "customer_churn_scores")
    churn.run_churn_scores(run, wh)
    stored = wh.read("gold", "customer_churn_scores")
    assert stored.columns == churn.SCORE_COLUMNS and stored.count() == labels.count()
    files = list(Path(tmp_path, "exports", "churn_scores").glob("*/*.csv"))
    assert files and all(file.read_text().startswith(",".join(churn.SCORE_COLUMNS) + "\n") for file in files)
    written = spark.read.schema(stored.schema).option("header", True).csv([str(file) for file in files])
    assert sorted(map(repr, written.collect())) == sorted(map(repr, stored.collect()))
    assert wh.read("churn", "feature_importance").count() == 3
    assert wh.read("churn", "selected_model").first()["model"] == run.best_model


def test_importances_are_ranked_before_they_are_rounded(spark):
    rows = [("tenure_days", 0.2504), ("frequency", 0.2501), ("monetary", 0.4995)]
    ranked = churn.feature_importance(spark.createDataFrame(rows, "feature string, importance double"))
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [("monetary", 0.5, 1), ("tenure_days", 0.25, 2), ("frequency", 0.25, 3)]
    tied = churn.feature_importance(spark.createDataFrame([("monetary", 0.5), ("frequency", 0.5)], "feature string, importance double"))
    assert [r.feature for r in tied.orderBy("rank").collect()] == ["frequency", "monetary"]


@pytest.mark.parametrize(("logistic", "forest", "best"), [
    (0.8, 0.8, "logistic_regression"), (0.8, 0.80001, "random_forest"), (0.9, 0.8, "logistic_regression"), (None, None, "logistic_regression"),
])
def test_equal_models_leave_the_logistic_one(spark, logistic, forest, best):
    aucs = spark.createDataFrame([("random_forest", 9, forest), ("logistic_regression", 9, logistic)], "model string, n_test long, auc double")
    assert [r.model for r in churn.select_best_model(aucs).collect()] == [best]


def test_risk_summary_by_band_and_country(spark):
    rows = [(1, 1, 0.9, "High Risk", Decimal(10)), (2, 0, 0.7, "High Risk", Decimal(5)), (3, 0, 0.1, "Low Risk", Decimal(1)), (None, 1, 0.8, "High Risk", Decimal(2))]
    scores = spark.createDataFrame(rows, "customer_key long, churned int, churn_probability double, risk_segment string, monetary decimal(20,2)")
    customers = spark.createDataFrame([(1, "Germany"), (2, "Germany"), (3, "Germany")], "customer_key long, country string")
    found = {(r[0], r[1]): r[2:] for r in churn.churn_risk_summary(scores, customers).collect()}
    assert found == {
        ("High Risk", "Germany"): (2, 0.5, pytest.approx(0.8), Decimal(15)),
        ("High Risk", None): (1, 1.0, 0.8, Decimal(2)),
        ("Low Risk", "Germany"): (1, 0.0, 0.1, Decimal(1)),
    }


def _sales(spark):
    """Made-up orders of 120 customers; every third one stopped long ago, and the last one has just begun."""
    rng, rows, last = random.Random(11), [], dt.date(2024, 12, 31)
    for customer in range(120):
        end = last - dt.timedelta(200 if customer % 3 == 0 else 0)
        for i in range(1 if customer % 3 == 0 else rng.randint(3, 9)):
            rows.append((f"{customer}-{i}", 1, customer, end - dt.timedelta(rng.randint(0, 80) if i else 0), None, None, Decimal(rng.randint(5, 90)), 1, None))
    return _fact(spark, [*rows, ("new", 1, 120, last - dt.timedelta(5), None, None, Decimal(9), 1, None)])


@pytest.mark.parametrize("model", churn.MODELS)
def test_stored_model_scores_as_the_fitted_one(spark, tmp_path, model):
    sales = _sales(spark)
    run = churn.ChurnRun(risk_changes.sales_before(sales), forest_depth=3, trees=5)
    run.best_model = model
    risk_changes.store_model(run, str(tmp_path / "model"))
    name, fitted = risk_changes.load_model(spark, str(tmp_path / "model"))
    assert name == model
    found = {r.customer_key: r for r in risk_changes.churn_risk_changes(sales, name, fitted).collect()}
    before = {r.customer_key: r for r in run.scores.collect()}
    assert len(found) == 121
    assert {k: (r.probability_before, r.risk_before) for k, r in found.items() if r.probability_before is not None} == {
        k: (r.churn_probability, r.risk_segment) for k, r in before.items()
    }
    assert found[120].probability_before is None and found[120].risk_before is None and found[120].risk_now is not None


def test_sales_are_read_once_for_features_and_risk_changes(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(day):
        read.add(1)
        return day

    rows = [(f"SO{i}", i % 3, dt.date(2025, 1, 1 + i), 10) for i in range(20)]
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, order_date date, sales_amount int")
    fact = fact.withColumn("order_date", F.udf(counted, "date").asNondeterministic()("order_date"))
    assert len(churn.rfm_features(fact).collect()) == 3 and read.value == 20
    sales = risk_changes.known_customers_sales(fact)
    assert risk_changes.sales_before(sales, 5).count() == 15 and sales.count() == 20 and read.value == 40
