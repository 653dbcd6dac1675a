"""Customer churn: RFM features, labels, an exact stratified split, two MLlib
models, held-out evaluation, model selection and scoring.

Customer rows stay distributed throughout.  Only scalars reach the driver:
the snapshot date, class sizes, feature means and deviations, cut points,
model coefficients and metrics.

Two limits are inherent to the method and kept on purpose: tenure and the
churn label are both measured from the same snapshot (for a customer with one
order date, tenure equals the recency that defines the label), and one
held-out set both selects and grades the model, so held-out quality is
overstated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.operators.joins import left_lookup
from salesmart.operators.numbering import dense_sequence
from salesmart.runtime import materialize

TOTAL = M.TOTAL_TYPE
CHURN_DAYS = 90
TEST_SHARE = 0.25
SEED = 42
FOREST_TREES = 200
FOREST_DEPTH = 8
SCORING_TASKS_PER_CORE = 3
FEATURES = ["frequency", "monetary", "tenure_days"]
Z_FEATURES = {"frequency": "frequency_z", "monetary": "monetary_z", "tenure_days": "tenure_z"}
MODELS = ["logistic_regression", "random_forest"]
PREDICTION_THRESHOLD = 0.5
# Risk bands on the rounded churn probability: (lowest probability, band).
RISK_BANDS = [(0.7, "High Risk"), (0.4, "Medium Risk")]
RISK_OTHER = "Low Risk"
# RFM bands on the summed 1-5 scores: (lowest total, band).
RFM_BANDS = [(12, "High"), (7, "Mid")]
RFM_OTHER = "Low"
LABEL_COLUMNS = ["customer_key", "recency_days", "frequency", "monetary", "tenure_days"]


class SingleClassError(ValueError):
    """Training data holds one churn class only; no model can be fitted."""


# --- features and labels ------------------------------------------------------------


def snapshot_date(fact: DataFrame):
    """The latest order date over the whole fact (one scalar)."""
    return fact.agg(F.max("order_date")).first()[0]


def rfm_features(fact: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and tenure per customer key, undated lines included.

    The fact is read once; the snapshot date is the latest of the customers' last dates.
    """
    totals = materialize(fact.groupBy("customer_key").agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.count_distinct(F.upper("order_number")).alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(TOTAL).alias("monetary"),
    ), "customer-totals")
    snap = F.lit(totals.agg(F.max("last")).first()[0]).cast("date")
    return totals.select(
        "customer_key",
        F.datediff(snap, "last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        F.datediff(snap, "first").cast("int").alias("tenure_days"),
    )


def churn_labels(features: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """churned = 1 when recency exceeds ``days`` (NULL recency gives 0); complete = no feature missing."""
    complete = F.lit(True)
    for c in ["recency_days", *FEATURES]:
        complete = complete & F.col(c).isNotNull()
    return features.select(
        *LABEL_COLUMNS,
        F.when(F.col("recency_days") > days, 1).otherwise(0).cast("int").alias("churned"),
        complete.alias("complete"),
    )


def churn_rate(labels: DataFrame) -> DataFrame:
    """Churn rate over all labelled customers, taken before incomplete ones are dropped; NULL without customers."""
    return labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("long").alias("churned"),
        F.count_if(~F.col("complete")).alias("dropped"),
    ).select(
        "customers",
        "churned",
        F.round(F.try_divide(F.lit(100.0) * F.col("churned"), F.col("customers")), 1).cast("double").alias("churn_rate_pct"),
        "dropped",
    )


# --- split, scaling, weights ----------------------------------------------------------


def split_rows(labels: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Complete labelled rows with ``is_test``: exactly round(test_share x n) test rows per class.

    Rows are ranked within their class by a seeded 64-bit hash of the
    customer key (NULL-safe; ties by key), with the global numbering helper,
    so the choice is repeatable and independent of partitioning.
    """
    rows = labels.where(F.col("complete")).withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_key")))
    ranked = dense_sequence(
        rows, [F.col("_h").asc(), F.col("customer_key").asc_nulls_first()], "_rank", group_by=["churned"]
    )
    sizes = rows.groupBy(F.col("churned").alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    # At most two rows (one per class).
    quota = sizes.select("_c", F.round(F.col("_n") * F.lit(float(test_share)), 0).cast("long").alias("_quota"))
    out = ranked.join(F.broadcast(quota), F.col("churned") == F.col("_c"))
    return out.select(*LABEL_COLUMNS, "churned", (F.col("_rank") <= F.col("_quota")).alias("is_test"))


def stratified_split(split: DataFrame) -> DataFrame:
    return split.select("customer_key", "churned", "is_test")


@dataclass(frozen=True)
class Scaler:
    """Training-set mean and population deviation per feature (deviation 0 is taken as 1)."""

    mean: dict
    sd: dict

    @classmethod
    def fit(cls, split: DataFrame) -> Scaler:
        train = split.where(~F.col("is_test"))
        aggs = []
        for c in FEATURES:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        r = train.agg(*aggs).first()
        mean = {c: r[f"m_{c}"] or 0.0 for c in FEATURES}
        sd = {c: (r[f"s_{c}"] if r[f"s_{c}"] else 1.0) for c in FEATURES}
        return cls(mean, sd)

    def columns(self) -> list[Column]:
        return [
            ((F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.sd[c])).alias(Z_FEATURES[c])
            for c in FEATURES
        ]


def standardize_features(split: DataFrame, scaler: Scaler) -> DataFrame:
    return split.select("customer_key", "is_test", *scaler.columns())


def class_weights(split: DataFrame) -> DataFrame:
    """n and balanced weight (training rows / (2 n)) per churn class of the training rows."""
    counts = {r["churned"]: r["n"] for r in split.where(~F.col("is_test")).groupBy("churned").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise SingleClassError(f"training rows hold only churn class(es) {sorted(counts)}; cannot fit")
    total = sum(counts.values())
    rows = [(int(c), int(n), total / (2.0 * n)) for c, n in sorted(counts.items())]
    return split.sparkSession.createDataFrame(rows, "churned int, n bigint, weight double")


def _weight_column(weights: DataFrame) -> tuple[Column, float]:
    w = {r["churned"]: (r["weight"], r["n"]) for r in weights.collect()}
    col = F.when(F.col("churned") == 1, F.lit(w[1][0])).otherwise(F.lit(w[0][0]))
    return col, sum(weight * n for weight, n in w.values())


# --- models -----------------------------------------------------------------------


@dataclass
class Fitted:
    logistic: object
    forest: object
    scaler: Scaler


def _assembled(df: DataFrame, inputs: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(df)


def fit_logistic(split: DataFrame, scaler: Scaler, weights: DataFrame):
    """Weighted logistic regression on standardised features with an L2 penalty of
    half the squared coefficient norm on the summed (not averaged) weighted loss.

    MLlib minimises the weighted mean loss plus regParam/2 |b|^2, so
    regParam = 1 / (sum of weights) gives the same optimum.
    """
    wcol, total_weight = _weight_column(weights)
    train = split.where(~F.col("is_test")).select(
        *scaler.columns(), F.col("churned").cast("double").alias("label"), wcol.alias("w")
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", regParam=1.0 / total_weight, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    return lr.fit(_assembled(train, list(Z_FEATURES.values())))


def logistic_terms(model, spark) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _unscaled() -> list[Column]:
    return [F.col(c).cast("double").alias(f"x_{c}") for c in FEATURES]


def fit_forest(split: DataFrame, weights: DataFrame, max_depth: int = FOREST_DEPTH, trees: int = FOREST_TREES):
    """Weighted random forest on unscaled features; one third of the features per split.

    Each row's place in every tree is kept between levels, so that a level costs the same
    at any depth.
    """
    wcol, _ = _weight_column(weights)
    train = split.where(~F.col("is_test")).select(
        *_unscaled(), F.col("churned").cast("double").alias("label"), wcol.alias("w")
    )
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="w", numTrees=trees, maxDepth=max_depth,
        featureSubsetStrategy="onethird", seed=SEED, cacheNodeIds=True,
    )
    return rf.fit(_assembled(train, [f"x_{c}" for c in FEATURES]))


def forest_importances(model, spark) -> DataFrame:
    values = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(FEATURES, values)], "feature string, importance double")


def feature_importance(importances: DataFrame) -> DataFrame:
    """Importances rounded half up to three places, ranked by the unrounded value, ties by name."""
    rows = sorted(importances.collect(), key=lambda r: (-r["importance"], r["feature"]))
    ranked = importances.sparkSession.createDataFrame(
        [(r["feature"], r["importance"], i + 1) for i, r in enumerate(rows)], "feature string, raw double, rank int"
    )
    return ranked.select("feature", F.round("raw", 3).alias("importance"), "rank")


def score(model_name: str, fitted: Fitted, df: DataFrame) -> DataFrame:
    """``df`` plus ``p``, the unrounded class-1 probability of the named model.

    The logistic model reads standardised features, the forest unscaled ones.  Its many
    trees cost far more than moving the few columns, so all cores take an equal share.
    """
    if model_name == "logistic_regression":
        model, inputs, names = fitted.logistic, fitted.scaler.columns(), list(Z_FEATURES.values())
    else:
        model, inputs, names = fitted.forest, _unscaled(), [f"x_{c}" for c in FEATURES]
        df = df.repartition(SCORING_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    scored = model.transform(_assembled(df.select("*", *inputs), names))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("p"))


# --- evaluation -------------------------------------------------------------------


def auc(scored: DataFrame) -> float | None:
    """Exact area under the ROC curve of score ``p`` for label ``churned`` (ties count one half).

    The ROC curve is built over every distinct score (no binning); its
    trapezoidal area equals the rank-sum statistic with ties halved.
    """
    counts = {r["churned"]: r["n"] for r in scored.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts.get(0) or not counts.get(1):
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select("p", F.col("churned").cast("double").alias("label"))))


def roc_auc(test_scores: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(test_scores.values())).sparkSession
    rows = [(m, df.count(), auc(df)) for m, df in test_scores.items()]
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double")


def confusion_matrix(test_scores: dict[str, DataFrame]) -> DataFrame:
    """Four (actual, predicted) counts per model, zero-filled."""
    out = None
    for m, df in test_scores.items():
        counts = df.select(
            F.col("churned").alias("actual"), (F.col("p") > PREDICTION_THRESHOLD).cast("int").alias("predicted")
        ).groupBy("actual", "predicted").count()
        grid = df.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
        one = grid.join(counts, ["actual", "predicted"], "left").select(
            F.lit(m).alias("model"), "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
        )
        out = one if out is None else out.unionByName(one)
    return out


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means, per model."""

    def n(a: int, p: int) -> Column:
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))

    c = cm.groupBy("model").agg(n(0, 0).alias("n00"), n(0, 1).alias("n01"), n(1, 0).alias("n10"), n(1, 1).alias("n11"))
    n00, n01, n10, n11 = (F.col(x) for x in ("n00", "n01", "n10", "n11"))
    total = n00 + n01 + n10 + n11
    p0, r0 = _safe_div(n00, n00 + n10), _safe_div(n00, n00 + n01)
    p1, r1 = _safe_div(n11, n01 + n11), _safe_div(n11, n10 + n11)
    s0, s1 = n00 + n01, n10 + n11

    def f1(p: Column, r: Column) -> Column:
        return _safe_div(2 * p * r, p + r)

    def wavg(a: Column, b: Column) -> Column:
        return _safe_div(a * F.col("s0") + b * F.col("s1"), F.col("n"))

    m = c.select(
        "model",
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        _safe_div(n00 + n11, total).alias("acc"), total.alias("n"),
    )
    m = m.select(
        "*",
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"), ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f0") + F.col("f1")) / 2).alias("mf"),
        wavg(F.col("p0"), F.col("p1")).alias("wp"), wavg(F.col("r0"), F.col("r1")).alias("wr"),
        wavg(F.col("f0"), F.col("f1")).alias("wf"),
    )
    stacked = m.selectExpr(
        "model",
        "stack(5, '0', p0, r0, f0, s0, '1', p1, r1, f1, s1, 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),"
        " acc, n, 'macro avg', mp, mr, mf, n, 'weighted avg', wp, wr, wf, n) AS (label, precision, recall, f1, support)",
    )
    return stacked.select(
        "model", "label", # Floats miss exact halves by a trace; the first rounding restores them.
        *[F.round(F.round(x, 12), 3).cast("double").alias(x) for x in ("precision", "recall", "f1")],
        F.col("support").cast("long").alias("support"),
    )


def select_best_model(aucs: DataFrame) -> DataFrame:
    """The model with the higher unrounded AUC; a tie (or no AUC) goes to logistic regression."""
    by_model = {r["model"]: r["auc"] for r in aucs.collect()}
    lr, rf = by_model.get(MODELS[0]), by_model.get(MODELS[1])
    best = MODELS[1] if (rf is not None and (lr is None or rf > lr)) else MODELS[0]
    return aucs.where(F.col("model") == best).select("model", "auc")


# --- scoring ----------------------------------------------------------------------


def risk_segment(p: Column) -> Column:
    out = None
    for lo, band in RISK_BANDS:
        out = F.when(p >= lo, F.lit(band)) if out is None else out.when(p >= lo, F.lit(band))
    return out.otherwise(F.lit(RISK_OTHER))


def score_customers(model_name: str, fitted: Fitted, split: DataFrame) -> DataFrame:
    """Every complete customer (training rows too) with the rounded probability and risk band."""
    scored = score(model_name, fitted, split)
    prob = F.bround(F.col("p"), 4)
    return scored.select(*LABEL_COLUMNS, "churned", prob.alias("churn_probability")).withColumn(
        "risk_segment", risk_segment(F.col("churn_probability"))
    )


def churn_risk_summary(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, churn rate, mean probability and monetary value per (risk band, country)."""
    dim = customers.select(F.col("customer_key").alias("_dk"), "country")
    with_country = left_lookup(scores, dim, "customer_key", "_dk")
    return with_country.groupBy("risk_segment", "country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churned").cast("double").alias("churn_rate"),
        F.avg("churn_probability").cast("double").alias("mean_probability"),
        F.sum("monetary").cast(TOTAL).alias("monetary"),
    )


# --- RFM segmentation -------------------------------------------------------------

RFM_MEASURES = ["recency_days", "frequency", "monetary"]


def exact_cut_points(df: DataFrame, col: str, parts: int = 5) -> list:
    """q1..q(parts-1): qk is the smallest value with at least k/parts of the rows at or below it.

    Rows are counted per distinct value first, so a value that most rows share
    is one row of the running totals.  The totals run within ranges of values;
    the driver gets one total per range and the chosen values.
    """
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count("*").alias("n")).repartitionByRange("value")
    counts = materialize(counts.withColumn("range", F.spark_partition_id()), "value-counts")
    totals = counts.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    if not totals:
        return []
    before = dict(zip((t["range"] for t in totals), accumulate((t["n"] for t in totals), initial=0)))
    ranges = df.sparkSession.createDataFrame(list(before.items()), "range int, before long")
    within = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    running = counts.join(F.broadcast(ranges), "range").select("value", (F.col("before") + within).alias("upto"))
    n = sum(t["n"] for t in totals)
    return list(running.agg(*(F.min(F.when(parts * F.col("upto") >= k * n, F.col("value"))) for k in range(1, parts))).first())


def approx_cut_points(df: DataFrame, col: str, parts: int = 5, accuracy: int = 10_000) -> list:
    """Cut points from one pass of Spark's approximate percentile (rank error about 1/accuracy)."""
    qs = [k / parts for k in range(1, parts)]
    r = df.agg(F.percentile_approx(F.col(col), qs, accuracy).alias("q")).first()["q"]
    return list(r or [])


def _base(col: str, cuts: list) -> Column:
    base = F.lit(1)
    for q in cuts:
        base = base + F.when(F.col(col) > F.lit(q), 1).otherwise(0)
    return base


def rfm_scores(complete: DataFrame, cuts: dict[str, list], keep: tuple[str, ...] = ("customer_key",)) -> DataFrame:
    """Scores and band of each row; ``cuts`` holds the cut points of each measure, as values or columns."""
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    band = None
    for lo, name in RFM_BANDS:
        band = F.when(total >= lo, F.lit(name)) if band is None else band.when(total >= lo, F.lit(name))
    return complete.select(
        *keep,
        (F.lit(6) - _base("recency_days", cuts["recency_days"])).cast("int").alias("r_score"),
        _base("frequency", cuts["frequency"]).cast("int").alias("f_score"),
        _base("monetary", cuts["monetary"]).cast("int").alias("m_score"),
    ).select("*", total.cast("int").alias("rfm_total"), band.otherwise(F.lit(RFM_OTHER)).alias("rfm_segment"))


def rfm_segmentation(labels: DataFrame, exact: bool = True) -> DataFrame:
    """Quintile scores 1-5 on recency (recent is high), frequency and monetary, banded High/Mid/Low."""
    complete = labels.where(F.col("complete"))
    find = exact_cut_points if exact else approx_cut_points
    return rfm_scores(complete, {m: find(complete, m) for m in RFM_MEASURES})


# --- the whole job ----------------------------------------------------------------


class ChurnRun:
    """One churn scoring run over a sales fact; each stage is computed once."""

    def __init__(
        self, fact: DataFrame, days: int = CHURN_DAYS, test_share: float = TEST_SHARE, seed: int = SEED,
        forest_depth: int = FOREST_DEPTH, trees: int = FOREST_TREES,
    ):
        self.fact = fact
        self.spark = fact.sparkSession
        self.days, self.test_share, self.seed = days, test_share, seed
        self.forest_depth, self.trees = forest_depth, trees

    @cached_property
    def labels(self) -> DataFrame:
        # Read by the rate, the split, both fits and scoring: stored once.
        return materialize(churn_labels(rfm_features(self.fact), self.days))

    @cached_property
    def split(self) -> DataFrame:
        return materialize(split_rows(self.labels, self.test_share, self.seed))

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.split)

    @cached_property
    def weights(self) -> DataFrame:
        return class_weights(self.split)

    @cached_property
    def fitted(self) -> Fitted:
        w = self.weights
        return Fitted(
            fit_logistic(self.split, self.scaler, w), fit_forest(self.split, w, self.forest_depth, self.trees), self.scaler
        )

    @cached_property
    def test_scores(self) -> dict[str, DataFrame]:
        # Each model's held-out scores feed several metrics: stored once.
        test = self.split.where(F.col("is_test"))
        return {m: materialize(score(m, self.fitted, test)) for m in MODELS}

    @cached_property
    def roc_auc(self) -> DataFrame:
        return roc_auc(self.test_scores)

    @cached_property
    def best_model(self) -> str:
        return select_best_model(self.roc_auc).first()["model"]

    @cached_property
    def scores(self) -> DataFrame:
        return score_customers(self.best_model, self.fitted, self.split)


SCORE_COLUMNS = [*LABEL_COLUMNS, "churned", "churn_probability", "risk_segment"]


def run_churn_scores(run: ChurnRun, wh) -> DataFrame:
    """The whole scoring job: rate, split, two fits, evaluation, selection, scores.

    Reports (churn rate, held-out metrics, importances, selected model) are
    stored as tables under the warehouse's ``churn`` layer; the scores are
    written as a headed CSV folder and replace the ``customer_churn_scores``
    table, schema included.  Returns the stored score table.
    """
    spark = run.spark
    wh.replace(churn_rate(run.labels), "churn", "churn_rate")
    wh.replace(run.roc_auc, "churn", "roc_auc")
    cm = confusion_matrix(run.test_scores)
    wh.replace(cm, "churn", "confusion_matrix")
    wh.replace(classification_report(cm), "churn", "classification_report")
    wh.replace(feature_importance(forest_importances(run.fitted.forest, spark)), "churn", "feature_importance")
    wh.replace(select_best_model(run.roc_auc), "churn", "selected_model")
    path = wh.replace(run.scores.select(*SCORE_COLUMNS), "gold", "customer_churn_scores")
    stored = spark.read.parquet(path)
    version = path.rsplit("/", 1)[-1]
    stored.write.mode("errorifexists").option("header", True).csv(f"{wh.root}/exports/churn_scores/{version}")
    return stored
