"""Language identification by character n-grams.

A text's letters, in lower case, give counts of two- and three-letter runs, word
ends included.  Weighted by rarity and scaled to unit length, they enter a
multinomial logistic regression.  It is trained with follow-the-regularised-leader
under an elastic-net penalty, which keeps most weights at zero.  A temperature,
fitted on texts left out of the training, makes its scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.runtime import materialize

BINS = 1 << 16
UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the whole text and how often each occurs."""
    letters = f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le")
    codes = np.frombuffer(letters, "<u4")
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[2:]
    two = two * np.uint32(0xC2B2AE3D)
    counts = np.bincount(np.concatenate([two, three]) >> np.uint32(16), minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, counts[bins]


def _scaled(bins: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = counts * rarity[bins]
    return values / max(np.sqrt(values @ values), 1e-12)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # of each bin
    weights: np.ndarray  # bins x languages
    temperature: float = 1.0

    def scores(self, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _scaled(bins, counts, self.rarity) @ self.weights[bins]

    def predict(self, text: str) -> tuple[str, float]:
        chances = _probabilities(self.scores(*ngrams(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


@dataclass
class Penalty:
    """Follow-the-regularised-leader: step size, and the two parts of the elastic net."""

    step: float = 1.0
    smoothing: float = 1.0
    absolute: float = 0.02
    square: float = 0.02


def train_weights(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], n_labels: int, penalty: Penalty, passes: int = 3) -> np.ndarray:
    """Weights of ``n_labels`` classes after some passes over (bins, values) in the given order."""
    pull, squares = np.zeros((BINS, n_labels)), np.zeros((BINS, n_labels))

    def weights(bins: np.ndarray | slice) -> np.ndarray:
        z = pull[bins]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty.absolute, 0)
        return -shrunk / ((penalty.smoothing + np.sqrt(squares[bins])) / penalty.step + penalty.square)

    for _ in range(passes):
        for (bins, values), label in zip(texts, labels):
            now = weights(bins)
            error = _probabilities(values @ now)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[bins] + gradient**2
            pull[bins] += gradient - (np.sqrt(grown) - np.sqrt(squares[bins])) / penalty.step * now
            squares[bins] = grown
    return weights(slice(None))


def fit(labelled: DataFrame, per_language: int = 1500, shards: int = 4, penalty: Penalty = Penalty()) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample: up to ``per_language`` texts of each language.

    The sample is drawn by hash of ``doc_id`` and bounds the work; its texts are
    read whole.  Repeated rows count once.
    ``shards`` tasks train on a part each and their weights are averaged.  A fifth of
    the sample sets the temperature.  Without any labelled text the model knows
    no language.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    drawn = F.xxhash64("doc_id", F.lit("language sample"))
    # Hashes are spread evenly: below this one lie about twice as many texts as wanted, and only they are shuffled.
    highest = F.lit(-(2.0**63)) + 2.0**64 * (2 * per_language + 100) / F.count("*")
    drawable = known.join(F.broadcast(known.groupBy("lang").agg(highest.alias("highest"))), "lang").where(drawn <= F.col("highest"))
    draw = Window.partitionBy("lang").orderBy(drawn, "doc_id", "text")
    sample = drawable.distinct().select("lang", "text", F.row_number().over(draw).alias("turn")).where(F.col("turn") <= per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [ngrams(t) for t in rows.column("text").to_pylist()]
            lists = [pa.array([x[k].tolist() for x in found], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.record_batch([rows.column("lang"), rows.column("turn"), *lists], names=["lang", "turn", "bins", "counts"])

    counted = materialize(
        sample.repartition(4 * shards).mapInArrow(count, "lang string, turn int, bins array<int>, counts array<int>"), "language-sample"
    )
    # The last fifth of every few turns is left out of the training, so a language's first texts never are.
    shard = (F.col("turn") - 1) % (5 * shards)
    languages = [r.lang for r in counted.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([UNDETERMINED], np.ones(BINS), np.zeros((BINS, 1)))
    n_texts = counted.count()
    rarity = np.full(BINS, np.log(n_texts + 1.0) + 1)
    for row in counted.select(F.explode("bins").alias("bin")).groupBy("bin").count().collect():  # at most BINS rows
        rarity[row["bin"]] = np.log((n_texts + 1) / (row["count"] + 1)) + 1

    def train(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["turn", "lang"])
        texts = [(b, _scaled(b, c, rarity)) for b, c in zip(part["bins"].map(np.asarray), part["counts"].map(np.asarray))]
        weights = train_weights(texts, [languages.index(x) for x in part["lang"]], len(languages), penalty)
        bins = np.flatnonzero(weights.any(axis=1))
        # One language needs no weights; the column's type must not depend on there being any.
        return pd.DataFrame({"bin": bins, "weights": pd.Series(list(weights[bins]), dtype=object)})

    training = counted.where(shard < 4 * shards).withColumn("shard", shard % shards)
    trained = training.groupBy("shard").applyInPandas(train, "bin int, weights array<double>")
    sums = trained.groupBy("bin").agg(F.array(*(F.sum(F.get("weights", F.lit(k))) for k in range(len(languages)))).alias("weights"))
    weights = np.zeros((BINS, len(languages)))
    for row in sums.collect():  # at most BINS rows
        weights[row["bin"]] = np.array(row["weights"]) / shards
    model = LanguageModel(languages, rarity, weights)
    model.temperature = _fit_temperature(model, counted.where(shard >= 4 * shards))
    return model


def _fit_temperature(model: LanguageModel, left_out: DataFrame) -> float:
    """The temperature that makes the labels of texts the training left out most likely."""

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            scores = [model.scores(np.asarray(b), np.asarray(c)) for b, c in zip(part["bins"], part["counts"])]
            yield pd.DataFrame({"label": part["lang"].map(model.languages.index), "scores": scores})

    rows = left_out.mapInPandas(score, "label int, scores array<double>").collect()  # bounded by the sample
    if not rows:
        return 1.0
    scores, labels = np.array([r.scores for r in rows]), np.array([r.label for r in rows])
    loss = lambda t: -np.log(_probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text, from the text alone.

    Null texts and texts without a letter are undetermined, with score 0.  Each
    row is judged by itself, so repeated rows get equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: BINS rows

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [shared.value.predict(t) if t is not None else (UNDETERMINED, 0.0) for t in rows.column("text").to_pylist()]
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    with_letters = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    return with_letters.mapInArrow(predict, "doc_id long, lang_pred string, score double")
