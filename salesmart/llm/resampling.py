"""Drawing the documents that look most like a target collection.

Runs of words fall into buckets.  How much more common a bucket is in the target than
in the corpus is its gain, and a document's weight is the mean gain of its runs.  With
Gumbel noise on the weights, the highest scores are a sample without replacement in
proportion to the weights.

The k-th highest score is found by counting: some keys drawn at random split the rows
left, exact counts tell between which of them it lies, and only those rows stay in
question.  Nothing is sorted but the rows drawn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.numbering import dense_sequence
from salesmart.runtime import materialize

#: Every ASCII byte but digits and lower-case letters becomes a space.
_SEPARATED = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else 32 for c in range(256))
#: Random keys that split the rows in each round of the selection.
PIVOTS = 15
#: Texts read at once.
SLICE = 200


def run_buckets(text: str, max_run: int, n_buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``max_run`` of them."""
    words = text.encode().lower().translate(_SEPARATED).split()
    sums = list(map(crc32, words))
    found = [np.array(sums, np.int64)]
    for length in range(2, max_run + 1):
        sums = list(map(crc32, words[length - 1 :], map(crc32, repeat(b" "), sums)))
        found.append(np.array(sums, np.int64))
    return len(words), np.concatenate(found) % n_buckets


def _texts(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for start in range(0, rows.num_rows, SLICE):
        part = rows.slice(start, SLICE)
        yield part, [t or "" for t in part.column("text").to_pylist()]


def count_buckets(texts: DataFrame, max_run: int = 2, n_buckets: int = 10_000) -> np.ndarray:
    """How many runs of all the texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for rows in batches:
            for _, part in _texts(rows):
                total += np.bincount(np.concatenate([run_buckets(t, max_run, n_buckets)[1] for t in part]), minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(n_buckets, np.int64)
    for row in counted.collect():  # one row per bucket at most
        found[row.bucket] = row.n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the target, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())
    ])


def _noise(seed: int, doc_id: int | None) -> int:
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(documents: DataFrame, target: DataFrame, max_run: int = 2, n_buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs), ``weight`` and ``score`` of every row.

    A text without words, or null, has weight 0.  Rows without a ``doc_id`` share one noise.
    """
    gain = gains(count_buckets(documents, max_run, n_buckets), count_buckets(target, max_run, n_buckets))
    shared = documents.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part, texts in _texts(rows):
                found = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    n_words, buckets = run_buckets(text, max_run, n_buckets)
                    weight = int(shared.value[buckets].sum()) // max(1, len(buckets))
                    found.append((n_words, len(buckets), weight, weight + _noise(seed, doc_id)))
                yield pa.record_batch([part.column("doc_id"), *(pa.array(x, pa.int64()) for x in zip(*found))], names=names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, ", ".join(f"{name} long" for name in names))


def kth_key(rows: DataFrame, keys: list[str], k: int) -> tuple:
    """The k-th smallest (``k`` from 1) of the rows' keys, some columns of whole numbers without nulls."""
    key = F.struct(*keys)
    literal = lambda values: F.struct(*(F.lit(v).cast("long").alias(name) for name, v in zip(keys, values)))
    left, turn = rows.select(*keys), 0
    while True:
        drawn = left.orderBy(F.xxhash64(F.lit(turn), *keys), *keys).limit(PIVOTS).collect()
        pivots = sorted({tuple(r) for r in drawn})
        counts = left.agg(*(c for p in pivots for c in (F.count_if(key < literal(p)), F.count_if(key == literal(p))))).first()
        low = high = None
        for pivot, below, equal in zip(pivots, counts[::2], counts[1::2]):
            if below < k <= below + equal:
                return pivot
            if below + equal < k:
                low, passed = pivot, below + equal
            elif high is None:
                high = pivot
        if low is not None:
            left, k = left.where(key > literal(low)), k - passed
        if high is not None:
            left = left.where(key < literal(high))
        turn += 1


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_run: int = 2, n_buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words or more, ``percent`` hundredths are drawn:
    those with the highest scores, and of equal scores the smaller ``doc_id`` (none comes
    last).  They are ranked from 1; all others have no rank.  Repeated rows are drawn
    each by itself.
    """
    order = [(-F.col("score")).alias("order"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("tie")]
    scored = materialize(score_documents(documents, target, max_run, n_buckets, seed).select("*", *order), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    n_drawn = percent * able.count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return scored.select(*result, unranked)
    last = kth_key(able, ["order", "tie"], n_drawn)
    drawn = (F.col("n_words") >= min_words) & (F.struct("order", "tie") <= F.struct(F.lit(last[0]).alias("order"), F.lit(last[1]).alias("tie")))
    ranked = dense_sequence(scored.where(drawn), [F.col("order"), F.col("tie")], "rank")
    # Rows equal to the last one may be more than are wanted.
    ranked = ranked.select(*result, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*result, unranked))


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = 25, **options) -> DataFrame:
    """The documents drawn, with all their columns."""
    drawn = resample(documents, target, percent, **options).where("rank IS NOT NULL").select("doc_id")
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)
