"""Drawing documents like a target, against plain Python over small texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.resampling import draw_documents, kth_key, resample


def features(text) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows: list[tuple], target: list[str], percent: int = 25) -> list[tuple]:
    counts, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], target))
    n_corpus, n_target = sum(counts.values()) + 10000, sum(wanted.values()) + 10000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * n_corpus / ((counts[b] + 1) * n_target))) for b in counts}
    scored = []
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score, n_words >= 20))
    able = sorted((-r[3], r[0]) for r in scored if r[4])
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in scored)


@pytest.fixture(scope="module")
def target(spark, texts):
    return spark.createDataFrame([(texts[3],), (texts[7],), (None,), ("",)], "text string")


@pytest.mark.parametrize("percent", [25, 100, 1])
def test_scores_and_ranks(documents, texts, target, percent):
    got = sorted(map(tuple, resample(documents, target, percent).collect()))
    assert got == expected(list(texts.items()), [texts[3], texts[7], None, ""], percent)


def test_drawn_documents_keep_their_columns(documents, target):
    drawn = draw_documents(documents, target)
    assert drawn.columns == documents.columns
    ranked = resample(documents, target).where("rank IS NOT NULL")
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranked.collect()}


def test_repeated_rows_are_drawn_one_by_one(with_repeats, no_documents, target):
    rows = resample(with_repeats, target, percent=40).collect()
    assert len(rows) == 6 and sorted(r.rank for r in rows if r.rank) == [1, 2]  # five rows have 20 words
    assert resample(no_documents, target).count() == 0
    assert resample(with_repeats, no_documents).count() == 6


def test_selection_among_many_ties(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("a"), F.floor(F.col("id") / 3).alias("b"))
    order = sorted(map(tuple, rows.collect()))
    assert [kth_key(rows, ["a", "b"], k) for k in (1, 2500, 5000)] == [order[k - 1] for k in (1, 2500, 5000)]
