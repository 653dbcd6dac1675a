"""Finding passages of benchmark items in training documents.

Words are compared in lower case without punctuation.  Every run of 13 words of
an item is a window (a shorter item is one window).  The windows' hashes are
broadcast, every position of every document is looked up, and hits are verified
word by word.  Windows too many to broadcast are met by the hashes of all positions,
which are shuffled without any words.  Only column functions and joins are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.runtime import materialize

WINDOW_WORDS = 13
#: Up to so many windows (of 13 words at most) are broadcast; for more, positions are shuffled.
BROADCAST_WINDOWS = 500_000


def words(text: str) -> Column:
    """Runs of digits, letters and characters beyond ASCII; A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window`` (its words) and ``items``: the ids, as text, of the items it occurs in."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    found = items.where(F.size("words") > 0).select("item_id", "words", length.alias("length"), starts.alias("start"))
    window = F.slice("words", F.col("start"), F.col("length")).alias("window")
    return found.select("item_id", window).groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _key(text: str = "text") -> Column:
    return F.xxhash64(text)


def find_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence: ``doc_id``, ``text_key`` (hash of the text), ``start`` (word number
    from 0), ``length`` in words and the window's ``items``."""
    count, lengths = windows.agg(F.count("*"), F.collect_set(F.size("window"))).first()
    keyed = windows.select(F.xxhash64("window").alias("key"), F.size("window").alias("length"), "window", "items")
    texts = documents.select("doc_id", _key().alias("text_key"), words("text").alias("words"))
    places = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("start", "word"))
    sizes = F.explode(F.array(*map(F.lit, sorted(lengths)))) if len(lengths) > 1 else F.lit((lengths or [1])[0])
    places = places.select("doc_id", "text_key", "words", "start", sizes.alias("length"))
    places = places.where(F.col("start") + F.col("length") <= F.size("words"))
    here = F.slice("words", F.col("start") + 1, F.col("length"))
    places = places.select("*", F.xxhash64(here).alias("key"))
    if count <= BROADCAST_WINDOWS:
        matched = places.join(F.broadcast(keyed), ["key", "length"])
    else:
        met = materialize(places.drop("words").join(keyed.select("key", "length"), ["key", "length"], "left_semi").distinct(), "met-windows")
        matched = met.join(keyed, ["key", "length"]).withColumnsRenamed({"doc_id": "met_id", "text_key": "met_key"})
        same = texts["doc_id"].eqNullSafe(matched["met_id"]) & (texts["text_key"] == matched["met_key"])
        matched = texts.join(matched, same)
    return matched.where(here == F.col("window")).select("doc_id", "text_key", "start", "length", "items")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside
    any window), ``items`` (sorted ids as text) and ``contaminated``: at least a
    twentieth of the words, and one or more, are hit.

    A null text has no words and is clean.  Repeated rows, and different rows with
    one ``doc_id`` or none, are judged each by its own text.  Items without an id
    count as hits but are not listed.  An empty benchmark leaves all clean.
    """
    by = ["doc_id", "text_key"]
    hits = materialize(find_windows(documents, benchmark_windows(benchmark)).distinct(), "benchmark-hits")
    hit_words = hits.select(*by, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
    marks = hit_words.distinct().select(*by, F.lit(1).alias("hit"), F.lit(None).cast("string").alias("item"))
    named = hits.select(*by, F.explode("items").alias("item")).distinct().select(*by, F.lit(0).alias("hit"), "item")
    found = marks.union(named).groupBy(*by).agg(
        F.sum("hit").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")
    )
    found = found.select(F.struct(*by).alias("found"), "n_hit", "items")
    sizes = documents.select("doc_id", _key().alias("text_key"), F.size(words("text")).cast("long").alias("n_words"))
    same = sizes["doc_id"].eqNullSafe(found["found.doc_id"]) & (sizes["text_key"] == found["found.text_key"])
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(found, same, "left").select(
        *by,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(documents, benchmark).where("contaminated").select(F.struct("doc_id", "text_key").alias("bad")).distinct()
    same = documents["doc_id"].eqNullSafe(bad["bad.doc_id"]) & (F.xxhash64(documents["text"]) == bad["bad.text_key"])
    return documents.join(bad, same, "left_anti")
