"""Quality rules over the words, symbols and lines of a text.

The table of thresholds is compiled into column expressions, so Spark measures
and judges every text in one pass over the documents, without user functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: common words of English, German, French and Spanish
STOP_WORDS = (
    "the of and to in is that it for with was as on be by this are from at or an "
    "der die das und ist nicht mit von den ein eine zu im auf für dem "
    "le la les de des et est un une du que qui dans pour sur au en "
    "el los las y del por una con para se al lo su como no es"
).split()

#: Rules every kept text meets: name, measure, lowest and highest value.
#: ``base`` rules are decided first and reported apart from the others.
BASE_RULES = [
    ("too few words", "n_words", 10, None),
    ("repeated windows", "100 * n_repeat_words - 20 * n_words", None, 0),
]
RULES = [
    ("word length", "word_chars / n_words", 2, 14),
    ("symbols per word", "n_symbols / n_words", None, 0.1),
    ("exclamation marks per word", "n_exclamations / n_words", None, 0.3),
    ("distinct stop words", "n_stop_words", 2, None),
    ("share of repeated lines", "n_dup_lines / n_lines", None, 0.5),
]


def _breaks(rules) -> Column:
    """True where a measure lies outside its bounds."""
    broken = [F.lit(False)]
    for _, measure, low, high in rules:
        value = F.expr(measure)
        broken += [value < low] if low is not None else []
        broken += [value > high] if high is not None else []
    return reduce(lambda a, b: a | b, broken)


def _characters(text: Column, which: str) -> Column:
    """How many characters of ``text`` are in ``which``."""
    return (F.char_length(text) - F.char_length(F.translate(text, which, ""))).cast("long")


def measure(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` in the struct ``document``, and one column per measure."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = documents.select(F.struct("*").alias("document")).select(
        "document",
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        lines.alias("lines"),
        _characters(text, SYMBOLS).alias("n_symbols"),
        _characters(text, "!").alias("n_exclamations"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
    )
    word = lambda at: F.get("words", at)
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    window = lambda at: F.xxhash64(*(word(at + k) for k in range(WINDOW)))
    windows = F.when(F.size("words") > WINDOW, F.transform(starts, window))
    hashed = read.select("*", windows.alias("windows"))
    # Texts without a repeated window, nearly all, skip the sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_window = F.array_sort(F.transform("windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    ordered = hashed.select("*", F.when(repeats, by_window).alias("by_window"))
    same = lambda w, at: w["hash"] == F.get("by_window", at)["hash"]
    found = F.filter("by_window", lambda w, k: F.coalesce(same(w, k + 1), F.lit(False)) | ((k > 0) & same(w, F.greatest(k - 1, F.lit(0)))))
    placed = ordered.select("*", F.array_sort(F.transform(found, lambda w: w["at"])).alias("repeated"))
    covered = F.transform("repeated", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - at, F.lit(WINDOW))))
    n_repeat_words = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return placed.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_exclamations",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(n_repeat_words, F.lit(0).cast("long")).alias("n_repeat_words"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
    )


def judge(documents: DataFrame) -> DataFrame:
    """The measures with ``base_failed`` and ``kept`` (no rule broken), one row per document.

    A null or empty text has no words and so fails.  Every row is judged by
    itself, whatever its ``doc_id`` and however often it occurs.
    """
    judged = measure(documents).select("*", _breaks(BASE_RULES).alias("base_failed"))
    return judged.select("*", F.when(F.col("base_failed"), False).otherwise(~_breaks(RULES)).alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    # Spark would move a plain filter below the measures and compute them over and over.  It leaves a
    # filter in place whose column depends on the row's number.
    in_place = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judge(documents).select("document", in_place.alias("kept")).where("kept").select("document.*")
