"""Quality measures, benchmark passages and languages against plain Python."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontamination
from salesmart.llm.decontamination import contamination, remove_contaminated
from salesmart.llm.language import fit, identify
from salesmart.llm.quality import judge, keep_good


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 5))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures(documents, texts):
    rows = judge(documents).collect()
    got = {r.document.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: measures(t) for i, t in texts.items()}
    assert not any(r.kept for r in rows if r.base_failed)


def test_quality_keeps_prose_and_drops_symbols(spark):
    # Texts made up for the test: prose, symbols after every word, shouting, a table of names
    prose = "The old mill by the river was sold in spring and its new owners want to open it to visitors this year."
    names = " | ".join(f"Item{i}" for i in range(30))
    rows = [(1, prose), (2, prose.replace(" ", "### ")), (3, prose.upper().replace(" ", "!! ")), (4, names), (5, None)]
    assert [r.doc_id for r in keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [1]


def test_quality_keeps_all_columns_and_repeated_rows(with_repeats, no_documents):
    assert keep_good(with_repeats).columns == with_repeats.columns
    assert judge(with_repeats).count() == 6 and judge(no_documents).count() == 0


def words(text) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(texts: dict, items: list[tuple]) -> dict:
    windows = defaultdict(set)
    for item_id, text in items:
        found = words(text)
        n = min(13, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[i : i + n])].add(str(item_id))
    out = {}
    for doc_id, text in texts.items():
        found, hit, names = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if names_here := windows.get(tuple(found[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= names_here
        out[doc_id] = (len(found), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(found))
    return out


@pytest.mark.parametrize("broadcast_windows", [500_000, 0])
def test_contamination(spark, documents, texts, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    long, short = " ".join(texts[7].split()[3:25]), " ".join(texts[60].split()[100:104])
    items = [(10, re.sub("[a-z]+", lambda m: m[0].upper(), long)), (9, long), (3, short), (4, None), (5, "?!"), (6, "not in any text at all")]
    found = contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = brute_force(texts, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    assert expected[7][3] and expected[7][2] == ["10", "9"] and expected[60][1] and not expected[60][3]


@pytest.mark.parametrize("broadcast_windows", [500_000, 0])
def test_contamination_of_repeated_rows_and_empty_tables(spark, with_repeats, no_documents, texts, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    items = spark.createDataFrame([(1, texts[2]), (2, texts[4])], "item_id long, text string")
    found = contamination(with_repeats, items).collect()
    assert sorted((r.doc_id or 0, r.contaminated) for r in found) == [(0, False), (0, True), (1, False), (1, False), (2, False), (2, True)]
    kept = remove_contaminated(with_repeats, items)
    assert kept.columns == with_repeats.columns
    assert sorted((r.doc_id or 0, r.text == texts[3]) for r in kept.collect()) == [(0, False), (1, False), (1, False), (2, True)]
    assert contamination(no_documents, items).count() == 0
    assert not any(r.contaminated for r in contamination(with_repeats, items.limit(0)).collect())


def test_a_language_with_one_text_is_learnt(spark):
    rows = [(i, lang, f"{word} {word} {i}") for i, (lang, word) in enumerate([("aa", "banana"), ("bb", "kiwi")] * 20)] + [(99, "cc", "zuzu zuzu")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = identify(documents.where("doc_id = 99"), fit(documents)).first()
    assert found.lang_pred == "cc"


def test_languages_are_recognised_in_texts_never_seen(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(documents.where(held_out), fit(documents.where(~held_out)))
    right = found.join(documents, "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("right"), "score")
    row = right.agg(F.avg("right").alias("share"), F.min("score").alias("low"), F.max("score").alias("high")).first()
    assert row.share > 0.97 and 0 <= row.low and row.high <= 1


def test_texts_without_letters_and_models_without_labels(spark, no_documents, with_repeats):
    rows = [(1, None), (2, ""), (3, "12 34 ½ !!"), (4, "abc")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit(with_repeats)
    assert {r.doc_id: r.lang_pred for r in identify(odd, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "xx"}
    assert identify(no_documents, model).count() == 0
    assert {r.lang_pred for r in identify(odd, fit(no_documents)).collect()} == {"und"}
