"""Repeated lines and similar documents against comparisons of all pairs."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm import similar_documents as similar
from salesmart.llm.graph import components
from salesmart.llm.shared_keys import shared_keys
from salesmart.llm.signature_tree import SignatureTree
from salesmart.runtime import shared_dir


def groups(nodes, links) -> dict:
    """Each node's smallest reachable node."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(50)] + [(100, 101 + i) for i in range(50)] + [(7, 7)]
    edges += [(rnd.randint(200, 400), rnd.randint(200, 400)) for _ in range(120)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert found == groups(nodes, edges)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, n) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent", "task_sets"), [(3, 90, 1000), (5, 80, 1000), (3, 80, 3)])
def test_similar_documents(spark, texts, monkeypatch, n, percent, task_sets):
    monkeypatch.setattr(similar, "TASK_SETS", task_sets)  # 3: blocks are split between tasks
    rnd = random.Random(n)
    rows = dict(texts)
    for i in range(30):  # a family of near copies, each with some words dropped
        rows[1000 + i] = " ".join(w for w in texts[30].split() if rnd.random() > 0.01)
    sets = {i: shingles(t, n) for i, t in rows.items()}
    linked = lambda a, b: 100 * len(a & b) >= percent * len(a | b) > 0
    links = [(i, j) for i in sets for j in sets if i < j and linked(sets[i], sets[j])]
    found = similar.similar_documents(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), n, percent)
    expected = groups(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_one_of_each_group_stays(with_repeats, documents, no_documents):
    kept = similar.keep_one_of_each_group(documents)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == documents.columns and not ids & {40, 41, 42, 43, 44, 50, 51, 52, 53, 54} and {0, 20, 900, 901} <= ids
    assert sorted(r.doc_id or 0 for r in similar.keep_one_of_each_group(with_repeats).collect()) == [0, 0, 1, 2]
    assert similar.keep_one_of_each_group(no_documents).count() == 0


def test_tree_connects_what_all_pairs_connect():
    rnd = np.random.default_rng(5)
    sets = []
    for _ in range(12):
        base = rnd.integers(0, 1 << 63, 200).astype(np.uint64)
        sets += [np.unique(base[rnd.random(200) > 0.06]) for _ in range(rnd.integers(1, 30))]
    share = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if share(sets[i], sets[j]) >= 0.9]
    found = SignatureTree(sets, 90).connect()
    assert set(found) <= {(i, j) for a, b in links for i, j in ((a, b), (b, a))}
    assert groups(range(len(sets)), found) == groups(range(len(sets)), links)
    assert len(found) < len(sets)


def distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def without_repeats(texts: dict) -> dict:
    seen, out = [], {}
    for doc_id in sorted(texts):
        lines, repeated = (texts[doc_id] or "").split("\n"), []
        for line in lines:
            words = line.split()
            near = lambda other: (most := min(len(words), len(other.split())) // 10) and distance(words, other.split()) <= most
            repeated.append(bool(words) and any(words == other.split() or near(other) for other in seen))
            seen.append(line)
        whole = all(again or not line.split() for line, again in zip(lines, repeated))
        kept = [line for line, again in zip(lines, repeated) if not again or not whole and len(line.split()) < 5]
        out[doc_id] = None if texts[doc_id] is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_have_an_equal_part(percent):
    rnd = np.random.default_rng(percent)
    for size in [*range(1, 60), *range(60, 3000, 97)]:
        one = np.unique(rnd.integers(0, 1 << 64, size, dtype=np.uint64))
        gone = int(rnd.integers(0, size * (100 - percent) // 100 + 1))
        new = max(0, 100 * (size - gone) // percent - size)  # as many as the bound allows
        other = np.union1d(rnd.permutation(one)[gone:], rnd.integers(0, 1 << 64, new, dtype=np.uint64))
        common = np.intersect1d(similar.part_keys(one, percent), similar.part_keys(other, percent))
        assert len(common) or np.array_equal(one, other)


def test_a_common_phrase_brings_no_sets_together():
    rnd = np.random.default_rng(8)
    phrase = np.uint64(1 << 62)
    sets = [np.union1d(rnd.integers(0, 1 << 64, 600, dtype=np.uint64), phrase) for _ in range(300)]
    keys = np.concatenate([np.unique(similar.part_keys(s, 80)) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_texts_that_share_an_id_link_their_groups(spark, texts):
    near = texts[21].replace(" ", " altered ", 1)
    rows = [(1, texts[20]), (5, texts[20]), (5, texts[21]), (9, near), (9, near), (12, texts[30]), (None, near), (13, None)]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id or 0), r.component_id) for r in found.collect()) == [
        (0, None), (1, 1), (5, 1), (5, 1), (9, 1), (9, 1), (12, 12), (13, 13),
    ]


def stored_tables(spark) -> set:
    folder = shared_dir(spark).removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_similar_documents_leave_one_stored_table(spark, documents):
    before = stored_tables(spark)
    similar.keep_one_of_each_group(documents)
    assert [name.split("-")[1] for name in stored_tables(spark) - before] == ["similar"]


def test_shared_keys(spark):
    rnd = random.Random(4)
    pool = [rnd.randrange(-(1 << 63), 1 << 63) for _ in range(3000)]
    rows = [(i // 2, rnd.choices(pool, k=rnd.randint(0, 12))) for i in range(600)]  # an owner may have two rows
    owners = defaultdict(set)
    for owner, keys in rows:
        for key in keys:
            owners[key].add(owner)
    found = defaultdict(set)
    for r in shared_keys(spark.createDataFrame(rows, "owner long, keys array<long>").repartition(5), "keys", "owner").collect():
        found[r.key, r.first].add(r.owner)
    assert all(first == min(group) for (_, first), group in found.items())
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in owners.values() if len(g) > 1)
