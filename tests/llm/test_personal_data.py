"""Personal data: patterns against plain expressions, the network against differences and held-out notations.

All addresses, card and phone numbers are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from salesmart.llm import personal_data as personal

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
SCHEMA = "doc_id long, text string, kind string, spans string, start int"


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = [True, all(int(x) <= 255 for x in match[0].split(".")) if kind == 1 else False, 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15]
            if good[kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def card(rnd: random.Random) -> str:
    digits = "4" + "".join(str(rnd.randint(0, 9)) for _ in range(14))
    return next(digits + d for d in "0123456789" if personal.passes_luhn(digits + d))


def sentence(rnd: random.Random, datum: str) -> str:
    words = [rnd.choice(["the", "mill", "was", "sold", "in", "spring", "Über", "él", "and"]) for _ in range(24)]
    return " ".join([*words[:12], datum, *words[12:]]) + "."


def well_formed(rnd: random.Random, kind: int) -> str:
    number = lambda: str(rnd.randint(1, 254))
    return [
        f"{rnd.choice(['ann', 'joe.doe', 'x'])}{rnd.randint(1, 99)}@mail{rnd.randint(1, 9)}.example.com",
        ".".join(number() for _ in range(4)), card(rnd), f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}",
    ][kind]


def test_patterns_on_random_signs():
    rnd = random.Random(3)
    for _ in range(3000):
        text = "".join(rnd.choice("0123456789012345678..+@@- ()ab%é\n") for _ in range(60))
        assert personal.pattern_spans(text) == plain_spans(text)
    rows = [well_formed(rnd, kind) for kind in range(4) for _ in range(50)]
    assert [personal.pattern_spans(x)[-1:] for x in rows] == [[(0, i // 50, len(x))] for i, x in enumerate(rows)]


def test_gradient_equals_differences():
    random = np.random.default_rng(0)
    tagger = personal.Tagger.new(3, 0)
    tagger.weights = {name: w.astype(float) for name, w in tagger.weights.items()}
    classes, labels = random.integers(0, 9, (7, 4)), random.integers(0, personal.N_LABELS, (7, 4))
    loss, gradient = tagger.gradient(classes, labels)
    for name, weights in tagger.weights.items():
        place = (3, 2) if weights.shape[0] > 3 else (1, 2)
        weights[place] += 1e-5
        assert (tagger.gradient(classes, labels)[0] - loss) / 1e-5 == pytest.approx(gradient[name][place], abs=1e-3)
        weights[place] -= 1e-5


def test_best_set_of_overlapping_spans():
    spans = {(0, 1, 5): 3.0, (4, 1, 9): 5.0, (9, 2, 12): 1.0, (5, 1, 8): 2.5}
    assert personal.best_without_overlap(spans) == [(0, 1, 5), (5, 1, 8), (9, 2, 12)]


@pytest.fixture(scope="module")
def tagger(spark):
    rnd = random.Random(1)
    plain = ["2021-03-14", "12,500.75", "Version 2.0", "10:45", "token a81c07ff3921e", "1234567 pages"]
    rows = [(i, sentence(rnd, well_formed(rnd, i % 4) if i % 3 else rnd.choice(plain)), "k", "s", 1) for i in range(900)]
    return personal.fit(spark.createDataFrame(rows, SCHEMA))


def test_learned_notations(spark, tagger):
    rnd = random.Random(2)
    other = [
        lambda: (f"({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}", "phone"),
        lambda: (".".join(re.findall("....", card(rnd))), "card"),
        lambda: (well_formed(rnd, 0).replace("@", " @ "), "email"),
        lambda: (well_formed(rnd, 1).replace(".", "[.]"), "ip"),
        lambda: (rnd.choice(["2019-11-02", "page 4711", "99,000.50", "9:15"]), None),
    ]
    wanted, rows = {}, []
    for i in range(300):
        datum, kind = other[i % 5]()
        text = sentence(rnd, datum)
        rows.append((i, text, "k", "s", 1))
        wanted[i] = [(kind, text.index(datum), text.index(datum) + len(datum))] if kind else []
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal.find_personal_data(spark.createDataFrame(rows, SCHEMA), tagger).collect()}
    right = [got[i] == wanted[i] for i in wanted if wanted[i]]
    assert sum(right) >= 0.9 * len(right)
    assert not any(got[i] for i in wanted if not wanted[i])


def test_odd_rows(spark, tagger, with_repeats, no_documents):
    rnd = random.Random(5)
    texts = {1: None, 2: "", 3: "@ 1 +", 4: 30_000 * "a " + well_formed(rnd, 0), 5: 5000 * "7", 6: "\U0001F600 " + well_formed(rnd, 3)}
    rows = spark.createDataFrame([(i, t, "k", "s", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.pattern_spans] for r in personal.find_personal_data(rows, tagger).collect()}
    assert got == {i: [(personal.KINDS[k], a, b) for a, k, b in plain_spans(t)] for i, t in texts.items()}
    assert personal.find_personal_data(with_repeats, tagger).count() == 6
    assert personal.find_personal_data(no_documents, personal.fit(no_documents)).count() == 0
