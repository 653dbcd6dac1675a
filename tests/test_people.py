"""People registered twice, against a comparison of all pairs."""

import datetime as dt
import random

import pytest

from salesmart.operators.components import components
from salesmart.plans import people


def _one_edit(a: str, b: str) -> bool:
    """Equal, or one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _groups(nodes, linked) -> dict:
    """Largest member and size of each node's group."""
    group = {n: {n} for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for n in group[b]:
                    group[n] = group[a]
    return {n: (max(g), len(g)) for n, g in group.items() if len(g) > 1}


def _found(df) -> dict:
    return {r.customer_id: (r.person_id, r.ids) for r in df.collect()}


SCHEMA = "customer_id int, first_name string, last_name string, birthdate date"


@pytest.mark.parametrize("seed", [1, 2])
def test_people_against_all_pairs(spark, seed):
    # Made-up names of few letters, so that many are close; some ids have two rows.
    draw = random.Random(seed)
    name = lambda n: "".join(draw.choice("abÄ😀") for _ in range(draw.randrange(1, n)))
    rows = [(draw.randrange(-90, 90), name(4).upper(), name(5), dt.date(1990, 1, draw.randrange(1, 9))) for _ in range(140)]
    of = {}
    for i, first, last, born in rows:
        of.setdefault(i, []).append((born, f"{first} {last}".lower()))
    linked = lambda a, b: a != b and any(x[0] == y[0] and _one_edit(x[1], y[1]) for x in of[a] for y in of[b])
    expected = _groups(list(of), linked)
    assert _found(people.duplicate_people(spark.createDataFrame(rows + rows[:9], SCHEMA))) == expected
    assert 10 < len(expected) < len(of)


def test_swapped_letters_are_two_edits_and_no_people_give_no_rows(spark):
    born = dt.date(1990, 1, 1)
    rows = [(1, "Ann", "Lee", born), (2, "Ann", "eLe", born), (3, "Ann", "Lee", dt.date(1990, 1, 2))]
    assert _found(people.duplicate_people(spark.createDataFrame(rows, SCHEMA))) == {}
    assert _found(people.duplicate_people(spark.createDataFrame([], SCHEMA))) == {}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    found = components(spark.createDataFrame([*chain, *star, (5, 5), (1, 2), (2, 1)], "a long, b long")).collect()
    expected = {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 230)]}, 1: 1, 2: 1}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
