"""Repairs of conversations against a search through all edits in order of cost."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from salesmart.llm import conversation_repair as repair
from salesmart.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place long, fault string"
WHOLE = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(turns: list[tuple]) -> tuple:
    """(faults, cost, audit, repaired lines) of sorted (turn, role, text) rows."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        faults.append("b" if not end else "d" if (role, text) in seen else "." if end[1] in ".!?" else "t")
        seen.add((role, text))
    prefixes = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heappop(prefixes)
        letters = "".join((role or "-")[0] for role, _ in out)  # a turn without a role fits nowhere
        if at == len(turns) and WHOLE.match(letters):
            return faults, cost, audit, [f"{role}:{text}" for role, text in out]
        if not any(WHOLE.match(letters + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heappush(prefixes, (cost + 5, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heappush(prefixes, (cost + 2, audit + "D", at + 1, out))
            if faults[at] in "t.":
                more = 5 * (faults[at] == "t")
                heappush(prefixes, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heappush(prefixes, (cost + 1 + more, audit + "R", at + 1, (*out, (other, text))))


def plain(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    faults, cost, audit, lines = plain_repair(turns)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed: int) -> list[tuple]:
    """Turns made up for the test: missing roles and texts, gaps, repeats and cut-off ends."""
    rnd = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", " \n", "", None, "é.\n", *(f"Text {i}." for i in range(6))]
    return [(rnd.choice([i, i, i + 2, None]), rnd.choice(roles), rnd.choice(texts)) for i in range(rnd.randint(1, 7))]


@pytest.fixture(scope="module")
def conversations() -> dict:
    return {i: made_up(i) for i in range(60)}


@pytest.mark.parametrize("segment", [repair.SEGMENT, 2])
def test_repairs_equal_the_cheapest_of_all(spark, conversations, segment):
    rows = [(i, *t, 1, "x") for i, turns in conversations.items() for t in turns]
    known = spark.range(61).withColumnRenamed("id", "conv_id")
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA), known, segment).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: plain(turns) for i, turns in conversations.items()} | {60: nothing}


def test_long_conversation(spark):
    # Turns made up for the test: a thousand good ones, with one repeated in the middle
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1000)]
    rows = [(1, *t, 1, "x") for t in [*turns, turns[500]]]
    numbered = repair.number_turns(spark.createDataFrame(rows, SCHEMA))
    found = repair.plan_repairs(numbered)
    one = found.first()
    assert (one.duplicate, one.cost, one.audit) == (1, 2, "K" * 501 + "D" + "K" * 499)
    repaired = sorted(repair.repaired_turns(numbered, found).collect(), key=lambda r: r.place)
    assert [(r.place - 1, r.role, r.text) for r in repaired] == turns


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repaired_conversations(empty, empty.select("conv_id")).count() == 0
    assert repair.number_turns(spark.createDataFrame([(None, 1, "user", "Hm.", 1, "x")], SCHEMA)).count() == 0
