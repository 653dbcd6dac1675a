"""Repairing the structure of conversations with as few edits as possible.

A whole conversation alternates between user and assistant, may open with a system
turn, and has no blank, repeated or cut-off turns.  Every turn is kept, deleted or given
to another role, and empty turns may be inserted; each edit has a cost.

Conversations are cut into segments of bounded length.  A depth-first branch and bound
finds each segment's cheapest edits between every two roles it may begin after and end
with, and the cheapest chain of segments is the conversation's repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.placement import small_side
from salesmart.operators.numbering import dense_sequence
from salesmart.runtime import materialize

WHITE = r"[\x20\x09-\x0D]"
NOT_WHITE = r"[^\x20\x09-\x0D]"
#: Turns of a segment, the unit of the search.
SEGMENT = 256
#: Turns whose edits one task looks for.
TASK_TURNS = 20_000
#: What may follow the role of the last turn; each by its first letter, none before the first turn.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A conversation may end here.
COMPLETE = ("", "a")
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for every cut-off turn that stays.
CUT_OFF = 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _steps(role: str, fault: str, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits of a turn after one of role ``last``: the edit, its cost and the role that is then last."""
    yield DELETE, COSTS[DELETE], last
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF if fault == TRUNCATED else 0
    if role in FOLLOWING[last]:
        yield KEEP, COSTS[KEEP] + extra, role
    yield REROLE, COSTS[REROLE] + extra, FOLLOWING[last][-1]


def least_rest(roles: str, faults: str, end: str) -> list[dict[str, float]]:
    """The least that the turns from each one on can cost, by the role before them, to end with ``end``."""
    rest = {last: 0 if last == end else inf for last in FOLLOWING}
    found = []
    for at in range(len(roles), -1, -1):
        if at < len(roles):
            rest = {last: min(cost + rest[then] for _, cost, then in _steps(roles[at], faults[at], last)) for last in FOLLOWING}
        for _ in range(3):  # a few inserted turns lead from any role to any other
            rest = {last: min(rest[last], COSTS[INSERT] + rest[FOLLOWING[last][-1]]) for last in FOLLOWING}
        found.append(rest)
    return found[::-1]


def cheapest_edits(roles: str, faults: str, start: str = "", end: str = "a") -> tuple[int, str] | None:
    """Cost and edits, of equal costs the first in ASCII order, that lead from role ``start`` to ``end``.

    Depth first: a prefix is given up if its cost and the least rest exceed the best
    repair so far, or if a better prefix has come to the same turn and role.
    """
    rest = least_rest(roles, faults, end)
    best, reached = None, {}
    open_prefixes = [(0, "", 0, start)]
    while open_prefixes:
        cost, edits, at, last = open_prefixes.pop()
        least = cost + rest[at][last]
        if least == inf or (best and (least, edits) > (best[0], best[1][: len(edits)])):
            continue
        if reached.get((at, last), (inf,)) <= (cost, edits):
            continue
        reached[at, last] = (cost, edits)
        if at == len(roles) and last == end:
            best = min(best or (inf,), (cost, edits))
        following = [(cost + COSTS[INSERT], edits + INSERT, at, FOLLOWING[last][-1])]
        if at < len(roles):
            following += [(cost + more, edits + edit, at + 1, then) for edit, more, then in _steps(roles[at], faults[at], last)]
        open_prefixes += sorted(following, key=lambda x: x[1], reverse=True)
    return best


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``turn``, ``role``, ``text`` and ``fault`` of every turn.

    Turns are in the order of ``turn``, those without a number first; equal numbers by
    role and text.  Null roles and texts count as empty.  A turn has the first fault that
    applies: ``b`` blank, ``d`` same role and text as an earlier turn, ``t`` no full stop,
    question or exclamation mark at its end; else ``.``.
    """
    whole = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    turns = dense_sequence(whole, order, "position", group_by=["conv_id"])
    same = ["conv_id", "role", F.md5("text").alias("text_key")]
    repeated = turns.select(*same, "position").groupBy("conv_id", "role", "text_key").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    repeated = materialize(repeated.where("n > 1").drop("n"), "repeated-turns")
    turns = turns.withColumn("text_key", F.md5("text")).join(small_side(repeated), ["conv_id", "role", "text_key"], "left")
    fault = (
        F.when(~F.col("text").rlike(NOT_WHITE), BLANK)
        .when(F.col("position") > F.col("first"), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?]{WHITE}*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return turns.select("conv_id", "position", "turn", "role", "text", fault.alias("fault"))


def _solve(parts: Iterator[pd.DataFrame], segment_turns: int) -> Iterator[pd.DataFrame]:
    """Each segment's cheapest edits from every role before it to every role after it."""
    for part in parts:
        repairs = []
        for segment, roles, faults in zip(part["segment"], part["roles"], part["faults"]):
            found = []
            ends = COMPLETE if len(roles) < segment_turns else FOLLOWING  # a short segment is the last one
            for start in FOLLOWING if segment else [""]:
                for end in ends:
                    if best := cheapest_edits(roles, faults, start, end):
                        found.append({"start": start, "end": end, "cost": best[0], "edits": best[1]})
            repairs.append(found)
        yield part.assign(repairs=repairs)


def _chain(segments: list) -> tuple[int, str]:
    """The cheapest edits of a whole conversation."""
    reached = {"": (0, "")}
    for segment in segments:
        further: dict[str, tuple[int, str]] = {}
        for repair in segment["repairs"]:
            if repair["start"] in reached:
                cost, edits = reached[repair["start"]]
                option = (cost + repair["cost"], edits + repair["edits"])
                further[repair["end"]] = min(further.get(repair["end"], option), option)
        reached = further
    return min(reached[end] for end in COMPLETE if end in reached)


def _summarise(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = []
        for conv_id, segments in zip(part["conv_id"], part["segments"]):
            roles, faults = ("".join(s[name] for s in segments) for name in ("roles", "faults"))
            numbered = [s for s in segments if s["n_numbers"]]
            gaps = 0
            if numbered:
                distinct = sum(s["n_numbers"] for s in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
                gaps = int(numbered[-1]["high"] - numbered[0]["low"]) + 1 - distinct
            illegal = sum(b not in FOLLOWING.get(a, "") for a, b in zip(roles, roles[1:]))
            rows.append((conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *_chain(segments)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SUMMARY.split(", ")])


def plan_repairs(turns: DataFrame, segment_turns: int = SEGMENT) -> DataFrame:
    """One row per conversation of numbered ``turns``: its faults, and the cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    each other.  ``audit`` has one letter for each edit, in order: Keep, Rerole, Delete,
    Insert.  A conversation's faults and edits take some bytes a turn in one task; its
    texts stay where they are.
    """
    known = F.left("role", F.lit(1)).isin("s", "u", "a")
    role = F.when(known, F.left("role", F.lit(1))).otherwise("-")
    listed = F.array_sort(F.collect_list(F.struct("position", role.alias("role"), "fault")))
    joined = lambda name: F.array_join(F.transform("listed", lambda x: x[name]), "").alias(f"{name}s")
    segment = F.floor((F.col("position") - 1) / segment_turns).alias("segment")
    segments = turns.groupBy("conv_id", segment).agg(
        listed.alias("listed"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).cast("long").alias("n_numbers")
    )
    segments = segments.select("conv_id", "segment", "low", "high", "n_numbers", joined("role"), joined("fault"))
    segments = segments.repartition(1 + turns.count() // TASK_TURNS)  # few bytes, but much work
    whole = "conv_id long, segment long, low double, high double, n_numbers long, roles string, faults string"
    solved = segments.mapInPandas(lambda parts: _solve(parts, segment_turns), f"{whole}, repairs array<struct<start string, end string, cost long, edits string>>")
    columns = [c for c in solved.columns if c != "conv_id"]
    in_order = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("segments"))
    return in_order.mapInPandas(_summarise, SUMMARY)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: where it comes from, and its role if that is new."""
    for rows in batches:
        columns = []
        for conv_id, audit in zip(rows.column("conv_id").to_pylist(), rows.column("audit").to_pylist()):
            edit = np.frombuffer(audit.encode(), np.uint8)
            stays = edit != ord(DELETE)
            source = np.cumsum(edit != ord(INSERT))[stays]
            place = np.arange(1, len(source) + 1)
            columns.append((np.full(len(source), conv_id), place, source, edit[stays], len(source) - place))
        if columns:
            conv_id, place, source, edit, left = map(np.concatenate, zip(*columns))
            # Roles alternate, and an assistant has the last word.
            role = np.where(left % 2 == 0, "assistant", "user").astype(object)
            found = [pa.array(conv_id), pa.array(place), pa.array(source, mask=edit == ord(INSERT)), pa.array(role, pa.string(), mask=edit == ord(KEEP))]
            yield pa.record_batch(found, names=["conv_id", "place", "position", "new_role"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of the repaired conversations; inserted texts are empty."""
    edits = repairs.select("conv_id", "audit").mapInArrow(_edits, "conv_id long, place long, position long, new_role string")
    found = edits.join(turns.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
    return found.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digest(turns: DataFrame, line: Column) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines, joined by line breaks in the order of ``place``.

    A digest needs its bytes in order, so a conversation's lines run through one task, a
    batch at a time; none are collected.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for rows in batches:
            for start in range(0, rows.num_rows, 1000):
                part = rows.slice(start, 1000)
                for conv_id, text in zip(part.column("conv_id").to_pylist(), part.column("line").to_pylist()):
                    if conv_id == current:
                        state.update(b"\n")
                    else:
                        if state:
                            done.append((current, state.hexdigest()))
                        current, state = conv_id, hashlib.sha256()
                    state.update(text.encode())
            if done:
                yield pa.record_batch([pa.array(x) for x in zip(*done)], names=["conv_id", "sha256"])
                done = []
        if state:
            yield pa.record_batch([pa.array([current]), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select("conv_id", "line").mapInArrow(read, "conv_id long, sha256 string")
