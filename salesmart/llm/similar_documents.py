"""Joining documents whose word shingles are nearly the same.

1. Documents with equal shingle sets become one.
2. Similar sets differ in few shingles.  So if both are cut into a few more parts
   than that, by ranges of a hash, some parts must be equal.
3. Sets with an equal part fall into one block.  A part has several shingles, so
   common phrases alone bring no sets together.
4. A signature tree finds the links within each block.  A large block is first
   relieved by comparing all its sets with a few of them, and is then dealt out
   as pairs of parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.graph import components
from salesmart.llm.placement import slices_of_text, small_side
from salesmart.llm.shared_keys import shared_keys
from salesmart.llm.signature_tree import SignatureTree
from salesmart.runtime import materialize, materialize_alone

#: A task compares so many sets at most in one tree; larger blocks are split.
TASK_SETS = 10_000
#: And so many shingles, about.
TASK_SHINGLES = 5_000_000
#: Sets of a large block that all others are compared with first.
PIVOTS = 3


def shingle_sets(texts: list[str], words_per_shingle: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words lie between white space, A-Z in lower case.  A text with fewer words than a
    shingle has all its words as one; without words it has none.
    """
    split = [t.encode().lower().split() for t in texts]
    flat = np.empty(sum(map(len, split)), object)
    flat[:] = [word for words in split for word in words]
    hashes = pd.util.hash_array(flat, categorize=False)
    found, at = [], 0
    for words in split:
        own = hashes[at : at + len(words)]
        at += len(words)
        width = min(words_per_shingle, len(own))
        mixed = np.full(len(own) - width + 1 if width else 0, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ own[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        found.append(np.unique(mixed))
    return found


def _partitions(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """How many parts a set of ``size`` is cut into, and how many of them it can spare.

    Sizes fall into bands.  A set is cut once for each band that holds a similar set
    of its size or more, so that two similar sets are cut alike in the band of the
    larger one.
    """
    low, high = 0, 1
    while size and low < 100 * size // percent:
        if high >= size:
            differing = 2 * high * (100 - percent) // (100 + percent)
            n_parts = differing + 3 + differing // 5
            if differing:
                yield n_parts, n_parts - 1 - (size + high) * (100 - percent) // (100 + percent)
        low, high = high, high + high // 4 + 1


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; two different sets that are similar have one in common.

    Similar sets have more equal parts than either can spare, so each leaves out its spare
    ones, the smallest first: the largest equal part stays in both.  A part of one
    shingle would bring together all texts with some common phrase.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    found = [np.empty(0, np.uint64)]
    for n_parts, spare in _partitions(len(shingles), percent):
        starts = np.arange(1, n_parts, dtype=np.uint64) * np.uint64(2**64 // n_parts)
        ends = np.concatenate([[0], np.searchsorted(shingles, starts), [len(shingles)]])
        keys = sums[ends[1:]] - sums[ends[:-1]]
        keys = (keys ^ (np.arange(n_parts, dtype=np.uint64) + np.uint64(n_parts << 32))) * np.uint64(0x9E3779B97F4A7C15)
        found.append(keys[np.lexsort((keys, np.diff(ends)))[spare:]])
    return np.concatenate(found)


def similar_documents(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their common shingles are at least ``percent``
    hundredths of all their shingles.  ``component_id`` is the smallest ``doc_id``
    reachable by links, the document's own included.  Texts without words (or null)
    are linked to nothing.  Rows that share a ``doc_id`` are linked through it; rows
    without one are linked to nothing and have no component.
    """
    repeated = documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return _groups(documents, words_per_shingle, percent)
    # Rows that share an id get numbers of their own, and links between them.
    row = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()).alias("row")
    rows = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), row, "text"), "numbered-rows")
    found = materialize(_groups(rows.select(F.col("row").alias("doc_id"), "text"), words_per_shingle, percent), "groups-of-rows")
    shared = rows.where("row IS NOT NULL").groupBy("doc_id").agg(F.min("row").alias("b"))
    same_id = rows.join(shared, "doc_id").select(F.col("row").alias("a"), "b")
    joined = components(found.where("component_id IS NOT NULL").select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(same_id))
    groups = rows.select("doc_id", "row").where("row IS NOT NULL").join(joined.withColumnRenamed("node", "row"), "row", "left")
    groups = materialize(groups.select("doc_id", "row", F.coalesce("component", "row").alias("component")), "row-components")
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("doc_id", "row", "component_id")
    sizes = found.select(F.col("doc_id").alias("row"), "n_shingles")
    without_id = sizes.where("row IS NULL").select(F.lit(None).cast("long"), "n_shingles", F.lit(None).cast("long"))
    return named.join(sizes, "row").select("doc_id", "n_shingles", "component_id").union(without_id)


def _groups(documents: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Groups of documents whose ids are unique, where they have one."""
    read = materialize(_keys_of_sets(documents, words_per_shingle, percent), "part-keys")
    known = read.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = known.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    copies = known.select("doc_id", "set_key").join(first, "set_key").where("doc_id != node").select("doc_id")
    nodes = known.join(small_side(materialize(copies, "equal-sets")), "doc_id", "left_anti").withColumnRenamed("doc_id", "node")
    blocks = components(_neighbours(nodes))
    links = _links_in_blocks(documents, blocks, words_per_shingle, percent)
    joined = components(links).select("node", "component")
    component = first.join(joined, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    of_row = read.select("doc_id", "n_shingles", "set_key").join(component, "set_key", "left")
    return of_row.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of similar ones, with all columns.

    Of rows that share a ``doc_id`` one stays.  Rows without one all stay.
    """

    def others() -> DataFrame:
        groups = similar_documents(documents, words_per_shingle, percent).where("doc_id IS NOT NULL")
        found = groups.groupBy("doc_id").agg(F.min("component_id").alias("least"), F.count("*").alias("n")).where("least != doc_id OR n > 1")
        return found.select(F.col("doc_id").alias("gone"), F.expr("least = doc_id").alias("repeated"))

    gone = materialize_alone(documents.sparkSession, others, "similar-documents")
    stay = documents.join(small_side(gone), documents["doc_id"] == gone["gone"], "left_anti")
    repeated = gone.where("repeated")
    if repeated.isEmpty():
        return stay
    rows = documents.join(repeated, documents["doc_id"] == repeated["gone"], "left_semi").select(F.struct("*").alias("row"))
    one = rows.groupBy("row.doc_id").agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
    return stay.union(one.select("row.*"))


def _keys_of_sets(documents: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``part_keys``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices_of_text(batch)):
            sets = shingle_sets(rows.column("text").to_pylist(), words_per_shingle)
            sizes = [len(s) for s in sets]
            parts = [part_keys(s, percent).view(np.int64) for s in sets]
            offsets = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
            values = pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64))
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            columns = [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, values)]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_key", "part_keys"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(read, "doc_id long, n_shingles long, set_key binary, part_keys array<long>")


def _neighbours(nodes: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect every two sets with an equal part, directly or through a third."""
    return shared_keys(nodes, "part_keys", "node").where("owner != first").select(F.col("owner").alias("a"), F.col("first").alias("b")).distinct()


def _links_in_blocks(documents: DataFrame, blocks: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar sets, enough to connect all that are connected."""
    sizes = blocks.groupBy("component").agg(F.count("*").alias("n_sets"))
    placed = blocks.join(sizes, "component").select("node", F.col("component").alias("block"), "n_sets")
    sets = materialize(_whole_sets(documents, materialize(placed, "blocks"), words_per_shingle), "whole-sets")
    small, large = sets.where(F.col("n_sets") <= TASK_SETS), sets.where(F.col("n_sets") > TASK_SETS)
    n_sets, n_shingles = small.agg(F.count("*"), F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()
    n_tasks = 1 + max(n_sets // TASK_SETS, n_shingles // TASK_SHINGLES)
    alone = F.lit(None).cast("long")
    tasks = small.select(F.pmod(F.xxhash64("block"), F.lit(n_tasks)).alias("task"), alone.alias("other_task"), "block", "node", "shingles", alone.alias("settled"))
    if large.isEmpty():
        return _links_of_tasks(tasks, percent)
    to_pivots = materialize(_links_to_pivots(large, percent), "pivot-links")
    return _links_of_tasks(tasks.union(_pairs_of_parts(large, to_pivots)), percent).union(to_pivots)


def _whole_sets(documents: DataFrame, placed: DataFrame, words_per_shingle: int) -> DataFrame:
    """All shingles of the placed nodes, read from their texts again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices_of_text(batch)):
            sets = [s.view(np.int64) for s in shingle_sets(rows.column("text").to_pylist(), words_per_shingle)]
            offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            values = pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64))
            yield pa.record_batch([*(rows.column(c) for c in ("node", "block", "n_sets")), pa.ListArray.from_arrays(offsets, values)], names=["node", "block", "n_sets", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").where("text IS NOT NULL")
    return texts.join(small_side(placed), "node").select("node", "block", "n_sets", "text").mapInArrow(read, "node long, block long, n_sets long, shingles array<long>")


def _links_to_pivots(large: DataFrame, percent: int) -> DataFrame:
    """Compare all sets of each large block with the few that come first by a hash."""
    order = Window.partitionBy("block").orderBy(F.xxhash64("node"), "node")
    pivots = large.select("block", "node", F.row_number().over(order).alias("turn")).where(F.col("turn") <= PIVOTS).select("block", F.col("node").alias("pivot"))
    pivots = pivots.join(large.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    pairs = large.join(pivots, "block").where("node != pivot")
    both = F.size(F.array_intersect("shingles", "pivot_shingles"))
    union = F.size("shingles") + F.size("pivot_shingles") - both
    return pairs.where(100 * both >= percent * union).select(F.col("node").alias("a"), F.col("pivot").alias("b"))


def _pairs_of_parts(large: DataFrame, to_pivots: DataFrame) -> DataFrame:
    """Deal the sets of large blocks into parts, and each pair of parts to one task.

    Sets connected through a pivot share parts of their own, and such parts are not
    paired with each other: what is left to compare are the sets apart from them.
    """
    settled = components(to_pivots).withColumnRenamed("component", "settled")
    known = large.join(settled, "node", "left")
    group = ["block", "settled"]
    filled = F.greatest(F.count("*") / TASK_SETS, F.sum(F.size("shingles")) / TASK_SHINGLES)
    n_parts = known.groupBy(*group).agg(F.ceil(2 * filled).alias("n_parts"))
    n_parts = n_parts.select(F.struct(*group).alias("of"), "n_parts")
    same = (known["block"] == n_parts["of.block"]) & known["settled"].eqNullSafe(n_parts["of.settled"])
    part = F.xxhash64("block", F.coalesce("settled", F.lit(-1)), F.pmod(F.xxhash64("node", F.lit("part")), F.col("n_parts")))
    dealt = materialize(known.join(n_parts, same).select("block", "settled", "node", "shingles", part.alias("part")), "parts")
    parts = dealt.select("block", "settled", "part").distinct()
    other = parts.select("block", F.col("settled").alias("other_settled"), F.col("part").alias("other_part"))
    apart = F.col("settled").isNull() | F.col("other_settled").isNull() | (F.col("settled") != F.col("other_settled"))
    pairs = parts.join(other, "block").where((F.col("part") <= F.col("other_part")) & apart)
    sides = F.explode(F.array_distinct(F.array("part", "other_part"))).alias("side")
    tasks = pairs.select(F.col("part").alias("task"), F.col("other_part").alias("other_task"), sides)
    return tasks.join(dealt.select(F.col("part").alias("side"), "block", "node", "shingles", "settled"), "side").select("task", "other_task", "block", "node", "shingles", "settled")


def _links_of_tasks(tasks: DataFrame, percent: int) -> DataFrame:
    """Links within each task's blocks; every block gets a tree of its own."""

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        settled = group["settled"].astype("Int64").fillna(-1).to_numpy(np.int64)
        own = np.where(settled >= 0, settled, -2 - np.arange(len(nodes)))
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in group["shingles"]]
        links = []
        for rows in group.groupby("block").indices.values():
            tree = SignatureTree([sets[i] for i in rows], percent, own[rows])
            links += [(nodes[rows[a]], nodes[rows[b]]) for a, b in tree.connect()]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return tasks.groupBy("task", "other_task").applyInPandas(connect, "a long, b long")
