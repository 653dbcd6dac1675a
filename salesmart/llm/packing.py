"""Packing documents into training sequences of one length, with little padding.

A document longer than a sequence is cut into full-length pieces and a shorter
first one.  Pieces are placed one after the other by the sum-of-squares rule:
with N(g) open sequences that have g tokens left, a piece goes where the sum of
all N(g) squared becomes smallest.  Gaps of every size thus stay rare, and some
open sequence fits almost any piece to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.encoding import encoder
from salesmart.llm.placement import slices_of_text
from salesmart.runtime import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every whole text, its ids followed by ``end_id``.

    One row per piece: ``piece`` counts from 0, ``start`` is the number of the
    document's ids before it, ``ids_crc32`` the checksum of its ids as
    little-endian unsigned 32-bit integers.  Null and empty texts have one piece,
    holding the end id alone.
    """
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for rows in chain.from_iterable(map(slices_of_text, batches)):
            pieces = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), words.encode(rows.column("text").to_pylist())):
                ids = np.concatenate([ids, end])
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                pieces += [
                    (doc_id, number, a, b - a, zlib.crc32(ids[a:b])) for number, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"]),
                schema=pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32"))]),
                preserve_index=False,
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each length, placed in the given order; number of sequences."""
    open_with = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_sequences = 0
    for i, size in enumerate(lengths.tolist()):
        gap, rest = capacity, capacity - size
        if rest:
            # change of the sum if the piece goes into a gap of size, size + 1, ...; filling one up leaves no gap
            there = open_with[size:capacity]
            change = 1 - 2 * there
            change[1:] += 2 * open_with[1:rest] + 1
            change[there == 0] = np.iinfo(np.int64).max
            if len(change) and change[best := int(change.argmin())] <= 2 * open_with[rest] + 1:
                gap = size + best
        if gap == capacity:
            number, n_sequences = n_sequences, n_sequences + 1
        else:
            number = waiting[gap].pop()
            open_with[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            waiting[gap - size].append(number)
            open_with[gap - size] += 1
    return sequence, offset, n_sequences


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces; sequences have no gaps between pieces.

    Pieces are dealt at random into groups of about ``pieces_per_task``, each
    packed by one task from lengths alone.  A group leaves few sequences open, so
    larger input wastes no larger share.  Each group is placed longest first and
    also in mixed order, and the better result is kept.
    """
    n_groups = -(-pieces.count() // pieces_per_task) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["deal"].iat[0])
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        mixed = np.random.default_rng(number).permutation(len(group))
        lengths = group["length"].to_numpy()
        best = min(
            ((order, *place_by_squares(lengths[order], capacity)) for order in (np.arange(len(group)), mixed)),
            key=lambda found: found[-1],
        )
        order, sequence, offset, _ = best
        group.loc[order, "sequence_id"] = sequence + (number << 40)
        group.loc[order, "offset"] = offset
        return group.drop(columns="deal").astype({"sequence_id": "int64", "offset": "int64"})

    deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_groups)).alias("deal")
    return pieces.select("*", deal).groupBy("deal").applyInPandas(place, PLACED)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Cut and pack every document; one row per piece with its place.

    Rows that share a ``doc_id``, or have none, are packed as documents of their
    own.  Only the pieces' lengths are shuffled, never texts or ids.
    """
    return pack(materialize(cut_documents(documents, tokenizer, end_id, capacity), "pieces"), capacity)
