"""Finding the hash keys that several owners have, among very many keys.

Most keys have one owner only, and those should cost little.  So keys are not shuffled
as rows: each batch packs them into one row for each range of keys, with four bytes for
a key within its range.  Keys that fall together by chance, about one in a thousand among
a billion, only make their owners be compared in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RANGES = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _packed(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    mixed = keys.view(np.uint64) * _MIX
    order = np.argsort((mixed >> np.uint64(54)).astype(np.uint16), kind="stable")
    mixed, owners = mixed[order], owners[order]
    ends = np.searchsorted(mixed >> np.uint64(54), np.arange(RANGES + 1, dtype=np.uint64))
    filled = np.flatnonzero(ends[1:] > ends[:-1])
    codes = (mixed >> np.uint64(22)).astype(np.uint32)
    cut = lambda values: pa.array([values[ends[i] : ends[i + 1]].tobytes() for i in filled], pa.binary())
    return pa.record_batch([pa.array(filled.astype(np.int32)), cut(codes), cut(owners)], names=["range", "codes", "owners"])


def _shared(packs: pa.Table) -> pa.Table:
    joined = lambda name, kind: np.frombuffer(b"".join(packs.column(name).to_pylist()), kind)
    codes, owners = joined("codes", np.uint32), joined("owners", np.int64)
    ordered = np.sort(codes)
    repeated = np.isin(codes, ordered[1:][ordered[1:] == ordered[:-1]])
    codes, owners = codes[repeated], owners[repeated]
    order = np.lexsort((owners, codes))
    codes, owners = codes[order], owners[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    codes, owners = codes[new], owners[new]
    starts = np.searchsorted(codes, codes)
    several = np.searchsorted(codes, codes, "right") - starts > 1
    keys = codes.astype(np.int64) + (packs.column("range")[0].as_py() << 32)
    return pa.table({"key": keys[several], "owner": owners[several], "first": owners[starts][several]})


def shared_keys(rows: DataFrame, keys: str, owner: str) -> DataFrame:
    """Each ``key`` that several owners have, with each ``owner`` and the ``first`` (smallest) of them.

    ``keys`` is a column of arrays of 64-bit hashes, ``owner`` one of longs, without nulls.
    The keys returned are new numbers, equal for equal hashes.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            yield _packed(lists.flatten().to_numpy(), np.repeat(batch.column(1).to_numpy(), sizes))

    packs = rows.select(keys, owner).mapInArrow(pack, "range int, codes binary, owners binary")
    return packs.groupBy("range").applyInArrow(_shared, "key long, owner long, first long")
