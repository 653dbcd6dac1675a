"""Handling of texts: joins with tables about few documents, and batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables up to so many rows, of a few numbers each, are broadcast.
BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame, weight: str = "1") -> DataFrame:
    """``rows`` marked for broadcast if their summed ``weight`` proves them small; else as they are,
    and both sides of the join are shuffled."""
    total = rows.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_ROWS else rows


def slices_of_text(rows: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in order, some at a time: about ``most_bytes`` of ``text``, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < rows.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield rows.slice(start, end - start)
        start = end
