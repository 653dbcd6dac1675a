"""Joins of a large fact-like table to a lookup, safe against hot keys.

A handful of product numbers carry a large share of all order lines, and NULL
or unknown ids pile up under one key.  A plain sort-merge join sends every line
of such a key to one task.  ``left_lookup`` therefore

* broadcasts the lookup when a bounded count proves it small, so the large
  side is never shuffled; otherwise
* leaves the join to adaptive execution, which splits the large side's oversized
  partitions and repeats their lookup rows.  The large side is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups with at most this many rows are broadcast whole.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    if max_rows <= 0:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    extra: Column | None = None,
) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` ON left_key = right_key [AND extra], skew-safe.

    Column names of the two sides must be disjoint.  Several matching lookup
    rows multiply a left row, as in SQL.  ``extra`` is an additional join
    condition over columns of both sides (for example a date range).
    """
    cond = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    if fits_broadcast(right, max_broadcast_rows):
        return left.join(F.broadcast(right), cond, "left")

    return left.join(right, cond, "left")
