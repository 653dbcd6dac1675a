"""Dense, ordered numbering of rows without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the ordering columns, each row's
position inside its partition is recorded while the sorted data is written once
as Parquet to the shared checkpoint folder, and the row counts of the partitions
turn positions into global numbers.  The only full shuffle is the
range sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast
from salesmart.runtime import materialize

_PID = "_seq_pid"
_POS = "_seq_pos"
# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def dense_sequence(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``name`` numbering rows 1..n in ``order`` (within each ``group_by`` group).

    ``order`` holds sort expressions (for example ``F.col('x').asc_nulls_first()``).
    Rows equal in every grouping and ordering column get distinct consecutive
    numbers in an unspecified order.  The result is read back from the
    checkpoint, so numbers are stable however often the result is reused.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in group_by] + list(order)
    # The input is read twice: by the range boundary sampling and by the write.
    # Keep it for those two passes instead of computing it twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        kept.repartitionByRange(max(n, 1), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
    )
    stored = materialize(ranged, f"numbered-{name}")
    kept.unpersist()

    if not group_by:
        # One number per partition: a constant in the plan, so readers of the result need no join.
        counts = dict(stored.groupBy(_PID).agg(F.count(F.lit(1))).collect())
        before = accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0)
        offsets = F.split(F.lit(",".join(map(str, before))), ",").cast("array<long>")
        return stored.select(*df.columns, (F.get(offsets, F.col(_PID)) + F.col(_POS) + 1).cast("long").alias(name))

    # One row per (partition, group) piece: how many rows it holds and where it
    # starts.  Their number is checked before broadcasting.
    keys = [_PID, *group_by]
    pieces = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    before = Window.partitionBy(*[F.col(g) for g in group_by]).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        F.col("_first").alias("_o_first"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_offset"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    small = fits_broadcast(offsets, max_broadcast_rows)
    joined = stored.join(F.broadcast(offsets) if small else offsets, on=cond, how="inner")
    return joined.select(
        *df.columns,
        (F.col("_o_offset") + F.col(_POS) - F.col("_o_first") + 1).cast("long").alias(name),
    )
