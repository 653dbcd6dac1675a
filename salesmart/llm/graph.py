"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.runtime import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  Each
    round is stored, so a lost executor repeats one round at most.  Nodes with very
    many neighbours are no burden: minima are aggregated before the shuffle.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        pairs = materialize(pairs, "edges")
        state = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b")).distinct()
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        tied = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = tied.groupBy("a").agg(F.min("b").alias("least"))
        below = tied.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = below.union(smallest).distinct()
