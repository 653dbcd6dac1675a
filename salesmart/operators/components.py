"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.runtime import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Every node carries the smallest node known to be connected with it.  In each turn it
    takes the smallest one its neighbours carry, and then the one which that node carries
    itself, so long chains shorten quickly.  Each turn is stored, so a lost executor repeats
    one turn at most.
    """
    both = materialize(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct(), "edges")
    carried = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "components")
    while True:
        nearby = both.join(carried, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("nearby"))
        lower = carried.join(nearby, F.col("node") == F.col("a")).select("node", "component", F.least("component", "nearby").alias("next"))
        ahead = carried.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        turn = materialize(lower.join(ahead, "next").select("node", F.least("next", "ahead").alias("component"), F.col("component").alias("was")), "components")
        carried = turn.select("node", "component")
        if turn.where("component != was").isEmpty():
            return carried
