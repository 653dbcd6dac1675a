"""The numbering and join operators against plain Spark equivalents, on made-up
rows with NULL keys, repeated keys and one key holding most rows."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.joins import left_lookup
from salesmart.operators.numbering import dense_sequence
from salesmart.runtime import DELETE_SHUFFLED, materialize


@pytest.fixture(scope="module")
def skewed(spark):
    # Key 1 holds most rows; some keys are NULL; key 9 has no lookup row.
    rows = [(i, 1 if i % 3 else (None if i % 7 == 0 else i % 11)) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, k long")


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(k, f"v{k}") for k in range(0, 11) if k != 9] + [(1, "v1bis")]
    return spark.createDataFrame(rows, "lk long, v string")


def _sorted(df):
    return sorted(tuple(r) for r in df.select("id", "k", "v").fillna({"v": "~"}).collect())


@pytest.mark.parametrize("max_rows", [1000, 0, 3])
def test_left_lookup_equals_a_plain_left_join(skewed, lookup, max_rows):
    # max_rows 1000 broadcasts the lookup; 0 and 3 shuffle both sides.
    plain = skewed.join(lookup, skewed["k"] == lookup["lk"], "left")
    got = left_lookup(skewed, lookup, "k", "lk", max_broadcast_rows=max_rows)
    assert got.count() == plain.count()
    assert _sorted(got) == _sorted(plain)


def test_left_lookup_extra_condition(spark):
    left = spark.createDataFrame([(1, 5), (1, 15), (2, 5), (None, 5)], "k long, x long")
    right = spark.createDataFrame([(1, 0, 10, "a"), (1, 10, None, "b"), (2, 6, 9, "c")], "rk long, lo long, hi long, tag string")
    cond = (F.col("lo") <= F.col("x")) & (F.col("hi").isNull() | (F.col("x") < F.col("hi")))
    for max_rows in (100, 0):
        out = left_lookup(left, right, "k", "rk", max_broadcast_rows=max_rows, extra=cond)
        got = sorted(tuple(r) for r in out.select(F.coalesce("k", F.lit(-1)), "x", "tag").fillna({"tag": "~"}).collect())
        assert got == sorted([(1, 5, "a"), (1, 15, "b"), (2, 5, "~"), (-1, 5, "~")])


@pytest.mark.parametrize("groups", [(), ("g",)])
@pytest.mark.parametrize("max_broadcast_rows", [500_000, 0])
def test_dense_sequence_matches_row_number(spark, groups, max_broadcast_rows):
    rows = [(i % 4, (i * 7919) % 1000, None if i % 13 == 0 else f"s{i % 50}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, a int, b string").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = dense_sequence(
        df, order, "n", group_by=list(groups), num_partitions=6, max_broadcast_rows=max_broadcast_rows
    )
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    want = df.withColumn("n", F.row_number().over(w).cast("long"))
    key = [*groups, "n"]
    assert sorted(tuple(r) for r in got.select(*key, "a").collect()) == sorted(tuple(r) for r in want.select(*key, "a").collect())
    stats = got.groupBy(*groups).agg(F.min("n"), F.max("n"), F.count("n"), F.count_distinct("n")).collect()
    for r in stats:
        assert r[-4] == 1 and r[-3] == r[-2] == r[-1]


def test_stored_tables_leave_no_shuffled_rows(spark):
    files = lambda: {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before, setting = files(), spark.conf.get(DELETE_SHUFFLED)
    stored = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before and stored.count() == 7
    assert spark.conf.get(DELETE_SHUFFLED) == setting
