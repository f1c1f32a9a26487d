"""Balanced keyed operators against straightforward single-partition versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakekit.functions.dates import day_of
from lakekit.operators.joins import salted_join
from lakekit.operators.merge import MATCHED, NOT_MATCHED, Clause, merge, upsert
from lakekit.operators.windows import exact_quantile, fill_direction, previous_in_key, running_count_in_key, sequence_rows, trailing_stats


def events(spark, n=3000, seed=7):
    """Made-up events: one key holds about a third of the rows; some values are NULL."""
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}"
        ts = start + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        value = None if rnd.random() < 0.3 else rnd.choice(["a", "b", "c"])
        rows.append((i, key, ts, value, None if rnd.random() < 0.1 else rnd.random() * 10))
    return spark.createDataFrame(rows, "id INT, key STRING, ts TIMESTAMP, v STRING, x DOUBLE")


def test_sequence_rows_is_dense_and_ordered(spark):
    df = events(spark)
    numbered = sequence_rows(df, ["ts", "id"], start=11, partitions=7).collect()
    by_order = sorted(numbered, key=lambda r: (r.ts, r.id))
    assert [r.row_no for r in by_order] == list(range(11, 11 + len(numbered)))


def test_previous_and_running_count_match_plain_window(spark):
    df = events(spark)
    got = running_count_in_key(
        previous_in_key(df, ["key"], ["ts", "id"], ["ts"], day_of("ts")),
        ["key"], ["ts", "id"], F.col("v") == "a", day_of("ts"), "n_a",
    )
    w = Window.partitionBy("key").orderBy("ts", "id")
    want = df.withColumn("prev_ts", F.lag("ts").over(w)).withColumn(
        "n_a", F.sum(F.when(F.col("v") == "a", 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
    )
    cols = ["id", "prev_ts", "n_a"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_fill_direction_matches_plain_window(spark, direction):
    df = events(spark)
    got = fill_direction(df, "v", ["key"], ["ts", "id"], day_of("ts"), "filled", direction)
    if direction == "forward":
        w = Window.partitionBy("key").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
        expr = F.last("v", ignorenulls=True).over(w)
    else:
        w = Window.partitionBy("key").orderBy("ts", "id").rowsBetween(0, Window.unboundedFollowing)
        expr = F.first("v", ignorenulls=True).over(w)
    want = df.withColumn("filled", expr)
    assert sorted(got.select("id", "filled").collect()) == sorted(want.select("id", "filled").collect())


def test_trailing_stats_match_range_window(spark):
    df = events(spark)
    aggs = {"n": F.count(F.lit(1)), "avg_x": F.avg("x")}
    got = trailing_stats(df, ["key"], "ts", 3600, aggs, bucket_seconds=86400)
    w = Window.partitionBy("key").orderBy(F.unix_micros("ts")).rangeBetween(-3600 * 1_000_000, 0)
    want = df.withColumns({k: v.over(w) for k, v in aggs.items()})

    def rows(d):
        return sorted((r.id, r.n, None if r.avg_x is None else round(r.avg_x, 9)) for r in d.select("id", "n", "avg_x").collect())

    assert rows(got) == rows(want)


def test_salted_join_equals_plain_join_and_spreads_the_hot_key(spark):
    facts = events(spark).filter(F.col("key").isNotNull())
    dims = spark.createDataFrame([(k, k.upper()) for k in ["hot"] + [f"k{i}" for i in range(41)]], "key STRING, name STRING")
    got = salted_join(facts, dims, "key", salts=16, partitions=16)
    want = facts.join(dims, "key")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    tasks = got.filter(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks >= 10


def test_merge_with_two_source_rows_for_one_target_fails(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "k INT, v STRING")
    clauses = [Clause(MATCHED, "update"), Clause(NOT_MATCHED, "insert")]
    with pytest.raises(Exception, match="several source rows"):
        merge(target, source, ["k"], clauses).collect()
    with pytest.raises(Exception, match="key twice"):
        upsert(target, source, ["k"]).collect()
    ok = merge(target, source.filter("v != 'y'"), ["k"], clauses).drop("_action")
    assert sorted(ok.collect()) == [(1, "x"), (2, "b"), (3, "z")]


def test_merge_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "a"), (1, "b")], "k INT, v STRING")
    source = spark.createDataFrame([(None, "x")], "k INT, v STRING")
    out = merge(target, source, ["k"], [Clause(MATCHED, "update"), Clause(NOT_MATCHED, "insert")]).drop("_action")
    assert sorted(out.collect(), key=str) == sorted([(None, "a"), (1, "b"), (None, "x")], key=str)


def test_exact_quantile_equals_percentile(spark):
    rows = [("a", float(i * i % 977)) for i in range(500)] + [("b", 1.0)] * 300 + [("b", 900.0)] * 10 + [(None, 5.0), (None, 8.0), ("c", None), ("d", 3.0)]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    for q in (0.0, 0.5, 0.95, 1.0):
        want = {r.k: r.p for r in df.groupBy("k").agg(F.percentile("v", q).alias("p")).collect() if r.p is not None}
        got = {r.k: r.p for r in exact_quantile(df, ["k"], "v", q, F.floor(F.col("v") / 60), "p").collect()}
        assert got == pytest.approx(want)
