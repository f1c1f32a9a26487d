"""Tables that streams keep in folded buckets: bounded reads, replays, late rows. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakekit.operators.intervals import merge_intervals
from lakekit.streaming import jobs
from lakekit.streaming.folded import FoldedTable, key_bucket

T0 = dt.datetime(2025, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def newest(rows):
    return rows.groupBy("k").agg(F.max_by("v", "n").alias("v"), F.max("n").alias("n"))


def land(spark, folder, name, rows, schema, stamp):
    path = f"{folder}/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def test_many_batches_leave_few_parts(spark, tmp_path):
    table = FoldedTable(spark, str(tmp_path), newest, key_bucket("k", 2), max_parts=3)
    want = {}
    for n in range(12):
        batch = [(k, f"{k}-{n}", n) for k in range(n % 3, 9, 3)]
        want |= {k: v for k, v, _ in batch}
        table.update(spark.createDataFrame(batch, "k INT, v STRING, n INT"), n)
    assert {r.k: r.v for r in table.read().collect()} == want
    assert set(table.parts()) == {0, 1} and all(len(p) <= 3 for p in table.parts().values())
    table.update(spark.createDataFrame([(0, "old", -1)], "k INT, v STRING, n INT"), 12)
    assert {r.k: r.v for r in table.read().collect()} == want


def test_repeated_batch_counts_once(spark, tmp_path):
    table = FoldedTable(spark, str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), F.lit(0), max_parts=1)
    for batch_id in (0, 1, 1, 2, 2):
        table.update(spark.createDataFrame([(7, 1)], "k INT, n INT"), batch_id)
        assert table.read().first().n == batch_id + 1
    assert table.read(before=1).first().n == 1 and table.read(before=0).count() == 0


def test_batches_without_rows(spark, tmp_path):
    table = FoldedTable(spark, str(tmp_path), newest, key_bucket("k", 2))
    assert table.read() is None
    none = spark.createDataFrame([], "k INT, v STRING, n INT")
    table.update(none, 0)
    assert table.read().count() == 0
    table.update(spark.createDataFrame([(1, "a", 1)], none.schema), 1)
    table.update(none, 2)
    assert table.read().count() == 1


def test_closed_windows_are_single_rows_and_held_up_files_count(spark, tmp_path):
    def reading(n, minute, delay=1):
        return (f"m{n}", at(minute), "BK1", 10.0, None, None, "active", 50, at(minute + delay))

    landing, out = f"{tmp_path}/landing", f"{tmp_path}/windows"
    files = [[reading(1, 1)], [reading(2, 2)], [reading(3, 3000)], [reading(4, 3, 2), reading(5, 3, 13)], [reading(6, 3001)]]
    for i, rows in enumerate(files):
        land(spark, landing, f"f{i}", rows, jobs.TELEMETRY_SCHEMA, 10 * i)
    jobs.windowed_stats_stream(spark, landing, out, f"{tmp_path}/ckpt", 300, 300, 600, max_files=1)
    got = {r.window_start: r.readings for r in jobs.windowed_stats(spark, out).collect()}
    assert got == {at(0): 3, at(3000): 2}  # the fourth file came late, but one of its readings had been on time
    table = jobs._window_table(spark, out)
    first_day = {b: p for b, p in table.parts().items() if b == min(table.parts())}
    assert [len(p) for p in first_day.values()] == [1] and table.stored(first_day).count() == 1


def test_late_reading_joins_two_sessions(spark, tmp_path):
    def reading(n, minute, bike="BK1"):
        return (f"m{n}", at(minute), bike, float(n), None, None, "active", 50, at(minute))

    landing, out = f"{tmp_path}/landing", f"{tmp_path}/sessions"
    files = [[reading(0, 0), reading(1, 10), reading(2, 60)], [reading(3, 200), reading(4, 0, "BK2")], [reading(5, 35)]]
    for i, rows in enumerate(files):
        land(spark, landing, f"f{i}", rows, jobs.TELEMETRY_SCHEMA, 10 * i)
        jobs.session_stream(spark, landing, out, f"{tmp_path}/ckpt", 1800, max_files=1)
        got = sorted((r.bike_id, r.session_start, r.session_end, r.readings) for r in jobs.sessions(spark, out, 1800).collect())
        if i == 0:
            assert got == [("BK1", at(0), at(10), 2), ("BK1", at(60), at(60), 1)]
    assert got == [("BK1", at(0), at(60), 4), ("BK1", at(200), at(200), 1), ("BK2", at(0), at(0), 1)]


def test_seen_messages_are_kept_as_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "OFFSET_BLOCK", 100)
    batches = [range(0, 50), range(40, 90), [95, 95, 30, 130], range(80, 140)]
    for i, offsets in enumerate(batches):
        land(spark, f"{tmp_path}/landing", f"f{i}", [(p, o, T0, "f", "x") for p in (0, 1) for o in offsets], jobs.MESSAGE_SCHEMA, 10 * i)
    checkpoint = f"{tmp_path}/ckpt"
    jobs.route_stream(spark, f"{tmp_path}/landing", {"all": f"{tmp_path}/all"}, checkpoint, lambda b: b.withColumn("sink", F.lit("all")), max_files=1)
    got = sorted((r.partition_id, r.offset) for r in spark.read.parquet(f"{tmp_path}/all").collect())
    assert got == [(p, o) for p in (0, 1) for o in range(140)]
    ranges = sorted((r["partition_id"], r["first"], r["last"]) for r in jobs._seen_offsets(spark, f"{checkpoint}-seen").read().collect())
    assert ranges == [(p, a, b) for p in (0, 1) for a, b in ((0, 99), (100, 139))]


def test_failed_write_of_derived_rows_is_repeated(spark, tmp_path, monkeypatch):
    land(spark, f"{tmp_path}/landing", "f", [(0, 1, T0, "f", "x")], jobs.MESSAGE_SCHEMA, 0)
    args = (f"{tmp_path}/raw", f"{tmp_path}/derived", f"{tmp_path}/failures", f"{tmp_path}/ckpt", lambda b: b.select("offset"), "offset BIGINT")
    write = jobs.write_batch

    def full_disk(rows, root, batch_id):
        if root.endswith("derived"):
            raise OSError("no space left")
        write(rows, root, batch_id)

    monkeypatch.setattr(jobs, "write_batch", full_disk)
    with pytest.raises(Exception, match="no space left"):
        jobs.update_policy_stream(spark, f"{tmp_path}/landing", *args, transactional=False)
    monkeypatch.setattr(jobs, "write_batch", write)
    jobs.update_policy_stream(spark, f"{tmp_path}/landing", *args, transactional=False)
    assert [r.offset for r in spark.read.parquet(f"{tmp_path}/derived").collect()] == [1]
    assert not os.path.exists(f"{tmp_path}/failures")


def test_merged_intervals_merge_further(spark):
    rows = [("a", 0, 5), ("a", 4, 4), ("a", 7, 9), ("a", 20, 21), ("b", 6, 6)]
    parts = [spark.createDataFrame(r, "k STRING, s INT, e INT").withColumn("n", F.lit(1)) for r in (rows[::2], rows[1::2])]
    merge = lambda d: merge_intervals(d, ["k"], "s", "e", F.lit(2), [F.sum("n").alias("n")])
    want = [("a", 0, 9, 3), ("a", 20, 21, 1), ("b", 6, 6, 1)]
    assert sorted(map(tuple, merge(parts[0].union(parts[1])).collect())) == want
    both = merge(parts[0]).select("k", "s", "e", "n").union(merge(parts[1]).select("k", "s", "e", "n"))
    assert sorted(map(tuple, merge(both).collect())) == want


def test_ingest_progress_has_a_row_per_batch(spark, tmp_path):
    files = [[(f"m{i}{n}", at(n), "BK1", 1.0, None, None, "active", 50, at(n + i * n)) for n in range(5)] for i in range(3)]
    for i, rows in enumerate(files):
        land(spark, f"{tmp_path}/landing", f"f{i}", rows, jobs.TELEMETRY_SCHEMA, 10 * i)
    jobs.ingest_telemetry(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/ckpt", max_files=1, progress=f"{tmp_path}/progress")
    got = sorted((r.batch_id, r.deliveries, r.max_lag_s, r.late) for r in spark.read.parquet(f"{tmp_path}/progress").collect())
    assert got == [(0, 5, 0, 0), (1, 5, 240, 0), (2, 5, 480, 2)]
