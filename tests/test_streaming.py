"""Streams over several micro-batches and restarts give the batch answer."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakekit.operators import cdc
from lakekit.plans import bikes
from lakekit.streaming import jobs
from lakekit.streaming.runner import read_batches

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def telemetry_rows():
    """Made-up readings: redeliveries, a late reading, a NULL status and speed, one busy bike."""
    rows = []
    n = 0
    for i in range(60):
        bike = "BK0" if i % 3 else f"BK{i % 5}"
        event = _t(i * 2)
        ingest = event + dt.timedelta(seconds=5)
        status = [" Active", "active", "stopped", None][i % 4]
        speed = None if i % 11 == 0 else float(i % 7)
        rows.append((f"m{n:04d}", event, bike, speed, -23.5, -46.6, status, 50, ingest))
        n += 1
        if i % 10 == 0:
            rows.append((f"m{n - 1:04d}", event, bike, speed, -23.5, -46.6, status, 50, ingest + dt.timedelta(minutes=30)))
    rows.append(("late01", _t(3), "BK0", 9.0, None, None, "active", None, _t(16)))
    rows.append(("late02", _t(3), "BK0", 9.0, None, None, "active", None, _t(14)))
    return sorted(rows, key=lambda r: r[-1])


def stage_files(spark, folder, rows, pieces):
    """Write rows as ``pieces`` files whose modification times follow arrival order."""
    df = spark.createDataFrame(rows, jobs.TELEMETRY_SCHEMA)
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(path)
        stamp = 1_700_000_000 + i * 10
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_ingest_over_batches_and_restart_equals_batch_readings(spark, work):
    rows = telemetry_rows()
    landing, target, ckpt = f"{work}/landing", f"{work}/readings", f"{work}/ckpt"
    first, rest = rows[: len(rows) // 2], rows[len(rows) // 2:]
    stage_files(spark, f"{landing}/a", first, 3)
    jobs.ingest_telemetry(spark, landing, target, ckpt, max_files=1)
    stage_files(spark, f"{landing}/b", rest, 3)
    jobs.ingest_telemetry(spark, landing, target, ckpt, max_files=1)
    jobs.ingest_telemetry(spark, landing, target, ckpt, max_files=1)
    got = jobs.read_table_batches(spark, target)
    expected = bikes.readings(spark.createDataFrame(rows, jobs.TELEMETRY_SCHEMA)).withColumn(
        "status", F.lower(F.trim("status"))
    )
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert read_batches(spark, target).select("batch_id").distinct().count() >= 4


def test_windowed_stream_equals_batch_windows(spark, work):
    rows = telemetry_rows()
    landing = f"{work}/landing"
    stage_files(spark, landing, rows, 5)
    readings = f"{work}/readings"
    jobs.ingest_telemetry(spark, landing, readings, f"{work}/c1", max_files=1)
    for size, slide in ((300, 300), (600, 300)):
        out = f"{work}/w{size}"
        jobs.windowed_stats_stream(spark, readings, out, f"{work}/c{size}", size, slide, 600, max_files=1)
        got = jobs.windowed_stats(spark, out)
        batch = bikes.readings(spark.createDataFrame(rows, jobs.TELEMETRY_SCHEMA))
        want = bikes.tumbling_stats(batch) if size == slide else bikes.hopping_stats(batch)
        cols = ["bike_id", "window_start", "window_end", "readings", "avg_speed"]
        assert _rounded(got, cols) == _rounded(want, cols)
        late = [r for r in got.collect() if r.bike_id == "BK0" and r.window_start == _t(0)]
        assert late, "the on-time late reading is counted"
    assert read_batches(spark, f"{work}/w300/lists").select("batch_id").distinct().count() > 1


def _rounded(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_latest_position_never_goes_back(spark, work):
    rows = telemetry_rows()
    landing = f"{work}/landing"
    stage_files(spark, landing, list(reversed(rows)), 4)
    jobs.upsert_latest_stream(
        spark, landing, f"{work}/pos", f"{work}/ckpt", jobs.TELEMETRY_SCHEMA, "bike_id",
        ["event_ts", "msg_id"], bikes.POSITION_COLUMNS, max_files=1,
    )
    got = jobs.upserted(spark, f"{work}/pos", "bike_id", ["event_ts", "msg_id"], bikes.POSITION_COLUMNS)
    want = bikes.latest_position(spark.createDataFrame(rows, jobs.TELEMETRY_SCHEMA))
    assert sorted(got.collect()) == sorted(want.collect())


def feed_rows():
    """A small change feed with a delete, a re-read and a re-insert (made up)."""
    ts = _t
    return [
        (1, "Alice", "Active", None, None, "insert", 0, ts(0)),
        (2, "Bob", "Active", None, None, "insert", 0, ts(0)),
        (2, "Bob", "Active", None, None, "update_preimage", 1, ts(1)),
        (2, "Bob", "Inactive", None, None, "update_postimage", 1, ts(1)),
        (1, "Alice", "Active", None, None, "delete", 2, ts(2)),
        (3, "Charlie", "Active", None, None, "insert", 3, ts(3)),
        (3, "Charlie", "Active", None, None, "insert", 3, ts(3)),
        (4, "Dan", "Active", "gold", None, "insert", 3, ts(3)),
        (4, "Dan", "Active", "gold", None, "delete", 4, ts(4)),
        (4, "Dan", "Back", None, "d@x.example", "insert", 4, ts(4)),
    ]


def test_feed_stream_with_replayed_old_changes_equals_batch_apply(spark, work):
    rows = feed_rows()
    schema = jobs.FEED_SCHEMA
    landing = f"{work}/landing"
    chunks = [rows[:3], rows[3:6], rows[6:], rows[:2]]
    for i, chunk in enumerate(chunks):
        path = f"{landing}/p{i}"
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (1_700_000_000 + i * 10,) * 2)
    values = ["name", "status", "tier", "email"]
    jobs.apply_feed_stream(spark, landing, f"{work}/t", f"{work}/ckpt", "customer_id", values, max_files=1)
    got = jobs.applied_feed(spark, f"{work}/t", "customer_id", values)
    want = cdc.apply_feed(spark.createDataFrame(rows, schema), ["customer_id"], values)
    assert sorted(got.collect()) == sorted(want.collect())
    assert sorted(r.customer_id for r in got.collect()) == [2, 3, 4]


@pytest.mark.parametrize("order", ["arrival", "reversed"])
def test_sliding_stream_equals_batch_trailing_stats(spark, work, order):
    rows = telemetry_rows()
    if order == "reversed":
        rows = rows[::-1]
    landing = f"{work}/landing"
    stage_files(spark, landing, rows, 5)
    out = f"{work}/sliding"
    jobs.sliding_stats_stream(spark, landing, out, f"{work}/ckpt", max_files=1)
    got = jobs.sliding_stats(spark, out)
    want = bikes.sliding_stats(bikes.readings(spark.createDataFrame(rows, jobs.TELEMETRY_SCHEMA)))
    cols = ["msg_id", "readings_10m", "avg_speed_10m"]
    assert _rounded(got, cols) == _rounded(want, cols)
    assert got.count() == got.select("msg_id").distinct().count()


def test_file_manifest_stream_records_each_file_once(spark, work):
    from lakekit.plans import sensors, streams

    # Made-up broker messages; every seventh body is deliberately broken JSON.
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(40):
        at = t0 + dt.timedelta(minutes=3 * i)
        name = f"landing/{(3 * i) // 10:03d}.json"
        body = "{broken" if i % 7 == 0 else f'{{"id": {i % 4}, "ts": "2025-01-01T00:00:00Z", "payload": {{"temp": 20.5}}, "status": "OK"}}'
        rows.append((i % 3, i, at, name, body))
        if i % 5 == 0:
            rows.append((i % 3, i, at, name, body))
    landing = f"{work}/landing"
    chunks = [rows[1:15], rows[30:], rows[15:30] + rows[:1]]  # a message comes hours after its file
    for k, chunk in enumerate(chunks):
        path = f"{landing}/p{k}"
        spark.createDataFrame(chunk, jobs.MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (1_700_000_000 + k * 10,) * 2)
    out = f"{work}/files"
    jobs.file_manifest_stream(spark, landing, out, f"{work}/ckpt", streams.rejected_flag, max_files=1)
    got = jobs.file_manifest(spark, out)
    want = sensors.file_manifest(spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == got.select("landing_file").distinct().count()


def policy_messages(spark, landing):
    """Made-up broker messages in two files: one positive, one negative temperature each."""
    t0 = dt.datetime(2025, 1, 1)
    for k in range(2):
        rows = [
            (0, 2 * k, t0 + dt.timedelta(minutes=k), "f", '{"id": 1, "ts": "2025-01-01T10:00:00Z", "payload": {"temp": 100.5}, "status": "OK"}'),
            (0, 2 * k + 1, t0 + dt.timedelta(minutes=k), "f", '{"id": 2, "ts": "2025-01-01T10:05:00Z", "payload": {"temp": -5.0}, "status": "ERROR"}'),
        ]
        path = f"{landing}/p{k}"
        spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (1_700_000_000 + k * 10,) * 2)


def test_update_policy_options(spark, work):
    from lakekit.plans import streams

    landing = f"{work}/landing"
    policy_messages(spark, landing)
    args = (f"{work}/raw", f"{work}/derived", f"{work}/failures", f"{work}/ckpt")
    jobs.update_policy_stream(spark, landing, *args, streams.positive_readings, streams.POLICY_SCHEMA, max_files=1)
    derived = spark.read.parquet(f"{work}/derived").select("event_id", "value").collect()
    assert sorted(derived) == [("0-0", 100.5), ("0-2", 100.5)]
    assert spark.read.parquet(f"{work}/raw").count() == 4

    def wrong_schema(batch):
        return streams.positive_readings(batch).withColumnRenamed("value", "temperature")

    strict = (f"{work}/raw2", f"{work}/derived2", f"{work}/failures2", f"{work}/ckpt2")
    with pytest.raises(Exception, match="differs"):
        jobs.update_policy_stream(spark, landing, *strict, wrong_schema, streams.POLICY_SCHEMA, max_files=1)
    assert read_batches(spark, f"{work}/raw2") is None

    loose = (f"{work}/raw3", f"{work}/derived3", f"{work}/failures3", f"{work}/ckpt3")
    jobs.update_policy_stream(spark, landing, *loose, wrong_schema, streams.POLICY_SCHEMA, transactional=False, max_files=1)
    assert spark.read.parquet(f"{work}/raw3").count() == 4
    assert spark.read.parquet(f"{work}/failures3").count() == 2

    off = (f"{work}/raw4", f"{work}/derived4", f"{work}/failures4", f"{work}/ckpt4")
    jobs.update_policy_stream(spark, landing, *off, streams.positive_readings, streams.POLICY_SCHEMA, enabled=False, max_files=1)
    assert spark.read.parquet(f"{work}/raw4").count() == 4 and read_batches(spark, f"{work}/derived4") is None

    no_raw = (f"{work}/raw5", f"{work}/derived5", f"{work}/failures5", f"{work}/ckpt5")
    jobs.update_policy_stream(spark, landing, *no_raw, streams.positive_readings, streams.POLICY_SCHEMA, keep_raw=False, max_files=1)
    assert read_batches(spark, f"{work}/raw5") is None and spark.read.parquet(f"{work}/derived5").count() == 2


def test_aggregate_policy_appends_partials_per_batch(spark, work):
    from lakekit.operators import mv
    from lakekit.plans import sensors

    landing = f"{work}/landing"
    policy_messages(spark, landing)
    def partial(batch):
        return sensors.policy_partials(sensors.accepted_readings(batch))

    jobs.aggregate_policy_stream(spark, landing, f"{work}/partials", f"{work}/ckpt", partial, max_files=1)
    partials = spark.read.parquet(f"{work}/partials")
    assert partials.count() == 4
    folded = mv.fold(
        partials.select("device_id", "bin_start", F.col("readings"), F.col("temp_sum").alias("total"),
                        F.col("temp_min").alias("min_value"), F.col("temp_max").alias("max_value")).limit(0),
        partials.select("device_id", "bin_start", "readings", F.col("temp_sum").alias("total"),
                        F.col("temp_min").alias("min_value"), F.col("temp_max").alias("max_value")),
        ["device_id", "bin_start"],
    )
    assert sorted((r.device_id, r.readings) for r in folded.collect()) == [(1, 2), (2, 2)]


def test_failing_row_of_a_loose_policy_does_not_stop_ingestion(spark, work):
    from lakekit.plans import streams

    landing = f"{work}/landing"
    policy_messages(spark, landing)

    def failing(batch):
        return streams.positive_readings(batch).withColumn("value", F.raise_error(F.lit("bad row")).cast("double"))

    args = (f"{work}/raw", f"{work}/derived", f"{work}/failures", f"{work}/ckpt")
    jobs.update_policy_stream(spark, landing, *args, failing, streams.POLICY_SCHEMA, transactional=False, max_files=1)
    assert spark.read.parquet(f"{work}/raw").count() == 4
    assert spark.read.parquet(f"{work}/failures").filter("error like '%bad row%'").count() == 2


def test_late_message_reaches_its_sink(spark, work):
    # Made-up messages: the second file's is ten hours older than the first's, one is sent twice.
    t0 = dt.datetime(2025, 1, 2)
    landing = f"{work}/landing"
    for k, rows in enumerate([[(0, 1, t0, "f", "x"), (0, 2, t0, "f", "x")], [(0, 3, t0 - dt.timedelta(hours=10), "e", "x"), (0, 1, t0, "f", "x")]]):
        spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p{k}")
        for root, _, files in os.walk(f"{landing}/p{k}"):
            for f in files:
                os.utime(os.path.join(root, f), (1_700_000_000 + k * 10,) * 2)
    jobs.route_stream(spark, landing, {"all": f"{work}/all"}, f"{work}/ckpt", lambda b: b.withColumn("sink", F.lit("all")), max_files=1)
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/all").collect()) == [1, 2, 3]


def test_damaged_state_stops_a_stream(spark, work):
    os.makedirs(f"{work}/state/batch_id=0")
    with open(f"{work}/state/batch_id=0/part-0.parquet", "w") as f:
        f.write("deliberately not a Parquet file")
    assert read_batches(spark, f"{work}/none") is None
    with pytest.raises(Exception, match="(?i)parquet|footer|schema"):
        read_batches(spark, f"{work}/state").count()


@pytest.mark.parametrize("name", ["bike_tumbling_stats", "bike_session_stream", "sensor_stream_route", "sales_channel_counts_stream"])
def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path, name):
    from lakekit.plans import streams

    for table in ("bike_telemetry", "device_messages", "sale_records"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")

    def rows(base):
        table = getattr(streams, name)(spark, str(base))
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in table.collect())

    assert rows(tmp_path) == rows(sf001)
