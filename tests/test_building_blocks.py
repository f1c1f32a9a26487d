"""Smaller building blocks: schema shaping, text decoding, distribution, listings, id loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakekit.functions import dates
from lakekit.operators import layout, loads
from lakekit.operators.clean import conform, manage_fields
from lakekit.plans import runs, sensors
from lakekit.sources import tables
from lakekit.sources.json_mapping import Position, map_csv
from lakekit.sources.versioned import VersionedTable
from lakekit.streaming import jobs


def test_conform_and_manage_fields(spark):
    df = tables.inline(spark, [("1", "x", "2.5")], "id STRING, name STRING, amount STRING")
    out = conform(df, "id INT, amount DOUBLE, currency STRING, note STRING", {"currency": "BRL"})
    assert out.collect() == [(1, 2.5, "BRL", None)]
    assert out.dtypes == [("id", "int"), ("amount", "double"), ("currency", "string"), ("note", "string")]
    shaped = manage_fields(df, add={"n": F.length("name")}, remove=["amount"], rename={"name": "label"})
    assert shaped.columns == ["id", "label", "n"]


def test_parse_struct_and_decode(spark):
    df = tables.inline(spark, [(1, '{"a": 1, "b": "x"}'), (2, "not json")], "k INT, body STRING")
    out = tables.parse_struct(df, "body", "a INT, b STRING", keep=["k"]).collect()
    assert out == [(1, 1, "x"), (2, None, None)]
    cut = tables.inline(spark, [('{"a": 1, "p": {"b": "x", "c',)], "body STRING")  # cut off on purpose
    assert jobs.decode(cut, "body", "a INT, p STRUCT<b: STRING>", fields={"a": "a", "b": "p.b"}).collect() == [(None, None)]
    decoded = jobs.decode(df.withColumn("body", F.col("body").cast("binary")), "body", "a INT, b STRING", ["k"])
    assert decoded.collect() == [(1, 1, "x"), (2, None, None)]


def test_dates_between_and_spans(spark):
    df = tables.inline(spark, [(dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 3, 1, 0))], "a TIMESTAMP, b TIMESTAMP")
    r = df.select(dates.days_between("a", "b").alias("d"), dates.add_span("a", 300).alias("s")).first()
    assert r.d == 2 and r.s == dt.datetime(2024, 1, 1, 23, 5)


def test_distribute_and_cached(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 3)
    assert layout.distribute(df, 4).rdd.getNumPartitions() == 4
    assert layout.distribute(df, 5, ["k"], salt=4).count() == 1000
    assert layout.distribute(df, 2, shrink=True).rdd.getNumPartitions() == 2
    with layout.cached(df) as d:
        assert d.count() == 1000 and d.is_cached
    assert not df.is_cached


def test_file_report_and_stale_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).repartition(4).write.parquet(path)
    report = layout.file_report(spark.read.parquet(path), ["id"])
    rows = report.collect()
    assert len(rows) == 4 and sum(r.rows for r in rows) == 100 and rows[0].small_files
    day = lambda d: dt.datetime(2025, 1, d)
    listing = tables.list_files(spark, path).filter(F.col("path").endswith(".parquet")).select(
        "path", F.col("length").alias("size_bytes"), F.lit(day(1)).alias("modified_at")
    )
    live, removed, lately, _ = sorted(r.path for r in listing.collect())
    log = spark.createDataFrame(
        [(1, day(1), "add", live), (2, day(2), "remove", live), (3, day(3), "add", live), (1, day(1), "add", removed),
         (2, day(2), "remove", removed), (4, day(9), "remove", lately), (2, day(2), "remove", "gone")],
        "version INT, committed_at TIMESTAMP, action STRING, path STRING",
    )
    stale = {r.path: r.removed_at for r in layout.stale_files(listing, log, "2025-01-10 00:00:00", hours=48).collect()}
    assert len(stale) == 2 and stale.pop(removed) == day(2) and list(stale.values()) == [None]
    assert layout.stale_files(listing, log, "2000-01-01 00:00:00").count() == 0
    assert len(tables.list_files(spark, path).filter(F.col("path").endswith(".parquet")).collect()) == 4


def test_incremental_id_load_sees_inserts(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(0, 50).withColumn("v", F.lit("a")).write.parquet(src)
    args = dict(source=src, target=str(tmp_path / "t"), control=str(tmp_path / "c"), table_name="ids", keys=["id"], id_col="id")
    loads.incremental_id_load(spark, **args)
    spark.range(50, 80).withColumn("v", F.lit("b")).write.mode("append").parquet(src)
    loads.incremental_id_load(spark, **args)
    assert loads.incremental_id_load(spark, **args)["rows"] == 0
    assert VersionedTable(spark, args["target"]).read().count() == 80


def test_session_stream_and_update_mode(spark, tmp_path):
    landing = str(tmp_path / "in")
    t0 = dt.datetime(2025, 1, 1)
    rows = [(f"m{i}", t0 + dt.timedelta(minutes=m), "b1", 10.0, None, None, "active", 1, t0 + dt.timedelta(minutes=m))
            for i, m in enumerate([0, 10, 20, 60, 65, 200])]
    spark.createDataFrame(rows, jobs.TELEMETRY_SCHEMA).write.parquet(landing)
    stream = jobs.file_stream(spark, landing, jobs.TELEMETRY_SCHEMA)
    sessions = jobs.session_stats_stream(stream, "bike_id", "event_ts", "30 minutes", "0 seconds")
    q = sessions.writeStream.format("memory").queryName("sessions_t").outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.session_start, r.readings) for r in spark.sql("select * from sessions_t").collect())
    assert got[:2] == [(t0, 3), (t0 + dt.timedelta(minutes=60), 2)]
    counts = jobs.file_stream(spark, landing, jobs.TELEMETRY_SCHEMA).groupBy("bike_id").count()
    jobs.write_aggregate(counts, str(tmp_path / "agg"), str(tmp_path / "ck"), mode="complete")
    assert spark.read.parquet(str(tmp_path / "agg")).collect()[0]["count"] == 6


def test_enrich_stream_keeps_unknown_keys(spark, tmp_path):
    landing = str(tmp_path / "in")
    t0 = dt.datetime(2025, 1, 1)
    spark.createDataFrame([("m1", t0, "b1", 1.0, None, None, "a", 1, t0), ("m2", t0, "zz", 1.0, None, None, "a", 1, t0)],
                          jobs.TELEMETRY_SCHEMA).write.parquet(landing)
    dim = tables.inline(spark, [("b1", "Road")], "bike_id STRING, model STRING")
    out = jobs.enrich_stream(jobs.file_stream(spark, landing, jobs.TELEMETRY_SCHEMA), dim, "bike_id")
    q = out.writeStream.format("memory").queryName("enrich_t").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted((r.bike_id, r.model) for r in spark.sql("select * from enrich_t").collect()) == [("b1", "Road"), ("zz", None)]


def test_versioned_table_readers_see_committed_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    assert not table.exists()
    table.commit(spark.range(3), "first")
    table.commit(spark.range(5), "second")
    assert table.read().count() == 5 and table.read(1).count() == 3
    assert VersionedTable(spark, str(tmp_path / "v")).current_version() == 2
    assert os.path.isdir(table.version_path(1))


def test_sources_round_trip(spark, tmp_path):
    df = tables.inline(
        spark,
        [(1, 'a, "quoted"', dt.datetime(2025, 1, 1, 0, 0, 0, 123456)), (2, "", None), (3, None, dt.datetime(2025, 1, 2))],
        "id BIGINT, s STRING, ts TIMESTAMP",
    )
    root = str(tmp_path)
    df.write.option("header", "true").option("timestampFormat", tables.TEXT_TIMESTAMP_FORMAT).option(
        "nullValue", tables.CSV_NULL
    ).option("escape", '"').csv(f"{root}/csv")
    df.write.option("timestampFormat", tables.TEXT_TIMESTAMP_FORMAT).json(f"{root}/json")
    for fmt in ("csv", "json"):
        back = tables.read_files(spark, f"{root}/{fmt}", fmt, df.schema, keep_file_name=True)
        assert sorted(back.drop("file_name").collect(), key=str) == sorted(df.collect(), key=str)
        assert back.filter(F.col("file_name").endswith(fmt)).count() == 3
    staged = tables.stage(df, f"{root}/staged")
    assert sorted(staged.collect(), key=str) == sorted(df.collect(), key=str)
    linked = tables.link_external(spark, "linked_rows", f"{root}/staged")
    assert spark.sql("SELECT count(*) FROM linked_rows").first()[0] == linked.count() == 3
    made = tables.create_table_as(df.filter("id > 1"), "made_rows", f"{root}/made")
    assert made.count() == 2
    ids = tables.range_table(spark, 5, {"twice": "id * 2", "even": F.col("id") % 2 == 0})
    assert [r.twice for r in ids.collect()] == [0, 2, 4, 6, 8]
    listing = tables.list_files(spark, f"{root}/staged").filter(F.col("path").endswith(".parquet"))
    assert listing.count() >= 1 and listing.agg(F.sum("length")).first()[0] > 0


def test_null_helpers(spark):
    from lakekit.operators.clean import fill, replace_values, require

    df = tables.inline(spark, [(1, None, "SP"), (2, "x", None), (3, "y", "rj")], "id INT, a STRING, st STRING")
    assert [r.a for r in fill(df, {"a": "-"}).orderBy("id").collect()] == ["-", "x", "y"]
    assert [r.id for r in require(df, ["a", "st"]).collect()] == [3]
    replaced = df.select("id", replace_values("st", {None: "NA", "rj": "RJ"}).alias("st")).orderBy("id").collect()
    assert [r.st for r in replaced] == ["SP", "NA", "RJ"]


def test_delimited_records_map_by_position(spark):
    # Made-up records, some of them damaged on purpose.
    records = ['a,"b,""c""\nd",,"",5', "a", "", '"open', 'a"b,c', "1,,3,4,x", '"' + 'q""' * 100_000 + '"']
    df = tables.inline(spark, [(i, r) for i, r in enumerate(records)], "i INT, r STRING")
    mapping = [Position("a", 0, "string"), Position("b", 1, "string"), Position("d", 3, "string"), Position("n", 4, "int")]
    got = {r.i: r[2:] for r in map_csv(df, "r", mapping).collect()}
    assert got[0] == ("a", 'b,"c"\nd', "", 5, None)
    assert got[1] == ("a", None, None, None, None) and got[2] == (None,) * 5
    assert got[3][-1] == got[4][-1] == "malformed record"
    assert got[5] == ("1", None, "4", None, "cannot convert field 4 to int")
    assert got[6] == ('q"' * 100_000, None, None, None, None)
    piped = tables.inline(spark, [('1|"x|y"',)], "r STRING")
    assert map_csv(piped, "r", mapping[:2], sep="|").first()[1:3] == ("1", "x|y")


def test_run_export_keeps_rejected_records(spark, tmp_path):
    source = str(tmp_path / "export")
    # Made-up export lines; the second has a time that is none.
    tables.inline(spark, [('"r1",,,"load",,,"Failed","2025-01-01T00:00:00Z"',), ('"r2",,,"load",,,"Failed","soon"',)], "v STRING").write.text(source)
    out = runs.ingest_run_export(spark, source, str(tmp_path / "runs"), str(tmp_path / "rejects"))
    assert [(r.run_id, r.started, r.error_message) for r in out.collect()] == [("r1", dt.datetime(2025, 1, 1), None)]
    bad = spark.read.parquet(str(tmp_path / "rejects")).first()
    assert "soon" in bad.raw_text and bad.reject_reason == "cannot convert field 7 to timestamp"


def test_replayed_rejects_leave_the_quarantine_once(spark, tmp_path):
    # Made-up messages: one fine, two that the mended rules understand, two that stay rejected.
    bodies = ['{"id": 1}', '{"id": 2, "payload": {"temp": "n/a"}}', '{"id": 3, "ts": "28/02/2025 10:30"}', '{"id": 4, "ts": "30/02/2025 10:30"}', "{"]
    rows = [(0, i, dt.datetime(2025, 1, 1), "f", b) for i, b in enumerate(bodies)]
    source, target, rejects, replayed = (str(tmp_path / n) for n in ("in", "readings", "rejects", "replayed"))
    spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).write.parquet(source)
    sensors.ingest_json(spark, source, target, rejects)
    assert sensors.open_rejects(spark, rejects, replayed).count() == 4
    assert sensors.replay_rejects(spark, rejects, replayed) == 2 and sensors.replay_rejects(spark, rejects, replayed) == 0
    got = {r.offset: (r.device_id, r.reading_ts, r.replayed) for r in sensors.replayed_readings(spark, target, replayed).collect()}
    assert got == {0: (1, None, False), 1: (2, None, True), 2: (3, dt.datetime(2025, 2, 28, 10, 30), True)}
    left = sensors.open_rejects(spark, rejects, replayed).collect()
    assert {r.offset for r in left} == {3, 4} and all(r.reason and r.raw_body for r in left)
