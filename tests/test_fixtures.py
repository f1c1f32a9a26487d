"""Worked examples: inputs and stated or derived results of the documented scenarios.

The people, e-mail addresses, card and phone numbers and orders below are made up for
the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakekit.functions import dates, text
from lakekit.operators import cdc
from lakekit.operators.clean import exact_duplicates
from lakekit.plans.sales import medallion
from lakekit.sources.json_mapping import Mapping, map_json, split_rejects
from lakekit.sources.versioned import VersionedTable

RAW_SALES = [
    (1, "2025-10-01", 101, 1, 150.00, None),
    (2, "2025-10-01", 102, 2, 25.50, "SP"),
    (3, "2025-10-02", 101, 1, 150.00, "RJ"),
    (4, "2025-10-02", 103, 3, 99.99, "MG"),
    (5, "2025-10-03", 102, 2, 25.50, "SP"),
    (6, "2025-10-03", 101, 5, None, "RJ"),
    (7, "2025-10-03", 104, 1, 75.00, "BA"),
    (2, "2025-10-01", 102, 2, 25.50, "SP"),
]
RAW_SCHEMA = "sale_id BIGINT, sale_date STRING, customer_id BIGINT, product_id BIGINT, amount DOUBLE, state STRING"


def test_medallion_imputes_before_dedup(spark, tmp_path):
    src = str(tmp_path / "raw")
    spark.createDataFrame(RAW_SALES, RAW_SCHEMA).write.parquet(src)
    gold = medallion(spark, src, str(tmp_path / "silver"), str(tmp_path / "gold"))
    silver = VersionedTable(spark, str(tmp_path / "silver")).read()
    assert silver.count() == 7
    assert silver.filter("sale_id = 6").first().amount == pytest.approx(551.49 / 7)
    got = {(r.customer_id, r.state): (r.total_sales, round(r.avg_amount, 6)) for r in gold.collect()}
    assert got == {
        (101, None): (1, 150.0),
        (101, "RJ"): (2, round((150.0 + 551.49 / 7) / 2, 6)),
        (102, "SP"): (2, 25.5),
        (103, "MG"): (1, 99.99),
        (104, "BA"): (1, 75.0),
    }
    assert silver.filter("sale_id = 1").select("year", "month", "day").first() == (2025, 10, 1)


def test_exact_duplicates_keep_one_copy(spark):
    rows = [(1, dt.date(2025, 1, 10), 100.00), (1, dt.date(2025, 1, 10), 100.00), (2, dt.date(2025, 1, 11), 250.50)]
    df = spark.createDataFrame(rows, "id INT, day DATE, amount DOUBLE")
    assert df.distinct().count() == 2
    dup = exact_duplicates(df).collect()
    assert [(r.id, r.copies) for r in dup] == [(1, 2)]


FEED_SCHEMA = "CustomerID INT, Name STRING, Status STRING, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP"


def test_change_feed_final_state_in_one_batch(spark):
    t = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame(
        [
            (1, "Alice", "Active", "insert", 0, t),
            (2, "Bob", "Active", "insert", 0, t),
            (2, "Bob", "Active", "update_preimage", 1, t),
            (2, "Bob", "Inactive", "update_postimage", 1, t),
            (1, "Alice", "Active", "delete", 2, t),
            (3, "Charlie", "Active", "insert", 3, t),
        ],
        FEED_SCHEMA,
    )
    state = cdc.apply_feed(feed, ["CustomerID"], ["Name", "Status"])
    assert sorted((r.CustomerID, r.Name, r.Status) for r in state.collect()) == [(2, "Bob", "Inactive"), (3, "Charlie", "Active")]


def test_captured_changes_applied_to_before_give_after(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "k INT, v STRING, w STRING")
    after = spark.createDataFrame([(2, "b", None), (3, "c", "y"), (4, "d", "")], "k INT, v STRING, w STRING")
    changes = cdc.capture_changes(before, after, ["k"], ["v", "w"], F.lit(1), F.current_timestamp())
    seed = before.withColumn("_change_type", F.lit("insert")).withColumn("_commit_version", F.lit(0).cast("bigint"))
    rebuilt = cdc.apply_feed(seed.unionByName(changes.drop("_commit_timestamp")), ["k"], ["v", "w"]).drop("version")
    assert sorted(rebuilt.collect()) == sorted(after.collect())
    kinds = sorted((r.k, r._change_type) for r in changes.collect())
    assert kinds == [(1, "delete"), (2, "update_postimage"), (2, "update_preimage"), (4, "insert")]


ORDERS = [(1, "Laptop", "North", 1000.00), (2, "Mouse", "South", 20.00), (3, "Keyboard", "North", 50.00)]


def test_json_mapping(spark):
    # Made-up sensor messages, some deliberately malformed (wrong case, text, broken JSON).
    bodies = [
        '{"id": 1, "ts": "2024-01-01T12:00:00Z", "payload": {"temp": 22.5, "loc": "RoomA"}}',
        '{"id": 2, "ts": "2024-01-01T12:01:00Z", "payload": {"temp": 23.0, "loc": "RoomB"}}',
        '{"ID": 3, "ts": 1704110400, "Payload": {"temp": 1}}',
        '{"id": "abc", "ts": "2024-01-01T12:02:00Z"}',
        '{"id": 5, "ts": "01/01/2024 12:03"}',
        '{"id": 6.5}',
        '{"id": 7, "payload": {"temp": "n/a"}}',
        '{"id": 8, "payload": {"temp": null}}',
        "[1, 2]",
        "",
        None,
        '{"id": 9, "ts": "2024-01-01T12:00:00Z", "payload": {"temp": 2',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n INT, body STRING")
    mapping = [
        Mapping("DeviceID", "$.id", "int"),
        Mapping("Timestamp", "$.ts", "timestamp"),
        Mapping("Temperature", "$.payload.temp", "double"),
        Mapping("Location", "$.payload.loc", "string"),
    ]
    good, bad = split_rejects(map_json(df, "body", mapping), ["n", "DeviceID", "Timestamp", "Temperature", "Location"], ["n"])
    got = {r.n: tuple(r)[1:] for r in good.collect()}
    assert got[0] == (1, dt.datetime(2024, 1, 1, 12, 0), 22.5, "RoomA")
    assert got[1] == (2, dt.datetime(2024, 1, 1, 12, 1), 23.0, "RoomB")
    assert got[2] == (None, dt.datetime(2024, 1, 1, 12, 0), None, None)
    assert got[7] == (8, None, None, None)
    assert sorted(r.n for r in bad.collect()) == [3, 4, 5, 6, 8, 9, 10, 11]


def test_window_assignment(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 7),)], "ts TIMESTAMP")
    tumbling = df.select(dates.window_starts("ts", 300)).first()[0]
    hopping = df.select(dates.window_starts("ts", 600, 300)).first()[0]
    assert tumbling == [dt.datetime(2024, 1, 1, 10, 5)]
    assert sorted(hopping) == [dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 5)]


def test_scalar_functions(spark):
    now = dt.datetime(2024, 1, 15, 10, 30)
    df = spark.createDataFrame([(now, "hello", " hello ", "a,b,c", "a.b")], "now TIMESTAMP, s STRING, p STRING, c STRING, d STRING")
    r = df.select(
        dates.day_of_week0("now").alias("dow"),
        F.dayofmonth("now").alias("dom"),
        text.substring0("s", 0, 2).alias("sub"),
        text.replace_literal("s", "l", "L").alias("rep"),
        text.clean_ws("p").alias("trim"),
        text.split_literal("c", ",").alias("parts"),
        text.split_literal("d", ".").alias("dots"),
        dates.format_ts("now", "yyyyMMdd_HHmmss").alias("stamp"),
        dates.month_start("now").alias("ms"),
        dates.previous_month_end("now").alias("pme"),
    ).first()
    assert (r.dow, r.dom, r.sub, r.rep, r.trim, r.parts, r.dots) == (1, 15, "he", "heLLo", "hello", ["a", "b", "c"], ["a", "b"])
    assert (r.stamp, r.ms, r.pme) == ("20240115_103000", dt.date(2024, 1, 1), dt.date(2023, 12, 31))


def test_text_predicates(spark):
    df = spark.createDataFrame(
        [("Timeout expired",), ("no-timeouts here",), ("a TIMEOUT.",), (None,), ("stage 12 heap",)], "t STRING"
    )
    got = df.select(
        text.has_term("t", "timeout").alias("h"), text.contains_ci("t", "HEAP").alias("c"), text.matches("t", "stage [0-9]+").alias("m")
    ).collect()
    assert [r.h for r in got] == [True, False, True, False, False]
    assert [r.c for r in got] == [False, False, False, False, True]
    assert [r.m for r in got] == [False, False, False, False, True]


def test_odd_tables_are_readable(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert spark.read.parquet(os.path.join(base, "sale_records.parquet")).count() > 0
