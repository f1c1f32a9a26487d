"""Incidents from a stream equal a walk over each device's readings, whatever order messages come in."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from lakekit.streaming.incidents import incident_stream, incidents
from lakekit.streaming.jobs import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 1, 1, 20, 0)


def walk(readings):
    """One reading after another, as the rules are told."""
    found = []
    for device in {r[0] for r in readings}:
        mine = [r for r in readings if r[0] == device]
        open_one = None
        for ts in sorted({r[1] for r in mine}):
            errors = sum(r[1] == ts and r[2] == "ERROR" for r in mine)
            ok = any(r[1] == ts and r[2] == "OK" for r in mine)
            if errors:
                open_one = open_one or [device, ts, None, 0]
                open_one[3] += errors
            elif ok and open_one:
                found.append((*open_one[:2], ts, open_one[3]))
                open_one = None
        if open_one:
            found.append(tuple(open_one))
    return sorted(found, key=str)


def readings_of(batch):
    parts = F.split("body", ",")
    return batch.select(parts[0].cast("int").alias("device_id"), parts[1].cast("timestamp").alias("reading_ts"), parts[2].alias("status"))


def test_incidents_over_days_with_late_and_repeated_messages(spark, tmp_path):
    rng = random.Random(5)
    # Made-up readings over three days; times repeat, so errors and OKs also coincide.
    readings = [(rng.randrange(3), T0 + dt.timedelta(minutes=30 * rng.randrange(110)), rng.choice(["ERROR", "OK", "OK", "WARN"])) for _ in range(150)]
    messages = [(0, i, T0, "f", f"{d},{ts},{status}") for i, (d, ts, status) in enumerate(readings)]
    rng.shuffle(messages)
    root = str(tmp_path / uuid.uuid4().hex)
    seen = []
    for i in range(3):
        part = messages[i * 50:(i + 1) * 50]
        seen += part
        again = part + seen[:5]  # redelivered
        spark.createDataFrame(again, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{i}")
        incident_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", readings_of)
        got = sorted((tuple(r) for r in incidents(spark, f"{root}/table").collect()), key=str)
        assert got == walk([readings[m[1]] for m in seen])
