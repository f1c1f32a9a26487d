"""Sensor messages from a broker: JSON mapping, alerts, anomalies, latest readings and
maintained hourly aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.dates import day_of, hour_start, time_bin
from lakekit.operators import mv
from lakekit.operators.clean import latest_per_key
from lakekit.session import use_utc, work_dir
from lakekit.sources.json_mapping import Mapping, map_json, split_rejects
from lakekit.sources.tables import read_table
from lakekit.sources.versioned import VersionedTable

# The message mapping: target column, JSON path (case-sensitive), type.
SENSOR_MAPPING = [
    Mapping("device_id", "$.id", "int"),
    Mapping("reading_ts", "$.ts", "timestamp"),
    Mapping("temperature", "$.payload.temp", "double"),
    Mapping("humidity", "$.payload.hum", "double"),
    Mapping("location", "$.payload.loc", "string"),
    Mapping("status", "$.status", "string"),
]
# The mended mapping for replays: 'n/a' measurements and day-first times are understood too.
MENDED_MAPPING = [
    replace(m, null_texts=("n/a",) if m.type == "double" else (), time_format="dd/MM/yyyy HH:mm" if m.type == "timestamp" else None)
    for m in SENSOR_MAPPING
]
MESSAGE_KEY = ["partition_id", "offset"]
ENVELOPE = ["partition_id", "offset", "enqueued_at", "landing_file"]
READING_COLUMNS = ENVELOPE + [m.column for m in SENSOR_MAPPING]
REJECT_COLUMNS = ["partition_id", "offset", "enqueued_at", "landing_file", "body"]
READINGS_TABLE = "device_readings"
ALERT_THRESHOLD = 1
ANOMALY_BASELINE = 70.0
ANOMALY_SIGMAS = 3.0
MV_CREATED = "2025-02-15 00:00:00"
MV_SPLIT = "2025-03-01 00:00:00"


def messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "device_messages")


def parse_messages(raw: DataFrame) -> DataFrame:
    """Mapped messages, one per (partition_id, offset), with ``reject_reason``."""
    return map_json(raw.dropDuplicates(MESSAGE_KEY), "body", SENSOR_MAPPING)


def accepted_readings(raw: DataFrame) -> DataFrame:
    good, _ = split_rejects(parse_messages(raw), READING_COLUMNS, REJECT_COLUMNS)
    return good


def ingest_json(spark: SparkSession, source: str, target: str, rejects: str, table: str = READINGS_TABLE) -> dict:
    """Entry point: map raw messages into typed readings and quarantine the rest.

    Each message is accepted or rejected exactly once (redeliveries are dropped first).
    Rejects keep enqueued_at, landing_file, the target table name, the reason and the
    raw body.
    """
    use_utc(spark)
    parsed = parse_messages(spark.read.parquet(source)).checkpoint()
    good, bad = split_rejects(parsed, READING_COLUMNS, REJECT_COLUMNS)
    good.write.mode("errorifexists").parquet(target)
    bad.withColumn("table", F.lit(table)).select(
        "enqueued_at", "landing_file", "table", F.col("reject_reason").alias("reason"),
        F.col("body").alias("raw_body"), "partition_id", "offset",
    ).write.mode("errorifexists").parquet(rejects)
    return {"accepted": spark.read.parquet(target).count(), "rejected": spark.read.parquet(rejects).count()}


def sensor_json_ingest(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "sensor-ingest")
    ingest_json(spark, f"{base.rstrip('/')}/device_messages.parquet", f"{root}/readings", f"{root}/rejects")
    return spark.read.parquet(f"{root}/readings")


def replay_rejects(spark: SparkSession, rejects: str, replayed: str, mapping: Sequence[Mapping] = MENDED_MAPPING) -> int:
    """Entry point: convert quarantined messages again; returns how many now succeed.

    They are committed to the ``replayed`` table in one step. Readers take a message as a
    reading or as a reject by whether it is there (``replayed_readings``, ``open_rejects``),
    so it is in exactly one of the two whenever a run fails, and a second replay finds only
    what is still open.
    """
    table = VersionedTable(spark, replayed)
    waiting = open_rejects(spark, rejects, replayed).withColumnRenamed("raw_body", "body")
    good, _ = split_rejects(map_json(waiting, "body", mapping), READING_COLUMNS, REJECT_COLUMNS)
    good = good.checkpoint()
    found = good.count()
    if found or not table.exists():
        table.commit(table.read().unionByName(good) if table.exists() else good, "replay of rejects")
    return found


def replayed_readings(spark: SparkSession, target: str, replayed: str) -> DataFrame:
    """All readings, each with whether it came out of the quarantine."""
    first = spark.read.parquet(target).withColumn("replayed", F.lit(False))
    return first.unionByName(VersionedTable(spark, replayed).read().withColumn("replayed", F.lit(True)))


def open_rejects(spark: SparkSession, rejects: str, replayed: str) -> DataFrame:
    """The quarantine: rejected messages, with raw body and reason, that no replay mended."""
    quarantine = spark.read.parquet(rejects)
    table = VersionedTable(spark, replayed)
    return quarantine.join(table.read().select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti") if table.exists() else quarantine


def sensor_reject_replay(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "reject-replay")
    target, rejects, replayed = f"{root}/readings", f"{root}/rejects", f"{root}/replayed"
    ingest_json(spark, f"{base.rstrip('/')}/device_messages.parquet", target, rejects)
    replay_rejects(spark, rejects, replayed)
    return replayed_readings(spark, target, replayed).select(*MESSAGE_KEY, *[m.column for m in SENSOR_MAPPING], "replayed")


def readings(spark: SparkSession, base: str) -> DataFrame:
    return accepted_readings(messages(spark, base))


def error_alerts(r: DataFrame, threshold: int = ALERT_THRESHOLD, window_seconds: int = 300) -> DataFrame:
    errors = r.filter(F.col("reading_ts").isNotNull() & (F.col("status") == "ERROR"))
    return (
        errors.groupBy(time_bin("reading_ts", window_seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("device_id").alias("devices"))
        .filter(F.col("errors") > threshold)
    )


def sensor_error_alerts(spark: SparkSession, base: str) -> DataFrame:
    return error_alerts(readings(spark, base))


def sensor_latest_per_device(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base).filter(F.col("device_id").isNotNull() & F.col("reading_ts").isNotNull())
    return latest_per_key(r, ["device_id"], ["reading_ts", "enqueued_at", "partition_id", "offset"]).select(
        "device_id", "reading_ts", "temperature", "humidity", "location", "status", "partition_id", "offset"
    )


def temp_anomaly(r: DataFrame, baseline: float = ANOMALY_BASELINE, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Device-days whose mean temperature is more than ``sigmas`` deviations off ``baseline``."""
    per_day = r.groupBy("device_id", day_of("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temp"),
        F.stddev_samp("temperature").alias("stdev_temp"),
    )
    flagged = (F.col("readings") > 1) & (
        F.abs(F.col("avg_temp") - F.lit(baseline)) > F.lit(sigmas) * F.col("stdev_temp")
    )
    return per_day.filter(flagged)


def with_temperature(r: DataFrame) -> DataFrame:
    return r.filter(F.col("reading_ts").isNotNull() & F.col("temperature").isNotNull())


def sensor_temp_anomaly(spark: SparkSession, base: str) -> DataFrame:
    return temp_anomaly(with_temperature(readings(spark, base)))


def policy_partials(r: DataFrame, bin_seconds: int = 300) -> DataFrame:
    """Per ingest batch (landing file), device and 5-minute bin: appended partial rows."""
    keys = ["landing_file", "device_id", time_bin("reading_ts", bin_seconds).alias("bin_start")]
    return mv.partials(with_temperature(r), keys, "temperature").select(
        "landing_file", "device_id", "bin_start", "readings",
        F.col("total").alias("temp_sum"), F.col("min_value").alias("temp_min"), F.col("max_value").alias("temp_max"),
    )


def sensor_policy_partials(spark: SparkSession, base: str) -> DataFrame:
    return policy_partials(readings(spark, base))


HOURLY_KEYS = ["device_id", "location", "hour_start"]


def hourly_rows(r: DataFrame) -> DataFrame:
    return with_temperature(r).withColumn("hour_start", hour_start("reading_ts"))


def hourly_aggregate(spark: SparkSession, root: str) -> mv.MaintainedAggregate:
    """The stored hourly temperatures, fed with raw messages landing file by landing file."""
    return mv.MaintainedAggregate(
        spark, root, HOURLY_KEYS, "temperature", "enqueued_at", ["landing_file"], lambda raw: hourly_rows(accepted_readings(raw))
    )


def sensor_hourly_mv(spark: SparkSession, base: str) -> DataFrame:
    raw = messages(spark, base)
    agg = hourly_aggregate(spark, work_dir(spark, "hourly-mv"))
    agg.refresh(raw, upto=MV_SPLIT)
    state = agg.read(raw)
    return mv.finalize(mv.reaggregate(state, ["device_id", "hour_start"]), ["device_id", "hour_start"])


def sensor_mv_backfill(spark: SparkSession, base: str) -> DataFrame:
    rows = hourly_rows(readings(spark, base))
    state = mv.build(rows, ["device_id", "hour_start"], "temperature", since=F.lit(MV_CREATED).cast("timestamp"), position="enqueued_at")
    return mv.finalize(state, ["device_id", "hour_start"])


def sensor_mv_reaggregate(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-location temperatures answered from the stored hourly state."""
    agg = hourly_aggregate(spark, work_dir(spark, "hourly-mv"))
    agg.rebuild(messages(spark, base))
    daily = mv.reaggregate(agg.state(), ["location", F.to_date("hour_start").alias("day")])
    return mv.finalize(daily, ["location", "day"])


def file_manifest(raw: DataFrame) -> DataFrame:
    """Per landing file: deliveries, distinct messages, rejected messages, arrival span."""
    parsed = map_json(raw, "body", SENSOR_MAPPING)
    msg = F.struct(*[F.col(c) for c in MESSAGE_KEY])
    return parsed.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(msg).alias("messages"),
        F.count_distinct(F.when(F.col("reject_reason").isNotNull(), msg)).alias("rejected"),
        F.min("enqueued_at").alias("first_enqueued"),
        F.max("enqueued_at").alias("last_enqueued"),
    )


def sensor_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return file_manifest(messages(spark, base))
