"""Streaming jobs over the telemetry, customer feed and sensor tables.

Each job streams the stored table as arriving files into sinks under a fresh work
folder, runs until the available input is consumed, and returns the sink as a batch
DataFrame. The same entry points run on an interval trigger against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.plans import bikes, sensors
from lakekit.plans.customers import FEED_VALUES
from lakekit.session import use_utc, work_dir
from lakekit.sources.json_mapping import map_json
from lakekit.sources.tables import read_table
from lakekit.streaming import incidents, jobs
from lakekit.streaming.runner import read_batches

SERVING_CUTOFF = bikes.SERVING_CUTOFF
POLICY_SCHEMA = "event_id STRING, reading_ts TIMESTAMP, device_id INT, value DOUBLE, status STRING"
ROUTE_SINKS = ["readings", "alerts", "rejects"]


def _source(base: str, name: str) -> str:
    """A table as a stream's source, be it one file or a folder of files. The braces make it
    a pattern, which a stream needs to accept a single file."""
    return f"{base}/{{{name}}}.parquet"


def ingested_readings(spark: SparkSession, base: str, root: str) -> str:
    """Stream the telemetry table into a deduplicated readings table; return its path."""
    use_utc(spark)
    target = f"{root}/readings"
    jobs.ingest_telemetry(spark, _source(base, "bike_telemetry"), target, f"{root}/checkpoints/ingest")
    return target


def bike_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "bike-ingest")
    return jobs.read_table_batches(spark, ingested_readings(spark, base, root))


def bike_ingest_progress(spark: SparkSession, base: str) -> DataFrame:
    """One row per micro-batch of the telemetry ingest: deliveries, greatest lag and late deliveries."""
    use_utc(spark)
    root = work_dir(spark, "ingest-progress")
    jobs.ingest_telemetry(spark, _source(base, "bike_telemetry"), f"{root}/readings", f"{root}/checkpoint", progress=f"{root}/progress")
    return read_batches(spark, f"{root}/progress").select("batch_id", "deliveries", "max_lag_s", "late")


def _windows(spark: SparkSession, base: str, name: str, size_s: int, slide_s: int) -> DataFrame:
    root = work_dir(spark, name)
    readings = ingested_readings(spark, base, root)
    jobs.windowed_stats_stream(spark, readings, f"{root}/{name}", f"{root}/checkpoints/{name}", size_s, slide_s, 600)
    return jobs.windowed_stats(spark, f"{root}/{name}")


def bike_tumbling_stats(spark: SparkSession, base: str) -> DataFrame:
    return _windows(spark, base, "tumbling", 300, 300)


def bike_hopping_stats(spark: SparkSession, base: str) -> DataFrame:
    return _windows(spark, base, "hopping", 600, 300).drop("max_speed")


def bike_sliding_stats(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 10-minute statistics per reading, kept up to date by a stream."""
    use_utc(spark)
    root = work_dir(spark, "sliding")
    jobs.sliding_stats_stream(
        spark, _source(base, "bike_telemetry"), f"{root}/sliding", f"{root}/checkpoints/sliding"
    )
    return jobs.sliding_stats(spark, f"{root}/sliding")


def bike_latest_position(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, "latest-position")
    jobs.upsert_latest_stream(
        spark, _source(base, "bike_telemetry"), f"{root}/positions", f"{root}/checkpoints/positions", jobs.TELEMETRY_SCHEMA,
        "bike_id", ["event_ts", "msg_id"], bikes.POSITION_COLUMNS,
    )
    return jobs.upserted(spark, f"{root}/positions", "bike_id", ["event_ts", "msg_id"], bikes.POSITION_COLUMNS)


def bike_serving_view(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "serving")
    readings = ingested_readings(spark, base, root)
    batch_layer = f"{root}/batch_layer"
    history = bikes.hourly_counts(jobs.read_table_batches(spark, readings))
    history.filter(F.col("hour_start") < F.lit(SERVING_CUTOFF).cast("timestamp")).write.mode("errorifexists").parquet(batch_layer)
    speed_layer = f"{root}/speed_layer"
    jobs.speed_layer_stream(spark, readings, speed_layer, f"{root}/checkpoints/speed", SERVING_CUTOFF)
    return jobs.serving_view(spark, batch_layer, speed_layer, SERVING_CUTOFF)


def customer_feed_stream_apply(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, "feed-apply")
    jobs.apply_feed_stream(
        spark, _source(base, "customer_change_feed"), f"{root}/customers", f"{root}/checkpoints/feed", "customer_id", FEED_VALUES,
    )
    return jobs.applied_feed(spark, f"{root}/customers", "customer_id", FEED_VALUES)


def positive_readings(batch: DataFrame) -> DataFrame:
    """The update policy's function: accepted readings with a temperature above zero."""
    r = sensors.accepted_readings(batch)
    return r.filter(F.col("temperature") > 0).select(
        F.concat_ws("-", F.col("partition_id").cast("string"), F.col("offset").cast("string")).alias("event_id"),
        "reading_ts", "device_id", F.col("temperature").alias("value"), "status",
    )


def sensor_update_policy(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, "update-policy")
    jobs.update_policy_stream(
        spark, _source(base, "device_messages"), f"{root}/raw", f"{root}/derived", f"{root}/failures", f"{root}/checkpoints/policy",
        positive_readings, POLICY_SCHEMA,
    )
    return spark.read.schema(POLICY_SCHEMA).parquet(f"{root}/derived").drop("batch_id")


def classify_messages(batch: DataFrame) -> DataFrame:
    parsed = map_json(batch, "body", sensors.SENSOR_MAPPING)
    sink = (
        F.when(F.col("reject_reason").isNotNull(), F.lit("rejects"))
        .when(F.col("status").isin("WARN", "ERROR"), F.lit("alerts"))
        .otherwise(F.lit("readings"))
    )
    rejected = F.col("reject_reason").isNotNull()
    return parsed.withColumn("sink", sink).select(
        "partition_id", "offset", "sink",
        F.when(~rejected, F.col("device_id")).alias("device_id"),
        F.when(~rejected, F.col("reading_ts")).alias("reading_ts"),
        F.when(~rejected, F.col("temperature")).alias("temperature"),
        "enqueued_at", "landing_file",
        F.when(rejected, F.col("body")).alias("raw_body"),
        F.col("reject_reason").alias("reason"),
    )


def rejected_flag(batch: DataFrame) -> DataFrame:
    """Each delivered message with whether the sensor mapping rejects it."""
    parsed = map_json(batch, "body", sensors.SENSOR_MAPPING)
    return parsed.select(
        "landing_file", "partition_id", "offset", "enqueued_at", F.col("reject_reason").isNotNull().alias("rejected")
    )


def sensor_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Per landing file: deliveries, distinct messages, rejected messages."""
    use_utc(spark)
    root = work_dir(spark, "manifest")
    jobs.file_manifest_stream(
        spark, _source(base, "device_messages"), f"{root}/files", f"{root}/checkpoints/manifest", rejected_flag
    )
    return jobs.file_manifest(spark, f"{root}/files")


def sensor_stream_route(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, "route")
    sinks = {name: f"{root}/{name}" for name in ROUTE_SINKS}
    jobs.route_stream(spark, _source(base, "device_messages"), sinks, f"{root}/checkpoints/route", classify_messages)
    parts = [read_batches(spark, path) for path in sinks.values()]
    out = None
    for p in parts:
        if p is None:
            continue
        p = p.select("partition_id", "offset", "sink", "device_id", "reading_ts", "temperature")
        out = p if out is None else out.unionByName(p)
    return out


# What a sensor message holds, and the column each of its fields becomes.
BODY_SCHEMA = "id INT, ts TIMESTAMP, payload STRUCT<temp: DOUBLE, hum: DOUBLE, loc: STRING>, status STRING"
BODY_FIELDS = {
    "device_id": "id", "reading_ts": "ts", "temperature": "payload.temp", "humidity": "payload.hum",
    "location": "payload.loc", "status": "status",
}


def sensor_decoded_stream(spark: SparkSession, base: str) -> DataFrame:
    """Sensor messages as typed columns, one row per delivery."""
    use_utc(spark)
    root = work_dir(spark, "decoded")
    jobs.decoded_messages_stream(
        spark, _source(base, "device_messages"), f"{root}/messages", f"{root}/checkpoints/decoded", BODY_SCHEMA,
        ["partition_id", "offset", "enqueued_at"], BODY_FIELDS,
    )
    return jobs.read_table_batches(spark, f"{root}/messages")


def fleet_totals(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Readings, mean speed and latest event per model and home city; unknown bikes share
    one group where both are NULL."""
    enriched = jobs.enrich_stream(readings, models.select("bike_id", "model", "home_city"), "bike_id")
    return enriched.groupBy("model", "home_city").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"), F.max("event_ts").alias("last_event")
    )


def bike_fleet_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Fleet totals kept by a stream in complete mode: each micro-batch writes the whole result."""
    root = work_dir(spark, "fleet-totals")
    stream = jobs.file_stream(spark, ingested_readings(spark, base, root), jobs.TELEMETRY_SCHEMA)
    totals = fleet_totals(stream, read_table(spark, base, "bike_models"))
    jobs.write_aggregate(totals, f"{root}/totals", f"{root}/checkpoints/totals", mode="complete")
    return jobs.newest_result(spark, f"{root}/totals")


SALES_STREAM_SCHEMA = (
    "sale_id BIGINT, sale_date STRING, customer_id BIGINT, product_id BIGINT, quantity INT, amount DOUBLE, "
    "state STRING, region STRING, channel STRING, updated_at TIMESTAMP, ingested_at TIMESTAMP, source_file STRING"
)


def bike_session_stream(spark: SparkSession, base: str) -> DataFrame:
    """Bike sessions (closed after more than 30 idle minutes), kept by a stream.

    Late readings still join their session, and sessions that are open at the end are there too.
    """
    root = work_dir(spark, "session-stream")
    readings = ingested_readings(spark, base, root)
    jobs.session_stream(spark, readings, f"{root}/sessions", f"{root}/checkpoints/sessions", 1800)
    return jobs.sessions(spark, f"{root}/sessions", 1800)


def sales_channel_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running sales count and amount per channel, kept by Spark's streaming state and
    emitted in update mode (only the channels a micro-batch changed)."""
    use_utc(spark)
    root = work_dir(spark, "channel-counts")
    stream = jobs.file_stream(spark, _source(base, "sale_records"), SALES_STREAM_SCHEMA)
    counts = stream.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("total_amount")
    )
    jobs.write_aggregate(counts, f"{root}/counts", f"{root}/checkpoints/counts", mode="update")
    return jobs.latest_aggregate(spark, f"{root}/counts", ["channel"]).select("channel", "sales", "total_amount")


def sensor_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per device from the message stream: first error to next OK."""
    use_utc(spark)
    root = work_dir(spark, "incidents")
    incidents.incident_stream(spark, _source(base, "device_messages"), root, f"{root}/checkpoint", sensors.accepted_readings)
    return incidents.incidents(spark, root)
