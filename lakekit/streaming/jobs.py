"""Streaming jobs over arriving files.

Each job takes source and target locations and run parameters, keeps its progress in a
checkpoint folder, and writes through idempotent micro-batch sinks (see ``runner``), so
stopping and restarting at any point neither loses nor repeats input. A micro-batch
appends what it adds (partial counts, changed rows); readers fold the parts. Results so
depend on the input alone, not on how it was cut into micro-batches or ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import hour_start, window_starts
from lakekit.functions.text import normalize_label
from lakekit.operators import cdc
from lakekit.operators.clean import first_delivery
from lakekit.operators.intervals import merge_intervals
from lakekit.operators.windows import trailing_stats
from lakekit.streaming.folded import FoldedTable, key_bucket
from lakekit.streaming.runner import BATCH_COLUMN, file_stream, read_batches, run_batches, write_batch

TELEMETRY_SCHEMA = (
    "msg_id STRING, event_ts TIMESTAMP, bike_id STRING, speed DOUBLE, latitude DOUBLE, "
    "longitude DOUBLE, status STRING, battery_pct INT, ingest_ts TIMESTAMP"
)
TELEMETRY_COLUMNS = [c.split()[0] for c in TELEMETRY_SCHEMA.split(", ")]
FEED_SCHEMA = (
    "customer_id BIGINT, name STRING, status STRING, tier STRING, email STRING, "
    "_change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP"
)
MESSAGE_SCHEMA = "partition_id INT, offset BIGINT, enqueued_at TIMESTAMP, landing_file STRING, body STRING"


# --- telemetry ingestion ----------------------------------------------------------------

#: Deliveries count as late from this many seconds after their reading.
LATE_S = 300
PROGRESS_SCHEMA = "deliveries BIGINT, max_lag_s BIGINT, late BIGINT"


def ingest_telemetry(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
    progress: str | None = None,
):
    """Typed, deduplicated telemetry: one row per ``msg_id`` from its first delivery.

    Each micro-batch keeps a message's delivery with the least ``ingest_ts``, drops
    messages already in the target (an anti-join reading only the ``msg_id`` column),
    lower-cases and trims ``status`` and appends. Every earlier message is checked, so a
    redelivery may come at any delay.

    With ``progress``, a folder, each micro-batch leaves a row there: its deliveries, how far
    the slowest was behind its reading, and how many were over ``LATE_S`` behind. These are
    observed while the batch is written, without reading it again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived, lag = Observation(), F.unix_timestamp("ingest_ts") - F.unix_timestamp("event_ts")
        if progress is not None:
            batch = batch.observe(arrived, F.count(F.lit(1)).alias("n"), F.max(lag).alias("lag"), F.count_if(lag > LATE_S).alias("late"))
        firsts = first_delivery(batch, "msg_id", "ingest_ts").withColumn("status", normalize_label("status"))
        seen = read_batches(spark, target, before=batch_id)
        if seen is not None:
            firsts = firsts.join(seen.select("msg_id"), "msg_id", "left_anti")
        write_batch(firsts.select(*TELEMETRY_COLUMNS), target, batch_id)
        if progress is not None:
            seen = arrived.get
            write_batch(spark.createDataFrame([(seen["n"], seen["lag"], seen["late"])], PROGRESS_SCHEMA), progress, batch_id)

    stream = file_stream(spark, source, TELEMETRY_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger, interval)


def read_table_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).drop(BATCH_COLUMN)


# --- windowed statistics -------------------------------------------------------------

DAY_S = 86_400


def window_partials(rows: DataFrame, size_s: int, slide_s: int, lateness_s: int) -> DataFrame:
    """Per (bike, window) partial counts of readings that are not too late."""
    w = rows.withColumn("window_start", F.explode(window_starts("event_ts", size_s, slide_s))).withColumn(
        "window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_s))
    )
    on_time = w.filter(F.col("ingest_ts") <= F.col("window_end") + F.make_dt_interval(secs=F.lit(lateness_s)))
    return on_time.groupBy("bike_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"),
        F.max("speed").alias("max_speed"),
    )


def windowed_stats_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    size_s: int,
    slide_s: int,
    lateness_s: int,
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Per-bike window statistics from a stream of deduplicated readings.

    A reading counts in a window when ``ingest_ts <= window_end + lateness``; that depends
    on the reading alone. Each micro-batch adds partial sums to the days it touches. Once
    readings arrive that are too late for every window of a day, the day is closed: its sums
    are folded, so each of its windows is one stored row. A file that was held up may still
    bring readings that were on time; the day is then folded anew.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = Observation()
        rows = batch.observe(arrived, F.unix_timestamp(F.max("ingest_ts")).alias("clock"))

        def closed_day() -> int | None:
            clock = arrived.get.get("clock")
            return None if clock is None else (clock - size_s - lateness_s) // DAY_S

        _window_table(spark, target).update(window_partials(rows, size_s, slide_s, lateness_s), batch_id, closed_day)

    stream = file_stream(spark, source, TELEMETRY_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def _fold_windows(partials: DataFrame) -> DataFrame:
    return partials.groupBy("bike_id", "window_start", "window_end").agg(
        F.sum("readings").alias("readings"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.max("max_speed").alias("max_speed"),
    )


def _window_table(spark: SparkSession, target: str) -> FoldedTable:
    return FoldedTable(spark, target, _fold_windows, F.floor(F.unix_timestamp("window_start") / DAY_S))


def windowed_stats(spark: SparkSession, target: str) -> DataFrame:
    """One row per bike and window over all micro-batches so far."""
    folded = _window_table(spark, target).read()
    avg_speed = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return folded.select("bike_id", "window_start", "window_end", "readings", avg_speed.alias("avg_speed"), "max_speed")


# --- latest row per key --------------------------------------------------------------

#: Buckets of a table that is upserted by key. It can't be changed once a table has rows.
BUCKETS = 16


def upsert_latest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema: str,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    max_files: int | None = None,
    trigger: str = "available_now",
    buckets: int = BUCKETS,
):
    """Keep the latest row per key, upserted each micro-batch.

    The table is kept in buckets of keys (see ``FoldedTable``): a micro-batch adds its latest
    row per key, and a bucket with many changes is folded to one row per key. The greatest
    row in ``order`` wins, so an older reading never replaces a newer one whatever the
    arrival order.
    """
    cols = list(columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _latest_table(spark, target, key, order, buckets).update(latest_rows(batch.select(*cols), key, order), batch_id)

    stream = file_stream(spark, source, schema, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def latest_rows(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the row greatest in ``order`` (combined map-side)."""
    rank = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in rows.columns])
    return rows.groupBy(key).agg(F.max_by(row, rank).alias("r")).select("r.*")


def _latest_table(spark: SparkSession, target: str, key: str, order: Sequence[str], buckets: int = BUCKETS) -> FoldedTable:
    return FoldedTable(spark, target, lambda rows: latest_rows(rows, key, order), key_bucket(key, buckets))


def upserted(spark: SparkSession, target: str, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The upserted table: the newest row per key."""
    return _latest_table(spark, target, key, order).read().select(*columns)


# --- change feed apply ---------------------------------------------------------------


def apply_feed_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    key: str,
    values: Sequence[str],
    max_files: int | None = None,
    trigger: str = "available_now",
    buckets: int = BUCKETS,
):
    """Keep a table upserted and deleted from a change-feed stream.

    Each micro-batch reduces its changes to the deciding change per key (pre-images
    ignored, repeats once, delete < insert < post-image within a version) and adds those
    to the table's buckets (see ``FoldedTable``), where the change that orders last wins.
    Deletes stay in the table as tombstones with their version, so a replayed older change
    cannot revive a key or undo a newer state; ``applied_feed`` leaves them out.
    """
    values = list(values)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.filter(F.col("_change_type") != cdc.PRE).distinct()
        ranked = changes.select(
            key, *values, "_change_type", "_commit_version", cdc.kind_rank().alias("_rank")
        )
        _feed_table(spark, target, key, values, buckets).update(_deciding(ranked, key, values), batch_id)

    stream = file_stream(spark, source, FEED_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def _deciding(ranked: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    order = F.struct("_commit_version", "_rank", *[F.col(v) for v in values])
    row = F.struct(*[F.col(v) for v in values], "_change_type", "_commit_version", "_rank")
    return ranked.groupBy(key).agg(F.max_by(row, order).alias("r")).select(key, "r.*")


def _feed_table(spark: SparkSession, target: str, key: str, values: Sequence[str], buckets: int = BUCKETS) -> FoldedTable:
    return FoldedTable(spark, target, lambda changes: _deciding(changes, key, values), key_bucket(key, buckets))


def applied_feed(spark: SparkSession, target: str, key: str, values: Sequence[str]) -> DataFrame:
    """The table the feed stream maintains: live keys with their deciding version."""
    state = _feed_table(spark, target, key, list(values)).read()
    return state.filter(F.col("_change_type") != cdc.DELETE).select(
        key, *values, F.col("_commit_version").alias("version")
    )


# --- batch and speed layers ----------------------------------------------------------


def speed_layer_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    cutoff: str,
    trigger: str = "available_now",
    max_files: int | None = None,
):
    """Hourly reading counts per bike for hours at or after ``cutoff``, from a stream.

    Each micro-batch appends its own partial counts; the layer is their sum.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        recent = batch.withColumn("hour_start", hour_start("event_ts")).filter(
            F.col("hour_start") >= F.lit(cutoff).cast("timestamp")
        )
        write_batch(recent.groupBy("bike_id", "hour_start").agg(F.count(F.lit(1)).alias("readings")), target, batch_id)

    stream = file_stream(spark, source, TELEMETRY_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def serving_view(spark: SparkSession, batch_layer: str, speed_layer: str, cutoff: str) -> DataFrame:
    """One view over both layers; complementary filters give each hour one layer."""
    c = F.lit(cutoff).cast("timestamp")
    history = spark.read.parquet(batch_layer).filter(F.col("hour_start") < c)
    speed = (
        spark.read.schema(f"bike_id STRING, hour_start TIMESTAMP, readings BIGINT, {BATCH_COLUMN} BIGINT")
        .parquet(speed_layer)
        .filter(F.col("hour_start") >= c)
        .groupBy("bike_id", "hour_start")
        .agg(F.sum("readings").alias("readings"))
    )
    return history.select("bike_id", "hour_start", "readings").unionByName(speed)


# --- ingest-time policies and routing ------------------------------------------------


#: Offsets that are looked at together. A broker partition of any length is split into such blocks.
OFFSET_BLOCK = 1 << 20


def _seen_offsets(spark: SparkSession, root: str) -> FoldedTable:
    keys = ["partition_id", "block"]
    return FoldedTable(spark, root, lambda ranges: merge_intervals(ranges, keys, "first", "last", F.lit(1)), key_bucket("partition_id", BUCKETS))


def run_on_new_messages(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: str = "available_now"):
    """``run_batches`` without redelivered broker messages (same partition and offset), however late they come.

    What was seen is kept beside the checkpoint as ranges of offsets, so this state grows with
    the gaps in the numbering (and by a row per million messages), not with the messages.
    """
    spark = stream.sparkSession
    seen = _seen_offsets(spark, f"{checkpoint.rstrip('/')}-seen")
    keys = ["partition_id", "block"]

    def handle_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["partition_id", "offset"]).withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
        ranges = seen.read(before=batch_id)
        new = rows
        if ranges is not None:
            # In the order of offsets, a message was seen if a range that began before it reaches it.
            known = ranges.select(*keys, F.col("first").alias("offset"), "last")
            order = Window.partitionBy(*keys).orderBy("offset")
            both = rows.withColumn("_message", F.lit(True)).unionByName(known, allowMissingColumns=True)
            reached = both.withColumn("_reached", F.max("last").over(order))
            new = reached.filter("_message and (_reached is null or _reached < offset)").drop("last", "_message", "_reached")
        handle(new.select(*batch.columns), batch_id)
        single = rows.select(*keys, F.col("offset").alias("first"), F.col("offset").alias("last")).filter("first is not null")
        seen.update(seen.fold(single), batch_id)

    return run_batches(stream, handle_new, checkpoint, trigger)


class PolicyError(RuntimeError):
    pass


def update_policy_stream(
    spark: SparkSession,
    source: str,
    raw_target: str,
    derived_target: str,
    failures_target: str,
    checkpoint: str,
    derive: Callable[[DataFrame], DataFrame],
    target_schema: str,
    enabled: bool = True,
    transactional: bool = True,
    keep_raw: bool = True,
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Derive rows from each ingested batch into a target of a fixed schema.

    The derived batch must have exactly the target's schema, else the policy fails.
    Transactional: the derived batch is written first and the raw batch second, so a
    failed derivation withholds the raw batch too and the micro-batch is retried.
    Otherwise the raw batch is written first and a failed derivation is reported
    without stopping ingestion, while a failed write stops the stream, which then repeats the
    micro-batch. ``keep_raw=False`` keeps only the derived rows.
    """
    expected = spark.createDataFrame([], target_schema).schema

    def derive_checked(batch: DataFrame) -> DataFrame:
        out = derive(batch)
        if [(f.name, f.dataType) for f in out.schema.fields] != [(f.name, f.dataType) for f in expected.fields]:
            raise PolicyError(f"derived schema {out.schema.simpleString()} differs from {expected.simpleString()}")
        return out

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not enabled:
            if keep_raw:
                write_batch(batch, raw_target, batch_id)
            return
        if transactional:
            write_batch(derive_checked(batch), derived_target, batch_id)
            if keep_raw:
                write_batch(batch, raw_target, batch_id)
        else:
            if keep_raw:
                write_batch(batch, raw_target, batch_id)
            try:  # first without writing, so that an error of the storage isn't taken for one of the rows
                derived = derive_checked(batch)
                derived.write.format("noop").mode("overwrite").save()
            except (PolicyError, PySparkException) as err:
                failure = spark.createDataFrame([(batch_id, str(err))], "batch BIGINT, error STRING")
                write_batch(failure, failures_target, batch_id)
            else:
                write_batch(derived, derived_target, batch_id)

    return run_on_new_messages(file_stream(spark, source, MESSAGE_SCHEMA, max_files=max_files), handle, checkpoint, trigger)


def route_stream(
    spark: SparkSession,
    source: str,
    sinks: dict[str, str],
    checkpoint: str,
    classify: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Send every message once to exactly one sink.

    ``classify`` adds a ``sink`` column naming one of ``sinks``; each micro-batch is
    persisted once and written to every sink with its own rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = classify(batch).persist()
        try:
            for name, root in sinks.items():
                write_batch(routed.filter(F.col("sink") == name), root, batch_id)
        finally:
            routed.unpersist()

    return run_on_new_messages(file_stream(spark, source, MESSAGE_SCHEMA, max_files=max_files), handle, checkpoint, trigger)


# --- decoding, sessions and whole-result modes ---------------------------------------


# Strict JSON with ISO-8601 times; a value its type can't hold is NULL in that field alone.
BODY_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSSSSS]][XXX]]",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def decode(
    stream: DataFrame, body: str, schema: str, keep: Sequence[str] = (), fields: dict[str, str] | None = None
) -> DataFrame:
    """Binary or text message bodies from any broker to typed, flattened columns.

    ``fields`` names the output columns by their path in ``schema``; by default every
    top-level field becomes a column. A body that is not one complete JSON object gives NULL
    in all of them, also where its beginning could be read.
    """
    text = F.col(body).cast("string")
    complete = F.json_object_keys(text).isNotNull()
    parsed = stream.withColumn("_msg", F.when(complete, F.from_json(text, schema, BODY_OPTIONS)))
    if fields is None:
        return parsed.select(*keep, "_msg.*")
    return parsed.select(*keep, *[F.col(f"_msg.{path}").alias(name) for name, path in fields.items()])


def decoded_messages_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema: str,
    keep: Sequence[str],
    fields: dict[str, str],
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Append every delivered message, decoded with one declared schema, to ``target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode(batch, "body", schema, keep, fields), target, batch_id)

    return run_batches(file_stream(spark, source, MESSAGE_SCHEMA, max_files=max_files), handle, checkpoint, trigger)


def session_stats_stream(stream: DataFrame, key: str, ts: str, gap: str, delay: str | None = None) -> DataFrame:
    """Sessions closed by more than ``gap`` idle time, from Spark's session windows.

    ``session_end`` is the session window's end (last event plus the gap). With ``delay``,
    events further behind the greatest event time are dropped and a session can be emitted
    once (append mode); without it every event counts (complete mode).
    """
    marked = stream if delay is None else stream.withWatermark(ts, delay)
    return (
        marked
        .groupBy(key, F.session_window(ts, gap).alias("session"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.max(ts).alias("last_event"),
            F.count_if(F.col("speed") > 0).alias("moving"),
        )
        .select(
            key, F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"),
            "last_event", "readings", "avg_speed", "moving",
        )
    )


def _session_table(spark: SparkSession, target: str, gap_s: int, buckets: int = BUCKETS) -> FoldedTable:
    totals = [F.sum(c).alias(c) for c in ("readings", "speed_sum", "speed_n", "moving")]

    def merge(parts: DataFrame) -> DataFrame:
        return merge_intervals(parts, ["bike_id"], "session_start", "session_end", F.make_dt_interval(secs=F.lit(gap_s)), totals)

    return FoldedTable(spark, target, merge, key_bucket("bike_id", buckets))


def session_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    gap_s: int,
    max_files: int | None = None,
    trigger: str = "available_now",
    buckets: int = BUCKETS,
):
    """Bike sessions closed by more than ``gap_s`` idle seconds, from deduplicated readings.

    A micro-batch adds the pieces of sessions that its readings make up, and pieces that are
    near enough merge. So a late reading joins its session, or two sessions that it connects,
    and no session is held in memory until it ends.
    """
    table = _session_table(spark, target, gap_s, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The events of a few minutes are one piece, however many there are.
        piece = F.floor(F.unix_timestamp("event_ts") / gap_s)
        pieces = batch.filter("event_ts is not null").groupBy("bike_id", piece).agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("readings"),
            F.coalesce(F.sum("speed"), F.lit(0.0)).alias("speed_sum"),
            F.count("speed").alias("speed_n"),
            F.count_if(F.coalesce(F.col("speed") > 0, F.lit(False))).alias("moving"),
        )
        table.update(table.fold(pieces.select("bike_id", "session_start", "session_end", "readings", "speed_sum", "speed_n", "moving")), batch_id)

    stream = file_stream(spark, source, TELEMETRY_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def sessions(spark: SparkSession, target: str, gap_s: int) -> DataFrame:
    """All sessions so far, from the first to the last reading of each."""
    avg_speed = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return _session_table(spark, target, gap_s).read().select("bike_id", "session_start", "session_end", "readings", avg_speed.alias("avg_speed"), "moving")


def enrich_stream(stream: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Stream-static left join: every event keeps its row, unknown keys get NULLs."""
    return stream.join(dim, key, "left")


def write_aggregate(aggregated: DataFrame, target: str, checkpoint: str, mode: str = "update", trigger: str = "available_now"):
    """Write a streaming aggregate in ``update`` mode (changed groups only) or ``complete``
    mode (the whole result each trigger); each micro-batch lands in its own folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    from lakekit.streaming.runner import start

    query = start(aggregated.writeStream.outputMode(mode).foreachBatch(handle), checkpoint, trigger)
    if trigger == "available_now":
        query.awaitTermination()
    return query


def aggregate_policy_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    partial: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """An aggregating ingest policy: each batch's partial aggregate is appended as is;
    the same group may get one row per batch (fold them with ``lakekit.operators.mv``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), target, batch_id)

    return run_on_new_messages(file_stream(spark, source, MESSAGE_SCHEMA, max_files=max_files), handle, checkpoint, trigger)


# --- per-reading trailing statistics -------------------------------------------------

SLIDING_SCHEMA = "msg_id STRING, bike_id STRING, event_ts TIMESTAMP, readings_10m BIGINT, avg_speed_10m DOUBLE"


def sliding_stats_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    span_s: int = 600,
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Per reading, count and mean speed of the bike's readings in [t - span, t], as a stream.

    A late reading changes the statistics of those up to ``span_s`` after it. Each
    micro-batch therefore stores its new readings, and computes again the readings of its
    bikes in the time slots it touched; ``sliding_stats`` takes the newest result per
    reading. There is no lateness bound.
    """
    readings_root, results_root = f"{target}/readings", f"{target}/results"
    slot = F.floor(F.unix_timestamp("event_ts") / span_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = first_delivery(batch.select("msg_id", "bike_id", "event_ts", "speed", "ingest_ts"), "msg_id", "ingest_ts")
        arrived = arrived.select("msg_id", "bike_id", "event_ts", "speed").withColumn("slot", slot)
        known = read_batches(spark, readings_root, before=batch_id)
        if known is not None:
            arrived = arrived.join(known.select("msg_id"), "msg_id", "left_anti")
        write_batch(arrived, readings_root, batch_id)
        stored = read_batches(spark, readings_root, before=batch_id + 1)
        new = stored.filter(F.col(BATCH_COLUMN) == batch_id)
        # A slot's readings are computed again for arrivals in it or the one before, and
        # need those of the slot before as context.
        offsets = F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.lit(d >= 0).alias("again")) for d in (-1, 0, 1)))).alias("o")
        touched = new.select("bike_id", "slot").distinct().select("bike_id", "slot", offsets)
        touched = touched.groupBy("bike_id", (F.col("slot") + F.col("o.d")).alias("slot")).agg(F.bool_or("o.again").alias("again"))
        rows = stored.join(touched, ["bike_id", "slot"]).select("msg_id", "bike_id", "event_ts", "speed", "again")
        stats = trailing_stats(
            rows, ["bike_id"], "event_ts", span_s,
            {"readings_10m": F.count(F.lit(1)), "avg_speed_10m": F.avg("speed")},
        )
        stats = stats.filter("again").select("msg_id", "bike_id", "event_ts", "readings_10m", "avg_speed_10m")
        write_batch(stats, results_root, batch_id)

    stream = file_stream(spark, source, TELEMETRY_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def sliding_stats(spark: SparkSession, target: str) -> DataFrame:
    """The newest statistics of each reading."""
    results = spark.read.schema(f"{SLIDING_SCHEMA}, {BATCH_COLUMN} BIGINT").parquet(f"{target}/results")
    newest = F.max_by(F.struct("bike_id", "event_ts", "readings_10m", "avg_speed_10m"), BATCH_COLUMN)
    return results.groupBy("msg_id").agg(newest.alias("r")).select("msg_id", "r.*")


# --- landing-file manifests ----------------------------------------------------------


def file_manifest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    classify: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Record what each landing file held and how much of it was rejected.

    ``classify`` adds a boolean ``rejected`` per message. Each micro-batch appends the
    deliveries it saw per file and message; ``file_manifest`` folds them, so that messages
    which arrive late count in their file too.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = classify(batch).groupBy("landing_file", "partition_id", "offset").agg(
            F.bool_or("rejected").alias("rejected"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("enqueued_at").alias("first_enqueued"),
            F.max("enqueued_at").alias("last_enqueued"),
        )
        write_batch(seen, target, batch_id)

    stream = file_stream(spark, source, MESSAGE_SCHEMA, max_files=max_files)
    return run_batches(stream, handle, checkpoint, trigger)


def file_manifest(spark: SparkSession, target: str) -> DataFrame:
    """One row per landing file: deliveries, distinct and rejected messages, arrival times."""
    messages = spark.read.parquet(target).groupBy("landing_file", "partition_id", "offset").agg(
        F.bool_or("rejected").alias("rejected"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_enqueued").alias("first_enqueued"),
        F.max("last_enqueued").alias("last_enqueued"),
    )
    return messages.groupBy("landing_file").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("rejected").alias("rejected"),
        F.min("first_enqueued").alias("first_enqueued"),
        F.max("last_enqueued").alias("last_enqueued"),
    )


def newest_result(spark: SparkSession, target: str) -> DataFrame:
    """The current result of a complete-mode aggregate: what the last micro-batch wrote."""
    written = spark.read.parquet(target)
    newest = written.select(F.max(BATCH_COLUMN)).scalar()
    return written.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def latest_aggregate(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The current result of an update-mode aggregate: per group, its newest emitted row."""
    emitted = spark.read.parquet(target)
    newest = emitted.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias("_newest"))
    return (
        emitted.join(newest, list(keys))
        .filter(F.col(BATCH_COLUMN) == F.col("_newest"))
        .drop(BATCH_COLUMN, "_newest")
    )
