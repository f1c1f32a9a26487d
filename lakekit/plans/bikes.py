"""Bike-fleet telemetry: readings, bins, series, gaps, sessions, windows and rankings.

Telemetry arrives with redeliveries (same ``msg_id``); a *reading* is one message taken
from its delivery with the least ``ingest_ts``. The test bike sends a tenth of all rows,
so per-bike ordered work is split by day (see ``lakekit.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import day_of, hour_start, micros, seconds_between, time_bin
from lakekit.functions.text import normalize_label
from lakekit.operators.clean import first_delivery, latest_per_key
from lakekit.operators.windows import (
    previous_in_key,
    running_count_in_key,
    top_k_per_group,
    trailing_stats,
)
from lakekit.session import shared, use_utc
from lakekit.sources.tables import read_table

SERIES_START = "2025-01-01 00:00:00"  # first hourly bin of the speed series axis
SERIES_END = "2025-03-31 23:00:00"  # last hourly bin of the speed series axis
SESSION_GAP_MINUTES = 30
FAST_SPEED_LIMIT = 50.0
RETENTION_NOW = "2025-04-01 00:00:00"
RETENTION_DAYS = 30
SERVING_CUTOFF = "2025-03-31 00:00:00"


def telemetry(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "bike_telemetry")


def readings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``msg_id``, from its earliest delivery.

    With ``cols`` only those columns (plus ``msg_id``) are kept, and they are selected
    before the reduction so the scan reads nothing else.
    """
    if cols is not None:
        keep = ["msg_id", *[c for c in cols if c != "msg_id"]]
        df = df.select(*dict.fromkeys([*keep, "ingest_ts"]))
        return first_delivery(df, "msg_id", "ingest_ts").select(*keep)
    return first_delivery(df, "msg_id", "ingest_ts")


def bike_readings(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return readings(telemetry(spark, base), cols)


def stalled_bins(r: DataFrame, bin_seconds: int = 600, more_than: int = 1) -> DataFrame:
    """Bins where a bike reports 'active' while its speed is 0 more than ``more_than`` times."""
    return (
        r.filter((normalize_label("status") == "active") & (F.col("speed") == 0))
        .groupBy("bike_id", time_bin("event_ts", bin_seconds).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("stalled_readings"))
        .filter(F.col("stalled_readings") > more_than)
    )


def bike_stalled_bins(spark: SparkSession, base: str) -> DataFrame:
    return stalled_bins(bike_readings(spark, base, ["bike_id", "event_ts", "status", "speed"]))


def speed_series(r: DataFrame, start: str, end: str, step_seconds: int = 3600) -> DataFrame:
    """Dense per-bike series on one fixed axis; bins without a speed hold 0.0.

    Bin means are aggregated first. Every bike is then crossed with the axis positions
    by exploding a sequence (bikes x axis rows, the size of the output itself), joined
    to its means and gathered back in axis order; each bike holds exactly one entry
    per axis position, so the per-bike list is bounded by the axis length.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    step = step_seconds * 1_000_000
    n = F.lit(1) + ((micros(hi) - micros(lo)) / F.lit(step)).cast("int")
    binned = r.withColumn("_bin", time_bin("event_ts", step_seconds))
    means = (
        binned.filter((F.col("_bin") >= lo) & (F.col("_bin") <= hi))
        .groupBy("bike_id", ((micros("_bin") - micros(lo)) / F.lit(step)).cast("int").alias("_i"))
        .agg(F.avg("speed").alias("_avg"))
    )
    axis = r.select("bike_id").distinct().withColumn("_i", F.explode(F.sequence(F.lit(0), n - 1)))
    dense = axis.join(means, ["bike_id", "_i"], "left").select(
        "bike_id", "_i", F.coalesce("_avg", F.lit(0.0)).alias("_v")
    )
    gathered = dense.groupBy("bike_id").agg(F.array_sort(F.collect_list(F.struct("_i", "_v"))).alias("_s"))
    return gathered.select(
        "bike_id",
        F.transform("_s", lambda x: F.timestamp_micros(micros(lo) + x["_i"].cast("long") * F.lit(step))).alias("hours"),
        F.transform("_s", lambda x: x["_v"]).alias("avg_speed"),
    )


def bike_speed_series(spark: SparkSession, base: str) -> DataFrame:
    return speed_series(shared(bike_readings(spark, base, ["bike_id", "event_ts", "speed"])), SERIES_START, SERIES_END)


def gap_report(r: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per reading: previous reading's time, gap in minutes and a session number."""
    order = ["event_ts", "msg_id"]
    day = day_of("event_ts")
    with_prev = previous_in_key(
        r.select("msg_id", "bike_id", "event_ts"), ["bike_id"], order, ["event_ts"], day
    )
    gap = (micros("event_ts") - micros("prev_event_ts")) / F.lit(60_000_000.0)
    with_gap = with_prev.withColumn("gap_minutes", gap)
    flagged = running_count_in_key(
        with_gap,
        ["bike_id"],
        order,
        F.coalesce(F.col("gap_minutes") > gap_minutes, F.lit(False)),
        day,
        "_gaps",
    )
    return flagged.select(
        "msg_id",
        "bike_id",
        "event_ts",
        "prev_event_ts",
        "gap_minutes",
        (F.col("_gaps") + 1).alias("session_no"),
    )


def bike_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return gap_report(shared(bike_readings(spark, base, ["bike_id", "event_ts"])))


def top_per_hour(r: DataFrame, k: int = 3) -> DataFrame:
    counts = r.groupBy(hour_start("event_ts").alias("hour_start"), "bike_id").agg(
        F.count(F.lit(1)).alias("readings")
    )
    ranked = top_k_per_group(
        counts, ["hour_start"], [F.col("readings").desc(), F.col("bike_id").asc()], k
    )
    return ranked.select("hour_start", F.col("rank").cast("int"), "bike_id", "readings")


def bike_top_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return top_per_hour(bike_readings(spark, base, ["bike_id", "event_ts"]))


FAST_READINGS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION fast_readings(speed_limit DOUBLE)
RETURNS TABLE (msg_id STRING, bike_id STRING, event_ts TIMESTAMP, speed DOUBLE)
RETURN SELECT msg_id, bike_id, event_ts, speed FROM {view} WHERE speed > speed_limit
"""


def register_fast_readings(spark: SparkSession, readings_view: str) -> None:
    """Store ``fast_readings(speed_limit)`` as a SQL table function over a readings view.

    It composes like a table: ``SELECT ... FROM fast_readings(50) f JOIN bike_models m ...``.
    """
    spark.sql(FAST_READINGS_SQL.format(view=readings_view))


def fast_readings(r: DataFrame, speed_limit: float) -> DataFrame:
    """The same query as a DataFrame function: readings with ``speed > speed_limit``."""
    return r.filter(F.col("speed") > F.lit(speed_limit)).select(
        "msg_id", "bike_id", "event_ts", "speed"
    )


def bike_fast_readings(spark: SparkSession, base: str) -> DataFrame:
    bike_readings(spark, base, ["bike_id", "event_ts", "speed"]).createOrReplaceTempView("bike_readings")
    register_fast_readings(spark, "bike_readings")
    return spark.sql(f"SELECT * FROM fast_readings({FAST_SPEED_LIMIT})")


def last_readings(r: DataFrame, models: DataFrame, k: int = 3) -> DataFrame:
    """For every registered bike its ``k`` latest readings (a per-row table expression)."""
    ranked = top_k_per_group(
        r.select("bike_id", "msg_id", "event_ts", "speed"),
        ["bike_id"],
        [F.col("event_ts").desc(), F.col("msg_id").desc()],
        k,
    )
    return ranked.join(models.select("bike_id", "model"), "bike_id").select(
        "bike_id", "model", F.col("rank").cast("int"), "msg_id", "event_ts", "speed"
    )


def bike_last_three(spark: SparkSession, base: str) -> DataFrame:
    models = read_table(spark, base, "bike_models")
    return last_readings(bike_readings(spark, base, ["bike_id", "event_ts", "speed"]), models)


def skew_report(df: DataFrame, key: str, factor: float = 5.0) -> DataFrame:
    """Keys with at least ``factor`` times the median rows per key, with the ratio."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    median = counts.select(F.median("rows")).scalar()
    return counts.filter(F.col("rows") >= F.lit(factor) * median).select(
        key, "rows", (F.col("rows") / median).alias("ratio")
    )


def bike_skew_report(spark: SparkSession, base: str) -> DataFrame:
    return skew_report(telemetry(spark, base), "bike_id")


def sliding_stats(r: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Per reading: count and mean speed of the bike's readings in [t - span, t]."""
    out = trailing_stats(
        r.select("msg_id", "bike_id", "event_ts", "speed"),
        ["bike_id"],
        "event_ts",
        span_seconds,
        {"readings_10m": F.count(F.lit(1)), "avg_speed_10m": F.avg("speed")},
    )
    return out.select("msg_id", "bike_id", "event_ts", "readings_10m", "avg_speed_10m")


def bike_sliding_stats(spark: SparkSession, base: str) -> DataFrame:
    return sliding_stats(shared(bike_readings(spark, base, ["bike_id", "event_ts", "speed"])))


def session_stats(r: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions closed by more than ``gap_minutes`` idle minutes (equal gaps stay together).

    ``session_window`` merges each bike's readings map-side before the shuffle, so a busy
    bike moves one partial session per input partition, not every reading.
    """
    return (
        r.groupBy("bike_id", F.session_window("event_ts", f"{gap_minutes} minutes").alias("s"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.count_if(F.col("speed") > 0).alias("moving"),
        )
        .select("bike_id", "session_start", "session_end", "readings", "avg_speed", "moving")
    )


def bike_session_stats(spark: SparkSession, base: str) -> DataFrame:
    return session_stats(bike_readings(spark, base, ["bike_id", "event_ts", "speed"]))


def enrich(r: DataFrame, models: DataFrame) -> DataFrame:
    """Add model data; readings of unknown bikes keep NULL model columns."""
    return r.join(
        models.select("bike_id", "model", "model_year", "home_city"), "bike_id", "left"
    ).select("msg_id", "bike_id", "event_ts", "speed", "model", "model_year", "home_city")


def bike_stream_enrich(spark: SparkSession, base: str) -> DataFrame:
    return enrich(bike_readings(spark, base, ["bike_id", "event_ts", "speed"]), read_table(spark, base, "bike_models"))


POSITION_COLUMNS = ["bike_id", "msg_id", "event_ts", "latitude", "longitude", "status", "battery_pct"]


def latest_position(df: DataFrame) -> DataFrame:
    """Per bike, its reading with greatest (event_ts, msg_id)."""
    return latest_per_key(
        df.select(*POSITION_COLUMNS), ["bike_id"], ["event_ts", "msg_id"]
    ).select(*POSITION_COLUMNS)


def arrival_lag_report(df: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per ingest hour: deliveries, first deliveries, redeliveries and event-time lag."""
    lag = seconds_between("event_ts", "ingest_ts")
    per_hour = df.groupBy(hour_start("ingest_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(lag > late_seconds).alias("late"),
        F.count_if(lag < 0).alias("early"),
    )
    firsts = (
        df.groupBy("msg_id")
        .agg(F.min("ingest_ts").alias("_first"))
        .groupBy(hour_start("_first").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("first_deliveries"))
    )
    return (
        per_hour.join(firsts, "hour_start", "left")
        .withColumn("first_deliveries", F.coalesce("first_deliveries", F.lit(0)).cast("bigint"))
        .select(
            "hour_start",
            "deliveries",
            "first_deliveries",
            (F.col("deliveries") - F.col("first_deliveries")).alias("redeliveries"),
            "max_lag_s",
            "late",
            "early",
        )
    )


def bike_arrival_lag_report(spark: SparkSession, base: str) -> DataFrame:
    return arrival_lag_report(telemetry(spark, base))


def retain(df: DataFrame, ts: str, days: int, now: str) -> DataFrame:
    """Rows inside the retention period: ``ts > now - days`` (strict)."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    return df.filter(F.col(ts) > cutoff)


def hourly_counts(r: DataFrame) -> DataFrame:
    return r.groupBy("bike_id", hour_start("event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def tumbling_stats(
    r: DataFrame, size_seconds: int = 300, lateness_seconds: int = 600
) -> DataFrame:
    """Per bike and tumbling window: readings, mean and max speed; too-late readings dropped.

    A reading counts when ``ingest_ts <= window_end + lateness``.
    """
    start = time_bin("event_ts", size_seconds)
    end = start + F.make_dt_interval(secs=F.lit(size_seconds))
    limit = end + F.make_dt_interval(secs=F.lit(lateness_seconds))
    return (
        r.withColumn("window_start", start)
        .withColumn("window_end", end)
        .filter(F.col("ingest_ts") <= limit)
        .groupBy("bike_id", "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
        )
    )


def hopping_stats(
    r: DataFrame, size_seconds: int = 600, slide_seconds: int = 300, lateness_seconds: int = 600
) -> DataFrame:
    """Per bike and hopping window (``size`` long, every ``slide``): readings and mean speed."""
    copies = size_seconds // slide_seconds
    last_start = time_bin("event_ts", slide_seconds)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(copies - 1)),
        lambda i: last_start - F.make_dt_interval(secs=i * F.lit(slide_seconds)),
    )
    exploded = r.withColumn("window_start", F.explode(starts))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds))
    return (
        exploded.withColumn("window_end", end)
        .filter(F.col("ingest_ts") <= F.col("window_end") + F.make_dt_interval(secs=F.lit(lateness_seconds)))
        .groupBy("bike_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
    )


def bike_tumbling_stats_batch(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_stats(bike_readings(spark, base, ["bike_id", "event_ts", "speed", "ingest_ts"]))


def bike_hopping_stats_batch(spark: SparkSession, base: str) -> DataFrame:
    return hopping_stats(bike_readings(spark, base, ["bike_id", "event_ts", "speed", "ingest_ts"]))


def fleet_availability(r: DataFrame, models: DataFrame, start: str, end: str) -> DataFrame:
    """Bikes per full hour from ``start`` to ``end``, home city and last known status.

    A bike's status changes at most once between two full hours, so only changes are counted:
    one bike more in the group that it joins, one fewer in the one that it leaves. Running
    sums of these changes give each hour's bikes, and no bike is listed once per hour.
    """
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    hour = F.make_dt_interval(hours=F.lit(1))
    # A reading counts from the first full hour at or after it.
    since = F.greatest(hour_start(F.col("event_ts") - F.make_dt_interval(secs=F.lit(0.000001))) + hour, first)
    known = r.filter(F.col("status").isNotNull()).select("bike_id", "event_ts", "msg_id", normalize_label("status").alias("status"), since.alias("since"))
    states = latest_per_key(known.filter(F.col("since") <= last), ["bike_id", "since"], ["event_ts", "msg_id"], ["status"])
    until = F.lead("since").over(Window.partitionBy("bike_id").orderBy("since"))
    placed = states.withColumn("until", until).join(models.select("bike_id", "home_city"), "bike_id", "left")
    group = ["home_city", "status"]
    changes = placed.select(*group, F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("more")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("more")),
    )).alias("c")).filter(F.col("c.at").isNotNull())
    sums = changes.groupBy(*group, F.col("c.at").alias("at")).agg(F.sum("c.more").alias("more"))
    order = Window.partitionBy(*group).orderBy("at")
    spans = sums.select(*group, "at", F.sum("more").over(order).alias("bikes"), F.lead("at").over(order).alias("next"))
    hours = F.sequence("at", F.coalesce(F.col("next") - hour, last), hour)
    return spans.filter(F.col("bikes") > 0).select(F.explode(hours).alias("hour_start"), *group, "bikes")


def bike_fleet_availability(spark: SparkSession, base: str) -> DataFrame:
    r = bike_readings(spark, base, ["bike_id", "event_ts", "status"])
    return fleet_availability(r, read_table(spark, base, "bike_models"), SERIES_START, SERIES_END)
