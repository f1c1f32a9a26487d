"""Run-log analytics: latest states, durations, service levels, activities, capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import day_of, hour_start, micros, seconds_between
from lakekit.operators.clean import latest_per_key
from lakekit.operators.windows import exact_quantile, fill_direction

STATE_COLUMNS = [
    "run_id", "parent_run_id", "workspace", "item_name", "item_type", "status", "started",
    "ended", "triggered_by", "rows_read", "rows_written", "cu_seconds", "throttled", "error_message",
]
FINAL_STATUSES = ["Succeeded", "Failed", "Cancelled"]


def latest_states(log: DataFrame) -> DataFrame:
    """Per run, its snapshot with greatest recorded_at; ties prefer a set end, then status."""
    order = [F.col("recorded_at"), F.col("ended").isNotNull(), F.col("status")]
    return latest_per_key(log, ["run_id"], order).select(*STATE_COLUMNS)


def duration_s():
    return seconds_between("started", "ended")


def longest_runs(states: DataFrame, k: int = 10) -> DataFrame:
    finished = states.filter(F.col("parent_run_id").isNull() & F.col("ended").isNotNull())
    order = [F.col("duration_s").desc(), F.col("run_id").asc()]
    top = finished.withColumn("duration_s", duration_s()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "run_id", "workspace", "item_name", "status", "started", "duration_s"
    )


def sla_report(
    states: DataFrame,
    success_target: float = 0.99,
    mean_target_s: float = 1800,
    p95_target_s: float = 2700,
) -> DataFrame:
    """Per item: success rate, mean and P95 duration, mean time to recover, targets met.

    Time to recover pairs each failure with the earliest later-started success of the
    same item; items are split by day so one busy item does not become one task.
    """
    keys = ["workspace", "item_name"]
    runs = states.filter(F.col("parent_run_id").isNull() & F.col("status").isin(FINAL_STATUSES))
    runs = runs.withColumn("duration_s", duration_s())
    success = F.col("status") == "Succeeded"
    ordered = runs.withColumn("_start_us", micros("started")).withColumn("_not_success", ~success).withColumn(
        "_success_end", F.when(success, F.col("ended"))
    )
    nxt = fill_direction(
        ordered, "_success_end", keys, ["_start_us", "_not_success"], day_of("started"),
        "_next_success_end", "backward",
    )
    resolve = F.when(
        F.col("status") == "Failed", seconds_between("ended", "_next_success_end")
    )
    per_item = nxt.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        (F.count_if(success) / F.count(F.lit(1))).alias("success_rate"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.avg(resolve).alias("resolve_s"),
    )
    p95 = exact_quantile(runs, keys, "duration_s", 0.95, F.floor(F.col("duration_s") / 60), "p95_duration_s")
    p95 = p95.withColumnsRenamed({k: f"_{k}" for k in keys})
    same_item = F.col(keys[0]).eqNullSafe(F.col(f"_{keys[0]}")) & F.col(keys[1]).eqNullSafe(F.col(f"_{keys[1]}"))
    per_item = per_item.join(p95, same_item, "left").select(*keys, "runs", "success_rate", "mean_duration_s", "p95_duration_s", "resolve_s")
    meets = (
        (F.col("success_rate") > success_target)
        & (F.col("mean_duration_s") < mean_target_s)
        & (F.col("p95_duration_s") < p95_target_s)
    )
    return per_item.withColumn("meets_target", F.coalesce(meets, F.lit(False)))


def activity_breakdown(states: DataFrame) -> DataFrame:
    """Each finished workflow run against its activities: time, overhead, throughput."""
    parents = states.filter(
        F.col("parent_run_id").isNull() & (F.col("item_type") == "Workflow") & F.col("ended").isNotNull()
    ).select("run_id", "item_name", duration_s().alias("duration_s"))
    children = (
        states.filter(F.col("parent_run_id").isNotNull())
        .groupBy(F.col("parent_run_id").alias("run_id"))
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum(F.when(F.col("ended").isNotNull(), duration_s())).alias("activity_s"),
            F.sum("rows_written").alias("rows_written"),
        )
    )
    j = parents.join(children, "run_id", "left")
    activity_s = F.coalesce(F.col("activity_s"), F.lit(0.0))
    return j.select(
        "run_id", "item_name", "duration_s",
        F.coalesce(F.col("activities"), F.lit(0)).cast("bigint").alias("activities"),
        activity_s.alias("activity_s"),
        (F.col("duration_s") - activity_s).alias("overhead_s"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
        F.when(F.col("duration_s") != 0, F.col("rows_written") / F.col("duration_s")).alias("throughput"),
    )


def capacity_hours(
    states: DataFrame,
    capacity_units: float = 2.0,
    usage_limit: float = 0.8,
    throttle_limit: int = 10,
    jobs_limit: int = 100,
) -> DataFrame:
    """Workspace hours over a usage, throttling or job-count threshold."""
    per_hour = states.groupBy("workspace", hour_start("started").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("throttled")).alias("throttles"),
        F.coalesce(F.sum("cu_seconds"), F.lit(0.0)).alias("cu_seconds"),
    )
    flagged = per_hour.withColumns(
        {
            "usage": F.col("cu_seconds") / F.lit(capacity_units * 3600),
        }
    ).withColumns(
        {
            "over_usage": F.col("usage") > usage_limit,
            "over_throttle": F.col("throttles") > throttle_limit,
            "over_jobs": F.col("jobs") > jobs_limit,
        }
    )
    return flagged.filter(F.col("over_usage") | F.col("over_throttle") | F.col("over_jobs"))


def string_columns(df: DataFrame) -> Sequence[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
