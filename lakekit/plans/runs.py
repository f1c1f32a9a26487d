"""Job run log: latest run states, longest runs, failures, service levels, capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.dates import recent
from lakekit.functions.text import contains_ci, first_line, has_term, matches, search_any
from lakekit.operators.monitor import (
    activity_breakdown,
    capacity_hours,
    latest_states,
    longest_runs,
    sla_report,
    string_columns,
)
from lakekit.session import shared, use_utc
from lakekit.sources.json_mapping import Position, map_csv
from lakekit.sources.tables import read_table

NOW = "2025-04-01 00:00:00"
RECENT_DAYS = 7


def run_log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "run_log")


def run_latest_status(spark: SparkSession, base: str) -> DataFrame:
    return latest_states(run_log(spark, base))


def run_ten_longest(spark: SparkSession, base: str) -> DataFrame:
    return longest_runs(run_latest_status(spark, base), 10)


def recent_failures(states: DataFrame, now: str = NOW, days: int = RECENT_DAYS) -> DataFrame:
    failed = states.filter((F.col("status") == "Failed") & recent("started", days * 86400, now))
    return failed.select(
        "run_id", "parent_run_id", "item_name", "item_type", "started", "ended",
        first_line("error_message").alias("error_first_line"),
    )


def run_recent_failures(spark: SparkSession, base: str) -> DataFrame:
    return recent_failures(run_latest_status(spark, base))


def run_sla_report(spark: SparkSession, base: str) -> DataFrame:
    return sla_report(shared(run_latest_status(spark, base)))


def run_activity_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return activity_breakdown(run_latest_status(spark, base))


def capacity_hot_hours(spark: SparkSession, base: str) -> DataFrame:
    return capacity_hours(run_latest_status(spark, base)).select(
        "workspace", "hour_start", "jobs", "throttles", "cu_seconds", "usage",
        "over_usage", "over_throttle", "over_jobs",
    )


def error_search(log: DataFrame) -> DataFrame:
    rows = log.distinct().filter(F.col("error_message").isNotNull())
    return rows.select(
        "run_id", "recorded_at",
        has_term("error_message", "timeout").alias("has_timeout"),
        contains_ci("error_message", "heap").alias("contains_heap"),
        matches("error_message", "stage [0-9]+").alias("stage_ref"),
        search_any(string_columns(rows), "schema").alias("any_schema"),
    )


def run_error_search(spark: SparkSession, base: str) -> DataFrame:
    return error_search(run_log(spark, base))


# Fields of the scheduler's exported run history, by position in the record.
EXPORT_MAPPING = [
    Position("run_id", 0, "string"),
    Position("item_name", 3, "string"),
    Position("status", 6, "string"),
    Position("started", 7, "timestamp"),
    Position("ended", 8, "timestamp"),
    Position("rows_read", 11, "bigint"),
    Position("cu_seconds", 15, "double"),
    Position("error_message", 17, "string"),
]


def ingest_run_export(
    spark: SparkSession,
    source: str,
    target: str,
    rejects: str,
    mapping: Sequence[Position] = EXPORT_MAPPING,
    record_end: str = "\n",
) -> DataFrame:
    """Entry point: load delimited text without a header into typed columns by position.

    ``record_end`` ends a record and may not occur inside one; exports whose texts hold line
    breaks use a control character. With it given, large files are read by many tasks.
    Records that cannot be converted go to ``rejects`` with their raw text and the reason.
    """
    use_utc(spark)
    records = spark.read.option("lineSep", record_end).text(source)
    mapped = map_csv(records, "value", mapping)
    rejected = F.col("reject_reason").isNotNull()
    mapped.filter(~rejected).select(*[m.column for m in mapping]).write.mode("errorifexists").parquet(target)
    mapped.filter(rejected).select(F.col("value").alias("raw_text"), "reject_reason").write.mode("errorifexists").parquet(rejects)
    return spark.read.parquet(target)
