"""Incidents of devices: opened by a first error, closed by the next OK.

All errors that have the same next OK are one incident. So an incident needs no state machine
over its device's history, only the time of the next OK, and a late message changes no more
than the day it belongs to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.streaming.folded import FoldedTable
from lakekit.streaming.jobs import MESSAGE_SCHEMA, run_on_new_messages
from lakekit.streaming.runner import file_stream

DAY_S = 86_400


def marks(readings: DataFrame) -> DataFrame:
    """Errors and OKs per device and time; other readings change no incident."""
    told = readings.filter(F.col("device_id").isNotNull() & F.col("reading_ts").isNotNull() & F.col("status").isin("ERROR", "OK"))
    return told.groupBy("device_id", "reading_ts").agg(
        F.count_if(F.col("status") == "ERROR").alias("errors"), F.count_if(F.col("status") == "OK").alias("oks")
    )


def _fold_marks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("device_id", "reading_ts").agg(F.sum("errors").alias("errors"), F.sum("oks").alias("oks"))


def day_incidents(day_marks: DataFrame) -> DataFrame:
    """Each day's part of the incidents, and its first OK as a row without errors.

    An incident that is still open at the end of the day has no ``closed_at`` here. An OK at
    the time of an error of the same device is ignored.
    """
    day = F.floor(F.unix_seconds("reading_ts") / DAY_S)
    ok_at = F.when(F.col("errors") == 0, F.col("reading_ts"))
    later = Window.partitionBy("device_id", "day").orderBy(F.col("reading_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = day_marks.withColumn("day", day).withColumn("ok_at", ok_at).withColumn("closed_at", F.min("ok_at").over(later))
    parts = rows.filter(F.col("errors") > 0).groupBy("device_id", "day", "closed_at").agg(
        F.min("reading_ts").alias("opened_at"), F.sum("errors").alias("errors")
    )
    first_ok = rows.filter(F.col("ok_at").isNotNull()).groupBy("device_id", "day").agg(F.min("ok_at").alias("closed_at"))
    return parts.unionByName(first_ok.withColumn("errors", F.lit(0).cast("bigint")), allowMissingColumns=True)


def _newest_revision(parts: DataFrame) -> DataFrame:
    newest = parts.groupBy(F.col("day").alias("_day")).agg(F.max("revision").alias("_revision"))
    return parts.join(newest, (F.col("day") == F.col("_day")) & (F.col("revision") == F.col("_revision")), "left_semi")


def _marks_table(spark: SparkSession, target: str) -> FoldedTable:
    return FoldedTable(spark, f"{target}/marks", _fold_marks, F.floor(F.unix_seconds("reading_ts") / DAY_S))


def _incident_table(spark: SparkSession, target: str) -> FoldedTable:
    return FoldedTable(spark, f"{target}/incidents", _newest_revision, F.col("day"))


def incident_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    readings: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
    trigger: str = "available_now",
):
    """Keep a table of incidents from a stream of broker messages.

    ``readings`` turns messages into rows with device_id, reading_ts and status. A micro-batch
    revises the incidents of the days that its readings belong to, however late they come.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = _marks_table(spark, target)
        days = table.update(marks(readings(batch)), batch_id)
        parts = table.parts(before=batch_id + 1)
        touched = table.fold(table.stored({day: parts[day] for day in days}))
        _incident_table(spark, target).update(day_incidents(touched).withColumn("revision", F.lit(batch_id).cast("bigint")), batch_id)

    return run_on_new_messages(file_stream(spark, source, MESSAGE_SCHEMA, max_files=max_files), handle, checkpoint, trigger)


def incidents(spark: SparkSession, target: str) -> DataFrame:
    """One row per incident; ``closed_at`` is NULL while it is open.

    An incident open at the end of a day is closed by the first OK of a later day. Only these
    rows, at most two per device and day, are put in order.
    """
    parts = _incident_table(spark, target).read().select("device_id", "day", "opened_at", "closed_at", "errors")
    open_or_ok = F.col("closed_at").isNull() | (F.col("errors") == 0)
    later_days = Window.partitionBy("device_id").orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    next_ok = F.min(F.when(F.col("errors") == 0, F.col("closed_at"))).over(later_days)
    continued = parts.filter(open_or_ok).withColumn("_next_ok", next_ok).filter(F.col("errors") > 0)
    whole = parts.filter(~open_or_ok).unionByName(continued.withColumn("closed_at", F.col("_next_ok")).drop("_next_ok"))
    return whole.groupBy("device_id", "closed_at").agg(F.min("opened_at").alias("opened_at"), F.sum("errors").alias("errors")).select(
        "device_id", "opened_at", "closed_at", "errors"
    )
