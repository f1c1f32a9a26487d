"""Loads into stored tables: full reload, high-water-mark increments, look-back
re-merges, repeatable window reloads, schema evolution and metered copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


from lakekit.operators.clean import latest_per_key
from lakekit.operators.merge import upsert
from lakekit.operators.windows import sequence_rows
from lakekit.sources.tables import inline, list_files
from lakekit.sources.versioned import VersionedTable, read_log

FIRST_MARK = "1900-01-01 00:00:00"
CONTROL_SCHEMA = "table_name STRING, last_watermark TIMESTAMP, updated_at TIMESTAMP, target_version BIGINT"


def full_reload(spark: SparkSession, source: DataFrame, target: str, now: str) -> DataFrame:
    """Replace the target's rows and schema with the source, stamped with ``load_date``.

    The target is a versioned table: the reload commits a new version, so readers see
    only the new rows and columns, and the old version's files are left in place.
    """
    table = VersionedTable(spark, target)
    table.commit(source.withColumn("load_date", F.lit(now).cast("timestamp")), "full reload")
    return table.read()


UNKNOWN_KEY = -1


def load_dimension(spark: SparkSession, rows: DataFrame, target: str, natural: Sequence[str], key: str) -> DataFrame:
    """Store a dimension whose rows carry a surrogate ``key``, plus one unknown member.

    ``natural`` columns identify a row and are never NULL. Rows stored before keep their
    key and new ones are numbered above the greatest, so a rerun changes no key. Members that
    ``rows`` no longer has stay as they were: facts refer to them, and their key isn't given
    to others. The unknown member has key -1 and NULL in every other column.
    """
    table = VersionedTable(spark, target)
    fresh, known, top = rows.select(*natural), None, 0
    if table.exists():
        members = table.read().filter(F.col(key) != UNKNOWN_KEY)
        known = members.select(*natural, key)
        fresh = fresh.join(known, list(natural), "left_anti")
        top = known.select(F.max(key)).first()[0] or 0
    keys = sequence_rows(fresh, natural, key, start=top + 1)
    keyed = rows.join(keys if known is None else known.unionByName(keys), list(natural))
    if known is not None:
        gone = members.join(rows.select(*natural), list(natural), "left_anti")
        keyed = keyed.unionByName(gone, allowMissingColumns=True)
    unknown = inline(spark, [(UNKNOWN_KEY,)], f"{key} BIGINT")
    table.commit(keyed.unionByName(unknown, allowMissingColumns=True), "dimension load")
    return table.read()


class ControlTable:
    """Append-only log of load marks: (table_name, last_watermark, updated_at, target_version)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> DataFrame:
        return read_log(self.spark, self.path, CONTROL_SCHEMA)

    def mark(self, table: str):
        """The newest mark of ``table`` (None when absent)."""
        rows = (
            self.rows().filter(F.col("table_name") == table).orderBy(F.col("updated_at").desc()).limit(1).collect()
        )
        return rows[0] if rows else None

    def advance(self, table: str, mark, version: int) -> None:
        row = (table, mark, dt.datetime.now(dt.timezone.utc), version)
        inline(self.spark, [row], CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def incremental_id_load(
    spark: SparkSession,
    source: str,
    target: str,
    control: str,
    table_name: str,
    keys: Sequence[str],
    id_col: str,
) -> dict:
    """Load rows whose increasing id is above the stored mark (inserts only).

    The upper id is fixed first and stored after the write, like ``incremental_load``;
    an id mark cannot see updates of rows already loaded.
    """
    ctl = IdControlTable(spark, control)
    table = VersionedTable(spark, target)
    last = ctl.mark(table_name)
    src = spark.read.parquet(source)
    upper = src.select(F.max(id_col)).first()[0]
    if upper is None or (last is not None and upper <= last):
        return {"rows": 0, "mark": last}
    col = F.col(id_col)
    batch = src.filter(col <= F.lit(upper))
    if last is not None:
        batch = batch.filter(col > F.lit(last))
    new = table.read().unionByName(batch.join(table.read().select(*keys), list(keys), "left_anti")) if table.exists() else batch
    version = table.commit(new, f"id load of {table_name}")
    ctl.advance(table_name, upper, version)
    return {"version": version, "mark": upper}


class IdControlTable(ControlTable):
    """Control log for id marks: (table_name, last_id, updated_at, target_version)."""

    schema = "table_name STRING, last_id BIGINT, updated_at TIMESTAMP, target_version BIGINT"

    def rows(self) -> DataFrame:
        return read_log(self.spark, self.path, self.schema)

    def mark(self, table: str):
        rows = self.rows().filter(F.col("table_name") == table).orderBy(F.col("updated_at").desc()).limit(1).collect()
        return rows[0].last_id if rows else None

    def advance(self, table: str, mark, version: int) -> None:
        row = (table, int(mark), dt.datetime.now(dt.timezone.utc), version)
        inline(self.spark, [row], self.schema).coalesce(1).write.mode("append").parquet(self.path)


def incremental_load(
    spark: SparkSession,
    source: str,
    target: str,
    control: str,
    table_name: str,
    keys: Sequence[str],
    order: Sequence[str],
    mark_col: str,
) -> dict:
    """Load rows changed since the stored mark and upsert them by key.

    The upper bound U is fixed before reading; rows with ``mark < col <= U`` are taken,
    reduced to the greatest ``order`` per key and upserted into a new target version.
    Only after that write succeeds does the mark advance to U; a run with no rows
    leaves everything as it is, so reruns change nothing.
    """
    ctl = ControlTable(spark, control)
    table = VersionedTable(spark, target)
    last = ctl.mark(table_name)
    mark = last.last_watermark if last is not None else dt.datetime.fromisoformat(FIRST_MARK)
    src = spark.read.parquet(source)
    upper = src.select(F.max(mark_col)).first()[0]
    if upper is None or upper <= mark:
        return {"rows": 0, "mark": mark}
    col = F.col(mark_col)
    batch = src.filter((col > F.lit(mark)) & (col <= F.lit(upper)))
    latest = latest_per_key(batch, keys, order).select(*src.columns)
    new = upsert(table.read(), latest, keys) if table.exists() else latest
    version = table.commit(new, f"incremental load of {table_name}")
    ctl.advance(table_name, upper, version)
    return {"version": version, "mark": upper}


def lookback_load(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[str],
    date_col: str,
    days: int,
    now: str,
) -> DataFrame:
    """Re-merge every source row changed in the last ``days`` so late arrivals land.

    Source rows with ``date_col >= now - days`` are reduced per key and replace or add
    target rows; target rows outside the look-back keep their values. Running it twice
    gives the same table.
    """
    table = VersionedTable(spark, target)
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    recent = source.filter(F.col(date_col) >= cutoff)
    current = table.read()
    latest = latest_per_key(recent, keys, order).select(*current.columns)
    table.commit(upsert(current, latest, keys), f"look-back load, {days} days")
    return table.read()


def slice_days(start: str, end: str) -> list[str]:
    """Calendar days touched by [start, end) (run parameters, not data)."""
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end)
    days = []
    d = s.date()
    while dt.datetime.combine(d, dt.time()) < e:
        days.append(d.isoformat())
        d += dt.timedelta(days=1)
    return days


def reload_window(
    spark: SparkSession,
    target: str,
    source: DataFrame,
    ts: str,
    start: str,
    end: str,
    day_col: str = "day",
) -> DataFrame:
    """Replace exactly the target rows with ``ts`` in [start, end) by the source's.

    The target is partitioned by ``day_col`` (date of ``ts``). Only the days the slice
    touches are rewritten, with dynamic partition overwrite; rows of those days outside
    the slice are carried over. The new day contents are checkpointed first, which cuts
    their lineage from the files being replaced. Rerunning gives the same rows.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    days = slice_days(start, end)
    in_slice = (F.col(ts) >= lo) & (F.col(ts) < hi)
    current = spark.read.parquet(target)
    carried = current.filter(F.col(day_col).cast("string").isin(days) & ~in_slice)
    fresh = source.filter(in_slice).withColumn(day_col, F.to_date(ts))
    rewritten = carried.unionByName(fresh.select(*current.columns)).checkpoint()
    day = F.col(day_col).cast("string")
    held = {r[0] for r in current.filter(day.isin(days)).select(day).distinct().collect()}
    filled = {r[0] for r in rewritten.select(day).distinct().collect()}
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(target)
    # Dynamic overwrite leaves days alone that got no rows; theirs are replaced by none.
    for emptied in sorted(held - filled):
        current.drop(day_col).limit(0).write.mode("overwrite").parquet(f"{target}/{day_col}={emptied}")
    return spark.read.parquet(target)


def append_evolving(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append a batch that may carry new columns; old files are not rewritten.

    The table is read with ``mergeSchema``, so older rows read new columns as NULL.
    """
    batch.write.mode("append").parquet(target)
    return spark.read.option("mergeSchema", "true").parquet(target)


def copy_with_metrics(
    spark: SparkSession, source: str, sink: str, where: Column | None = None
) -> dict:
    """Copy rows (optionally filtered) and report rows and bytes read and written.

    Row counts come from ``observe`` on the one pass that writes the sink.
    """
    src = spark.read.parquet(source)
    read_obs = Observation("read")
    write_obs = Observation("written")
    rows = src.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    if where is not None:
        rows = rows.filter(where)
    rows = rows.observe(write_obs, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("errorifexists").parquet(sink)

    def size(path: str) -> int:
        files = list_files(spark, path).filter(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[._]"))
        return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])

    return {
        "rows_read": int(read_obs.get["rows"]),
        "rows_written": int(write_obs.get["rows"]),
        "bytes_read": size(source),
        "bytes_written": size(sink),
    }
