"""The source sales table's database change log: net effects, ranges, masks, history
and restartable replication from a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.dates import iso_date
from lakekit.operators import cdc
from lakekit.operators.windows import sequence_rows
from lakekit.plans.sales import latest_sale_version
from lakekit.session import use_utc, work_dir
from lakekit.sources.tables import read_table
from lakekit.sources.versioned import VersionedTable

KEY = "sale_id"
VALUES = ["customer_id", "product_id", "sale_date", "amount"]
MASK_NAMES = ["sale_id", "customer_id", "product_id", "sale_date", "amount"]  # bits 0..4
RANGE_START = "2025-02-01 00:00:00"
RANGE_END = "2025-02-08 00:00:00"
REPLICATION_SPLIT = "2025-02-15 00:00:00"


def change_log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sale_change_log")


def sales_cdc_net_changes(spark: SparkSession, base: str) -> DataFrame:
    return cdc.net_log_changes(change_log(spark, base), KEY, VALUES)


def read_range(log: DataFrame, start: str, end: str) -> DataFrame:
    """Changes committed in [start, end), numbered in log order."""
    rows = log.filter(
        (F.col("tran_end_time") >= F.lit(start).cast("timestamp"))
        & (F.col("tran_end_time") < F.lit(end).cast("timestamp"))
    )
    return sequence_rows(rows, cdc.LOG_ORDER, name="commit_order")


def read_position_range(log: DataFrame, start_lsn: bytes, end_lsn: bytes) -> DataFrame:
    """Changes with start_lsn in [start_lsn, end_lsn), numbered in log order."""
    rows = log.filter((F.col("start_lsn") >= F.lit(start_lsn)) & (F.col("start_lsn") < F.lit(end_lsn)))
    return sequence_rows(rows, cdc.LOG_ORDER, name="commit_order")


def sales_cdc_read_range(spark: SparkSession, base: str) -> DataFrame:
    return read_range(change_log(spark, base), RANGE_START, RANGE_END)


def sales_cdc_changed_columns(spark: SparkSession, base: str) -> DataFrame:
    return change_log(spark, base).filter(F.col("operation") == cdc.OP_AFTER).select(
        "start_lsn", "seqval", KEY, cdc.mask_columns(F.col("update_mask"), MASK_NAMES).alias("changed_columns")
    )


def sales_cdc_history(spark: SparkSession, base: str) -> DataFrame:
    return cdc.log_history(change_log(spark, base), KEY)


# --- replication --------------------------------------------------------------------

STATE_COLUMNS = [KEY, *VALUES, "_pos", "_deleted"]


def snapshot(raw_sales: DataFrame) -> DataFrame:
    """The starting snapshot: latest export per sale, typed like the source table."""
    latest = latest_sale_version(raw_sales)
    return latest.select(
        KEY, "customer_id", "product_id",
        iso_date("sale_date").alias("sale_date"),
        F.col("amount").try_cast("decimal(10,2)").alias("amount"),
    )


def _position_literal(metrics) -> F.Column | None:
    if not metrics or "last_lsn" not in metrics:
        return None
    return F.struct(
        F.unhex(F.lit(metrics["last_lsn"])).alias("start_lsn"),
        F.unhex(F.lit(metrics["last_seqval"])).alias("seqval"),
        F.lit(int(metrics["last_operation"])).alias("operation"),
    )


def log_position_of(table: VersionedTable, version: int) -> F.Column | None:
    """The log position that a version of the replica reached; None for the bare snapshot."""
    return _position_literal(table.history().filter(F.col("version") == version).first().metrics)


def replicate(
    spark: SparkSession,
    sales_source: str,
    log_source: str,
    target: str,
    until: str | None = None,
) -> dict:
    """Entry point: bring the replica at ``target`` forward by one range of the log.

    The first run seeds the replica from the raw exports. Each run takes the log rows
    after the stored position up to a bound fixed at the start (``until`` as a commit
    time, else the end of the log), applies per key its last change in log order, and
    commits the new state with the position reached and counts per kind of change.
    The state keeps each key's last applied position and a delete marker, so a
    replayed older change never revives or overwrites a newer state: reapplying a
    range changes nothing.
    """
    use_utc(spark)
    table = VersionedTable(spark, target)
    log = spark.read.parquet(log_source).filter(F.col("operation") != cdc.OP_BEFORE)
    if table.exists():
        state = table.read()
        after = _position_literal(table.last_metrics())
    else:
        seed = snapshot(spark.read.parquet(sales_source))
        state = seed.withColumn("_pos", F.lit(None).cast("struct<start_lsn:binary,seqval:binary,operation:int>")).withColumn(
            "_deleted", F.lit(False)
        )
        after = None
    pos = cdc.log_position()
    bounded = log if until is None else log.filter(F.col("tran_end_time") <= F.lit(until).cast("timestamp"))
    top = bounded.select(F.max(pos).alias("p")).first().p
    if top is None:
        if not table.exists():
            table.commit(state, "snapshot", {})
        return {"deletes": 0, "inserts": 0, "updates": 0}
    upper = F.struct(F.lit(top.start_lsn).alias("start_lsn"), F.lit(top.seqval).alias("seqval"), F.lit(top.operation).alias("operation"))
    batch = log.filter(pos <= upper)
    if after is not None:
        batch = batch.filter(pos > after)
    batch = batch.checkpoint()
    counts = {
        r.operation: r.n for r in batch.groupBy("operation").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    last = batch.groupBy(KEY).agg(
        F.max_by(F.struct(*[F.col(v) for v in VALUES], F.col("operation"), pos.alias("p")), pos).alias("c")
    ).select(
        KEY, *[F.col(f"c.{v}").alias(v) for v in VALUES],
        F.col("c.p").alias("_pos"), (F.col("c.operation") == cdc.OP_DELETE).alias("_deleted"),
    )
    joined = state.alias("s").join(last.alias("n"), KEY, "full_outer")
    take_new = F.col("n._pos").isNotNull() & (F.col("s._pos").isNull() | (F.col("n._pos") > F.col("s._pos")))
    new_state = joined.select(
        KEY, *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in STATE_COLUMNS[1:]]
    )
    table.commit(
        new_state,
        "replicate",
        {
            "last_lsn": top.start_lsn.hex(),
            "last_seqval": top.seqval.hex(),
            "last_operation": top.operation,
            "deletes": counts.get(cdc.OP_DELETE, 0),
            "inserts": counts.get(cdc.OP_INSERT, 0),
            "updates": counts.get(cdc.OP_AFTER, 0),
        },
    )
    return {"deletes": counts.get(cdc.OP_DELETE, 0), "inserts": counts.get(cdc.OP_INSERT, 0), "updates": counts.get(cdc.OP_AFTER, 0)}


def replica(spark: SparkSession, target: str) -> DataFrame:
    """The live rows of a replica."""
    return VersionedTable(spark, target).read().filter(~F.col("_deleted")).select(KEY, *VALUES)


def sales_cdc_replicate(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "replica")
    sales_path = f"{base.rstrip('/')}/sale_records.parquet"
    log_path = f"{base.rstrip('/')}/sale_change_log.parquet"
    replicate(spark, sales_path, log_path, root, until=REPLICATION_SPLIT)
    replicate(spark, sales_path, log_path, root)
    return replica(spark, root)
