"""Customer dimension: snapshots, change feeds, merges, keys and slowly changing history.

``customer_batches`` holds six staging extracts (batches 1 and 6 full snapshots, 2-5
deltas); ``customer_change_feed`` is a row-level change feed of a customer table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.hashing import row_hash, version_key
from lakekit.operators import cdc
from lakekit.operators.clean import conform, earliest_per_key, fill, latest_per_key, manage_fields
from lakekit.operators.joins import as_of_join, differs, hot_keys, reconcile
from lakekit.operators.merge import (
    MATCHED,
    NOT_MATCHED,
    NOT_MATCHED_BY_SOURCE,
    Clause,
    action_counts,
    conflicts,
    insert_missing,
    merge,
    merged_rows,
    upsert,
)
from lakekit.operators.scd import (
    empty_scd2,
    scd1_apply,
    scd2_apply,
    scd3_apply,
    valid_at,
    versions_with_age,
)
from lakekit.operators.windows import sequence_rows
from lakekit.session import use_utc, work_dir
from lakekit.sources.tables import inline, read_table
from lakekit.sources.versioned import VersionedTable

KEY = "customer_id"
HOT_SHARE = 0.001  # customers with a larger share of the sales are split over several tasks
# The eight customer attributes, in comparison and tie-break order.
ATTRIBUTES = ["name", "email", "phone", "card_number", "tax_id", "city", "state", "segment"]
SCD2_TRACKED = ["name", "city", "state", "segment"]
SCD3_TRACKED = ["city", "state"]
FEED_VALUES = ["name", "status", "tier", "email"]
AS_OF_VERSION = 120
POINT_IN_TIME = "2025-02-20 00:00:00"
HISTORY_NOW = "2025-04-01 00:00:00"


def batches(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "customer_batches")


def change_feed(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "customer_change_feed")


def reduce_snapshot(df: DataFrame, with_batch: bool = False) -> DataFrame:
    """One row per customer: greatest updated_at, [batch_id,] then the eight attributes."""
    order = ["updated_at"] + (["batch_id"] if with_batch else []) + ATTRIBUTES
    return latest_per_key(df, [KEY], order)


def in_batches(df: DataFrame, *ids: int) -> DataFrame:
    return df.filter(F.col("batch_id").isin(list(ids)))


# --- change feeds -----------------------------------------------------------------


def customer_capture_changes(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base)
    before = reduce_snapshot(in_batches(b, 1))
    after = reduce_snapshot(in_batches(b, 6))
    commit_ts = in_batches(b, 6).select(F.max("extracted_at")).scalar()
    return cdc.capture_changes(before, after, [KEY], ATTRIBUTES, F.lit(1), commit_ts)


def customer_feed_apply(spark: SparkSession, base: str) -> DataFrame:
    return cdc.apply_feed(change_feed(spark, base), [KEY], FEED_VALUES)


def customer_state_as_of(spark: SparkSession, base: str) -> DataFrame:
    return cdc.state_as_of(change_feed(spark, base), [KEY], FEED_VALUES, AS_OF_VERSION)


def customer_state_at_time(spark: SparkSession, base: str, ts: str) -> DataFrame:
    """The table as it stood at time ``ts``: the greatest version committed by then."""
    feed = change_feed(spark, base)
    return cdc.state_as_of(feed, [KEY], FEED_VALUES, cdc.version_at(feed, ts))


def customer_feed_history(spark: SparkSession, base: str) -> DataFrame:
    return cdc.feed_history(change_feed(spark, base), KEY)


# --- reconciliation, merges and keys -------------------------------------------------


def customer_snapshot_reconcile(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base)
    return reconcile(reduce_snapshot(in_batches(b, 6)), reduce_snapshot(in_batches(b, 1)), [KEY], ATTRIBUTES)


UPSERT_COLUMNS = [KEY, *ATTRIBUTES, "updated_at"]


def customer_merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base)
    target = reduce_snapshot(in_batches(b, 1), with_batch=True).select(*UPSERT_COLUMNS)
    source = reduce_snapshot(in_batches(b, 2, 3, 4, 5), with_batch=True).select(*UPSERT_COLUMNS)
    return upsert(target, source, [KEY])


def sync_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Synchronise with a full snapshot: update changed keys, insert new, delete absent."""
    clauses = [
        Clause(MATCHED, "update", differs("t", "s", ATTRIBUTES)),
        Clause(NOT_MATCHED, "insert"),
        Clause(NOT_MATCHED_BY_SOURCE, "delete"),
    ]
    return merge(target, source, [KEY], clauses, [KEY, *ATTRIBUTES])


def customer_merge_sync(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base)
    target = reduce_snapshot(in_batches(b, 1, 2, 3, 4, 5), with_batch=True).select(KEY, *ATTRIBUTES)
    source = reduce_snapshot(in_batches(b, 6), with_batch=True).select(KEY, *ATTRIBUTES)
    result = sync_merge(target, source)
    change = F.when(F.col("_action") == "keep", F.lit("none")).otherwise(F.col("_action"))
    return merged_rows(result.withColumn("change", change)).select(KEY, *ATTRIBUTES, "change")


def merge_sync_report(spark: SparkSession, base: str) -> dict[str, int]:
    """Rows per merge action of the batch-6 synchronisation, deletes included."""
    b = batches(spark, base)
    target = reduce_snapshot(in_batches(b, 1, 2, 3, 4, 5), with_batch=True).select(KEY, *ATTRIBUTES)
    source = reduce_snapshot(in_batches(b, 6), with_batch=True).select(KEY, *ATTRIBUTES)
    return action_counts(sync_merge(target, source))


def customer_merge_clauses(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base)
    target = reduce_snapshot(in_batches(b, 1)).select(KEY, *ATTRIBUTES, F.col("extracted_at").alias("last_updated"))
    source = reduce_snapshot(in_batches(b, 6)).select(KEY, *ATTRIBUTES, "extracted_at")
    clauses = [
        Clause(MATCHED, "delete", F.col("s.segment") == "governo"),
        Clause(MATCHED, "update", differs("t", "s", ATTRIBUTES), {"last_updated": F.col("s.extracted_at")}),
        Clause(NOT_MATCHED, "insert", F.col("s.email").isNotNull(), {"last_updated": F.col("s.extracted_at")}),
    ]
    result = merge(target, source, [KEY], clauses, [KEY, *ATTRIBUTES, "last_updated"])
    return merged_rows(result)


def customer_merge_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return conflicts(batches(spark, base), ["batch_id", KEY])


def customer_insert_missing(spark: SparkSession, base: str) -> DataFrame:
    b = batches(spark, base)
    cols = [KEY, *ATTRIBUTES, "updated_at", "batch_id"]
    target = reduce_snapshot(in_batches(b, 1)).select(*cols)
    source = earliest_per_key(in_batches(b, 2, 3, 4, 5, 6), [KEY], ["updated_at", "batch_id", *ATTRIBUTES]).select(*cols)
    return insert_missing(target, source, [KEY])


def dense_keys(df: DataFrame) -> DataFrame:
    """Keys 1..n in load order: by first batch, then ascending id; no gaps.

    Numbering is range-partitioned (see ``sequence_rows``), never a single-task window.
    """
    first = df.groupBy(KEY).agg(F.min("batch_id").alias("first_batch"))
    return sequence_rows(first, ["first_batch", KEY], name="customer_key").select(
        KEY, "customer_key", F.col("first_batch").cast("int")
    )


def customer_dense_keys(spark: SparkSession, base: str) -> DataFrame:
    return dense_keys(batches(spark, base))


def customer_row_hash(spark: SparkSession, base: str) -> DataFrame:
    return batches(spark, base).distinct().select(
        "batch_id", KEY, "updated_at",
        row_hash(ATTRIBUTES).alias("row_hash"),
        version_key(KEY, "updated_at").alias("version_key"),
    )


def customer_public_view(spark: SparkSession, base: str) -> DataFrame:
    current = latest_per_key(in_batches(batches(spark, base), 6), [KEY], ["updated_at", "name", "city"])
    return current.select(KEY, "name", "city", "state", "segment")


# --- slowly changing dimensions ------------------------------------------------------

SCD2_TYPES = [(c, "STRING") for c in SCD2_TRACKED]
HASH_TYPES = [(c, "STRING") for c in ATTRIBUTES]


def batch_ids(df: DataFrame) -> list[int]:
    """The batch numbers present, in load order (a handful of values)."""
    return [r.batch_id for r in df.select("batch_id").distinct().orderBy("batch_id").collect()]


def scd2_versions(staging: DataFrame, tracked: Sequence[str] = SCD2_TRACKED, with_hash: bool = False) -> DataFrame:
    """The type-2 dimension after applying every batch in order.

    Each batch's result is checkpointed to the shared checkpoint folder, which bounds
    the plan and lets a lost executor recompute from the last batch only.
    """
    spark = staging.sparkSession
    types = [(c, "STRING") for c in tracked]
    dim = empty_scd2(spark, "BIGINT", types, KEY, with_hash=with_hash)
    for bid in batch_ids(staging):
        dim = scd2_apply(
            dim, staging.filter(F.col("batch_id") == bid), KEY, tracked, with_hash=with_hash
        ).checkpoint()
    return dim


def scd2_load(spark: SparkSession, source: str, target: str, only_batches: Sequence[int] | None = None) -> DataFrame:
    """Entry point: apply staging batches to the type-2 dimension stored at ``target``.

    Each batch commits all current versions and those that it closed; versions closed before
    stay where they are (see ``scd2_table``). So a batch costs as much as there are customers,
    however long their history is, and a rerun of a batch closes nothing.
    """
    use_utc(spark)
    staging = spark.read.parquet(source)
    table = VersionedTable(spark, target)
    empty = empty_scd2(spark, "BIGINT", SCD2_TYPES, KEY)
    for bid in only_batches or batch_ids(staging):
        current = table.read(schema=empty.schema).filter("is_current").select(*empty.columns) if table.exists() else empty
        last_key, written = int(table.last_metrics().get("last_key", 0)), Observation()
        new = scd2_apply(current, staging.filter(F.col("batch_id") == bid), KEY, SCD2_TRACKED, last_key=last_key)
        new = new.observe(written, F.max("customer_key").alias("key"))
        table.commit(
            new, f"scd2 batch {bid}", lambda: {"last_key": max(last_key, written.get["key"] or 0)}, partition_by=["is_current"]
        )
    return scd2_table(spark, target)


def scd2_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored type-2 dimension: the newest commit's current versions, and every commit's closed ones."""
    table = VersionedTable(spark, target)
    empty = empty_scd2(spark, "BIGINT", SCD2_TYPES, KEY)
    folders = [r.location for r in table.history().select("location").collect()]
    closed = [spark.read.schema(empty.schema).parquet(f).filter("not is_current") for f in folders]
    return reduce(DataFrame.unionByName, closed, table.read(schema=empty.schema).filter("is_current")).select(*empty.columns)


def customer_scd2_load(spark: SparkSession, base: str) -> DataFrame:
    return scd2_load(spark, f"{base.rstrip('/')}/customer_batches.parquet", work_dir(spark, "scd2"))


def customer_scd2_hash_diff(spark: SparkSession, base: str) -> DataFrame:
    return scd2_versions(batches(spark, base), ATTRIBUTES, with_hash=True)


def customer_scd2_history(spark: SparkSession, base: str) -> DataFrame:
    dim = scd2_versions(batches(spark, base))
    return versions_with_age(dim, KEY, HISTORY_NOW).select(
        KEY, "valid_from", "valid_to", "is_current", "city", "state", "days_active"
    )


def customer_point_in_time(spark: SparkSession, base: str) -> DataFrame:
    dim = scd2_versions(batches(spark, base))
    return valid_at(dim, POINT_IN_TIME).select(KEY, "name", "city", "state", "segment", "valid_from")


def sales_customer_as_of_join(spark: SparkSession, base: str) -> DataFrame:
    dim = scd2_versions(batches(spark, base))
    sales = read_table(spark, base, "sale_records")
    facts = sales.distinct().filter(F.col(KEY).isNotNull()).select("sale_id", "updated_at", "ingested_at", "source_file", KEY).checkpoint()
    versions = dim.select(KEY, "city", F.col("state").alias("customer_state"), "segment", "valid_from", "valid_to")
    return as_of_join(facts, versions, KEY, "updated_at", hot=hot_keys(sales, KEY, HOT_SHARE)).select(
        "sale_id", "updated_at", "ingested_at", "source_file", KEY, "city", "customer_state", "segment"
    )


SCD1_SCHEMA = ", ".join([f"{KEY} BIGINT"] + [f"{c} STRING" for c in ATTRIBUTES] + ["updated_at TIMESTAMP", "modified_at TIMESTAMP"])


def scd1_table(staging: DataFrame) -> DataFrame:
    spark = staging.sparkSession
    table = inline(spark, [], SCD1_SCHEMA)
    for bid in batch_ids(staging):
        table = scd1_apply(
            table, staging.filter(F.col("batch_id") == bid), KEY, ATTRIBUTES, tiebreak=ATTRIBUTES
        ).checkpoint()
    return table


def scd1_load(spark: SparkSession, source: str, target: str, only_batches: Sequence[int] | None = None) -> DataFrame:
    """Entry point: apply staging batches to the type-1 table stored at ``target``,
    committing the table after each batch."""
    use_utc(spark)
    staging = spark.read.parquet(source)
    table = VersionedTable(spark, target)
    for bid in only_batches or batch_ids(staging):
        current = table.read() if table.exists() else inline(spark, [], SCD1_SCHEMA)
        new = scd1_apply(current, staging.filter(F.col("batch_id") == bid), KEY, ATTRIBUTES, tiebreak=ATTRIBUTES)
        table.commit(new, f"scd1 batch {bid}")
    return table.read()


def customer_scd1_load(spark: SparkSession, base: str) -> DataFrame:
    return scd1_load(spark, f"{base.rstrip('/')}/customer_batches.parquet", work_dir(spark, "scd1"))


SCD3_SCHEMA = ", ".join(
    [f"{KEY} BIGINT"]
    + [f"{p}{a} {t}" for a in SCD3_TRACKED for p, t in (("current_", "STRING"), ("previous_", "STRING"))]
    + [f"{a}_change_date TIMESTAMP" for a in SCD3_TRACKED]
    + ["last_applied TIMESTAMP"]
)


def scd3_table(staging: DataFrame) -> DataFrame:
    spark = staging.sparkSession
    table = inline(spark, [], SCD3_SCHEMA)
    for bid in batch_ids(staging):
        table = scd3_apply(
            table, staging.filter(F.col("batch_id") == bid), KEY, SCD3_TRACKED, tiebreak=SCD3_TRACKED
        ).checkpoint()
    return table


def customer_scd3_load(spark: SparkSession, base: str) -> DataFrame:
    return scd3_table(batches(spark, base)).select(
        KEY, "current_city", "previous_city", "city_change_date",
        "current_state", "previous_state", "state_change_date",
    )


# Declared silver customer table: personal identifiers (phone, card, tax id) are not part
# of it; ``country`` is absent from the staging extracts and takes its default.
SILVER_CUSTOMER_SCHEMA = (
    "customer_id BIGINT, customer_name STRING, email STRING, city STRING, state STRING, "
    "segment STRING, country STRING, load_batch INT, updated_at TIMESTAMP"
)
SILVER_DEFAULTS = {"country": "BR"}
UNKNOWN_SEGMENT = "desconhecido"


def conformed_batches(staging: DataFrame) -> DataFrame:
    """Staging rows shaped to the declared silver customer table.

    Fields are renamed and dropped, columns are converted to the declared types in the
    declared order, absent columns take their defaults, and a missing segment is filled.
    """
    shaped = manage_fields(
        staging,
        remove=["phone", "card_number", "tax_id", "extracted_at"],
        rename={"name": "customer_name", "batch_id": "load_batch"},
    )
    return fill(conform(shaped, SILVER_CUSTOMER_SCHEMA, SILVER_DEFAULTS), {"segment": UNKNOWN_SEGMENT})


def customer_conformed_batches(spark: SparkSession, base: str) -> DataFrame:
    return conformed_batches(batches(spark, base))
