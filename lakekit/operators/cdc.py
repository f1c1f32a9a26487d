"""Change data: capture from snapshots, net effects, applying feeds and database logs.

Two change formats are handled:

* a row-level feed with ``_change_type`` (insert, update_preimage, update_postimage,
  delete) and ``_commit_version`` / ``_commit_timestamp``;
* a database change log with an operation code (1 delete, 2 insert, 3 value before
  update, 4 value after update), a log position (``start_lsn``, ``seqval``) and an
  update mask.

Every "last change per key" is a ``max_by`` over a struct of the ordering columns, so
keys with many changes are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.operators.joins import differs

INSERT = "insert"
DELETE = "delete"
PRE = "update_preimage"
POST = "update_postimage"
# Within one commit version: a delete comes before an insert, and an insert before an
# update post-image.
KIND_RANK = {DELETE: 0, INSERT: 1, POST: 2}

OP_DELETE, OP_INSERT, OP_BEFORE, OP_AFTER = 1, 2, 3, 4
LOG_ORDER = ["start_lsn", "seqval", "operation"]


def capture_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    version: Column,
    commit_ts: Column,
) -> DataFrame:
    """Row-level changes between two snapshots with one row per key.

    Keys only in ``after`` give an insert; keys only in ``before`` a delete; keys whose
    ``compare`` columns differ NULL-safely give a pre-image and a post-image.
    """
    keys = list(keys)
    b = before.select(*keys, F.struct(*compare).alias("b"), F.lit(True).alias("_b"))
    a = after.select(*keys, F.struct(*compare).alias("a"), F.lit(True).alias("_a"))
    j = b.join(a, keys, "full_outer")
    has_b = F.col("_b").isNotNull()
    has_a = F.col("_a").isNotNull()
    changed = has_a & has_b & differs("b", "a", compare)

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in compare], F.lit(kind).alias("_change_type"))

    rows = F.array(
        F.when(has_a & ~has_b, image("a", INSERT)),
        F.when(has_b & ~has_a, image("b", DELETE)),
        F.when(changed, image("b", PRE)),
        F.when(changed, image("a", POST)),
    )
    return (
        j.select(*keys, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("c"))
        .select(*keys, "c.*")
        .withColumn("_commit_version", version.cast("bigint"))
        .withColumn("_commit_timestamp", commit_ts)
    )


def kind_rank(col: str = "_change_type") -> Column:
    expr = None
    for kind, rank in KIND_RANK.items():
        cond = F.col(col) == kind
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def last_change_per_key(feed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the change that decides its state.

    Pre-images are ignored and exact repeats count once. Changes are ordered by commit
    version, then delete < insert < post-image, then the greatest values (NULL lowest).
    """
    keys = list(keys)
    changes = feed.filter(F.col("_change_type") != PRE).distinct()
    order = F.struct(
        F.col("_commit_version"), kind_rank(), *[F.col(v) for v in values]
    )
    row = F.struct(*[F.col(v) for v in values], F.col("_change_type"), F.col("_commit_version"))
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(row, order).alias("_last"))
        .select(*keys, "_last.*")
    )


def apply_feed(feed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The table a feed leaves behind: one row per live key and its deciding version."""
    last = last_change_per_key(feed, keys, values)
    return last.filter(F.col("_change_type") != DELETE).select(
        *keys, *values, F.col("_commit_version").alias("version")
    )


def state_as_of(feed: DataFrame, keys: Sequence[str], values: Sequence[str], version) -> DataFrame:
    """Time travel computed from changes: the table as it stood at ``version``."""
    return apply_feed(feed.filter(F.col("_commit_version") <= version), keys, values)


def version_at(feed: DataFrame, ts: str) -> Column:
    """Scalar subquery: the greatest version committed at or before ``ts``."""
    return (
        feed.filter(F.col("_commit_timestamp") <= F.lit(ts).cast("timestamp"))
        .select(F.max("_commit_version"))
        .scalar()
    )


def feed_history(feed: DataFrame, key: str) -> DataFrame:
    """Per commit version: time and counts of inserts, updates and deletes."""
    d = feed.distinct()
    kind = F.col("_change_type")
    return d.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("commit_ts"),
        F.count_if(kind == INSERT).alias("inserts"),
        F.count_if(kind == POST).alias("updates"),
        F.count_if(kind == DELETE).alias("deletes"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct(key).alias("customers"),
    )


def log_position() -> Column:
    """Log order: (start_lsn, seqval, operation), bytes compared unsigned."""
    return F.struct(*[F.col(c) for c in LOG_ORDER])


def net_log_changes(log: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One net effect per key over a database change log (insert, update or delete)."""
    changes = log.filter(F.col("operation") != OP_BEFORE)
    last = F.struct(F.col("operation"), *[F.col(v) for v in values], F.col("start_lsn"))
    per_key = changes.groupBy(key).agg(
        F.min_by(F.col("operation"), log_position()).alias("_first_op"),
        F.max_by(last, log_position()).alias("_last"),
    )
    existed = F.col("_first_op") != OP_INSERT
    exists = F.col("_last.operation") != OP_DELETE
    net = (
        F.when(~existed & exists, F.lit("insert"))
        .when(existed & ~exists, F.lit("delete"))
        .when(existed & exists, F.lit("update"))
    )
    return per_key.withColumn("net_change", net).filter(F.col("net_change").isNotNull()).select(
        key,
        "net_change",
        *[F.when(exists, F.col(f"_last.{v}")).alias(v) for v in values],
        F.col("_last.start_lsn").alias("last_lsn"),
    )


def mask_columns(mask: Column, names: Sequence[str]) -> Column:
    """Names whose bits are set in a big-endian update mask (bit 0 = last byte's lowest).

    Only the first eight names are supported, all read from the last byte.
    """
    if len(names) > 8:
        raise ValueError("at most eight mask bits are decoded")
    last_byte = F.coalesce(F.conv(F.hex(F.substring(mask, -1, 1)), 16, 10).cast("int"), F.lit(0))
    flags = [F.when((last_byte.bitwiseAND(F.lit(1 << i))) != 0, F.lit(n)) for i, n in enumerate(names)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def log_history(log: DataFrame, key: str) -> DataFrame:
    """Per transaction (``start_lsn``): commit time and counts per kind of change."""
    op = F.col("operation")
    return log.groupBy("start_lsn").agg(
        F.max("tran_end_time").alias("commit_time"),
        F.count_if(op == OP_INSERT).alias("inserts"),
        F.count_if(op == OP_AFTER).alias("updates"),
        F.count_if(op == OP_DELETE).alias("deletes"),
        F.count_distinct(key).alias("sales"),
    )
