"""Ordered computations per key that stay balanced when one key is very large.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The helpers
here split each key into buckets of a column that is monotone in the order (for example
the day of the event time), do the ordered work inside (key, bucket), and connect the
buckets through a small per-(key, bucket) summary whose size is keys x buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import micros, time_bin
from lakekit.session import shuffle_partitions

_B = "_bucket"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sequence_rows(
    df: DataFrame,
    order: Sequence,
    name: str = "row_no",
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n (plus ``start - 1``) in ``order`` without a single-task window.

    Rows are range-partitioned on the order and sorted within each partition; a row's
    number is its position in its partition plus the row count of all earlier
    partitions. The per-partition counts are one row per partition. The partitioned,
    numbered rows are checkpointed once, so positions and counts come from the same
    materialised data (range bounds are sampled and would differ between two
    evaluations).
    """
    n = partitions or max(shuffle_partitions(df.sparkSession), 1)
    order_cols = [_c(o) for o in order]
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    first = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (first + F.col("_offset") + local).cast("bigint"))
        .drop("_pid", "_pos", "_offset")
    )


def score_bounds(df: DataFrame, value: str, scores: int) -> list:
    """The least value of each score from 1 to ``scores`` that occurs, as (score, value) rows.

    A value's score is 1 + scores * (rows with a smaller value) / rows, rounded down, so equal
    values score alike. Rows are counted per value first; the counts are then summed up in
    ranges of values, so no task sees all of them. ``value`` has no NULL.
    """
    per_value = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = per_value.repartitionByRange(shuffle_partitions(df.sparkSession), "value").withColumn("_pid", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_pid").agg(F.sum("n").alias("_n")).select(  # one row per partition
        "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_rows")
    )
    within = F.coalesce(F.sum("n").over(Window.partitionBy("_pid").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    score = F.expr(f"1 + ({scores} * (_before + _within)) div _rows").cast("int")
    return ranged.withColumn("_within", within).join(F.broadcast(ranges), "_pid").groupBy(score.alias("score")).agg(F.min("value").alias("value")).collect()


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``carry`` columns within each key, in ``order``.

    ``bucket`` must be monotone in ``order``. The previous row of a bucket's first row is
    the last row of the key's closest earlier non-empty bucket.
    """
    keys = list(keys)
    order_cols = [_c(o) for o in order]
    d = df.withColumn(_B, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*order_cols)
    d = d.withColumn("_prev", F.lag(F.struct(*[F.col(c) for c in carry])).over(inner))
    last = d.groupBy(*keys, _B).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order_cols)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(_B)
    carry_in = last.select(*keys, _B, F.lag("_last").over(across).alias("_carry"))
    d = d.join(carry_in, [*keys, _B], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return d.withColumns({f"{prefix}{c}": prev[c] for c in carry}).drop("_prev", "_carry", _B)


def running_count_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    flag: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Running count of rows where ``flag`` holds, up to and including each row."""
    keys = list(keys)
    order_cols = [_c(o) for o in order]
    d = df.withColumn(_B, bucket).withColumn("_flag", F.when(flag, 1).otherwise(0))
    inner = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_inner", F.sum("_flag").over(inner))
    per_bucket = d.groupBy(*keys, _B).agg(F.sum("_flag").alias("_bflags"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, _B, F.coalesce(F.sum("_bflags").over(earlier), F.lit(0)).alias("_before")
    )
    return (
        d.join(offsets, [*keys, _B], "left")
        .withColumn(name, (F.col("_inner") + F.col("_before")).cast("bigint"))
        .drop("_flag", "_inner", "_before", _B)
    )


def fill_direction(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    order: Sequence,
    bucket: Column,
    out: str,
    direction: str = "forward",
) -> DataFrame:
    """Carry the nearest non-NULL ``value`` down (``forward``) or up (``backward``) into NULLs.

    ``order`` lists plain columns, ascending with NULL first.
    """
    keys = list(keys)
    order_cols = [_c(o) for o in order]
    d = df.withColumn(_B, bucket)
    v = F.col(value)
    if direction == "forward":
        frame = Window.partitionBy(*keys, _B).orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        inside = F.last(v, ignorenulls=True).over(frame)
        edge_pick = F.max_by
        across = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        carry = F.last("_edge", ignorenulls=True).over(across)
    elif direction == "backward":
        frame = Window.partitionBy(*keys, _B).orderBy(*order_cols).rowsBetween(
            Window.currentRow, Window.unboundedFollowing
        )
        inside = F.first(v, ignorenulls=True).over(frame)
        edge_pick = F.min_by
        across = Window.partitionBy(*keys).orderBy(_B).rowsBetween(1, Window.unboundedFollowing)
        carry = F.first("_edge", ignorenulls=True).over(across)
    else:
        raise ValueError(f"direction must be forward or backward, not {direction!r}")
    d = d.withColumn("_inside", inside)
    edges = (
        d.filter(v.isNotNull())
        .groupBy(*keys, _B)
        .agg(edge_pick(v, F.struct(*order_cols)).alias("_edge"))
    )
    buckets = d.select(*keys, _B).distinct().join(edges, [*keys, _B], "left")
    carried = buckets.select(*keys, _B, carry.alias("_carry"))
    return (
        d.join(carried, [*keys, _B], "left")
        .withColumn(out, F.coalesce(v, F.col("_inside"), F.col("_carry")))
        .drop("_inside", "_carry", _B)
    )


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float, bucket: Column, name: str) -> DataFrame:
    """Per key, the ``q`` quantile of ``value`` (NULLs left out), between two values in proportion.

    ``bucket`` must be monotone in ``value``. Equal values are counted first, then ranked
    within (key, bucket), so no task holds all values of a key.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value, bucket.alias(_B)).agg(F.count(F.lit(1)).alias("_n"))
    sums = counts.groupBy(*keys, _B).agg(F.sum("_n").alias("_rows"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, _B, "_rows", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("_all"))
    place = F.lit(q) * (F.col("_all") - 1)  # counted from 0
    # Only the buckets that hold the wanted places are ranked.
    wanted = sums.filter((F.floor(place) < F.col("_before") + F.col("_rows")) & (F.ceil(place) >= F.col("_before"))).withColumn("_place", place)
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*keys, _B)]
    near = counts.alias("c").join(wanted.alias("w"), reduce(Column.__and__, same)).select("c.*", "_before", "_place")
    upto = Window.partitionBy(*keys, _B).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("_upto", F.col("_before") + F.sum("_n").over(upto))
    low, high = (F.min(F.when(F.col("_upto") > edge("_place"), F.col(value))) for edge in (F.floor, F.ceil))
    share = F.first("_place") - F.floor(F.first("_place"))
    return ranked.groupBy(*keys).agg((low * (1 - share) + high * share).alias(name))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence, k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` as a partial group limit before the shuffle and a
    final one after it, so at most ``k`` rows per group and input partition move.
    """
    w = Window.partitionBy(*keys).orderBy(*[_c(o) for o in order])
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    span_seconds: int,
    aggregates: dict[str, Column],
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Per row, aggregates over the same key's rows with ``ts`` in [ts - span, ts].

    Rows are grouped by (key, time bucket); a row within ``span`` of the next bucket is
    copied there as context, so each bucket sees every row its frames need. Context
    copies are dropped after the window.
    """
    if span_seconds >= bucket_seconds:
        raise ValueError("span must be shorter than the bucket")
    keys = list(keys)
    bucket = time_bin(ts, bucket_seconds)
    nxt = bucket + F.make_dt_interval(secs=F.lit(bucket_seconds))
    own = df.withColumn(_B, bucket).withColumn("_context", F.lit(False))
    context = (
        df.filter(F.col(ts) >= nxt - F.make_dt_interval(secs=F.lit(span_seconds)))
        .withColumn(_B, nxt)
        .withColumn("_context", F.lit(True))
    )
    frame = (
        Window.partitionBy(*keys, _B)
        .orderBy(micros(ts))
        .rangeBetween(-span_seconds * 1_000_000, 0)
    )
    return (
        own.unionByName(context)
        .withColumns({name: agg.over(frame) for name, agg in aggregates.items()})
        .filter(~F.col("_context"))
        .drop(_B, "_context")
    )
