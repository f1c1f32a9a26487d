"""Data-quality counts, profiles, histograms and schema comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from lakekit.functions.dates import micro_text


def rule_counts(df: DataFrame, rules: Mapping[str, Column], name: str = "rule") -> DataFrame:
    """Rows breaking each row-level rule, in one pass: one output row per rule."""
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in rules.items()])
    return counts.unpivot([], list(rules), name, "violations")


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], rule: str) -> DataFrame:
    """Rows whose key occurs in more than one row, as a one-row rule count."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit(rule).alias("rule"), "violations")


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows left after each cumulative step, and rows dropped by it."""
    parts = None
    for i, (name, df) in enumerate(stages, start=1):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step"), F.lit(name).alias("stage"), "rows"
        )
        parts = part if parts is None else parts.unionByName(part)
    order = Window.orderBy("step")
    return parts.withColumn(
        "dropped", F.coalesce(F.lag("rows").over(order) - F.col("rows"), F.lit(0)).cast("bigint")
    )


def as_text(col: str, data_type) -> Column:
    """Value as text: timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, others cast."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return micro_text(col)
    return F.col(col).cast("string")


def column_profile(
    df: DataFrame, joint: Sequence[Sequence[str]] = (), exact: bool = True, rsd: float = 0.01
) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values, minimum and maximum per column, in one scan.

    Minimum and maximum follow each column's own type order and are written as text.
    Each column group in ``joint`` adds a row counting distinct tuples with no NULL.
    Exact distinct counts shuffle every distinct value; with ``exact=False`` they are
    HyperLogLog estimates (relative error ``rsd``) combined map-side.
    """

    def distinct(c):
        return F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count(c).alias(f"{f.name}__n"),
            distinct(c).alias(f"{f.name}__d"),
            F.min(c).alias(f"{f.name}__min"),
            F.max(c).alias(f"{f.name}__max"),
        ]
    for group in joint:
        tag = ",".join(group)
        all_set = F.lit(True)
        for g in group:
            all_set = all_set & F.col(g).isNotNull()
        aggs += [
            F.count_if(all_set).alias(f"{tag}__n"),
            distinct(F.when(all_set, F.struct(*group))).alias(f"{tag}__d"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                (F.col("_rows") - F.col(f"{f.name}__n")).alias("nulls"),
                F.col(f"{f.name}__d").alias("distinct_values"),
                as_text(f"{f.name}__min", f.dataType).alias("min_value"),
                as_text(f"{f.name}__max", f.dataType).alias("max_value"),
            )
        )
    for group in joint:
        tag = ",".join(group)
        rows.append(
            F.struct(
                F.lit(tag).alias("column_name"),
                F.col("_rows").alias("rows"),
                (F.col("_rows") - F.col(f"{tag}__n")).alias("nulls"),
                F.col(f"{tag}__d").alias("distinct_values"),
                F.lit(None).cast("string").alias("min_value"),
                F.lit(None).cast("string").alias("max_value"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def histogram(df: DataFrame, col: str, buckets: int) -> DataFrame:
    """Equal-width histogram over non-NULL values; the maximum falls in the last bucket.

    ``lo`` and ``hi`` are scalar subqueries; every bucket appears, empty ones with 0 rows.
    """
    values = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
    lo = values.select(F.min("_v")).scalar()
    hi = values.select(F.max("_v")).scalar()
    width = hi - lo
    raw = F.floor((F.col("_v") - lo) / width * F.lit(buckets))
    bucket = F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(buckets - 1))).cast("int")
    counts = values.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    axis = df.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (
        axis.join(counts, "bucket", "left")
        .select(
            "bucket",
            (lo + F.col("bucket") * width / F.lit(buckets)).alias("lower"),
            (lo + (F.col("bucket") + 1) * width / F.lit(buckets)).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def partition_report(
    df: DataFrame, candidates: Mapping[str, Column], low: int = 100, high: int = 10000
) -> DataFrame:
    """Judge candidate partition columns by value count and row spread, in one pass.

    Each row is expanded into one (candidate, value) pair per candidate and counted
    map-side, so the shuffle moves one row per candidate value and input partition.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("candidate"), expr.cast("string").alias("value"))
                for name, expr in candidates.items()
            ]
        )
    )
    per_value = (
        df.select(pairs.alias("p"))
        .groupBy("p.candidate", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    summary = per_value.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.min("n").alias("min_rows"),
        F.max("n").alias("max_rows"),
    )
    verdict = (
        F.when(F.col("partitions") < low, F.lit("too_few"))
        .when(F.col("partitions") > high, F.lit("too_many"))
        .otherwise(F.lit("ok"))
    )
    return summary.withColumn("verdict", verdict)


def schema_rows(df: DataFrame, table: str) -> list[tuple[str, str, str]]:
    """The (table, column, type) rows of a DataFrame's schema, types in Spark DDL."""
    return [(table, f.name, f.dataType.simpleString()) for f in df.schema.fields]


def schema_drift(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two (table, column, type) listings: new, different, missing or same."""
    l = left.select(F.col("column").alias("column_name"), F.col("type").alias("left_type"))
    r = right.select(F.col("column").alias("column_name"), F.col("type").alias("right_type"))
    status = (
        F.when(F.col("left_type").isNull(), F.lit("new"))
        .when(F.col("right_type").isNull(), F.lit("missing"))
        .when(F.col("left_type") == F.col("right_type"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return l.join(r, "column_name", "full_outer").select(
        "column_name", status.alias("status"), "left_type", "right_type"
    )
