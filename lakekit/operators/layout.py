"""Table layout jobs: compaction, Z-order clustering, sorted buckets, dated folders,
retention, and per-file statistics to see what a filter would read."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from lakekit.operators.clean import latest_per_key
from lakekit.sources.tables import list_files

MB = 1024 * 1024
ZORDER_MAX_COLUMNS = 4
ZORDER_BITS = 60  # of the whole key, shared among the columns
ZORDER_PIECES = 256


def file_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per data file: rows and the min/max of ``cols`` (one scan of those columns)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def files_touched(stats: DataFrame, col: str, value) -> Column:
    """Scalar subquery: files whose [min, max] of ``col`` could hold ``value``."""
    v = F.lit(value)
    return stats.filter((F.col(f"min_{col}") <= v) & (F.col(f"max_{col}") >= v)).select(F.count(F.lit(1))).scalar()


def _data_files(spark: SparkSession, path: str) -> DataFrame:
    return list_files(spark, path).filter(F.col("path").endswith(".parquet"))


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_bytes: int = 128 * MB,
    partition_cols: Sequence[str] = (),
    where: Column | None = None,
) -> dict:
    """Rewrite many small files as few files near ``target_bytes``.

    Only the partitions selected by ``where`` are rewritten (all when None), into the
    new location ``target``; the source files are never changed, so readers of the
    source see the old layout and readers of the new layout see whole new files.

    Each row gets a stable position inside its partition without sorting: the row
    counts of the partition's files in path order give each file an offset, and the
    row's index in its file (``_metadata.row_index``) is added. Positions are cut into
    runs of ``rows_per_file`` (from the partition's bytes per row), so every file of a
    partition holds a full run except at most the last. Returns files and rows before
    and after.
    """
    table = spark.read.parquet(source)
    chosen = table if where is None else table.filter(where)
    part = list(partition_cols)
    located = chosen.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_index", F.col("_metadata.row_index")
    ).withColumn("_bytes", F.col("_metadata.file_size"))
    per_file = located.groupBy(*part, "_file").agg(F.first("_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(*part).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1) if part else Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    files = per_file.select(
        *part,
        "_file",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_offset"),
        F.greatest(
            F.lit(1), F.floor(F.sum("rows").over(whole) * F.lit(target_bytes) / F.sum("bytes").over(whole))
        ).cast("bigint").alias("_per_file"),
        F.ceil(F.sum("rows").over(whole) / F.greatest(F.lit(1), F.floor(F.sum("rows").over(whole) * F.lit(target_bytes) / F.sum("bytes").over(whole)))).alias("_chunks"),
    )
    # Runs are numbered through all partitions, and each goes to the task of its number.
    opens = F.when(F.row_number().over(Window.partitionBy(*part).orderBy("_file")) == 1, F.col("_chunks")).otherwise(0)
    through = Window.orderBy(*part, "_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    files = files.withColumn("_opens", opens).withColumn("_base", F.sum("_opens").over(through) - F.col("_chunks")).cache()
    chunks = files.select(F.sum("_opens")).first()[0] or 1
    placed = located.join(files.select("_file", "_offset", "_per_file", "_base"), "_file")
    run = F.col("_base") + F.floor((F.col("_offset") + F.col("_index")) / F.col("_per_file"))
    out = placed.repartitionById(int(chunks), run.cast("int")).select(*table.columns)
    writer = out.write.mode("errorifexists")
    if part:
        writer = writer.partitionBy(*part)
    writer.parquet(target)
    before = per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).first()
    files.unpersist()
    return {
        "files_before": before.files,
        "rows_before": before.rows,
        "files_after": _data_files(spark, target).count(),
        "rows_after": spark.read.parquet(target).count(),
    }


def _as_number(col: str, data_type) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if isinstance(data_type, DateType):
        return F.unix_date(F.col(col)).cast("double")
    if isinstance(data_type, NumericType):
        return F.col(col).cast("double")
    raise TypeError(f"cannot cluster on column {col} of type {data_type.simpleString()}")


def curve_positions(df: DataFrame, cols: Sequence[str], bits: int) -> tuple[DataFrame, list[str]]:
    """Add each clustering column's rank among all rows as a number of ``bits`` bits.

    Approximate quantiles, found in one pass, cut a column into at most ``ZORDER_PIECES``
    ranges of about as many rows, so a column with a wide range does not dominate. Within
    a range a value's rank grows with the value, so ranks stay fine however many files the
    table is cut into. NULLs rank lowest.
    """
    from pyspark.ml.feature import Bucketizer

    if not 1 <= len(cols) <= ZORDER_MAX_COLUMNS:
        raise ValueError(f"Z-order takes 1 to {ZORDER_MAX_COLUMNS} columns")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    numbers = {f"_zn{i}": _as_number(c, types[c]) for i, c in enumerate(cols)}
    shares = [i / ZORDER_PIECES for i in range(ZORDER_PIECES + 1)]
    found = df.select(*[F.percentile_approx(x, shares, 10000) for x in numbers.values()]).first()
    bounds = [sorted({float(v) for v in values or [] if math.isfinite(v)}) or [0.0] for values in found]
    pieces, ranks = [f"_zp{i}" for i in range(len(cols))], [f"_zr{i}" for i in range(len(cols))]
    bucketizer = Bucketizer(
        splitsArray=[[float("-inf"), *b, float("inf")] for b in bounds],
        inputCols=list(numbers), outputCols=pieces, handleInvalid="keep",
    )
    out = bucketizer.transform(df.withColumns(numbers))
    for number, piece, rank, ends in zip(numbers, pieces, ranks, bounds):
        # Piece 0 lies below all bounds, and piece len(ends) from the greatest one on.
        at = F.col(piece).cast("int")
        low, high = F.get(F.lit(ends), at - 1), F.get(F.lit(ends), at)
        inside = (at - 1 + (F.col(number) - low) / (high - low)) / max(1, len(ends) - 1)
        share = F.when(at == len(ends), 1.0).otherwise(F.coalesce(inside, F.lit(0.0)))
        out = out.withColumn(rank, (share * (2**bits - 1)).cast("long"))
    return out.drop(*numbers, *pieces), ranks


def z_value(ranks: Sequence[str], bits: int) -> Column:
    """Interleave the bits of the rank columns into one sort key."""
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, rank in enumerate(ranks):
            bit = F.shiftright(F.col(rank), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * len(ranks) + i))
    return z


def zorder(df: DataFrame, cols: Sequence[str], target: str, files: int) -> None:
    """Write ``df`` in ``files`` files of similar size, each a stretch of the Z-order curve over ``cols``.

    Rows at one point of the curve, such as those of a frequent value, are told apart by a
    hash of the row, so they may fill several files.
    """
    bits = ZORDER_BITS // len(cols)
    ranked, ranks = curve_positions(df, cols, bits)
    hashed = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    out = ranked.withColumn("_z", z_value(ranks, bits)).drop(*ranks).withColumn("_tie", F.xxhash64(*hashed))
    out = out.repartitionByRange(files, "_z", "_tie").sortWithinPartitions("_z").drop("_z", "_tie")
    out.write.mode("errorifexists").parquet(target)


def bucket_of(col: str, buckets: int) -> Column:
    """Spark's bucket id for ``col``: Murmur3 hash modulo the bucket count (NULL included)."""
    return F.pmod(F.hash(F.col(col)), F.lit(buckets)).cast("int")


def write_sorted_buckets(df: DataFrame, key: str, sort_by: str, buckets: int, target: str, files: int | None = None) -> None:
    """Hash-distribute by ``key`` into ``buckets`` folders, each file sorted by ``sort_by``.

    The rows are cut into ``files`` tasks of similar size (by default one per bucket) in order
    of bucket and ``sort_by``. A bucket with a frequent key so gets several files, one after
    another in that order.
    """
    out = df.withColumn("bucket", bucket_of(key, buckets)).repartitionByRange(files or buckets, "bucket", sort_by)
    out.sortWithinPartitions("bucket", sort_by).write.mode("errorifexists").partitionBy("bucket").parquet(target)


def save_bucketed_table(df: DataFrame, name: str, key: str, sort_by: str, buckets: int) -> None:
    """The catalog form: a bucketed, sorted table that later joins on ``key`` reuse."""
    df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(sort_by).saveAsTable(name)


DATE_FOLDERS = ("year", "month", "day")


def date_folders(ts: str) -> dict[str, Column]:
    """``year=yyyy/month=MM/day=dd`` folder values of a timestamp, as text."""
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def write_dated(df: DataFrame, ts: str, target: str) -> None:
    """One folder per day of ``ts``; rewriting a day replaces only that day's folder."""
    df.withColumns(date_folders(ts)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*DATE_FOLDERS).parquet(target)


def read_dated(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read dated folders with the folder values kept as text."""
    return spark.read.schema(schema).parquet(target)


def compacted_view(
    spark: SparkSession, source: str, target: str, where: Column | None = None
) -> DataFrame:
    """The table after ``compact``: rewritten partitions from ``target``, others from ``source``."""
    new = spark.read.parquet(target)
    if where is None:
        return new
    untouched = spark.read.parquet(source).filter(~F.coalesce(where, F.lit(False)))
    return new.unionByName(untouched.select(*new.columns))


def retention_purge(spark: SparkSession, root: str, ts: str, days: int, now: str) -> DataFrame:
    """Apply a retention period to a versioned table: keep rows with ``ts > now - days``.

    The kept rows are committed as the table's next version; readers of the previous
    version are unaffected until they read the new one.
    """
    from lakekit.sources.versioned import VersionedTable

    table = VersionedTable(spark, root)
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    table.commit(table.read().filter(F.col(ts) > cutoff), f"retention {days} days")
    return table.read()


def distribute(
    df: DataFrame, n: int | None = None, by: Sequence[str] = (), salt: int | None = None, shrink: bool = False
) -> DataFrame:
    """Redistribute rows: round-robin, by key, by key plus a salt, or shrink without a shuffle."""
    if shrink:
        return df.coalesce(n)
    if salt:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt)))
        return salted.repartition(n, *by, "_salt").drop("_salt") if n else salted.repartition(*by, "_salt").drop("_salt")
    if by:
        return df.repartition(n, *by) if n else df.repartition(*by)
    return df.repartition(n)


class cached:
    """Reuse a DataFrame across several outputs, then release it.

    ``with cached(df) as d: ...`` persists on entry and unpersists on exit.
    """

    def __init__(self, df: DataFrame, level=None):
        self.df = df
        self.level = level

    def __enter__(self) -> DataFrame:
        return self.df.persist(self.level) if self.level is not None else self.df.persist()

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def file_report(df: DataFrame, cols: Sequence[str], max_files: int = 1000, min_mean_bytes: int = 128 * MB) -> DataFrame:
    """Rows, bytes and min/max per file, with a flag on the table's file layout.

    ``too_many_files`` marks more than ``max_files`` files; ``small_files`` a mean file
    size under ``min_mean_bytes``.
    """
    stats = df.withColumn("_bytes", F.col("_metadata.file_size"))
    aggs = [F.count(F.lit(1)).alias("rows"), F.first("_bytes").alias("bytes")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    per_file = stats.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)
    files = per_file.select(F.count(F.lit(1))).scalar()
    mean = per_file.select(F.avg("bytes")).scalar()
    return per_file.withColumn("too_many_files", files > max_files).withColumn("small_files", mean < min_mean_bytes)


def stale_files(listing: DataFrame, log: DataFrame, now: str, hours: int = 168) -> DataFrame:
    """Stored files that no version within the retention period needs. Nothing is deleted.

    ``listing`` has (path, size_bytes, modified_at) of the files in storage and ``log`` the
    table's commits: (version, committed_at, action, path). A file that its last commit
    removed is stale once that commit is older than ``hours``; a file that no commit names
    (left by a failed write) once the file itself is. ``removed_at`` is NULL for the latter.
    """
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(hours=F.lit(hours))
    last = latest_per_key(log.select("path", "version", "action", "committed_at"), ["path"], ["version"])
    left_table = F.when(F.col("version").isNull(), F.col("modified_at")).when(F.col("action") != "add", F.col("committed_at"))
    return listing.join(last, "path", "left").filter(left_table < cutoff).select(
        "path", "size_bytes", "modified_at", F.col("committed_at").alias("removed_at")
    )


def version_history(log: DataFrame) -> DataFrame:
    """Per version of a table: its operation, the files it changed and what the table held.

    Each commit row becomes a change in live files and bytes against the same path's row
    before it. The changes are summed per version, and the running total over versions runs
    on one row per version.
    """
    live_size = F.when(F.col("action") == "add", F.col("size_bytes"))
    changes = log.withColumn("_now", live_size).withColumn(
        "_before", F.lag("_now").over(Window.partitionBy("path").orderBy("version"))
    )
    per_version = changes.groupBy("version").agg(
        F.max("committed_at").alias("committed_at"),
        F.max("operation").alias("operation"),
        F.count_if(F.col("action") == "add").alias("files_added"),
        F.count_if(F.col("action") == "remove").alias("files_removed"),
        (F.count("_now") - F.count("_before")).alias("_files"),
        (F.coalesce(F.sum("_now"), F.lit(0)) - F.coalesce(F.sum("_before"), F.lit(0))).alias("_bytes"),
    )
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_version.select(
        "version", "committed_at", "operation", "files_added", "files_removed",
        F.sum("_files").over(so_far).alias("live_files"), F.sum("_bytes").over(so_far).alias("live_bytes"),
    )
