"""An index of the value ranges in a table's files, so that a read opens only files that can match.

Parquet keeps minima and maxima in each file's footer, so a plain read must open every file
to skip most. The index keeps them in one small table, a row per file. It never decides on
its own which rows are returned: files that it doesn't know, or that changed since, are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import inline
from lakekit.sources.versioned import VersionedTable

#: What tells that a stored file is still the one that was indexed.
FILE = ["file", "size_bytes", "modified_at"]


def _file_columns(df: DataFrame, *more: str) -> DataFrame:
    meta = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    return df.select(*[F.col(m).alias(name) for m, name in zip(meta, FILE)], *more)


def _stored_files(spark: SparkSession, table: str) -> DataFrame:
    """The table's files as they are listed; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table)
    return _file_columns(files, "path")


def _read_files(spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
    """The rows of some of a table's files. Their paths go through Spark's driver, as those of any scan do."""
    schema, paths = spark.read.parquet(table).schema, [r.path for r in files.select("path").collect()]
    return spark.read.schema(schema).option("basePath", table).parquet(*paths) if paths else inline(spark, [], schema)


def refresh(spark: SparkSession, table: str, index: str, cols: Sequence[str]) -> DataFrame:
    """Index files that are new or changed since the last refresh, and forget those that are gone.

    Returns the index: per file its size, time of change and rows, and ``min_<c>`` and
    ``max_<c>`` of each column. Only new files are read, and of them only ``cols``.
    """
    stored, entries = VersionedTable(spark, index), _stored_files(spark, table)
    kept = stored.read().join(entries.select(*FILE), FILE, "left_semi") if stored.exists() else None
    new = entries if kept is None else entries.join(kept.select(*FILE), FILE, "left_anti")
    ranges = [agg(c).alias(f"{name}_{c}") for c in cols for name, agg in (("min", F.min), ("max", F.max))]
    added = _file_columns(_read_files(spark, table, new), *cols).groupBy(*FILE).agg(F.count(F.lit(1)).alias("rows"), *ranges)
    stored.commit(added if kept is None else kept.unionByName(added), "index files")
    return stored.read()


def _within(low: Column, high: Column, bounds: tuple) -> Column:
    return (low <= F.lit(bounds[1])) & (high >= F.lit(bounds[0]))


def matching_files(spark: SparkSession, table: str, index: str, where: Mapping[str, tuple]) -> DataFrame:
    """The files that may hold rows with every column of ``where`` within its bounds."""
    known = VersionedTable(spark, index).read().withColumn("_known", F.lit(True))
    may_match = reduce(Column.__and__, [_within(F.col(f"min_{c}"), F.col(f"max_{c}"), b) for c, b in where.items()])
    # A column that is null throughout a file has no range there, and matches nothing.
    return _stored_files(spark, table).join(known, FILE, "left").filter(F.col("_known").isNull() | may_match).select("path")


def read_within(spark: SparkSession, table: str, index: str, where: Mapping[str, tuple]) -> DataFrame:
    """The rows with every column of ``where`` within its bounds (both included), as a full scan returns them."""
    rows = _read_files(spark, table, matching_files(spark, table, index, where))
    return rows.filter(reduce(Column.__and__, [F.col(c).between(*map(F.lit, b)) for c, b in where.items()]))
