"""Scans of stored tables, landing folders and external data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import MapType, StructType, TimestampType

# Timestamp text layout used for CSV and JSON landing files: microseconds and an offset,
# so values survive a round trip through text unchanged.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# NULL marker in CSV landing files, so that empty text and NULL stay different.
CSV_NULL = "\\N"
# Readers chosen by file extension for mixed landing folders.
READERS_BY_EXTENSION = {"csv": "csv", "json": "json", "parquet": "parquet"}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the catalog by its qualified name."""
    return spark.read.table(name)


def stage(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write an intermediate result and read it back, cutting the lineage."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def inline(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A literal table (``VALUES``/``datatable``) with a declared schema.

    The rows travel as an Arrow table, which Spark keeps in the plan: it needs no Python
    worker to read them, and plans over an empty table shrink. A ``datetime`` without a time
    zone is in local time, as elsewhere in PySpark.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields

    def value(x, field):
        if isinstance(x, datetime) and isinstance(field.dataType, TimestampType):
            return x.astimezone(timezone.utc)
        return list(x.items()) if isinstance(x, dict) and isinstance(field.dataType, MapType) else x

    columns = [pa.array([value(r[i], f) for r in rows], to_arrow_type(f.dataType)) for i, f in enumerate(fields)]
    return spark.createDataFrame(pa.table(columns, [f.name for f in fields]), StructType(fields))


def range_table(spark: SparkSession, n: int, columns: Mapping[str, object]) -> DataFrame:
    """Ids 0..n-1 with derived columns given as SQL expressions or Columns."""
    exprs = {k: (F.expr(v) if isinstance(v, str) else v) for k, v in columns.items()}
    return spark.range(n).withColumns(exprs)


def read_files(
    spark: SparkSession,
    path: str | list[str],
    fmt: str,
    schema: StructType | str,
    glob: str | None = None,
    keep_file_name: bool = False,
) -> DataFrame:
    """Read landing files of one format with a declared schema (no inference).

    CSV files carry a header row, quote values in the RFC 4180 way (a quote inside a
    value is doubled) and mark NULL as ``CSV_NULL``; CSV and JSON timestamps use
    ``TEXT_TIMESTAMP_FORMAT``.
    With ``keep_file_name`` each row carries the name of the file it came from.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = (
            reader.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", CSV_NULL)
        )
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        reader = reader.option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    reader = reader.option("recursiveFileLookup", "true")
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.load(paths)
    if keep_file_name:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Distributed listing of the files under ``path``: (path, length, modificationTime).

    The ``binaryFile`` source prunes the content column, so no file is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def read_mixed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    readers: Mapping[str, str] = READERS_BY_EXTENSION,
) -> DataFrame:
    """Read a landing folder holding files of several formats into one typed table.

    The reader is chosen by file extension; a file with any other extension fails the
    run before anything is read. Every row keeps its file name and format.
    """
    files = list_files(spark, path).withColumn(
        "ext", F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    )
    # Hidden bookkeeping files (``_SUCCESS``, ``.crc``) are not landing files.
    visible = files.filter(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[._]"))
    unknown = visible.filter(~F.col("ext").isin(list(readers))).select("path").limit(5).collect()
    if unknown:
        raise ValueError(f"unknown landing file type: {[r.path for r in unknown]}")
    parts = []
    for ext, fmt in readers.items():
        part = read_files(spark, path, fmt, schema, glob=f"*.{ext}")
        parts.append(
            part.withColumn("file_name", F.col("_metadata.file_name")).withColumn(
                "file_format", F.lit(ext)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Query data where it lies, without copying it, under a session-scoped name."""
    df = spark.read.format(fmt).load(path)
    df.createOrReplaceTempView(name)
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table or a query evaluated at the source.

    With ``partition_column`` the table is read in ``partitions`` parallel range scans.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates."""
    it = iter(dfs)
    out = next(it)
    for df in it:
        out = out.unionByName(df, allowMissingColumns=allow_missing)
    return out


def create_table_as(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """``CREATE TABLE name USING fmt LOCATION path AS <query>``: a catalog table from a query."""
    df.write.mode("errorifexists").format(fmt).option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)


def parse_struct(df: DataFrame, col: str, schema: StructType | str, keep: list[str] | None = None) -> DataFrame:
    """JSON text to a struct with a declared schema, flattened into columns."""
    parsed = df.withColumn("_parsed", F.from_json(F.col(col).cast("string"), schema))
    return parsed.select(*(keep or []), "_parsed.*")
