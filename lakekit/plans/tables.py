"""Loads and layouts over the stored sales and product tables.

Each job writes under a fresh work folder and returns what it wrote, read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators import file_index, layout, loads
from lakekit.plans.sales import SALE_COLUMNS, SALE_VERSION_ORDER
from lakekit.session import use_utc, work_dir
from lakekit.sources.tables import inline, list_files, read_table, table_path
from lakekit.sources.versioned import VersionedTable

RELOAD_NOW = "2025-04-01 00:00:00"
RETENTION_HOURS = 168
SORT_BUCKETS = 16
ZORDER_COLUMNS = ["customer_id", "updated_at"]
ZORDER_LEAST_FILES = 16
FILE_BYTES = 128 * layout.MB
SALES_SCHEMA = (
    "sale_id BIGINT, sale_date STRING, customer_id BIGINT, product_id BIGINT, quantity INT, amount DOUBLE, "
    "state STRING, region STRING, channel STRING, updated_at TIMESTAMP, ingested_at TIMESTAMP, source_file STRING"
)


def products_full_reload(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    target = f"{work_dir(spark, 'products')}/dim_products"
    source = spark.read.parquet(table_path(base, "products"))
    loads.full_reload(spark, source, target, RELOAD_NOW)
    return loads.full_reload(spark, source, target, RELOAD_NOW)


def sales_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, "incremental")
    args = dict(
        source=table_path(base, "sale_records"), target=f"{root}/silver_sales", control=f"{root}/control",
        table_name="sale_records", keys=["sale_id"], order=SALE_VERSION_ORDER,
        mark_col="updated_at",
    )
    loads.incremental_load(spark, **args)
    loads.incremental_load(spark, **args)
    return VersionedTable(spark, args["target"]).read().select(*SALE_COLUMNS)


def sales_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    target = f"{work_dir(spark, 'dated')}/sales"
    layout.write_dated(spark.read.parquet(table_path(base, "sale_records")), "ingested_at", target)
    return layout.read_dated(spark, target, SALES_SCHEMA + ", year STRING, month STRING, day STRING")


def files_for(spark: SparkSession, source: str, least: int) -> int:
    """How many files of about ``FILE_BYTES`` a rewritten copy of ``source`` needs."""
    size = list_files(spark, source).agg(F.sum("length")).first()[0] or 0
    return max(least, -(-size // FILE_BYTES))


def sales_sorted_layout(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    target = f"{work_dir(spark, 'buckets')}/sales"
    source = table_path(base, "sale_records")
    files = files_for(spark, source, SORT_BUCKETS)
    layout.write_sorted_buckets(spark.read.parquet(source), "customer_id", "updated_at", SORT_BUCKETS, target, files)
    return spark.read.parquet(target).select(*SALE_COLUMNS, F.col("bucket").cast("int"))


def zorder_report(spark: SparkSession, before: str, after: str, probe: dict) -> dict:
    """Files a point filter on each clustering column would read, before and after."""
    out = {}
    for name, path in (("before", before), ("after", after)):
        stats = layout.file_stats(spark.read.parquet(path), list(probe)).cache()
        out[f"files_{name}"] = stats.count()
        for col, value in probe.items():
            out[f"files_read_{col}_{name}"] = stats.select(layout.files_touched(stats, col, value)).first()[0]
        stats.unpersist()
    return out


def clustered_sales(spark: SparkSession, source: str, root: str) -> dict:
    """Entry point: rewrite the sales table Z-ordered on customer and update time, in files of
    about ``FILE_BYTES``.

    Writes the clustered copy under ``<root>/sales`` and a report of files read by a
    point filter on each clustering column, in the source and in the copy, under
    ``<root>/report``.
    """
    use_utc(spark)
    sales = spark.read.parquet(source)
    after = f"{root}/sales"
    layout.zorder(sales, ZORDER_COLUMNS, after, files_for(spark, source, ZORDER_LEAST_FILES))
    probe = sales.filter(F.col("customer_id").isNotNull()).agg(
        F.max_by("customer_id", "updated_at").alias("customer_id"), F.max("updated_at").alias("updated_at")
    ).first()
    report = zorder_report(spark, source, after, {c: probe[c] for c in ZORDER_COLUMNS})
    inline(spark, [tuple(report.values())], ", ".join(f"{k} BIGINT" for k in report)).write.mode(
        "overwrite"
    ).parquet(f"{root}/report")
    return report


def sales_zorder_layout(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "zorder")
    clustered_sales(spark, table_path(base, "sale_records"), root)
    return spark.read.parquet(f"{root}/sales").select(*SALE_COLUMNS)


def sales_latest_day(spark: SparkSession, base: str) -> DataFrame:
    """The sales changed within a day of the newest change, for a daily extract.

    They are read from a clustered copy of the table. The stored index of its files tells the
    newest change and which files can hold such rows; only those are opened.
    """
    use_utc(spark)
    root, source = work_dir(spark, "latest-day"), table_path(base, "sale_records")
    table, index = f"{root}/sales", f"{root}/index"
    layout.zorder(spark.read.parquet(source), ZORDER_COLUMNS, table, files_for(spark, source, ZORDER_LEAST_FILES))
    newest = file_index.refresh(spark, table, index, ZORDER_COLUMNS).agg(F.max("max_updated_at")).first()[0]
    since = None if newest is None else newest - timedelta(days=1)
    return file_index.read_within(spark, table, index, {"updated_at": (since, newest)}).select(*SALE_COLUMNS)


def sales_copy_with_metrics(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    sink = f"{work_dir(spark, 'copy')}/web_sales"
    metrics = loads.copy_with_metrics(spark, table_path(base, "sale_records"), sink, F.col("channel") == "web")
    return spark.createDataFrame(
        [(metrics["rows_read"], metrics["rows_written"], metrics["bytes_read"], metrics["bytes_written"])],
        "rows_read BIGINT, rows_written BIGINT, bytes_read BIGINT, bytes_written BIGINT",
    )


def sales_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, bytes and key ranges per data file of the stored sales table, with flags for
    too many files or too small a mean file size."""
    use_utc(spark)
    report = layout.file_report(spark.read.parquet(table_path(base, "sale_records")), ["customer_id", "updated_at"])
    return report.withColumn("file", F.regexp_extract("file", r"([^/]+)$", 1)).select(
        "file", "rows", "bytes", "min_customer_id", "max_customer_id", "min_updated_at", "max_updated_at",
        "too_many_files", "small_files",
    )


def sales_stale_files(spark: SparkSession, base: str) -> DataFrame:
    """Files of the sales table that a clean-up may delete: a dry run."""
    use_utc(spark)
    return layout.stale_files(
        read_table(spark, base, "sale_file_listing"), read_table(spark, base, "sale_file_log"), RELOAD_NOW, RETENTION_HOURS
    )


def sales_version_history(spark: SparkSession, base: str) -> DataFrame:
    """What each commit did to the sales table and how large it was afterwards."""
    use_utc(spark)
    return layout.version_history(read_table(spark, base, "sale_file_log"))
