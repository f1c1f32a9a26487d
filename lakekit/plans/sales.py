"""Retail sales: bronze-to-silver cleaning, summaries, rankings, profiles and joins.

``sale_records`` holds one row per delivery of a sale: byte-identical repeats,
corrections with a later ``updated_at``, dirty dates and codes, and one consolidated
customer account with a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import (
    any_date,
    day_of,
    day_of_week0,
    epoch_seconds,
    format_ts,
    iso_date,
    month_start,
    previous_month_end,
)
from lakekit.functions.text import clean_ws, normalize_code, split_literal, substring0
from lakekit.operators.clean import (
    bands,
    convert,
    delete_where,
    exact_duplicates,
    impute_mean,
    latest_per_key,
    update_where,
)
from lakekit.operators.joins import hot_keys, salted_join
from lakekit.operators.quality import (
    column_profile,
    duplicate_key_rows,
    histogram,
    partition_report,
    rule_counts,
    stage_counts,
)
from lakekit.operators.windows import fill_direction
from lakekit.session import shared, use_utc, work_dir
from lakekit.sources.tables import read_table
from lakekit.sources.versioned import VersionedTable

SALE_COLUMNS = [
    "sale_id", "sale_date", "customer_id", "product_id", "quantity", "amount",
    "state", "region", "channel", "updated_at", "ingested_at", "source_file",
]
CHANNELS = ["store", "web", "app", "marketplace"]  # pivot columns, in output order
AMOUNT_BANDS = [(1000, "high"), (100, "medium"), (0, "low")]  # first strict '>' wins
UNKNOWN_REGION = "Desconhecida"
# Order of a sale's versions: change time, arrival, file, then every other column so
# that rows tied on the first three still have one deterministic winner.
SALE_VERSION_ORDER = [
    "updated_at", "ingested_at", "source_file", "sale_date", "customer_id", "product_id",
    "quantity", "amount", "state", "region", "channel",
]
CUSTOMER_ATTRIBUTES = ["name", "email", "phone", "card_number", "tax_id", "city", "state", "segment"]


def sales(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sale_records")


def distinct_sales(spark: SparkSession, base: str) -> DataFrame:
    return sales(spark, base).distinct()


def latest_sale_version(df: DataFrame) -> DataFrame:
    """One row per sale_id: greatest (updated_at, ingested_at, source_file), fully tie-broken."""
    return latest_per_key(df, ["sale_id"], SALE_VERSION_ORDER).select(
        *SALE_COLUMNS
    )


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per region and calendar month of a valid sale date: count, total, mean, maximum."""
    d = iso_date("sale_date")
    return (
        df.withColumn("_d", d)
        .filter(F.col("_d").isNotNull())
        .groupBy("region", F.year("_d").alias("year"), F.month("_d").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def sales_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    return monthly_summary(distinct_sales(spark, base))


def sales_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return (
        sales(spark, base)
        .groupBy("channel", format_ts("updated_at", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("product_id").alias("products"),
            F.sum("amount").alias("total_amount"),
        )
    )


def top_products(df: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with greatest revenue; names joined after the limit."""
    per_product = df.groupBy("product_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())).cast("int"),
    )
    named = products.join(F.broadcast(ranked.select("product_id")), "product_id", "left_semi").select("product_id", "name")
    return ranked.join(named, "product_id", "left").select(
        "rank", "product_id", "name", "revenue", "units"
    )


def sales_top_products(spark: SparkSession, base: str) -> DataFrame:
    return top_products(distinct_sales(spark, base), read_table(spark, base, "products"))


def sales_pivot_channel(spark: SparkSession, base: str) -> DataFrame:
    return (
        distinct_sales(spark, base)
        .groupBy("region")
        .pivot("channel", CHANNELS)
        .agg(F.sum("amount"))
        .select("region", *CHANNELS)
    )


def secure_summary(df: DataFrame) -> DataFrame:
    """Aggregates only: no row-level value leaves this projection."""
    return df.groupBy("region", "channel").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("total_amount"),
    )


def sales_secure_summary(spark: SparkSession, base: str) -> DataFrame:
    return secure_summary(distinct_sales(spark, base))


def sales_amount_bands(spark: SparkSession, base: str) -> DataFrame:
    df = distinct_sales(spark, base).filter(F.col("customer_id").isNotNull())
    return df.select(
        "sale_id", "updated_at", "ingested_at", "source_file", "amount",
        bands("amount", AMOUNT_BANDS, "none", "unknown").alias("band"),
        F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region_filled"),
        F.coalesce("state", "region", F.lit("N/A")).alias("state_first"),
    )


def sales_amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    return histogram(sales(spark, base), "amount", 20)


def sales_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return exact_duplicates(sales(spark, base))


def dml_cleanup(df: DataFrame, outlier: float = 100000.0) -> DataFrame:
    """Delete outliers, then flip returns in one update reading the old row."""
    kept = delete_where(df, F.col("amount") > outlier)
    is_return = F.col("quantity") < 0
    return update_where(
        kept, is_return, {"quantity": -F.col("quantity"), "amount": -F.col("amount")}
    )


def sales_dml_cleanup(spark: SparkSession, base: str) -> DataFrame:
    return dml_cleanup(distinct_sales(spark, base)).select(*SALE_COLUMNS)


def scalar_normalize(df: DataFrame) -> DataFrame:
    day = any_date("sale_date")
    return df.select(
        "sale_id", "source_file", "updated_at",
        day.alias("sale_day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week0(day).alias("day_of_week"),
        month_start(day).alias("month_start"),
        previous_month_end(day).alias("prev_month_end"),
        epoch_seconds("updated_at").alias("updated_epoch"),
        normalize_code("state").alias("state_clean"),
        substring0("source_file", 14, 10).alias("file_day"),
        split_literal("source_file", "/").alias("file_parts"),
        format_ts("updated_at", "yyyyMMdd_HHmmss").alias("stamp"),
    )


def sales_scalar_normalize(spark: SparkSession, base: str) -> DataFrame:
    return scalar_normalize(distinct_sales(spark, base))


def quality_checks(df: DataFrame, products: DataFrame) -> DataFrame:
    """Violations per rule: key, not-null, length, type, predicate and reference rules."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    checked = df.join(known, "product_id", "left")
    rules = {
        "customer_id_not_null": F.col("customer_id").isNull(),
        "amount_not_null": F.col("amount").isNull(),
        "sale_date_valid": iso_date("sale_date").isNull(),
        "state_length": F.col("state").isNull() | (F.length(clean_ws("state")) != 2),
        "amount_non_negative": F.col("amount") < 0,
        "quantity_positive": F.col("quantity") <= 0,
        "product_known": F.col("_known").isNull(),
    }
    return duplicate_key_rows(df, ["sale_id"], "sale_id_unique").unionByName(
        rule_counts(checked, rules)
    )


def sales_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    return quality_checks(sales(spark, base), read_table(spark, base, "products"))


def sales_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    raw = sales(spark, base)
    distinct = raw.distinct()
    latest = latest_sale_version(distinct)
    valid = latest.filter(iso_date("sale_date").isNotNull())
    products = read_table(spark, base, "products").select("product_id")
    known_product = valid.join(products, "product_id", "left_semi")
    customers = read_table(spark, base, "customer_batches").select("customer_id")
    known_customer = known_product.join(customers, "customer_id", "left_semi")
    return stage_counts(
        [
            ("raw", raw),
            ("distinct", distinct),
            ("latest", latest),
            ("valid_date", valid),
            ("known_product", known_product),
            ("known_customer", known_customer),
        ]
    )


def current_customers(batches: DataFrame) -> DataFrame:
    """Per customer, the row with greatest updated_at, extracted_at, then name, city, state."""
    return latest_per_key(
        batches, ["customer_id"], ["updated_at", "extracted_at", "name", "city", "state"]
    )


def star_denormalize(
    facts: DataFrame, products: DataFrame, customers: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """One wide row per sale of a known product and customer; ``hot`` lists customers with
    many sales, which several tasks share."""
    p = products.select("product_id", F.col("name").alias("product_name"), "category")
    c = customers.select(
        "customer_id", F.col("name").alias("customer_name"), "city", F.col("state").alias("customer_state")
    )
    sold = facts.filter(F.col("customer_id").isNotNull()).join(p, "product_id")
    return salted_join(sold, c, "customer_id", hot=hot).select(
        "sale_id", "sale_date", "amount", "channel", "updated_at",
        "product_name", "category", "customer_name", "city", "customer_state",
    )


def sales_star_denormalize(spark: SparkSession, base: str) -> DataFrame:
    customers = current_customers(read_table(spark, base, "customer_batches"))
    hot = hot_keys(sales(spark, base), "customer_id", 0.001)
    return star_denormalize(distinct_sales(spark, base), read_table(spark, base, "products"), customers, hot)


FILL_ORDER = [
    "updated_at", "ingested_at", "sale_id", "source_file", "sale_date", "product_id",
    "quantity", "amount", "state", "region", "channel",
]


def fill_states(df: DataFrame) -> DataFrame:
    """Fill NULL states from the same customer's nearest earlier and later sales.

    Each customer's rows are split by day of ``updated_at`` (the leading order column), so
    the consolidated account is spread over many tasks.
    """
    order = FILL_ORDER
    bucket = day_of("updated_at")
    forward = fill_direction(df, "state", ["customer_id"], order, bucket, "state_filled", "forward")
    both = fill_direction(forward, "state", ["customer_id"], order, bucket, "state_back", "backward")
    return both.select(
        "sale_id", "customer_id", "updated_at", "ingested_at", "source_file",
        "state", "state_filled", "state_back",
    )


def sales_fill_forward_state(spark: SparkSession, base: str) -> DataFrame:
    return fill_states(shared(distinct_sales(spark, base).filter(F.col("customer_id").isNotNull())))


def sales_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return column_profile(sales(spark, base), joint=[["customer_id", "product_id"]])


def sales_partition_report(spark: SparkSession, base: str) -> DataFrame:
    return partition_report(
        sales(spark, base),
        {
            "region": F.col("region"),
            "channel": F.col("channel"),
            "state": F.col("state"),
            "ingest_day": day_of("ingested_at"),
        },
    )


def medallion(spark: SparkSession, source: str, silver_path: str, gold_path: str) -> DataFrame:
    """Bronze -> silver -> gold for raw sale exports.

    Silver: the mean amount over all raw rows (taken before anything is removed) fills
    NULL amounts of the distinct rows, and year, month and day of valid sale dates are
    added. Gold: sale count and mean amount per (customer_id, state). Both are versioned
    tables; each run commits a new version that replaces what readers see.
    """
    use_utc(spark)
    raw = spark.read.parquet(source)
    d = iso_date("sale_date")
    silver = impute_mean(raw.distinct(), "amount", source=raw).withColumns(
        {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
    )
    silver_table = VersionedTable(spark, silver_path)
    silver_table.commit(silver, "medallion silver")
    gold = (
        silver_table.read()
        .groupBy("customer_id", "state")
        .agg(F.count(F.lit(1)).alias("total_sales"), F.avg("amount").alias("avg_amount"))
    )
    gold_table = VersionedTable(spark, gold_path)
    gold_table.commit(gold, "medallion gold")
    return gold_table.read()


def sales_medallion_batch(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "medallion")
    return medallion(
        spark, f"{base.rstrip('/')}/sale_records.parquet", f"{root}/silver", f"{root}/gold"
    )


SILVER_COLUMNS = [
    "sale_id", "sale_date", "customer_id", "product_id", "quantity", "amount",
    "state", "region", "channel", "currency", "updated_at",
]


def conform_sales(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict conversion to the silver schema; returns (accepted, rejected).

    ``sale_date`` must be ``yyyy-MM-dd`` naming a real day and ``amount`` must fit
    DECIMAL(10,2) (rounded half away from zero); NULLs pass. ``currency`` is absent from
    the source and defaults to BRL.
    """
    return convert(
        df.withColumn("state", normalize_code("state")),
        {"sale_date": iso_date("sale_date"), "amount": F.col("amount").try_cast("decimal(10,2)")},
        SILVER_COLUMNS,
        constants={"currency": ("BRL", "string")},
    )


def convert_sales(spark: SparkSession, source: str, target: str, rejects: str) -> dict:
    """Entry point: write accepted rows and rejected rows (with the failing column)."""
    use_utc(spark)
    accepted, rejected = conform_sales(spark.read.parquet(source))
    accepted.write.mode("errorifexists").parquet(target)
    rejected.write.mode("errorifexists").parquet(rejects)
    return {
        "accepted": spark.read.parquet(target).count(),
        "rejected": spark.read.parquet(rejects).count(),
    }


def sales_convert_types(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "convert")
    convert_sales(spark, f"{base.rstrip('/')}/sale_records.parquet", f"{root}/silver", f"{root}/rejects")
    return spark.read.parquet(f"{root}/silver")


def activity_split(customers: DataFrame, facts: DataFrame) -> DataFrame:
    ids = customers.select("customer_id").distinct()
    counts = facts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales")
    )
    return ids.join(counts, "customer_id", "left").select(
        "customer_id",
        F.col("sales").isNotNull().alias("has_sales"),
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
    )


def customer_activity_split(spark: SparkSession, base: str) -> DataFrame:
    batches = read_table(spark, base, "customer_batches")
    return activity_split(batches.filter(F.col("batch_id") == 6), sales(spark, base))


def customer_sales_salted_join(spark: SparkSession, base: str) -> DataFrame:
    batch1 = read_table(spark, base, "customer_batches").filter(F.col("batch_id") == 1)
    customers = latest_per_key(batch1, ["customer_id"], ["updated_at", "name"]).select(
        "customer_id", "name", "segment"
    )
    facts = shared(
        distinct_sales(spark, base).select("sale_id", "customer_id", "amount", "updated_at", "ingested_at")
    )
    return salted_join(facts.filter(F.col("customer_id").isNotNull()), customers, "customer_id").select(
        "sale_id", "customer_id", "amount", "updated_at", "ingested_at", "name", "segment"
    )
