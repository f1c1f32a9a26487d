"""Revenue reports over the sales: customer segments, months restated after they closed, and
stored totals per product category that follow the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import any_date, month_start
from lakekit.operators.clean import latest_per_key
from lakekit.operators.windows import score_bounds
from lakekit.plans.sales import SALE_VERSION_ORDER, latest_sale_version, sales
from lakekit.plans.sales_cdc import REPLICATION_SPLIT, log_position_of, replicate
from lakekit.session import work_dir
from lakekit.sources.tables import table_path
from lakekit.sources.versioned import VersionedTable
from lakekit.streaming.folded import FoldedTable

SCORES = 5
MONEY = "decimal(28,2)"


def money(col: str) -> Column:
    """An amount in cents, rounded half away from zero; 0 where it is absent or no number."""
    return F.coalesce(F.col(col).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


# --- customer segments ------------------------------------------------------------------


def rfm_scores(rows: DataFrame) -> DataFrame:
    """Customers scored 1 to 5 by last purchase, number of purchases and revenue.

    A sale with a positive quantity is a purchase; returns count in the revenue. Customers
    who never bought are left out. A customer without a dated purchase ranks lowest.
    """
    bought = F.col("quantity") > 0
    per_customer = latest_sale_version(rows).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(bought, any_date("sale_date"))).alias("last_purchase"),
        F.count_if(bought).alias("purchases"),
        F.sum(money("amount")).cast(MONEY).alias("revenue"),
    )
    never = F.lit(-(2**31))
    customers = per_customer.filter(F.col("purchases") > 0).withColumn("_day", F.coalesce(F.unix_date("last_purchase"), never)).checkpoint()

    def score(value: str) -> Column:
        out = F.lit(1)
        for bound in sorted(score_bounds(customers, value, SCORES)):
            out = F.when(F.col(value) >= F.lit(bound.value), F.lit(bound.score)).otherwise(out)
        return out

    scored = customers.withColumns({"recency": score("_day"), "frequency": score("purchases"), "monetary": score("revenue")})
    return scored.withColumn("segment", F.concat("recency", "frequency", "monetary")).drop("_day")


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    return rfm_scores(sales(spark, base))


# --- months after their close -----------------------------------------------------------


def month_restatement(rows: DataFrame) -> DataFrame:
    """Each month's revenue as it stood when the month ended and as it stands now.

    A sale's versions are reduced to the newest one per month of arrival. The newest of these
    up to an arrival month is what was known at the end of that month, and of each later month
    until another version came. So one pass finds every month's closing state.
    """
    arrived = rows.withColumn("_arrived", month_start("ingested_at"))
    versions = latest_per_key(arrived, ["sale_id", "_arrived"], SALE_VERSION_ORDER)
    sale = Window.partitionBy("sale_id")
    order = sale.orderBy("_arrived")
    known = versions.select(
        F.max(F.struct(*SALE_VERSION_ORDER)).over(order).alias("_known"),
        "_arrived",
        F.lead("_arrived").over(order).alias("_next"),
        F.min("_arrived").over(sale).alias("_first"),
    ).select(month_start(any_date("_known.sale_date")).alias("month"), money("_known.amount").alias("_amount"), "_arrived", "_next", "_first")
    current = F.col("_next").isNull()
    closing = (F.col("_arrived") <= F.col("month")) & (current | (F.col("month") < F.col("_next")))

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_amount"))), F.lit(0)).cast(MONEY)

    months = known.filter(F.col("month").isNotNull() & (current | closing)).groupBy("month").agg(
        total(closing).alias("reported"),
        total(current & (F.col("_first") > F.col("month"))).alias("late_sales"),
        total(current).alias("revenue_now"),
    )
    corrections = (F.col("revenue_now") - F.col("reported") - F.col("late_sales")).cast(MONEY)
    return months.select("month", "reported", "late_sales", corrections.alias("corrections"), "revenue_now")


def sales_month_restatement(spark: SparkSession, base: str) -> DataFrame:
    return month_restatement(sales(spark, base))


# --- stored totals per category -----------------------------------------------------------

GROUP = ["category", "month"]
BUCKETS = 16


def _fold_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*GROUP, "amount").agg(F.sum("sales").alias("sales")).filter(F.col("sales") != 0)


def _counts_table(spark: SparkSession, target: str) -> FoldedTable:
    return FoldedTable(spark, target, _fold_counts, F.pmod(F.xxhash64(*GROUP), F.lit(BUCKETS)))


def refresh_category_revenue(spark: SparkSession, replica: str, products: str, target: str) -> int | None:
    """Entry point: bring the stored totals up to the newest version of the sales replica.

    Stored is how many live sales each category and month has of each amount. A changed sale
    is taken out with its old values and put in with its new ones, so a greatest amount can
    also fall, and only groups with changed sales are written. The version that the totals
    hold is stored with them: a repeated run adds nothing, and a run after a failure takes
    up all versions since. Products are expected to keep their category; start a new target
    when categories are changed. Returns the version reached.
    """
    table, counts = VersionedTable(spark, replica), _counts_table(spark, target)
    version, held = table.current_version(), counts.newest_batch()
    if version is None or version == held:
        return held
    now = table.read()
    if held is None:
        changes = now.filter(~F.col("_deleted")).withColumn("_n", F.lit(1))
    else:
        after = log_position_of(table, held)
        changed = now.filter(F.col("_pos").isNotNull() if after is None else F.col("_pos") > after)
        before = table.read(held).join(changed.select("sale_id"), "sale_id", "left_semi")
        changes = changed.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1))).filter(~F.col("_deleted"))
    # Summed per product first, so that few rows are left to look up, also of a popular product.
    per_product = changes.groupBy("product_id", F.to_date(month_start("sale_date")).alias("month"), "amount").agg(F.sum("_n").alias("sales"))
    placed = per_product.filter(F.col("sales") != 0).join(spark.read.parquet(products).select("product_id", "category"), "product_id", "left")
    counts.update(_fold_counts(placed), version)
    return version


def category_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Live sales, revenue and greatest amount per category and month, from the stored totals."""
    return _counts_table(spark, target).read().groupBy(*GROUP).agg(
        F.sum("sales").alias("sales"),
        F.sum(F.col("amount") * F.col("sales")).cast("decimal(20,2)").alias("revenue"),
        F.max("amount").alias("max_amount"),
    )


def sales_category_revenue_mv(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "category-revenue")
    replica, totals = f"{root}/replica", f"{root}/totals"
    for until in (REPLICATION_SPLIT, None):
        replicate(spark, table_path(base, "sale_records"), table_path(base, "sale_change_log"), replica, until)
        refresh_category_revenue(spark, replica, table_path(base, "products"), totals)
    return category_revenue(spark, totals)
