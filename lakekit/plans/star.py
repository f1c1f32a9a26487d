"""The gold star schema: customer and product dimensions with surrogate keys, and the sales
fact that refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.dates import iso_date
from lakekit.operators.joins import as_of_join, salted_join
from lakekit.operators.loads import UNKNOWN_KEY, load_dimension
from lakekit.plans.customers import SCD2_TRACKED, scd2_load, scd2_table
from lakekit.plans.sales import latest_sale_version
from lakekit.session import use_utc, work_dir
from lakekit.sources.tables import table_path
from lakekit.sources.versioned import VersionedTable

UNKNOWN = "Unknown"


def load_star(spark: SparkSession, sales: str, products: str, customer_history: str, target: str) -> dict[str, DataFrame]:
    """Entry point: write ``dim_customer``, ``dim_product`` and ``fact_sales`` under ``target``.

    ``customer_history`` is a stored type-2 customer table; each of its versions is a member
    of the customer dimension. Every sale becomes one fact in its latest version. A sale
    refers to the customer version in force at its change time and to its product, or to the
    unknown member, and is never lost. Running the load again changes neither keys nor facts.
    """
    use_utc(spark)
    versions = scd2_table(spark, customer_history).select("customer_id", *SCD2_TRACKED, "valid_from", "valid_to")
    customers = load_dimension(spark, versions, f"{target}/dim_customer", ["customer_id", "valid_from"], "customer_key")
    goods = load_dimension(spark, spark.read.parquet(products), f"{target}/dim_product", ["product_id"], "product_key")

    day = F.date_format(iso_date("sale_date"), "yyyyMMdd").cast("int")
    facts = latest_sale_version(spark.read.parquet(sales)).select(
        "sale_id", "customer_id", "product_id", "updated_at", "quantity", "amount",
        F.coalesce(day, F.lit(UNKNOWN_KEY)).alias("date_key"),
    ).checkpoint()
    known = customers.filter(F.col("customer_key") != UNKNOWN_KEY)
    facts = as_of_join(facts, known.select("customer_id", "customer_key", "valid_from", "valid_to"), "customer_id", "updated_at", how="left")
    facts = facts.join(goods.filter(F.col("product_key") != UNKNOWN_KEY).select("product_id", "product_key"), "product_id", "left")
    keys = [F.coalesce(k, F.lit(UNKNOWN_KEY)).alias(k) for k in ("customer_key", "product_key")]
    table = VersionedTable(spark, f"{target}/fact_sales")
    table.commit(facts.select("sale_id", *keys, "date_key", "quantity", "amount"), "fact load")
    return {"dim_customer": customers, "dim_product": goods, "fact_sales": table.read()}


def star_report(star: dict[str, DataFrame]) -> DataFrame:
    """Each fact with its customer's state and its product's category, through the keys.

    The unknown member may hold a large part of the facts, so both joins are salted.
    """
    def labels(dim: str, key: str, column: str, name: str) -> DataFrame:
        label = F.when(F.col(key) == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col(column))
        return star[dim].select(key, label.alias(name))

    facts = star["fact_sales"]
    placed = salted_join(facts, labels("dim_customer", "customer_key", "state", "customer_state"), "customer_key")
    return salted_join(placed, labels("dim_product", "product_key", "category", "category"), "product_key").select(
        "sale_id", "customer_key", "product_key", "date_key", "quantity", "amount", "customer_state", "category"
    )


def sales_star_load(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "star")
    scd2_load(spark, table_path(base, "customer_batches"), f"{root}/customer_history")
    star = load_star(
        spark, table_path(base, "sale_records"), table_path(base, "products"), f"{root}/customer_history", f"{root}/gold"
    )
    return star_report(star)
