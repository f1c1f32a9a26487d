"""The gold star schema, point-in-time joins and surrogate keys."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lakekit.operators.joins import as_of_join
from lakekit.operators.loads import load_dimension
from lakekit.plans import customers, star
from lakekit.plans.sales import latest_sale_version, sales
from lakekit.sources.tables import table_path
from lakekit.sources.versioned import VersionedTable


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_load_matches_plain_joins_and_reruns_unchanged(spark, tmp_path, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    history, gold = str(tmp_path / "history"), str(tmp_path / "gold")
    customers.scd2_load(spark, table_path(base, "customer_batches"), history)
    places = table_path(base, "sale_records"), table_path(base, "products"), history, gold
    loaded = star.load_star(spark, *places)
    got = star.star_report(loaded)

    versions = customers.scd2_table(spark, history).select("customer_id", "state", "valid_from", "valid_to")
    versions = versions.withColumnsRenamed({"customer_id": "cid", "state": "cstate"}).withColumn("c", F.lit(1))
    products = spark.read.parquet(places[1]).select(F.col("product_id").alias("pid"), "category", F.lit(1).alias("p"))
    day = F.to_date(F.when(F.col("sale_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("sale_date").try_cast("date")))
    want = (
        latest_sale_version(sales(spark, base))
        .join(versions, (F.col("customer_id") == F.col("cid")) & (F.col("valid_from") <= F.col("updated_at")) & (F.col("updated_at") < F.col("valid_to")), "left")
        .join(products, F.col("product_id") == F.col("pid"), "left")
        .select(
            "sale_id", F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.day(day), F.lit(-1)), "quantity", "amount",
            F.when(F.col("c").isNull(), "Unknown").otherwise(F.col("cstate")), F.when(F.col("p").isNull(), "Unknown").otherwise(F.col("category")),
        )
    )
    columns = ["sale_id", "date_key", "quantity", "amount", "customer_state", "category"]
    assert sorted(map(str, got.select(*columns).collect())) == sorted(
        map(str, want.toDF(*columns).collect())
    )
    for dim, key in (("dim_customer", "customer_key"), ("dim_product", "product_key")):
        keys = [r[0] for r in loaded[dim].select(key).collect()]
        assert len(set(keys)) == len(keys) and min(keys) == -1 and 0 not in keys
    again = star.load_star(spark, *places)
    for name, table in loaded.items():
        assert table.exceptAll(again[name]).count() == 0 and again[name].exceptAll(table).count() == 0


def test_as_of_join_splits_a_hot_key_and_keeps_unmatched_rows(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    facts = [(i, 7, day(1 + i % 9)) for i in range(2000)] + [(5000, 8, day(5)), (5001, None, day(5)), (5002, 9, day(5))]
    facts = spark.createDataFrame(facts, "id INT, key INT, at TIMESTAMP")
    versions = spark.createDataFrame(
        [(7, "old", day(2), day(5)), (7, "new", day(5), day(31)), (8, "late", day(6), day(31))],
        "key INT, v STRING, valid_from TIMESTAMP, valid_to TIMESTAMP",
    )
    got = as_of_join(facts, versions, "key", "at", how="left")
    named = {r.id: r.v for r in got.collect()}
    assert got.count() == 2003 and named[5000] is None and named[5001] is None and named[5002] is None
    assert all(named[i] == (None if i % 9 == 0 else "old" if i % 9 < 4 else "new") for i in range(2000))
    assert got.filter("key = 7").select(F.spark_partition_id()).distinct().count() >= 10


def test_as_of_join_equals_a_range_join_over_many_versions(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    hours = lambda n: start + dt.timedelta(hours=n)
    versions = []
    for key in range(5):  # made-up histories with gaps, some within one day and some over weeks
        cuts = sorted(rng.sample(range(900), 40))
        versions += [(key, f"{key}-{a}", hours(a), hours(b)) for a, b in zip(cuts, cuts[1:]) if rng.random() < 0.8]
    versions += [(None, "nobody", start, hours(900)), (1, "no start", None, hours(900))]
    facts = [(i, rng.choice([0, 0, 0, 1, 2, 3, 4, 5, None]), hours(rng.randrange(-5, 905)) if i % 50 else None) for i in range(1500)]
    f = spark.createDataFrame(facts, "id INT, key INT, at TIMESTAMP")
    v = spark.createDataFrame(versions, "key INT, v STRING, valid_from TIMESTAMP, valid_to TIMESTAMP")
    want = {(i, next((n for k, n, a, b in versions if None not in (key, at, k, a) and k == key and a <= at < b), None)) for i, key, at in facts}
    assert {(r.id, r.v) for r in as_of_join(f, v, "key", "at", how="left").collect()} == want
    assert {(r.id, r.v) for r in as_of_join(f, v, "key", "at").collect()} == {w for w in want if w[1]}
    assert as_of_join(f, v.limit(0), "key", "at", how="left").filter("v is null").count() == len(facts)


def test_members_that_left_keep_their_key(spark, tmp_path):
    def load(*names):
        rows = spark.createDataFrame([(n, n.upper()) for n in names], "name STRING, label STRING")
        return {r.name: (r.id, r.label) for r in load_dimension(spark, rows, f"{tmp_path}/dim", ["name"], "id").collect()}

    first = load("a", "b", "c")
    second = load("a", "b", "d")
    assert second["c"] == first["c"] and second["d"][0] > max(i for i, _ in first.values())
    assert load("a", "b", "c", "d") == second


def test_type_2_load_writes_closed_versions_once(spark, sf001, tmp_path):
    source, target = table_path(sf001, "customer_batches"), f"{tmp_path}/dim"
    loaded = customers.scd2_load(spark, source, target)
    columns = ["customer_id", *customers.SCD2_TRACKED, "valid_from", "valid_to", "is_current"]
    want = customers.scd2_versions(customers.batches(spark, sf001)).select(*columns)
    assert sorted(map(str, loaded.select(*columns).collect())) == sorted(map(str, want.collect()))
    assert loaded.select("customer_key").distinct().count() == loaded.count()
    folders = [r.location for r in VersionedTable(spark, target).history().collect()]
    closed = sum(spark.read.parquet(f).filter("not is_current").count() for f in folders)
    assert closed == loaded.filter("not is_current").count() > 0
