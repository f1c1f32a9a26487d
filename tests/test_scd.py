import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from brute import naive
from lakekit.operators.scd import empty_scd2, scd2_apply
from lakekit.plans import customers

SCD1_ATTRS = customers.ATTRIBUTES


def _rows(path):
    return brute.records(pd.read_parquet(os.path.join(path, "customer_batches.parquet")))


def _collect(df, cols):
    return {tuple(naive(x) if hasattr(x, "year") and hasattr(x, "hour") else x for x in r) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_scd2_matches_row_by_row_application(spark, folder):
    dim = customers.scd2_versions(customers.batches(spark, folder))
    got = _collect(dim, ["customer_id", *customers.SCD2_TRACKED, "valid_from", "valid_to", "is_current"])
    want = brute.scd2(_rows(folder), customers.SCD2_TRACKED)
    assert got == want
    assert dim.select("customer_key").distinct().count() == dim.count()
    current = dim.filter("is_current").groupBy("customer_id").count()
    assert current.filter(F.col("count") > 1).count() == 0


def test_scd2_hash_diff_matches_exact_comparison(spark, folder):
    dim = customers.scd2_versions(customers.batches(spark, folder), customers.ATTRIBUTES, with_hash=True)
    got = _collect(dim, ["customer_id", *customers.ATTRIBUTES, "valid_from", "valid_to", "is_current"])
    want = brute.scd2(_rows(folder), customers.ATTRIBUTES)
    assert got == want
    assert dim.filter(F.col("row_hash").isNull()).count() == 0


def test_scd1_matches_row_by_row_application(spark, folder):
    table = customers.scd1_table(customers.batches(spark, folder))
    got = _collect(table, ["customer_id", *SCD1_ATTRS, "updated_at", "modified_at"])
    assert got == brute.scd1(_rows(folder), SCD1_ATTRS)


def test_scd3_matches_row_by_row_application(spark, folder):
    table = customers.scd3_table(customers.batches(spark, folder))
    cols = ["customer_id"]
    for a in customers.SCD3_TRACKED:
        cols += [f"current_{a}", f"previous_{a}", f"{a}_change_date"]
    got = _collect(table, cols)
    assert got == brute.scd3(_rows(folder), customers.SCD3_TRACKED)


def test_scd2_rerun_of_a_batch_changes_nothing(spark, folder):
    staged = customers.batches(spark, folder)
    once = customers.scd2_versions(staged)
    last = customers.batch_ids(staged)[-1]
    again = customers.scd2_apply(
        once, staged.filter(F.col("batch_id") == last), "customer_id", customers.SCD2_TRACKED
    )
    cols = ["customer_key", "customer_id", *customers.SCD2_TRACKED, "valid_from", "valid_to", "is_current"]
    assert _collect(again, cols) == _collect(once, cols)


def test_scd2_rows_of_one_time_leave_one_version(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    schema = "customer_id BIGINT, updated_at TIMESTAMP, city STRING"
    dim = empty_scd2(spark, "BIGINT", [("city", "STRING")], "customer_id")
    first = spark.createDataFrame([(1, t1, "b"), (1, t1, None), (1, t2, "b"), (1, t2, "a")], schema)
    second = spark.createDataFrame([(1, t2, "c"), (2, t2, None)], schema)
    for batch in (first, second, second):
        dim = scd2_apply(dim, batch, "customer_id", ["city"])
    got = sorted(dim.select("customer_id", "city", "valid_from", "is_current").collect())
    assert got == [(1, "b", t1, False), (1, "c", t2, True), (2, None, t2, True)]
