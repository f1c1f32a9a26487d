"""Stored category totals follow the change log; scores and closing states on small made-up sales."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from lakekit.operators.windows import score_bounds
from lakekit.plans.revenue import category_revenue, month_restatement, refresh_category_revenue, rfm_scores
from lakekit.plans.sales_cdc import replica, replicate
from lakekit.sources.versioned import VersionedTable

SALE = (
    "sale_id BIGINT, sale_date STRING, customer_id BIGINT, product_id BIGINT, quantity INT, amount DOUBLE, state STRING, "
    "region STRING, channel STRING, updated_at TIMESTAMP, ingested_at TIMESTAMP, source_file STRING"
)


def sale(sale_id, day, amount, arrived, customer=1, quantity=1):
    at = dt.datetime.fromisoformat(arrived)
    return (sale_id, day, customer, 1, quantity, amount, "SP", "S", "web", at, at, "f")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_category_totals_after_each_range_equal_fresh_totals(spark, odd, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    paths = [os.path.join(odd, f"{t}.parquet") for t in ("sale_records", "sale_change_log", "products")]
    for until in ("2024-12-01 00:00:00", "2025-01-20 00:00:00", "2025-02-10 00:00:00", "2025-02-20 00:00:00", None):
        replicate(spark, *paths[:2], f"{root}/replica", until)
        if until == "2025-02-10 00:00:00":
            continue  # a refresh that didn't run; the next one takes up both versions
        version = refresh_category_revenue(spark, f"{root}/replica", paths[2], f"{root}/totals")
        assert version == VersionedTable(spark, f"{root}/replica").current_version()
        assert refresh_category_revenue(spark, f"{root}/replica", paths[2], f"{root}/totals") == version
        replica(spark, f"{root}/replica").createOrReplaceTempView("live_sales")
        spark.read.parquet(paths[2]).createOrReplaceTempView("goods")
        fresh = spark.sql(
            "SELECT category, to_date(trunc(sale_date, 'month')), count(*), cast(sum(amount) AS DECIMAL(20,2)), max(amount) "
            "FROM live_sales LEFT JOIN goods USING (product_id) GROUP BY 1, 2"
        )
        assert rows(category_revenue(spark, f"{root}/totals")) == rows(fresh)


def test_restatement_tells_late_sales_from_corrections(spark):
    table = spark.createDataFrame([
        sale(1, "2025-01-05", 10.0, "2025-01-06"), sale(1, "2025-01-05", 12.5, "2025-02-03"),  # corrected after the close
        sale(2, "2025-01-31", 5.0, "2025-02-01"),  # late
        sale(3, "2025-01-10", 7.0, "2025-01-10"), sale(3, "2025-02-10", 7.0, "2025-03-10"),  # moved to a closed month
        sale(4, "no date", 1.0, "2025-01-01"), sale(4, "2025-01-02", 1.0, "2025-02-01"),  # known, but undated, at the close
        sale(5, "2025-01-03", None, "2025-01-03"),
    ], SALE)
    d = Decimal
    assert rows(month_restatement(table)) == [
        (dt.date(2025, 1, 1), d("17.00"), d("5.00"), d("-3.50"), d("18.50")),
        (dt.date(2025, 2, 1), d("0.00"), d("0.00"), d("7.00"), d("7.00")),
    ]
    assert rows(month_restatement(table.limit(0))) == []


def test_scores_put_equal_values_together(spark):
    values = [1, 1, 1, 2, 3, 3, 9, 9, 9, 9]
    bounds = {r.score: r.value for r in score_bounds(spark.createDataFrame([(v,) for v in values], "v INT"), "v", 5)}
    expected = {}
    for v in sorted(values, reverse=True):
        expected[1 + 5 * sum(w < v for w in values) // len(values)] = v
    assert bounds == expected


def test_rfm_leaves_out_customers_who_only_returned(spark):
    table = spark.createDataFrame([
        sale(1, "2025-01-05", 10.0, "2025-01-06"), sale(2, "2025-01-07", -4.0, "2025-01-07", quantity=-1),
        sale(3, "2025-01-05", 3.0, "2025-01-06", customer=2, quantity=-1),
        sale(4, None, 50.0, "2025-01-06", customer=3), sale(5, "2025-01-05", 3.0, "2025-01-06", customer=None),
    ], SALE)
    assert rows(rfm_scores(table)) == [
        (1, dt.date(2025, 1, 5), 1, Decimal("6.00"), 3, 1, 1, "311"),
        (3, None, 1, Decimal("50.00"), 1, 1, 3, "113"),
    ]
    assert rows(rfm_scores(table.limit(0))) == []
