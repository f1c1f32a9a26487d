"""Reads through the file index return what a full scan returns, and open fewer files."""

import datetime as dt

from pyspark.sql import functions as F

from lakekit.operators import file_index, layout


def rows(df):
    return sorted(map(tuple, df.select("id", "day", "x").collect()), key=str)


def test_indexed_reads_equal_full_scans(spark, tmp_path):
    table, index = f"{tmp_path}/a table", f"{tmp_path}/index"
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 50).cast("int"))
    data = spark.range(2000).select("id", F.when(F.col("id") % 7 > 0, day).alias("day"), F.lit(None).cast("double").alias("x"))
    data.repartitionByRange(8, "id").write.parquet(table)
    entries = file_index.refresh(spark, table, index, ["id", "day", "x"])
    assert entries.count() == 8 and entries.agg(F.sum("rows")).first()[0] == 2000

    def check(where, files):
        full = spark.read.parquet(table)
        for c, (low, high) in where.items():
            full = full.filter(F.col(c).between(F.lit(low), F.lit(high)))
        assert rows(file_index.read_within(spark, table, index, where)) == rows(full)
        assert file_index.matching_files(spark, table, index, where).count() == files

    check({"id": (5, 5)}, 1)
    check({"day": (dt.date(2024, 1, 3), dt.date(2024, 1, 4))}, 8)
    check({"id": (5000, 6000)}, 0)
    check({"x": (0.0, 1.0)}, 0)
    # A file that arrives later is read before it is indexed, and then only where it can match.
    data.filter("id < 10").withColumn("id", F.col("id") + 5000).coalesce(1).write.mode("append").parquet(table)
    check({"id": (5, 5)}, 2)
    check({"id": (5000, 6000)}, 1)
    assert file_index.refresh(spark, table, index, ["id", "day", "x"]).count() == 9
    check({"id": (5, 5)}, 1)


def test_an_empty_table_can_be_indexed(spark, tmp_path):
    table, index = f"{tmp_path}/table", f"{tmp_path}/index"
    spark.range(0).write.parquet(table)
    file_index.refresh(spark, table, index, ["id"])
    assert file_index.read_within(spark, table, index, {"id": (0, 9)}).collect() == []


def test_clustered_files_have_similar_sizes_despite_a_frequent_value(spark, tmp_path):
    spread = F.when(F.col("id") % 3 > 0, F.col("id") * 7919 % 40_000)
    data = spark.range(40_000).select("id", F.coalesce(spread, F.lit(5)).alias("k"), F.lit(1.5).alias("same"))
    for cols in (["k"], ["k", "same"], ["k", "id"]):
        target = f"{tmp_path}/{'-'.join(cols)}"
        layout.zorder(data, cols, target, 20)
        stats = layout.file_stats(spark.read.parquet(target), ["k"]).collect()
        assert len(stats) == 20 and sum(r["rows"] for r in stats) == 40_000
        assert max(r["rows"] for r in stats) < 2 * 40_000 / 20
        assert sum(r.min_k <= 20_001 <= r.max_k for r in stats) <= 8


def test_a_bucket_with_a_frequent_key_gets_several_sorted_files(spark, tmp_path):
    data = spark.range(20_000).select(F.when(F.col("id") % 2 > 0, F.col("id")).otherwise(-1).alias("k"), (F.col("id") * 7919 % 20_000).alias("at"))
    layout.write_sorted_buckets(data, "k", "at", 4, str(tmp_path / "b"), files=12)
    out = spark.read.parquet(str(tmp_path / "b")).withColumn("file", F.col("_metadata.file_path"))
    hot = out.filter("k = -1").agg(F.count_distinct("file").alias("files"), F.count_distinct("bucket").alias("buckets")).first()
    assert hot.files >= 4 and hot.buckets == 1 and out.count() == 20_000
    for r in out.groupBy("file").agg(F.collect_list("at").alias("at")).collect():
        assert r["at"] == sorted(r["at"])
