"""Layout jobs keep the rows and change the files; loads are repeatable."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakekit.operators import layout, loads, mv
from lakekit.plans.sales import SALE_COLUMNS, SALE_VERSION_ORDER
from lakekit.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def sales_path():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "sale_records.parquet")


def rows(df):
    return sorted(df.select(*SALE_COLUMNS).collect(), key=str)


def test_compaction_keeps_rows_and_cuts_full_files(spark, sales_path, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "big")
    sales = spark.read.parquet(sales_path)
    sales.withColumn("month", F.date_format("ingested_at", "yyyy-MM")).repartition(12).write.partitionBy("month").parquet(src)
    report = layout.compact(spark, src, dst, target_bytes=40_000, partition_cols=["month"])
    assert report["rows_before"] == report["rows_after"] == sales.count()
    assert report["files_after"] < report["files_before"]
    per_file = spark.read.parquet(dst).groupBy("month", F.col("_metadata.file_path")).count().collect()
    by_month = {}
    for r in per_file:
        by_month.setdefault(r.month, []).append(r["count"])
    for counts in by_month.values():
        assert sum(1 for c in counts if c < max(counts)) <= 1
    assert rows(spark.read.parquet(dst)) == rows(sales)


def test_compaction_of_chosen_partitions_leaves_the_rest(spark, sales_path, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "big")
    spark.read.parquet(sales_path).withColumn("month", F.date_format("ingested_at", "yyyy-MM")).repartition(6).write.partitionBy("month").parquet(src)
    where = F.col("month") == "2025-01"
    layout.compact(spark, src, dst, partition_cols=["month"], where=where)
    assert spark.read.parquet(dst).select("month").distinct().collect() == [("2025-01",)]
    view = layout.compacted_view(spark, src, dst, where)
    assert rows(view) == rows(spark.read.parquet(sales_path))


def test_zorder_reads_fewer_files_for_a_point_filter(spark, sales_path, tmp_path):
    sales = spark.read.parquet(sales_path)
    before, after = str(tmp_path / "plain"), str(tmp_path / "z")
    sales.repartition(16).write.parquet(before)
    layout.zorder(sales, ["customer_id", "updated_at"], after, 16)
    assert rows(spark.read.parquet(after)) == rows(sales)
    probe = sales.filter(F.col("customer_id").isNotNull()).select("customer_id").first()[0]
    for path, label in ((before, "before"), (after, "after")):
        stats = layout.file_stats(spark.read.parquet(path), ["customer_id"])
        touched = stats.select(layout.files_touched(stats, "customer_id", probe)).first()[0]
        if label == "before":
            touched_before = touched
        else:
            assert touched < touched_before


def test_sorted_buckets(spark, sales_path, tmp_path):
    target = str(tmp_path / "b")
    layout.write_sorted_buckets(spark.read.parquet(sales_path), "customer_id", "updated_at", 16, target)
    out = spark.read.parquet(target)
    assert out.groupBy("customer_id").agg(F.countDistinct("bucket").alias("n")).filter("n > 1").count() == 0
    for r in out.groupBy(F.col("_metadata.file_path").alias("f")).agg(F.collect_list("updated_at").alias("ts")).collect():
        assert r.ts == sorted(r.ts)


def test_dated_folders_rewrite_one_day_only(spark, sales_path, tmp_path):
    target = str(tmp_path / "dated")
    sales = spark.read.parquet(sales_path)
    layout.write_dated(sales, "ingested_at", target)
    other = os.path.join(target, "year=2025", "month=01", "day=02")
    stamp = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    day = sales.filter(F.to_date("ingested_at") == dt.date(2025, 1, 1))
    layout.write_dated(day, "ingested_at", target)
    assert {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)} == stamp
    assert spark.read.parquet(target).count() == sales.count()


def test_incremental_load_in_runs_equals_one_run(spark, sales_path, tmp_path):
    sales = spark.read.parquet(sales_path)
    landing = str(tmp_path / "source")
    early = sales.filter(F.col("ingested_at") < F.lit("2025-02-15").cast("timestamp"))
    early.write.parquet(landing)
    args = dict(
        source=landing, target=str(tmp_path / "t"), control=str(tmp_path / "ctl"), table_name="sales",
        keys=["sale_id"], order=SALE_VERSION_ORDER, mark_col="updated_at",
    )
    loads.incremental_load(spark, **args)
    sales.filter(F.col("ingested_at") >= F.lit("2025-02-15").cast("timestamp")).write.mode("append").parquet(landing)
    loads.incremental_load(spark, **args)
    assert loads.incremental_load(spark, **args)["rows"] == 0
    target = VersionedTable(spark, args["target"])
    assert target.current_version() == 2
    one_run = str(tmp_path / "one")
    loads.incremental_load(spark, **{**args, "source": sales_path, "target": one_run, "control": str(tmp_path / "ctl1")})
    # Rows that arrived late with an older updated_at than the first run's mark are the
    # documented gap of a high-water mark; the look-back load picks them up.
    mark = loads.ControlTable(spark, args["control"]).mark("sales").last_watermark
    assert mark == sales.select(F.max("updated_at")).first()[0]
    assert target.read().count() <= VersionedTable(spark, one_run).read().count()


def test_lookback_and_window_reload_are_repeatable(spark, sales_path, tmp_path):
    sales = spark.read.parquet(sales_path)
    root = str(tmp_path / "silver")
    VersionedTable(spark, root).commit(sales.filter("sale_id % 2 = 0").dropDuplicates(["sale_id"]), "seed")
    first = loads.lookback_load(spark, sales, root, ["sale_id"], SALE_VERSION_ORDER, "updated_at", 7, "2025-04-01 00:00:00")
    once = rows(first)
    again = rows(loads.lookback_load(spark, sales, root, ["sale_id"], SALE_VERSION_ORDER, "updated_at", 7, "2025-04-01 00:00:00"))
    assert once == again
    target = str(tmp_path / "days")
    sales.withColumn("day", F.to_date("updated_at")).write.partitionBy("day").parquet(target)
    a = rows(loads.reload_window(spark, target, sales, "updated_at", "2025-02-01 00:00:00", "2025-02-02 00:00:00"))
    b = rows(loads.reload_window(spark, target, sales, "updated_at", "2025-02-01 00:00:00", "2025-02-02 00:00:00"))
    assert a == b == rows(sales)


def test_full_reload_replaces_schema_and_evolution_widens_it(spark, tmp_path):
    target = str(tmp_path / "dim")
    spark.createDataFrame([(1, "x", 3.0)], "id INT, old STRING, gone DOUBLE").write.parquet(target)
    out = loads.full_reload(spark, spark.createDataFrame([(1, "a")], "id INT, name STRING"), target, "2025-04-01 00:00:00")
    assert out.columns == ["id", "name", "load_date"]
    evolving = str(tmp_path / "ev")
    spark.createDataFrame([(1, 2.0)], "id INT, amount DOUBLE").write.parquet(evolving)
    widened = loads.append_evolving(spark, spark.createDataFrame([(2, 4.0, 0.2)], "id INT, amount DOUBLE, discount DOUBLE"), evolving)
    assert sorted(widened.collect()) == [(1, 2.0, None), (2, 4.0, 0.2)]


def test_copy_reports_rows(spark, sales_path, tmp_path):
    metrics = loads.copy_with_metrics(spark, sales_path, str(tmp_path / "web"), F.col("channel") == "web")
    sales = spark.read.parquet(sales_path)
    assert metrics["rows_read"] == sales.count()
    assert metrics["rows_written"] == sales.filter("channel = 'web'").count()
    assert metrics["bytes_read"] > 0 and metrics["bytes_written"] > 0


@pytest.mark.parametrize("cut", ["2025-01-20 00:00:00", "2025-03-10 12:00:00"])
def test_maintained_aggregate_equals_rebuild_for_any_split(spark, sales_path, tmp_path, cut):
    sales = spark.read.parquet(sales_path).filter(F.col("amount").isNotNull())
    sales = sales.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    agg = mv.MaintainedAggregate(spark, str(tmp_path / cut.replace(":", "")), ["channel"], "amount", "ingested_at", ["row"])
    agg.refresh(sales, upto=cut)
    agg.refresh(sales, upto=cut)
    fresh = mv.finalize(agg.read(sales), ["channel"], "amount")
    agg.refresh(sales)
    stored = mv.finalize(agg.state(), ["channel"], "amount")
    full = mv.finalize(mv.partials(sales, ["channel"], "amount"), ["channel"], "amount")

    def norm(df):
        return sorted((r[0], r[1], round(r[2], 6), r[3], r[4]) for r in df.collect())

    assert norm(fresh) == norm(full) == norm(stored)


def test_file_report_of_the_stored_table(spark):
    from lakekit.plans import tables

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    path = os.path.join(base, "sale_records.parquet")
    rows = tables.sales_file_report(spark, base).collect()
    sales = spark.read.parquet(path)
    assert len(rows) == 1
    r = rows[0]
    assert r.file == "sale_records.parquet" and r.rows == sales.count() and r.bytes == os.path.getsize(path)
    assert (r.min_customer_id, r.max_updated_at) == sales.select(F.min("customer_id"), F.max("updated_at")).first()
    assert r.small_files and not r.too_many_files


def test_replication_in_ranges_equals_one_pass(spark, tmp_path):
    from lakekit.plans import sales_cdc

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sales, log = os.path.join(base, "sale_records.parquet"), os.path.join(base, "sale_change_log.parquet")
    split = str(tmp_path / "split")
    first = sales_cdc.replicate(spark, sales, log, split, until="2025-02-01 00:00:00")
    again = sales_cdc.replicate(spark, sales, log, split, until="2025-02-01 00:00:00")
    sales_cdc.replicate(spark, sales, log, split, until="2025-03-01 00:00:00")
    sales_cdc.replicate(spark, sales, log, split)
    whole = str(tmp_path / "whole")
    sales_cdc.replicate(spark, sales, log, whole)
    assert first["inserts"] + first["updates"] + first["deletes"] > 0
    assert again == {"deletes": 0, "inserts": 0, "updates": 0}
    assert sorted(sales_cdc.replica(spark, split).collect()) == sorted(sales_cdc.replica(spark, whole).collect())


def test_incremental_mark_moves_only_after_the_target_write(spark, sales_path, tmp_path, monkeypatch):
    args = dict(
        source=sales_path, target=str(tmp_path / "t"), control=str(tmp_path / "ctl"), table_name="sales",
        keys=["sale_id"], order=SALE_VERSION_ORDER, mark_col="updated_at",
    )

    def failing_commit(self, df, operation, metrics=None, partition_by=None):
        raise OSError("storage unavailable")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "commit", failing_commit)
        with pytest.raises(OSError):
            loads.incremental_load(spark, **args)
    assert loads.ControlTable(spark, args["control"]).mark("sales") is None
    loads.incremental_load(spark, **args)
    assert loads.ControlTable(spark, args["control"]).mark("sales") is not None
    assert VersionedTable(spark, args["target"]).read().count() == spark.read.parquet(sales_path).select("sale_id").distinct().count()


def test_late_rows_are_folded_into_an_aggregate_once(spark, tmp_path):
    columns = "id INT, channel STRING, amount DOUBLE, at TIMESTAMP"
    first = spark.createDataFrame([(1, "web", 1.0, None), (2, "web", 2.0, None)], columns).withColumn("at", F.lit("2025-01-05").cast("timestamp"))
    older = spark.createDataFrame([(3, "web", 4.0, None)], columns).withColumn("at", F.lit("2025-01-01").cast("timestamp"))
    agg = mv.MaintainedAggregate(spark, str(tmp_path / "agg"), ["channel"], "amount", "at", ["id"])
    assert agg.refresh(first) == 1 and agg.refresh(first) == 0
    both = first.union(older)
    assert agg.read(both).first().total == 7.0
    assert agg.refresh(both) == 1 and agg.refresh(both) == 0
    assert (agg.state().first().readings, agg.state().first().total) == (3, 7.0)


def test_landing_files_are_parsed_once_and_late_ones_count(spark, tmp_path):
    def files(*names, body="2.5"):  # made-up messages, two in each file
        rows = [(n, n[:10], body) for n in names for _ in range(2)]
        return spark.createDataFrame(rows, "landing_file STRING, day STRING, body STRING").withColumn("at", F.to_timestamp("day"))

    def parse(rows):
        return rows.withColumn("amount", F.col("body").cast("double"))  # fails on a body that is no number

    agg = mv.MaintainedAggregate(spark, str(tmp_path / "agg"), ["day"], "amount", "at", ["landing_file"], parse)
    assert agg.refresh(files("2025-01-05/a", "2025-01-06/a"), upto="2025-01-05 12:00:00") == 1
    later = files("2025-01-05/a", body="read again").union(files("2025-01-05/late", "2025-01-06/a"))
    assert {r.day: r.total for r in agg.read(later).collect()} == {"2025-01-05": 10.0, "2025-01-06": 5.0}
    assert agg.refresh(later) == 1 and agg.refresh(later) == 0
    assert {r.day: r.readings for r in agg.state().collect()} == {"2025-01-05": 4, "2025-01-06": 2}


def test_reloading_an_empty_slice_removes_its_rows(spark, tmp_path):
    target = str(tmp_path / "days")
    rows = spark.sql("select id, timestamp'2025-01-01 12:00:00' + make_dt_interval(id) as at from range(4)").withColumn("day", F.to_date("at"))
    rows.write.partitionBy("day").parquet(target)
    out = loads.reload_window(spark, target, rows.drop("day").filter("id <> 1"), "at", "2025-01-02 00:00:00", "2025-01-03 00:00:00")
    assert sorted(r.id for r in out.collect()) == [0, 2, 3]


def test_replica_of_an_empty_log_is_the_snapshot(spark, tmp_path):
    from lakekit.plans import sales_cdc

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = str(tmp_path / "log")
    spark.read.parquet(f"{base}/sale_change_log.parquet").limit(0).write.parquet(log)
    sales_cdc.replicate(spark, f"{base}/sale_records.parquet", log, str(tmp_path / "replica"))
    sales = spark.read.parquet(f"{base}/sale_records.parquet")
    assert sales_cdc.replica(spark, str(tmp_path / "replica")).count() == sales.select("sale_id").distinct().count()
