"""A warehouse built twice holds the same, in the promised formats, and finds its tables by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlayer import entrypoints as jobs
from martlayer.plans import first_build
from martlayer.sources.layers import Layers
from martlayer.sources.sinks import partition_sizes


def test_second_build_changes_nothing(spark, data_root, tmp_path):
    data_dir, root = f"{data_root}/odd", str(tmp_path / "layers")
    layers = Layers(spark, root, "twice_")
    first = jobs.warehouse_first_build(spark, data_dir, target=root, prefix="twice_").collect()
    rows = {n: sorted(layers.read(n).collect(), key=str) for n in ("dwd_user_order_clean", "dws_user_topic_wide", "ads_user_daily_report")}
    again = jobs.warehouse_first_build(spark, data_dir, target=root, prefix="twice_").collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert all(sorted(layers.read(n).collect(), key=str) == before for n, before in rows.items())

    names = {p.name for p in tmp_path.glob("layers/*/*/**/part-*")}
    assert {n.split(".", 1)[1] for n in names} >= {"snappy.orc", "csv", "snappy.parquet"}
    assert not list(tmp_path.glob("layers/dws/*/**/*.parquet"))
    # Tables built from the same sources in memory are those that the catalog gives back.
    wide = layers.read("dws_user_topic_wide")
    days = {r.partition for r in spark.sql(f"SHOW PARTITIONS {layers.table('ods_order_info')}").collect()}
    assert days == {f"dt={r.dt}" for r in first if r.table_name == "ods_order_info"}
    assert wide.count() == layers.read("dwd_user_order_clean").select("user_id").distinct().count()

    # A new catalog finds the files of the earlier one.
    spark.sql(f"DROP TABLE {layers.table('ods_payment_info')}")
    layers._create_table(spark.createDataFrame([], "pay_id long, order_id long, dt string"), "ods_payment_info")
    assert layers.read("ods_payment_info").count() == sum(r.row_count for r in first if r.table_name == "ods_payment_info")


def test_days_are_replaced_alone_and_tables_whole(spark, tmp_path):
    layers = Layers(spark, str(tmp_path / "days"), "days_")
    layers.create()
    rows = spark.createDataFrame([(1, "2026-10-01"), (2, "2026-10-02"), (2, "2026-10-02")], "n int, dt string")
    layers.replace(rows, "ods_numbers")
    layers.replace_days(spark.createDataFrame([("2026-10-02", 5)], "dt string, n int"), "ods_numbers")
    assert sorted(map(tuple, layers.read("ods_numbers").collect())) == [(1, "2026-10-01"), (5, "2026-10-02")]
    layers.replace(rows.where("n = 1"), "ods_numbers")
    assert [tuple(r) for r in layers.contents().collect()] == [("ods", "ods_numbers", "2026-10-01", 1)]
    with pytest.raises(ValueError):
        layers.table("numbers")


def test_lookup_skips_files_without_the_order(spark, tmp_path):
    """An absent order id between the least and the greatest one of every file reads no row."""
    layers = Layers(spark, str(tmp_path / "bloom"), "bloom_")
    layers.create()
    ids = spark.range(0, 200_000, 2).select(F.col("id").alias("order_id"), F.lit("2026-10-01").alias("dt"))
    layers.replace(ids, "ods_order_detail")

    def rows_read(order_id: int) -> int:
        found = layers.read("ods_order_detail").where(F.col("order_id") == order_id)
        execution = found._jdf.queryExecution()
        assert execution.executedPlan().executeCollectPublic() is not None
        scan = execution.executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read(100_000) > 0
    assert rows_read(100_001) == 0


def test_load_that_loses_rows_fails_and_reports(spark, tmp_path, monkeypatch):
    layers = Layers(spark, str(tmp_path / "short"), "short_")
    layers.create()
    replace = Layers.replace
    monkeypatch.setattr(Layers, "replace", lambda self, df, name: replace(self, df.where("pay_id > 1"), name))
    payments = spark.range(1, 4).select(F.col("id").alias("pay_id"), F.lit("2026-10-05 10:00:00").alias("create_time"))
    with pytest.raises(first_build.LoadIncomplete, match="ods_payment_info 2026-10-05"):
        first_build.load_sources(layers, {"payment_info": payments}, "2026-11-01")
    report = spark.read.parquet(str(tmp_path / "short/_load_counts")).first()
    assert (report.source_count, report.warehouse_count, report.same) == (3, 2, False)


def test_source_with_copies_loads_each_row_once_into_small_files(spark, tmp_path):
    """Rows made up for the test: two differ only in which value is NULL."""
    layers = Layers(spark, str(tmp_path / "copies"), "copies_")
    layers.create()
    lines = spark.createDataFrame(
        [(n, a, b, f"2026-10-0{day} 10:00:00") for n, a, b, day in [(1, 7, None, 5), (1, None, 7, 5), (2, 7, 7, 5), (2, 7, 7, 6)] * 3],
        "order_id bigint, product_id bigint, coupon_id bigint, create_time string")
    first_build.load_sources(layers, {"order_detail": lines}, "2026-11-01", with_copies=("order_detail",))

    stored = layers.read("ods_order_detail")
    assert sorted(map(tuple, stored.drop("create_time").collect()), key=str) == sorted(
        [(1, 7, None, "2026-10-05"), (1, None, 7, "2026-10-05"), (2, 7, 7, "2026-10-05"), (2, 7, 7, "2026-10-06")], key=str)
    report = {r.dt: (r.source_count, r.warehouse_count) for r in spark.read.parquet(f"{layers.root}/_load_counts").collect()}
    assert report == {"2026-10-05": (3, 3), "2026-10-06": (1, 1)}
    sizes = partition_sizes(spark, f"{layers.root}/ods/ods_order_detail")
    assert all(size < 100_000 * files for files, size in sizes.values())
