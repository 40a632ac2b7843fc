"""Partition replacement, rounding and line ends, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlayer.functions.expressions import decimal_ratio
from martlayer.session import new_run_dir
from martlayer.sources import sinks
from martlayer.sources.landing import _fields


def test_replacing_a_day_with_no_rows_clears_it_and_leaves_the_others(spark):
    path = new_run_dir(spark, "days")
    rows = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02")], "id long, dt string")
    sinks.write_partitions(rows, path)
    left = sinks.replace_partition(rows.where("false"), path, "2026-01-01")
    assert [tuple(r) for r in left.collect()] == [(2, "2026-01-02")]
    back = sinks.replace_partition(rows.withColumn("id", F.col("id") + 10), path, "2026-01-01")
    assert sorted(tuple(r) for r in back.collect()) == [(2, "2026-01-02"), (11, "2026-01-01")]


def test_replacing_several_days_clears_those_without_rows(spark):
    path = new_run_dir(spark, "days")
    rows = spark.createDataFrame([(n, f"2026-01-0{n}") for n in (1, 2, 3)], "id long, dt string")
    sinks.write_partitions(rows, path)
    new = rows.where("id > 1").withColumn("id", F.col("id") + 10)
    left = sinks.replace_partitions(new, path, ["2026-01-01", "2026-01-02"])
    assert sorted(r["id"] for r in left.collect()) == [3, 12]
    left = sinks.replace_partitions(rows.where("false"), path, ["2026-01-02"])
    assert [r["id"] for r in left.collect()] == [3]


def test_percentages_are_rounded_once(spark):
    row = spark.range(1).select(decimal_ratio(F.lit(1), F.lit(20001), 2, factor=100).alias("low"),
                                decimal_ratio(F.lit(1), F.lit(20000), 2, factor=100).alias("half")).first()
    assert (str(row["low"]), str(row["half"])) == ("0.00", "0.01")


def test_one_trailing_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\tb\r",), ("a\tb\r\r",), ("a\tb",)], "line string")
    assert [r[0] for r in lines.select(_fields(F.col("line"))).collect()] == [["a", "b"], ["a", "b\r"], ["a", "b"]]
