"""Row differences of two small copies, one changed value among equal counts included."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlayer.quality import row_differences as R


def test_changed_missing_and_surplus_rows(spark):
    def make(rows):
        return spark.createDataFrame(rows, "id long, a string, b int").withColumn("b", F.col("b").cast("decimal(10,2)"))

    rows = [(k, f"v{k}", k) for k in range(200)]
    source = make(rows + [(0, "v0", 0), (500, None, None), (501, None, 1), (None, "x", 1)])
    target = make([*rows[:7], (7, "v7", 8), *rows[8:199], (300, "x", 1), (500, None, None), (501, "", 1)])
    found = {(r.row_key, r.difference, tuple(r.changed_columns or ())) for r in R.row_differences(source, target, "id").collect()}
    assert found == {(7, "changed", ("b",)), (199, "not_in_warehouse", ()), (300, "not_in_source", ()), (501, "changed", ("a",))}
    assert R.row_differences(source, source.repartition(3).orderBy(F.desc("a")), "id").isEmpty()
    # Four keys differ, one row is repeated, and one has no key.
    assert R.unlike_slices(source, target, "id", source.columns).count() <= 6
