"""Medians over large columns, exact and approximate, without a single-task collect.

``lower_medians`` returns, for each column, the smallest value v such that at
least half of the column's non-NULL values are <= v. It works in four
distributed steps and never gathers a column's values into one task:

1. values are counted per distinct value (map-side partial aggregation, so a
   value held by a third of all rows costs one row after the map side);
2. approximate quantiles of the distinct values cut them into ``buckets``
   ranges of about equal size (a tiny per-column array);
3. per-bucket counts (columns × buckets rows) locate the bucket that holds the
   middle rank;
4. only that bucket's distinct values are ordered to find the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,2)"


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast(VALUE_TYPE).alias("value")) for c in cols
    ])).alias("kv")
    return df.select(pairs).select("kv.name", "kv.value").where(F.col("value").isNotNull())


def lower_medians(df: DataFrame, cols: list[str], buckets: int = 256) -> DataFrame:
    """One row with the exact lower median of each column in ``cols`` (DECIMAL(38,2))."""
    return named_medians(_long_values(df, cols), buckets).agg(*[
        F.max(F.when(F.col("name") == c, F.col("median"))).alias(c) for c in cols])


def named_medians(values: DataFrame, buckets: int = 256) -> DataFrame:
    """``name`` and exact lower ``median`` of the non-NULL values under each name.

    ``values`` has the columns name and value (DECIMAL(38,2)).
    """
    counts = values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("c"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = (counts.groupBy("name").agg(
        F.percentile_approx("value", fractions, 10 * buckets).alias("bounds")))
    bucketed = (counts.join(bounds, "name")
                .select("name", "value", "c",
                        F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("bucket")))

    per_bucket = bucketed.groupBy("name", "bucket").agg(F.sum("c").alias("bc"))
    by_bucket = Window.partitionBy("name").orderBy("bucket")
    everything = Window.partitionBy("name")
    target = (per_bucket
              .withColumn("cum", F.sum("bc").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("bc").over(everything))
              .withColumn("k", F.ceil(F.col("n") / F.lit(2)))
              .where((F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("bc") < F.col("k")))
              .select("name", "bucket", (F.col("k") - (F.col("cum") - F.col("bc"))).alias("k_in")))

    in_bucket = bucketed.join(target, ["name", "bucket"])
    by_value = Window.partitionBy("name").orderBy("value")
    return (in_bucket
              .withColumn("cum", F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("cum") >= F.col("k_in"))
              .groupBy("name").agg(F.min("value").alias("median")))


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """One row with ``percentile_approx(c, 0.5, accuracy)`` of each column.

    The returned value occurs in the column and its rank is within n/accuracy
    of the middle rank.
    """
    return df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols])
