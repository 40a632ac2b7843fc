"""Differences between two copies of a table, down to the row and its columns.

The copies are compared level by level, so that only what differs is looked at closely:

1. keys are dealt into slices, and each slice has a checksum that does not depend on the
   order of its rows; equal slices end here;
2. the rows of the other slices are gathered by key, one set per copy;
3. where a key's sets differ, so do the columns whose sets of values do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1 << 14


def _row_hash(columns: list[str]) -> Column:
    """Hash of a whole row; which columns are NULL is part of it, as hashes skip them."""
    return F.xxhash64(*columns, F.concat(*[F.col(c).isNull().cast("string") for c in columns]))


def unlike_slices(source: DataFrame, target: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Slices of keys whose rows or numbers of rows are not the same in both copies."""
    def checksums(rows: DataFrame, side: str) -> DataFrame:
        row = _row_hash(columns)
        return rows.groupBy(_slice(key).alias("slice")).agg(F.struct(
            F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).alias(side))

    both = checksums(source, "source").join(checksums(target, "target"), "slice", "full")
    return both.where(~F.col("source").eqNullSafe(F.col("target"))).select("slice")


def _slice(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLICES)).cast("int")


def row_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``row_key``, ``difference`` and ``changed_columns`` of every key whose distinct rows differ.

    A key that one copy lacks is ``not_in_warehouse`` or ``not_in_source`` (``target`` is the
    warehouse); otherwise it is ``changed``, with the names of the columns in table order.
    Repeated rows count once, NULL equals NULL, and rows without a key are left out.
    """
    columns = target.columns
    source, target = (df.select(*columns).where(F.col(key).isNotNull()) for df in (source, target))
    # At most SLICES rows, whatever the size of the tables.
    unlike = F.broadcast(unlike_slices(source, target, key, columns))

    def row_sets(rows: DataFrame, side: str) -> DataFrame:
        return (rows.withColumn("slice", _slice(key)).join(unlike, "slice", "left_semi").select(*columns).distinct()
                .groupBy(F.col(key).alias("row_key")).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(side)))

    def values(side: str, column: str) -> Column:
        return F.sort_array(F.array_distinct(F.transform(side, lambda row: row[column])))

    changed = F.filter(F.array(*[F.when(~values("source", c).eqNullSafe(values("target", c)), F.lit(c)) for c in columns]),
                       lambda name: name.isNotNull())
    difference = (F.when(F.col("target").isNull(), "not_in_warehouse").when(F.col("source").isNull(), "not_in_source")
                  .otherwise("changed"))
    return (row_sets(source, "source").join(row_sets(target, "target"), "row_key", "full")
            .where(~F.col("source").eqNullSafe(F.col("target")))
            .select("row_key", difference.alias("difference"), F.when(difference == "changed", changed).alias("changed_columns")))
