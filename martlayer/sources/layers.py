"""The warehouse in Spark's catalog: one schema per layer, whose tables jobs find by name.

A table's layer is the first part of its name. Day-partitioned tables register every
partition that they are given, so that readers and other engines see new days at once.
The fact and the user tables are ORC, the report is tab-separated text, the rest Snappy Parquet.
Files of orders, lines and payments carry Bloom filters of their order ids, so that a
lookup of one order opens few of them.
Files lie below one root folder, outside Spark's own table location: a session with a new
catalog finds the tables of an earlier one there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.sources.sinks import partition_sizes

LAYERS = ("ods", "dim", "dwd", "dws", "ads")
DAY = "dt"
PARQUET = {"compression": "snappy"}
# Each file's filter is as large as its order ids need, not the 1 MB that a filter may take.
BY_ORDER = ("parquet", PARQUET | {
    "parquet.bloom.filter.enabled#order_id": "true", "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number": "10"})
FORMATS = {
    "ods_order_info": BY_ORDER,
    "ods_order_detail": BY_ORDER,
    "ods_payment_info": BY_ORDER,
    "dwd_user_order_clean": ("orc", {}),
    "dws_user_day_snapshot": ("orc", {}),
    "dws_user_topic_wide": ("orc", {"compression": "snappy"}),
    "ads_user_daily_report": ("csv", {"sep": "\\t", "header": "true", "nullValue": "\\\\N"}),
}
CONTENT_COLUMNS = "layer string, table_name string, dt string, row_count bigint"


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass(frozen=True)
class Layers:
    """The layers of one warehouse. ``prefix`` keeps the schemas of several warehouses apart."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def schema(self, layer: str) -> str:
        return f"`{self.prefix}{layer}`"

    def table(self, name: str) -> str:
        layer = name.split("_")[0]
        if layer not in LAYERS:
            raise ValueError(f"table {name!r} belongs to no layer; names start with one of {LAYERS}")
        return f"{self.schema(layer)}.`{name}`"

    def create(self) -> None:
        """Create the layers that are not there yet."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} LOCATION '{self.root}/{layer}'")

    def _create_table(self, df: DataFrame, name: str) -> None:
        if self.spark.catalog.tableExists(self.table(name)):
            return
        kind, options = FORMATS.get(name, ("parquet", PARQUET))
        path = f"{self.root}/{name.split('_')[0]}/{name}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        given = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
        self.spark.sql(
            f"CREATE TABLE {self.table(name)} ({columns}) USING {kind} {f'OPTIONS ({given})' if given else ''} "
            f"{f'PARTITIONED BY ({DAY})' if DAY in df.columns else ''} LOCATION '{path}'")
        if partition_sizes(self.spark, path):
            self.spark.catalog.recoverPartitions(self.table(name))

    def _insert(self, df: DataFrame, name: str, mode: str, clustered: bool = False) -> DataFrame:
        self._create_table(df, name)
        rows = df.select(*self.read(name).columns)
        with _overwrite_mode(self.spark, mode):
            (rows.hint("rebalance", DAY) if DAY in df.columns and not clustered else rows).write.insertInto(
                self.table(name), overwrite=True)
        return self.read(name)

    def replace(self, df: DataFrame, name: str, clustered: bool = False) -> DataFrame:
        """Make the rows of ``df`` the whole table, which is created if absent; return it.

        Rows that are ``clustered`` by day already are written as they lie.
        """
        return self._insert(df, name, "static", clustered)

    def replace_days(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the days that ``df`` has rows of and leave the others alone; return the table."""
        return self._insert(df, name, "dynamic")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def contents(self) -> DataFrame:
        """Rows of every table that the catalog holds, per registered day where it has days."""
        counts = [self.spark.createDataFrame([], CONTENT_COLUMNS)]
        for layer in LAYERS:
            for found in self.spark.catalog.listTables(self.schema(layer)):
                rows = self.read(found.name)
                days = rows.groupBy(DAY) if DAY in rows.columns else rows.groupBy()
                counts.append(days.agg(F.count("*").alias("row_count")).select(
                    F.lit(layer).alias("layer"), F.lit(found.name).alias("table_name"),
                    (F.col(DAY) if DAY in rows.columns else F.lit(None).cast("string")).alias(DAY), "row_count"))
        return reduce(DataFrame.unionByName, counts)
