"""Extracts from the source system and the three ODS load modes.

* full reload (``all``): a dimension table is replaced as a whole;
* first load (``first``): the whole order history is split into one load-day
  partition per creation day, before a stop day, in a single pass;
* increment (``increment``): the rows created on the business day become that
  day's partition, replacing it if it was loaded before (T+1 reload).

Sources are DataFrames: a JDBC read (``jdbc_source``) on a cluster, any frame
standing in for it in tests. Day filters are range predicates on the text
creation time, which push down to the source, rather than ``date(col) = D``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.functions.expressions import TIME_FORMAT
from martlayer.sources import sinks

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Loads of every source table: target name and the mode it is normally run in.
DIMENSION_SOURCES = {
    "user_info": "ods_user_info", "product_info": "ods_product_info",
    "brand_info": "ods_brand_info", "category_info": "ods_category_info",
    "code_value": "dim_code_value",
}
FACT_SOURCES = {
    "order_info": "ods_order_info", "order_detail": "ods_order_detail",
    "payment_info": "ods_payment_info",
}
MODES = ("all", "first", "increment")
SHARES_PER_DAY = 8


def jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                partition_column: str | None = None, lower_bound: int | None = None,
                upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a source table over JDBC, split on a numeric key when one is given.

    Credentials come from the caller's ``properties``; nothing is stored here.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def _valid_time(c: str) -> F.Column:
    col = F.col(c)
    return col.rlike(TIME_TEXT) & F.try_to_timestamp(col, F.lit(TIME_FORMAT)).isNotNull()


def _next_day(day: str) -> str:
    import datetime as _dt
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()


def increment_rows(source: DataFrame, dt: str, time_column: str = "create_time") -> DataFrame:
    """Source rows created on ``dt`` (text range [dt 00:00:00, next day 00:00:00)), tagged dt."""
    start, stop = f"{dt} 00:00:00", f"{_next_day(dt)} 00:00:00"
    rows = source.where((F.col(time_column) >= start) & (F.col(time_column) < stop)
                        & _valid_time(time_column))
    return rows.withColumn("dt", F.lit(dt))


def first_load_rows(source: DataFrame, until: str, time_column: str = "create_time") -> DataFrame:
    """All source rows with a valid creation time before ``until``, dt = creation day."""
    rows = source.where(_valid_time(time_column) & (F.col(time_column) < f"{until} 00:00:00"))
    return rows.withColumn("dt", F.substring(F.col(time_column), 1, 10))


def distinct_by_day(source: DataFrame, time_column: str = "create_time") -> DataFrame:
    """The distinct rows of a source, with the rows of a creation day in few tasks.

    Copies fall into the same share of their day. A first load can write the result by day as it lies.
    """
    columns = source.columns
    share = F.pmod(F.xxhash64(*columns), F.lit(SHARES_PER_DAY))
    return (source.withColumns({"_day": F.substring(time_column, 1, 10), "_share": share})
            .repartition("_day", "_share").distinct().select(*columns))


def distinct_marks(source: DataFrame, time_column: str = "create_time") -> DataFrame:
    """One short row per distinct row of a source, to count them: its creation time and 128 bits for its values.

    Hashes pass over NULLs, so which values are NULL is hashed too.
    """
    values = [*source.columns, *[F.col(c).isNull() for c in source.columns]]
    marks = [F.xxhash64(F.lit(seed), *values).alias(f"mark_{seed}") for seed in (1, 2)]
    return source.select(time_column, *marks).distinct()


def load_full(source: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Replace a dimension table as a whole with the source rows; return the new table."""
    return sinks.overwrite_table(source, path, table)


def load_first(source: DataFrame, path: str, until: str, table: str | None = None) -> DataFrame:
    """First load: one partition per creation day before ``until``, in one write."""
    return sinks.write_partitions(first_load_rows(source, until), path, table=table)


def load_increment(source: DataFrame, path: str, dt: str, table: str | None = None) -> DataFrame:
    """Idempotent daily load: make the rows created on ``dt``, if any, its whole partition."""
    return sinks.replace_partition(increment_rows(source, dt), path, dt, table=table)


def run_ingest(source: DataFrame, source_table: str, mode: str, path: str,
               dt: str | None = None, until: str | None = None,
               table: str | None = None) -> DataFrame:
    """Load one named source table in mode ``all``, ``first`` or ``increment``.

    Arguments are checked before anything is read: dimension tables load only
    in mode ``all``; order, line and payment tables load in ``first`` (needs
    ``until``) or ``increment`` (needs ``dt``).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if source_table in DIMENSION_SOURCES:
        if mode != "all":
            raise ValueError(f"{source_table} is a full-refresh table; use mode 'all'")
        return load_full(source, path, table)
    if source_table not in FACT_SOURCES:
        raise ValueError(f"unknown source table {source_table!r}")
    if mode == "first":
        if not until:
            raise ValueError("mode 'first' needs until")
        return load_first(source, path, until, table)
    if mode == "increment":
        if not dt:
            raise ValueError("mode 'increment' needs dt")
        return load_increment(source, path, dt, table)
    raise ValueError(f"{source_table} is a partitioned table; use mode 'first' or 'increment'")
