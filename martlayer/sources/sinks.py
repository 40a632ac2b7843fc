"""Table writers: whole-table overwrite, idempotent partition overwrite, compaction, text report.

Tables are Parquet folders. Partitioned writes use dynamic partition
overwrite, so a write replaces exactly the ``dt`` partitions present in its
data and leaves every other partition untouched; re-running a write gives
the same table. When a catalog table name is given, the folder is registered
as an external table and its partitions are recovered after the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlayer.operators.materialize import checkpointed, staged_copies_removed

TARGET_FILE_BYTES = 256 * 1024 * 1024
SMALL_FILE_BYTES = 128 * 1024 * 1024


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with the schema it was written with (partition values
    keep their declared type instead of an inferred one), columns in that order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_schema(spark: SparkSession, path: str, partition_column: str = "dt") -> T.StructType:
    """Schema of a stored partitioned table with its partition column as text."""
    fields = [T.StructField(f.name, T.StringType()) if f.name == partition_column else f
              for f in spark.read.parquet(path).schema.fields]
    return T.StructType(fields)


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                   partition_column: str | None = None) -> None:
    """Register ``path`` as an external Parquet table, if it is not yet, and pick up its partitions.

    A name that stood for another folder now stands for this one; that folder's files stay.
    """
    if spark.catalog.tableExists(table):
        known = dict(spark.sql(f"DESCRIBE EXTENDED {table}").select("col_name", "data_type").collect())
        if known["Location"].split(":")[-1].replace("//", "/") != path.split(":")[-1].replace("//", "/"):
            if known["Type"] != "EXTERNAL":
                raise ValueError(f"{table} is a table with files of its own in {known['Location']}")
            spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY (`{partition_column}`)" if partition_column else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_column:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def overwrite_table(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Replace the whole table at ``path`` with ``df``; return the table as read back."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    if table:
        register_table(spark, table, path, df.schema)
    return read_back(spark, path, df.schema)


def write_partitions(df: DataFrame, path: str, partition_column: str = "dt",
                     table: str | None = None, clustered: bool = False) -> DataFrame:
    """Replace the partitions present in ``df`` (and only those); return the table.

    Rows are clustered by partition value before the write, so that each task
    writes few partition folders; a large partition is split over several tasks. Rows that
    are ``clustered`` already are written as they lie.
    """
    spark = df.sparkSession
    ((df if clustered else df.hint("rebalance", partition_column)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))
    if table:
        register_table(spark, table, path, df.schema, partition_column)
    return read_back(spark, path, df.schema)


def replace_partition(df: DataFrame, path: str, value: str, partition_column: str = "dt",
                      table: str | None = None) -> DataFrame:
    """Make the rows of ``df`` the whole partition ``value``, also when there are none.

    Other partitions stay untouched. Returns the table.
    """
    (df.where(F.col(partition_column) == value).drop(partition_column).hint("rebalance")
     .write.mode("overwrite").parquet(f"{path}/{partition_column}={value}"))
    if table:
        register_table(df.sparkSession, table, path, df.schema, partition_column)
    return read_back(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, values: list[str], partition_column: str = "dt") -> DataFrame:
    """Make the rows of ``df`` the whole partitions ``values``; those without rows become empty."""
    spark = df.sparkSession
    with staged_copies_removed(spark):
        rows = checkpointed(df.where(F.col(partition_column).isin(values)), "partitions")
        filled = {r[0] for r in rows.select(partition_column).distinct().collect()}
        write_partitions(rows, path, partition_column)
    for value in sorted(set(values) - filled):
        replace_partition(spark.createDataFrame([], df.schema), path, value, partition_column)
    return read_back(spark, path, df.schema)


def partition_sizes(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """{partition value: (data files, bytes)} of a ``col=value`` partitioned folder, if it exists.

    Listing is metadata only (Hadoop FileSystem), no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    sizes = {}
    for part in fs.listStatus(root) if fs.exists(root) else ():
        name = part.getPath().getName()
        if not part.isDirectory() or "=" not in name:
            continue
        files = [f for f in fs.listStatus(part.getPath())
                 if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
        sizes[name.split("=", 1)[1]] = (len(files), sum(f.getLen() for f in files))
    return sizes


def compact_partitions(spark: SparkSession, path: str, partition_column: str = "dt",
                       target_bytes: int = TARGET_FILE_BYTES,
                       small_bytes: int = SMALL_FILE_BYTES) -> list[str]:
    """Rewrite partitions whose mean file size is below ``small_bytes``.

    Each such partition is rewritten into about ``bytes / target_bytes`` files
    (at least one). Its rows are checkpointed first, so the rewrite does not
    read the files it replaces; dynamic overwrite then swaps exactly those
    partitions. Rows, repeats and partition membership do not change.
    Returns the rewritten partition values.
    """
    sizes = partition_sizes(spark, path)
    chosen = {p: max(1, round(b / target_bytes)) for p, (n, b) in sizes.items()
              if n > 1 and b / n < small_bytes}
    if not chosen:
        return []
    files = spark.createDataFrame(list(chosen.items()), f"{partition_column} string, files int")
    data = spark.read.schema(stored_schema(spark, path, partition_column)).parquet(path)
    picked = data.join(F.broadcast(files), partition_column)
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in data.columns]), F.col("files"))
    with staged_copies_removed(spark):
        staged = checkpointed(picked.withColumn("_slot", slot))
        (staged.repartition(sum(chosen.values()), partition_column, "_slot").drop("_slot", "files")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_column).parquet(path))
    return sorted(chosen)


def write_report_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a small report as one delimited text file with a header line."""
    df.coalesce(1).write.mode("overwrite").option("sep", sep).option("header", True).csv(path)
