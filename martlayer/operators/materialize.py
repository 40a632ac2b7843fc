"""Cut lineage of a reused intermediate result by writing it as a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table below the shared work folder and read it back.

    The folder comes from ``spark.checkpoint.dir`` (a shared, fault-tolerant
    location on a cluster), in a fresh subfolder per call. The result
    survives the loss of the executors that computed it and is not
    recomputed by later actions. Unlike ``Dataset.checkpoint``, the plan is
    computed once (a reliable RDD checkpoint of an unpersisted frame runs it a
    second time to write it), and readers of the stored table get column
    pruning and filter pushdown on its columnar files.
    """
    from martlayer.session import new_run_dir

    spark = df.sparkSession
    path = new_run_dir(spark, f"_stages/{name}")
    if (staged := _staged.get()) is not None:
        staged.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged_copies_removed(spark: SparkSession) -> Iterator[None]:
    """Delete what ``checkpointed`` wrote within the block when the block ends.

    For jobs that store their result within the block: a frame that still reads a
    staged copy must not leave it.
    """
    paths: list[str] = []
    token = _staged.set(paths)
    try:
        yield
    finally:
        _staged.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
