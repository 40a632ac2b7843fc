"""Run one quality check end to end.

A run computes the rule's statistic, compares it with a comparison value
(a fixed value or a baseline), writes the offending rows to the error
output path, appends the statistic to the statistics history, writes the
result record, and—under the ``block`` strategy—fails after writing when the
check's condition is met, so downstream work does not start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlayer.quality.checks import check_value, condition
from martlayer.quality.rules import RuleResult

HISTORY_COLUMNS = ["unique_code", "statistics_name", "statistics_value", "data_time",
                   "create_time", "update_time"]
RESULT_COLUMNS = ["unique_code", "statistics_name", "statistics_value", "comparison_value",
                  "check_value", "condition_met", "failure_strategy"]


class QualityCheckFailed(RuntimeError):
    """A check with the block strategy met its failure condition."""


@dataclass
class CheckPaths:
    """Where a check run writes: history (append), results (append), error rows."""
    history: str
    results: str
    errors: str


def _append_aligned(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the table at ``path``, matching its existing columns.

    Columns the table has and the rows lack are written as NULL of the
    table's type, so the history keeps one schema. A table with ids numbers the
    new rows after its last one.
    """
    spark = rows.sparkSession
    try:
        existing = spark.read.parquet(path).schema
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        if "id" in existing.names:
            last = spark.read.parquet(path).agg(F.coalesce(F.max("id"), F.lit(0)).alias("last_id"))
            number = F.row_number().over(Window.orderBy("unique_code", "statistics_name"))
            rows = rows.crossJoin(last).withColumn("id", F.col("last_id") + number)
        have = set(rows.columns)
        rows = rows.select(*[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in existing.fields])
    rows.write.mode("append").parquet(path)


def run_check(result: RuleResult, comparison_value: DataFrame | float, check_type: int,
              operator: int, threshold: float, failure_strategy: str, unique_code: str,
              data_time: str, paths: CheckPaths) -> DataFrame:
    """Evaluate and record one check; return its result row.

    ``comparison_value`` is a number (fixed value) or a one-row frame with a
    ``baseline`` column. Writes are appends keyed by ``unique_code`` and
    ``data_time``, so a rerun adds a new record rather than changing old ones.
    """
    if failure_strategy not in ("alert", "block"):
        raise ValueError("failure_strategy must be 'alert' or 'block'")
    spark = result.statistic.sparkSession
    stat = result.statistic.select(
        F.lit(unique_code).alias("unique_code"), "statistics_name",
        F.col("statistics_value").cast("double").alias("statistics_value"))
    if isinstance(comparison_value, DataFrame):
        comp = comparison_value.select(F.col("baseline").cast("double").alias("comparison_value"))
    else:
        comp = spark.range(1).select(F.lit(float(comparison_value)).alias("comparison_value"))
    cv = check_value(check_type, F.col("statistics_value"), F.col("comparison_value"))
    row = (stat.crossJoin(comp)
           .withColumn("check_value", cv)
           .withColumn("condition_met", condition(operator, F.col("check_value"), threshold))
           .withColumn("failure_strategy", F.lit(failure_strategy))
           .select(*RESULT_COLUMNS))

    if result.errors is not None:
        result.errors.write.mode("overwrite").parquet(f"{paths.errors}/{unique_code}")
    t = F.to_timestamp(F.lit(data_time))
    record = stat.select("unique_code", "statistics_name", "statistics_value",
                         t.alias("data_time"), F.current_timestamp().alias("create_time"),
                         F.current_timestamp().alias("update_time"))
    _append_aligned(record, paths.history)
    _append_aligned(row.withColumn("data_time", t), paths.results)

    if failure_strategy == "block":
        met = row.where(F.col("condition_met")).limit(1).count() > 0
        if met:
            raise QualityCheckFailed(f"quality check {unique_code} failed at {data_time}")
    return row
