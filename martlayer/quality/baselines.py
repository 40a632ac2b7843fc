"""Baselines a quality statistic is compared with, from the statistics history.

History rows are (unique_code, statistics_name, statistics_value, data_time,
...). A baseline is the mean of a check's values over a time window derived
from the run's data time T (D = T truncated to its UTC day), rounded half away
from zero to 2 decimals; NULL values are skipped, repeated rows count as
often as they occur, and a window with no value gives NULL. One row per
(unique_code, statistics_name) present in the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("daily", "weekly", "monthly", "last7", "last30")


def window_bounds(kind: str, data_time: str) -> tuple[Column, Column]:
    """[lower, upper) timestamp bounds of a baseline window for run time ``data_time``."""
    t = F.to_timestamp(F.lit(data_time))
    day = F.date_trunc("day", t)
    if kind == "daily":
        return day, day + F.expr("INTERVAL 1 DAY")
    if kind == "weekly":
        return F.date_trunc("week", t), day
    if kind == "monthly":
        return F.date_trunc("month", t), day
    if kind == "last7":
        return day - F.expr("INTERVAL 7 DAYS"), day
    if kind == "last30":
        return day - F.expr("INTERVAL 30 DAYS"), day
    raise ValueError(f"unknown baseline {kind!r}; one of {KINDS}")


def baseline(history: DataFrame, kind: str, data_time: str) -> DataFrame:
    """(unique_code, statistics_name, baseline) for every check in the history."""
    lower, upper = window_bounds(kind, data_time)
    inside = (F.col("data_time") >= lower) & (F.col("data_time") < upper)
    return history.groupBy("unique_code", "statistics_name").agg(
        F.round(F.avg(F.when(inside, F.col("statistics_value"))), 2).alias("baseline"))
