"""Check evaluation: statistic against its expected value by formula, operator, threshold.

Check formulas (``check_type``): 0 expected − actual, 1 actual − expected,
2 actual / expected, 3 (expected − actual) / expected. Operators: 0 =, 1 <,
2 <=, 3 >, 4 >=, 5 !=. A NULL operand or a zero divisor gives a NULL check
value, and a NULL check value gives a NULL verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlayer.quality.baselines import baseline

OPERATOR_CODES = {0: "=", 1: "<", 2: "<=", 3: ">", 4: ">=", 5: "!="}


def check_value(check_type: int, actual: Column, expected: Column) -> Column:
    a, e = actual.cast("double"), expected.cast("double")
    if check_type == 0:
        return e - a
    if check_type == 1:
        return a - e
    if check_type == 2:
        return F.when(e != 0, a / e)
    if check_type == 3:
        return F.when(e != 0, (e - a) / e)
    raise ValueError(f"unknown check_type {check_type}")


def condition(operator: int, value: Column, threshold: float | Column) -> Column:
    op = OPERATOR_CODES[operator]
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return {"=": value == t, "<": value < t, "<=": value <= t, ">": value > t,
            ">=": value >= t, "!=": value != t}[op]


def latest_statistics(history: DataFrame, data_time: str) -> DataFrame:
    """Per check, the value of its row with the greatest data_time <= T (ties: greatest id)."""
    t = F.to_timestamp(F.lit(data_time))
    pick = F.max_by(F.col("statistics_value"),
                    F.when(F.col("data_time") <= t, F.struct("data_time", "id")))
    return history.groupBy("unique_code", "statistics_name").agg(pick.alias("actual"))


def evaluate(history: DataFrame, data_time: str, check_type: int, operator: int,
             threshold: float, baseline_kind: str = "last7") -> DataFrame:
    """Latest statistic of every check against its baseline, with the verdict."""
    actual = latest_statistics(history, data_time)
    expected = baseline(history, baseline_kind, data_time).withColumnRenamed("baseline", "expected")
    j = actual.join(expected, ["unique_code", "statistics_name"])
    cv = check_value(check_type, F.col("actual"), F.col("expected"))
    return j.select("unique_code", "statistics_name", F.col("actual").cast("double").alias("actual"),
                    F.col("expected").cast("double").alias("expected"),
                    cv.alias("check_value")).withColumn(
        "condition_met", condition(operator, F.col("check_value"), threshold))



def formula_grid(history: DataFrame, data_time: str) -> DataFrame:
    """Every check formula and operator for each check's latest statistic.

    Expected values are the last-7-days baseline, the statistic itself, 0 and NULL. The
    threshold is the formula's value for a statistic that equals its baseline.
    """
    keys = ["unique_code", "statistics_name"]
    usual = baseline(history, "last7", data_time).withColumnRenamed("baseline", "usual")
    actual = F.col("actual").cast("double")
    expected = {"last7": F.col("usual").cast("double"), "same": actual, "zero": F.lit(0.0),
                "null": F.lit(None).cast("double")}
    against = (latest_statistics(history, data_time).join(usual, keys, "left")
               .select(*keys, actual.alias("actual"), F.inline(F.array(*[
                   F.struct(F.lit(name).alias("baseline"), value.alias("expected"))
                   for name, value in expected.items()]))))
    formulas = F.array(*[
        F.struct(F.lit(kind).alias("check_type"), F.lit(1.0 if kind == 2 else 0.0).alias("threshold"),
                 check_value(kind, F.col("actual"), F.col("expected")).alias("check_value"))
        for kind in range(4)])
    verdicts = F.array(*[
        F.struct(F.lit(code).alias("operator"),
                 condition(code, F.col("check_value"), F.col("threshold")).alias("condition_met"))
        for code in OPERATOR_CODES])
    return (against.select("*", F.inline(formulas)).select("*", F.inline(verdicts))
            .select(*keys, "baseline", "check_type", "operator", "actual", "expected", "threshold",
                    "check_value", "condition_met"))
