"""To-date totals of every user, carried forward from day to day.

A day's totals are those of the day before, without what its re-loaded and corrected orders
counted until then, and with what these orders and the day's new ones count now. Beside the
sums, the totals hold how many amounts went into them: a user whose amounts are all
unknown has no total, which a sum of 0 could not tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlayer.plans.dws import MONEY, SNAPSHOT_COLUMNS, order_grain, shift_day, user_day_snapshot

AMOUNTS = {"total_order": "order_total_amount", "total_pay": "order_pay_amount"}
# A load is taken soon after its day ends, so it can hold payments of the next day, but no later ones.
DAYS_AHEAD = 1


def _counted(grain: DataFrame, times: int) -> DataFrame:
    return grain.select(
        "user_id", F.lit(times).cast("bigint").alias("total_order_count"),
        *[(F.col(c) * times).cast(MONEY).alias(f"{name}_amount") for name, c in AMOUNTS.items()],
        *[F.when(F.col(c).isNotNull(), times).otherwise(0).cast("bigint").alias(f"{name}_amounts") for name, c in AMOUNTS.items()])


def _summed(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("user_id").agg(F.sum("total_order_count").alias("total_order_count"), *[
        f(F.sum(f"{name}_{kind}")).alias(f"{name}_{kind}")
        for name in AMOUNTS for kind, f in (("amount", lambda c: c.cast(MONEY)), ("amounts", lambda c: c))])
    return sums.where("total_order_count > 0").withColumns({
        f"{name}_amount": F.when(F.col(f"{name}_amounts") > 0, F.col(f"{name}_amount")) for name in AMOUNTS})


def user_totals(fact: DataFrame, day: str) -> DataFrame:
    """Totals of every user over all load days up to ``day``."""
    return _summed(_counted(order_grain(fact, day), 1)).withColumn("dt", F.lit(day))


def carried_totals(previous: DataFrame, before: DataFrame, now: DataFrame, day: str) -> DataFrame:
    """Totals of ``day`` from those of the day before it.

    ``before`` and ``now`` are the order grains of the changed orders, as ``previous`` has
    counted them and as they stand on ``day``.
    """
    return _summed(previous.drop("dt").unionByName(_counted(before, -1)).unionByName(_counted(now, 1))).withColumn("dt", F.lit(day))


def recent_loads(fact: DataFrame, day: str) -> DataFrame:
    """The load days that can hold orders or payments of ``day``, among those up to it."""
    return fact.where(F.col("dt").between(shift_day(day, -DAYS_AHEAD), day))


def snapshot_from_totals(totals: DataFrame, fact: DataFrame, day: str) -> DataFrame:
    """The user snapshot of ``day``: its totals, and day counters from the recent load days only."""
    counters = [c for c in SNAPSHOT_COLUMNS if c.startswith("day_")]
    today = user_day_snapshot(recent_loads(fact, day), day).select("user_id", *counters)
    return totals.join(today, "user_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast(dict(today.dtypes)[c])) for c in counters}).select(*SNAPSHOT_COLUMNS)
