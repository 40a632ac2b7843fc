"""Buyers and order values over trailing windows, answered from one small summary per day.

A day's summary holds the number of orders, a HyperLogLog sketch of their buyers and a KLL
sketch of their payable amounts. Sketches of several days merge, so a window of any length
reads its days' summaries and no orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlayer.functions import expressions as E
from martlayer.sources import sinks

BUYER_BITS = 12  # 1.6 % standard error
VALUE_ITEMS = 2000  # ranks are off by about 0.2 % of the values
QUANTILES = {"median_pay_amount": 0.5, "p90_pay_amount": 0.9}
SUMMARY_TYPE = "state string, orders long, buyers binary, pay_cents binary, dt string"


def _by_day(user_orders: DataFrame) -> DataFrame:
    return user_orders.withColumn("dt", F.date_format(E.text_date("create_time"), "yyyy-MM-dd")).where("dt IS NOT NULL")


def day_states(user_orders: DataFrame) -> DataFrame:
    """Per creation day a text that changes with any of its orders' users and amounts."""
    row = F.xxhash64("user_id", "order_id", "order_pay_amount")
    return _by_day(user_orders).groupBy("dt").agg(F.concat_ws(
        ":", F.count("*"), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).alias("state"))


def renew_summaries(user_orders: DataFrame, path: str) -> list[str]:
    """Bring the summaries stored at ``path`` up to date; return the days that were renewed.

    Days whose orders are those of the stored summary are left alone, and a day that has
    lost all its orders gets an empty partition. ``user_orders`` has one row per user and order.
    """
    spark = user_orders.sparkSession
    stored = spark.createDataFrame([], SUMMARY_TYPE)
    if sinks.partition_sizes(spark, path):
        stored = sinks.read_back(spark, path, stored.schema)
    known = stored.select("dt", F.col("state").alias("stored_state"))
    changed = day_states(user_orders).join(known, "dt", "full").where(~F.col("state").eqNullSafe(F.col("stored_state")))
    states = {r.dt: r.state for r in changed.select("dt", "state").collect()}
    if not states:
        return []
    state = F.create_map(*[F.lit(x) for pair in states.items() for x in pair])[F.col("dt")]
    summaries = _by_day(user_orders).where(F.col("dt").isin(list(states))).groupBy("dt").agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("user_id", F.lit(BUYER_BITS)).alias("buyers"),
        F.kll_sketch_agg_bigint((F.col("order_pay_amount") * 100).cast("bigint"), F.lit(VALUE_ITEMS)).alias("pay_cents"))
    sinks.replace_partitions(summaries.withColumn("state", state).select(*stored.columns), path, sorted(states))
    return sorted(states)


def trailing_activity(summaries: DataFrame, first: str, last: str, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Orders, buyers and order values of the days that end with each day from ``first`` to ``last``.

    One row per day and window length, also where nobody ordered. Buyers are an estimate,
    and quantiles are amounts that occur in the window, close to the exact rank.
    """
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    wanted = (summaries.sparkSession.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("stat_day"))
              .select("stat_day", lengths))
    day = F.to_date("dt")
    parts = (summaries.where(F.col("orders") > 0).select("*", lengths)
             .select("*", F.explode(F.sequence(day, F.date_add(day, F.col("window_days") - 1))).alias("stat_day"))
             .where(F.col("stat_day").between(first, last)))
    merged = parts.groupBy("stat_day", "window_days").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers"), F.kll_merge_agg_bigint("pay_cents").alias("cents"))
    values = F.kll_sketch_get_n_bigint("cents")
    return wanted.join(merged, ["stat_day", "window_days"], "left").select(
        "stat_day", "window_days", F.coalesce("orders", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("bigint").alias("buyer_count"),
        *[F.when(values > 0, F.kll_sketch_get_quantile_bigint("cents", F.lit(q)) / F.lit(100).cast("decimal(3,0)"))
          .cast("decimal(16,2)").alias(name) for name, q in QUANTILES.items()])
