"""Application layer: the daily KPI report, its backfill, and the segment report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlayer.functions import expressions as E
from martlayer.plans.dwd import order_versions
from martlayer.plans.dws import MONEY, shift_day, user_day_states

REPORT_COLUMNS = [
    "stat_date", "valid_users_count", "daily_active_users", "order_count", "order_amount",
    "pay_order_count", "pay_amount", "order_conversion_rate", "pay_conversion_rate",
    "avg_order_amount", "order_count_wow_rate", "pay_amount_wow_rate"]


def _report_row(stat_date, valid, active, orders, order_amount, pay_users, pay_amount,
                pay_count, total_amount, prev_orders, prev_pay_amount) -> list:
    """The report's columns from its measures; rates are NULL on a zero or NULL divisor."""
    return [
        stat_date.alias("stat_date"),
        valid.cast("bigint").alias("valid_users_count"),
        active.cast("bigint").alias("daily_active_users"),
        orders.cast("bigint").alias("order_count"),
        order_amount.cast(MONEY).alias("order_amount"),
        pay_users.cast("bigint").alias("pay_order_count"),
        pay_amount.cast(MONEY).alias("pay_amount"),
        E.decimal_ratio(orders, valid, 4).alias("order_conversion_rate"),
        E.decimal_ratio(pay_count, valid, 4).alias("pay_conversion_rate"),
        E.decimal_ratio(total_amount, valid, 2).alias("avg_order_amount"),
        E.decimal_ratio(orders - prev_orders, prev_orders, 2, factor=100)
        .alias("order_count_wow_rate"),
        E.decimal_ratio(pay_amount - prev_pay_amount, prev_pay_amount, 2, factor=100)
        .alias("pay_amount_wow_rate"),
    ]


def daily_report(wide: DataFrame, snapshot_before: DataFrame, as_of: str) -> DataFrame:
    """One KPI row for ``as_of`` from the wide table and the snapshot of ``as_of`` − 2 days.

    The user metrics (``dws.user_order_metrics``) hold all it needs of the wide table.

    Day-over-day growth compares yesterday's orders and payments with those of
    the day before, read from that day's snapshot.
    """
    cur = wide.agg(
        F.count(F.when(F.col("first_order_date").isNotNull(), 1)).alias("valid"),
        F.count(F.when(F.col("is_current_order_ct") != 0, 1)).alias("active"),
        F.sum("is_current_order_ct").alias("orders"),
        F.sum("is_current_order_amout").alias("order_amount"),
        F.count(F.when(F.col("is_current_pay_ct") != 0, 1)).alias("pay_users"),
        F.sum("is_current_pay_amout").alias("pay_amount"),
        F.sum("is_current_pay_ct").alias("pay_count"),
        F.sum("total_order_amount").alias("total_amount"),
    )
    prev = snapshot_before.agg(F.sum("day_order_count").alias("prev_orders"),
                               F.sum("day_pay_amount").alias("prev_pay_amount"))
    return cur.crossJoin(prev).select(*_report_row(
        F.lit(as_of), F.col("valid"), F.col("active"), F.col("orders"), F.col("order_amount"),
        F.col("pay_users"), F.col("pay_amount"), F.col("pay_count"), F.col("total_amount"),
        F.col("prev_orders"), F.col("prev_pay_amount")))


def business_days(spark: SparkSession, first: str, last: str) -> DataFrame:
    """``day`` for every date from ``first`` to ``last``."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))


def day_figures(versions: DataFrame, first: str, last: str,
                offsets: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Orders and payments of each business day as seen ``day_offset`` days later.

    A run ``n`` days after day D knows the load days up to D + n − 1. ``versions`` are
    the order rows with the load days over which they held (``dwd.order_versions``).
    Days without orders have a row too, with counts and sums of 0.
    """
    asked = (business_days(versions.sparkSession, first, last)
             .select("day", F.explode(F.array(*[F.lit(n) for n in offsets])).alias("day_offset"))
             .select(F.date_format("day", "yyyy-MM-dd").alias("stat_day"), "day_offset",
                     F.date_format(F.expr("date_add(day, day_offset - 1)"), "yyyy-MM-dd").alias("seen_day")))

    def moment(time, orders, order_amount, pays, pay_amount):
        return F.struct(E.text_day(time).alias("event_day"), F.lit(orders).alias("orders"),
                        order_amount.cast(MONEY).alias("order_sum"), F.lit(pays).alias("pays"),
                        pay_amount.cast(MONEY).alias("pay_sum"))

    nothing = F.lit(None)
    moments = versions.select("seen_from", "seen_until", F.inline(F.array(
        moment("create_time", 1, F.col("order_total_amount"), 0, nothing),
        moment("payment_time", 0, nothing, 1, F.col("order_pay_amount")))))
    seen = ((F.col("stat_day") == F.col("event_day")) & (F.col("seen_day") >= F.col("seen_from"))
            & (F.col("seen_until").isNull() | (F.col("seen_day") < F.col("seen_until"))))
    counted = moments.join(asked, seen).groupBy("stat_day", "day_offset").agg(
        F.sum("orders").alias("orders"), F.sum("order_sum").alias("order_sum"),
        F.sum("pays").alias("pays"), F.sum("pay_sum").alias("pay_sum"))
    zero = F.lit(0)
    return (asked.join(counted, ["stat_day", "day_offset"], "left").select(
        "stat_day", "day_offset", F.coalesce("orders", zero).cast("bigint").alias("order_ct"),
        F.coalesce("order_sum", zero).cast(MONEY).alias("order_amount"),
        F.coalesce("pays", zero).cast("bigint").alias("pay_ct"),
        F.coalesce("pay_sum", zero).cast(MONEY).alias("pay_amount"))
        .withColumn("avg_price", E.decimal_ratio("order_amount", "order_ct", 2)))


def report_backfill(orders: DataFrame, lines: DataFrame, first_as_of: str, last_as_of: str) -> DataFrame:
    """The daily report for every as_of from ``first_as_of`` to ``last_as_of``.

    Each row equals the report that day's run would have produced, seeing only the
    orders and lines of load days before its as_of. Yesterday's counters of a run at A
    are the day counters of the users as they stood after load day A − 1, so all rows
    come from one pass of ``user_day_states``. The day before is compared as that run
    sees it: orders loaded by A − 2, with the lines loaded by A − 1.
    """
    versions = order_versions(orders, lines)
    per_day = user_day_states(versions, shift_day(first_as_of, -1), shift_day(last_as_of, -1)).groupBy("dt").agg(
        F.count(F.when(E.text_date("first_create_time").isNotNull(), 1)).alias("valid"),
        F.count(F.when(F.col("day_order_count") != 0, 1)).alias("active"),
        F.sum("day_order_count").alias("orders"),
        F.sum("day_order_amount").alias("order_amount"),
        F.count(F.when(F.col("day_pay_count") != 0, 1)).alias("pay_users"),
        F.sum("day_pay_amount").alias("paid"),
        F.sum("day_pay_count").alias("pay_count"),
        F.sum("total_order_amount").alias("total_amount"))
    before = day_figures(order_versions(orders, lines, lines_ahead=1), shift_day(first_as_of, -2),
                         shift_day(last_as_of, -2), offsets=(1,)).select(
        F.col("stat_day").alias("p_dt"), F.col("order_ct").alias("prev_orders"),
        F.col("pay_amount").alias("prev_pay_amount"))
    days = business_days(orders.sparkSession, first_as_of, last_as_of).select(
        F.date_format("day", "yyyy-MM-dd").alias("stat_date"),
        F.date_format(F.date_sub("day", 1), "yyyy-MM-dd").alias("dt"),
        F.date_format(F.date_sub("day", 2), "yyyy-MM-dd").alias("p_dt"))
    zero = F.lit(0)
    return days.join(per_day, "dt", "left").join(before, "p_dt", "left").select(*_report_row(
        F.col("stat_date"), F.coalesce("valid", zero), F.coalesce("active", zero),
        F.col("orders"), F.col("order_amount"), F.coalesce("pay_users", zero),
        F.col("paid"), F.col("pay_count"), F.col("total_amount"),
        F.col("prev_orders"), F.col("prev_pay_amount")))


def user_retention(user_orders: DataFrame, last_day: str) -> DataFrame:
    """Of the users whose first order fell on a day, how many ordered again n days later.

    ``user_orders`` has one row per user and order. Orders after ``last_day``, without
    user or without a real creation date are ignored.
    """
    days = (user_orders.select("user_id", E.text_date("create_time").alias("day"))
            .where(F.col("user_id").isNotNull() & (F.col("day") <= F.lit(last_day).cast("date"))).distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))
    returned = (days.withColumn("cohort_date", first)
                .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_number"))
                .agg(F.count(F.lit(1)).alias("returned")))
    cohorts = returned.where("day_number = 0").select(
        "cohort_date", F.col("returned").alias("cohort_users"),
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day).cast("date"), "cohort_date"))).alias("day_number"))
    retained = F.coalesce("returned", F.lit(0).cast("bigint"))
    return cohorts.join(returned, ["cohort_date", "day_number"], "left").select(
        "cohort_date", "day_number", "cohort_users", retained.alias("retained_users"),
        E.decimal_ratio(retained, "cohort_users", 4).alias("retention_rate"))


SEGMENT_REPORT_COLUMNS = ["user_segment", "user_cnt", "user_pct", "total_amount", "amount_pct"]


def segment_report(wide: DataFrame) -> DataFrame:
    """Users and pay amount per value segment with each segment's share of the whole.

    ``wide`` needs the columns user_segment and total_pay_amount, one row per user.
    """
    per_segment = wide.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("user_cnt"), F.sum("total_pay_amount").alias("amount"))
    everyone = Window.partitionBy()
    return (per_segment.withColumns({"all_users": F.sum("user_cnt").over(everyone),
                                     "all_amount": F.sum("amount").over(everyone)}).select(
        "user_segment", "user_cnt",
        E.decimal_ratio("user_cnt", "all_users", 2, factor=100).alias("user_pct"),
        F.col("amount").cast(MONEY).alias("total_amount"),
        E.decimal_ratio("amount", "all_amount", 2, factor=100).alias("amount_pct"))
        .orderBy(F.col("amount_pct").desc_nulls_last()))
