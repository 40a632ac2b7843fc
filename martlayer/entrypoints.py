"""Runnable jobs: each takes (spark, data_dir) and returns the job's result DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that write
tables (partitions, reports, quality records, streaming sinks) return what
they wrote, read back. They write into the folder given as ``target``, where a
rerun replaces what the job makes and leaves other days alone, or else below a
fresh run folder in the shared location named by ``spark.checkpoint.dir``.

Default dates are those of the shipped order history: business days end on
2026-10-31 and the daily run executes on 2026-11-01 (T+1).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed, staged_copies_removed
from martlayer.plans import ads, dwd, dws, explore
from martlayer.plans.bought_together import bought_together
from martlayer.plans.category_sales import category_tree_sales
from martlayer.plans.daily_run import Warehouse, bootstrap, daily_run, restate_day
from martlayer.plans.first_build import build_warehouse
from martlayer.plans.trailing_activity import SUMMARY_TYPE, renew_summaries, trailing_activity
from martlayer.quality import baselines, checks, rules
from martlayer.quality.row_differences import row_differences
from martlayer.quality.runner import CheckPaths, run_check
from martlayer.session import apply_job_conf, new_run_dir
from martlayer.sources import extract, landing, sinks
from martlayer.sources.layers import Layers
from martlayer.sources.schemas import ORDER_INFO
from martlayer.sources.tables import read_table, read_tables

BUSINESS_DAY = "2026-10-31"
AS_OF = "2026-11-01"
BACKFILL_START = "2026-10-21"
REPORT_BACKFILL_FIRST = "2026-10-22"
QUALITY_RUN_TIME = "2026-10-31 12:00:00"

ORDER_COLUMNS = [
    "order_id", "order_no", "user_id", "total_amount", "pay_amount", "freight_amount",
    "discount_amount", "coupon_id", "order_status", "payment_method", "payment_time",
    "delivery_time", "receive_time", "receiver_name", "receiver_phone", "receiver_address",
    "order_remark", "create_time", "update_time"]


def _prepare(spark: SparkSession) -> None:
    apply_job_conf(spark)


def clean_fact(spark: SparkSession, data_dir: str, dt: str | None = None) -> DataFrame:
    """The clean order × product fact computed from the raw tables."""
    t = read_tables(spark, data_dir)
    return dwd.clean_orders(t["ods_order_info"], t["ods_order_detail"], t["ods_user_info"],
                            t["ods_product_info"], t["ods_category_info"], t["ods_brand_info"],
                            t["dim_code_value"], dt)


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with their totals, for jobs that need no lines."""
    return dwd.order_totals(*_orders_lines(spark, data_dir))


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact for every load day, materialised once for jobs that read it repeatedly."""
    return checkpointed(clean_fact(spark, data_dir))


def source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table of the source system: the latest version of every order, no dt."""
    return explore.latest_orders(read_table(spark, data_dir, "ods_order_info")).select(
        *ORDER_COLUMNS)


# ------------------------------------------------------------------ ODS

def ods_order_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order: its newest loaded version, with the load day."""
    _prepare(spark)
    return explore.latest_orders(read_table(spark, data_dir, "ods_order_info"))


def ods_dim_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the five dimension tables with the source rows; count the new tables."""
    _prepare(spark)
    root = new_run_dir(spark, "dim_reload")
    counts = []
    for name in ("ods_user_info", "ods_product_info", "ods_brand_info", "ods_category_info",
                 "dim_code_value"):
        written = extract.load_full(read_table(spark, data_dir, name), f"{root}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ods_first_load(spark: SparkSession, data_dir: str, until: str = BUSINESS_DAY,
                   target: str | None = None, table: str = "ods_order_info") -> DataFrame:
    """First load of the order table: one partition per creation day before ``until``.

    The table and its partitions are registered in the catalog as ``table``.
    """
    _prepare(spark)
    return extract.load_first(source_orders(spark, data_dir), target or new_run_dir(spark, "ods_order_info"),
                              until, table)


def ods_increment_extract(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY) -> DataFrame:
    """Source orders created on ``dt``, tagged with ``dt`` as load day."""
    _prepare(spark)
    return extract.increment_rows(source_orders(spark, data_dir), dt)


def ods_tsv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines of the order table parsed into typed rows (blank kept apart from NULL)."""
    _prepare(spark)
    return landing.parse_lines(read_table(spark, data_dir, "landing_tsv"), "order_info")


def ods_tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows written as landing text files, one folder per load day, and read back."""
    _prepare(spark)
    path = new_run_dir(spark, "order_lines")
    (read_table(spark, data_dir, "ods_order_info").select("dt", landing.line_text(ORDER_INFO).alias("line"))
     .hint("rebalance", "dt").write.partitionBy("dt").option("lineSep", "\n").text(path))
    lines = spark.read.schema("line string, dt string").option("lineSep", "\n").text(path)
    return landing.parse_escaped(lines, ORDER_INFO)


def ods_typed_ingest_dirty_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ingest of every landing run; returns the rejected lines with their reasons.

    Clean lines of runs within the dirty limit are written into their ODS
    table partitions; rejected lines are written to a reject table; runs over
    the limit write nothing (they are listed in the run folder's log).
    """
    _prepare(spark)
    root = new_run_dir(spark, "typed_ingest")
    result = landing.typed_ingest(read_table(spark, data_dir, "landing_tsv"))
    for table, rows in result.clean.items():
        sinks.write_partitions(rows, f"{root}/ods_{table}")
    result.rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    if result.failed_runs:
        spark.createDataFrame(result.failed_runs, "source_table string, dt string, dirty bigint") \
            .write.mode("overwrite").parquet(f"{root}/failed_runs")
    return spark.read.parquet(f"{root}/rejects")


def reload_partition(spark: SparkSession, table_path: str, landing_df: DataFrame,
                     source_table: str, dt: str, table: str | None = None) -> DataFrame:
    """Replace partition ``dt`` of an ODS table with the clean landing lines of that day.

    Lines that fail their types are left out; a re-extract has no dirty limit. With a
    ``table`` name, the table's partitions are registered in the catalog.
    """
    day = landing_df.where(F.col("dt") == dt)
    result = landing.typed_ingest(day, tables=(source_table,), max_dirty=None)
    return sinks.replace_partition(result.clean[source_table], table_path, dt, table=table)


def ods_reload_partition(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY,
                         table: str = "ods_payment_info") -> DataFrame:
    """T+1 reload of the payment table's day ``dt`` from the landing re-extract, registered as ``table``."""
    _prepare(spark)
    root = new_run_dir(spark, "reload_partition")
    path = f"{root}/ods_payment_info"
    sinks.write_partitions(read_table(spark, data_dir, "ods_payment_info"), path)
    return reload_partition(spark, path, read_table(spark, data_dir, "landing_tsv"),
                            "payment_info", dt, table)


def source_rows(spark: SparkSession, data_dir: str, source_table: str) -> DataFrame:
    """A table as the source system holds it: each order's latest version, no load days."""
    if source_table == "order_info":
        return source_orders(spark, data_dir)
    if source_table in extract.DIMENSION_SOURCES:
        return read_table(spark, data_dir, extract.DIMENSION_SOURCES[source_table])
    if source_table not in extract.FACT_SOURCES:
        raise ValueError(f"unknown source table {source_table!r}")
    return read_table(spark, data_dir, extract.FACT_SOURCES[source_table]).drop("dt").distinct()


def ods_ingest_entry(spark: SparkSession, data_dir: str, source_table: str = "order_detail",
                     mode: str = "first", dt: str = BUSINESS_DAY, until: str = AS_OF,
                     target: str | None = None, table: str | None = None) -> DataFrame:
    """Load one named source table in mode ``all``, ``first`` or ``increment``; return the loaded table.

    ``first`` loads every day before ``until``, ``increment`` the day ``dt``. A mode that
    does not fit the table is refused before anything is read.
    """
    _prepare(spark)
    return extract.run_ingest(source_rows(spark, data_dir, source_table), source_table, mode,
                              target or new_run_dir(spark, source_table), dt, until, table)


class CountsDiffer(RuntimeError):
    """The source and the warehouse hold unlike row counts for a day."""


def recon_counts(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY,
                 must_agree: bool = False) -> DataFrame:
    """Row counts of day ``dt`` per table, warehouse load vs source extract, kept as a report.

    With ``must_agree``, as from the command line, the run fails after writing the report
    when any table differs.
    """
    _prepare(spark)
    wh = {t: read_table(spark, data_dir, f"ods_{t}")
          for t in ("order_info", "order_detail", "payment_info")}
    counts = explore.reconcile_counts(wh, read_table(spark, data_dir, "landing_tsv"), dt)
    report = sinks.overwrite_table(counts, new_run_dir(spark, "recon_counts"))
    if must_agree and not report.where("NOT same").isEmpty():
        raise CountsDiffer(f"row counts of {dt} differ between source and warehouse")
    return report


class RowsDiffer(RuntimeError):
    """The source and the warehouse hold unlike rows for a day."""


def recon_rows(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY, must_agree: bool = False) -> DataFrame:
    """Rows of day ``dt`` that are missing, surplus or changed in the warehouse, kept as a report.

    The source side is the re-extract without its dirty lines. With ``must_agree``, as from
    the command line, the run fails after writing the report when any row differs.
    """
    _prepare(spark)
    keys = {"order_info": "order_id", "order_detail": "detail_id", "payment_info": "pay_id"}
    lines = read_table(spark, data_dir, "landing_tsv").where(F.col("dt") == dt)
    extract_rows = landing.typed_ingest(lines, tables=tuple(keys), max_dirty=None).clean
    reports = [row_differences(extract_rows[t].drop("dt"),
                               read_table(spark, data_dir, f"ods_{t}").where(F.col("dt") == dt).drop("dt"), key)
               .select(F.lit(t).alias("table_name"), "*") for t, key in keys.items()]
    report = sinks.overwrite_table(reduce(DataFrame.unionByName, reports), new_run_dir(spark, "recon_rows"))
    if must_agree and not report.isEmpty():
        raise RowsDiffer(f"rows of {dt} differ between source and warehouse")
    return report


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the day-partitioned order-line table into fewer, larger files."""
    _prepare(spark)
    root = new_run_dir(spark, "compact")
    path = f"{root}/ods_order_detail"
    lines = read_table(spark, data_dir, "ods_order_detail")
    # Land the table the way many small incremental loads leave it: several
    # files per day partition.
    lines.repartition(spark.sparkContext.defaultParallelism).write.partitionBy("dt").parquet(path)
    sinks.compact_partitions(spark, path)
    return sinks.read_back(spark, path, lines.schema)


# ------------------------------------------------------------------ DWD

def dwd_clean_day(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY,
                  target: str | None = None) -> DataFrame:
    """Clean order × product fact of load day ``dt``, written as that fact partition."""
    _prepare(spark)
    with staged_copies_removed(spark):
        fact = sinks.replace_partition(clean_fact(spark, data_dir, dt),
                                       target or new_run_dir(spark, "dwd_user_order_clean"), dt)
    return fact.where(F.col("dt") == dt)


def dwd_clean_all(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean fact for every load day in one job, one partition per day."""
    _prepare(spark)
    with staged_copies_removed(spark):
        return sinks.write_partitions(clean_fact(spark, data_dir),
                                      target or new_run_dir(spark, "dwd_user_order_clean"))


# ------------------------------------------------------------------ DWS

def dws_user_day_snapshot(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY,
                          target: str | None = None) -> DataFrame:
    """Per-user snapshot of business day ``dt``, written as that snapshot partition."""
    _prepare(spark)
    snapshot = dws.user_day_snapshot(order_rows(spark, data_dir), dt)
    written = sinks.replace_partition(snapshot, target or new_run_dir(spark, "dws_user_day_snapshot"), dt)
    return written.where(F.col("dt") == dt)


def dws_snapshot_backfill(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                          end: str = BUSINESS_DAY, target: str | None = None) -> DataFrame:
    """User snapshots of every day from ``start`` to ``end`` in one job.

    Resumes a stopped backfill: days that ``target`` holds already are not written again.
    """
    _prepare(spark)
    path = target or new_run_dir(spark, "dws_user_day_snapshot")
    snapshots = dws.snapshot_backfill(order_rows(spark, data_dir), start, end)
    missing = snapshots.where(~F.col("dt").isin(sorted(sinks.partition_sizes(spark, path))))
    return sinks.write_partitions(missing, path).where(F.col("dt").between(start, end))


def dws_user_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and order with its first times and its totals."""
    _prepare(spark)
    return dws.user_orders(order_rows(spark, data_dir))


def dws_user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most used payment method, brand and category (ties kept)."""
    _prepare(spark)
    return dws.user_favourites(clean_fact(spark, data_dir))


def dws_user_top3_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most used payment methods, brands and categories."""
    _prepare(spark)
    return dws.user_top3_favourites(clean_fact(spark, data_dir))


def _user_metrics(spark: SparkSession, fact: DataFrame, as_of: str) -> DataFrame:
    return checkpointed(dws.user_order_metrics(fact, as_of))


def dws_rfm_segment(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency, monetary value and value segment of every ordering user."""
    _prepare(spark)
    metrics = _user_metrics(spark, order_rows(spark, data_dir), as_of)
    return dws.rfm_segments(metrics.select("user_id", "r", "f", "m"))


def dws_rfm_segment_history(spark: SparkSession, data_dir: str, first: str = REPORT_BACKFILL_FIRST,
                            last: str = AS_OF) -> DataFrame:
    """Value segment of every user on each run day from ``first`` to ``last``."""
    _prepare(spark)
    return dws.segment_history(dwd.order_versions(*_orders_lines(spark, data_dir)), first, last)


def rfm_median_thresholds_approx(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate medians of r, f, m (the segment thresholds) in one bounded pass."""
    _prepare(spark)
    metrics = dws.user_order_metrics(order_rows(spark, data_dir), as_of)
    return dws.rfm_thresholds(metrics, exact=False)


def user_topic_wide(spark: SparkSession, fact: DataFrame, as_of: str) -> DataFrame:
    """The wide table from a (materialised) fact, with its user metrics materialised."""
    return dws.user_topic_wide(fact, as_of, metrics=_user_metrics(spark, fact, as_of))


def assert_one_row_per_user(wide: DataFrame) -> None:
    dup = wide.groupBy("user_id").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise AssertionError("wide table has more than one row for a user")


def dws_user_topic_wide(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                        target: str | None = None) -> DataFrame:
    """One wide row per ordering user, written as the wide table (one row per user asserted)."""
    _prepare(spark)
    with staged_copies_removed(spark):
        wide = sinks.overwrite_table(user_topic_wide(spark, stored_fact(spark, data_dir), as_of),
                                     target or new_run_dir(spark, "dws_user_topic_wide"))
    assert_one_row_per_user(wide)
    return wide


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue summed over order × product rows vs over orders, and the inflation factor."""
    _prepare(spark)
    return explore.fanout_audit(checkpointed(order_rows(spark, data_dir), "order-totals"))


# ------------------------------------------------------------------ ADS

def ads_daily_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The daily KPI row for ``as_of``, written to the report table and as text."""
    _prepare(spark)
    root = new_run_dir(spark, "daily_report")
    with staged_copies_removed(spark):
        rows = checkpointed(order_rows(spark, data_dir), "order-totals")
        report = ads.daily_report(dws.user_order_metrics(rows, as_of),
                                  dws.user_day_snapshot(rows, dws.shift_day(as_of, -2)), as_of)
        written = sinks.overwrite_table(report, f"{root}/ads_user_daily_report")
    sinks.write_report_text(written, f"{root}/ads_user_daily_report_text")
    return written


def ads_report_backfill(spark: SparkSession, data_dir: str, first: str = REPORT_BACKFILL_FIRST,
                        last: str = AS_OF, target: str | None = None) -> DataFrame:
    """Daily KPI rows for every as_of from ``first`` to ``last`` in one job."""
    _prepare(spark)
    with staged_copies_removed(spark):
        report = ads.report_backfill(*_orders_lines(spark, data_dir), first, last)
        written = sinks.write_partitions(report.withColumn("dt", F.col("stat_date")),
                                         target or new_run_dir(spark, "ads_user_daily_report"))
    return written.where(F.col("dt").between(first, last)).drop("dt")


def ads_day_figures_by_offset(spark: SparkSession, data_dir: str, first: str = BACKFILL_START,
                              last: str = "2026-10-29") -> DataFrame:
    """Each business day's orders and payments as seen one, two and three days later."""
    _prepare(spark)
    return ads.day_figures(dwd.order_versions(*_orders_lines(spark, data_dir)), first, last)


def ads_user_retention(spark: SparkSession, data_dir: str, last: str = BUSINESS_DAY) -> DataFrame:
    """Buyers of each first-order day who ordered again on each later day."""
    _prepare(spark)
    return ads.user_retention(dws_user_order_grain(spark, data_dir), last)


def ads_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` products most often bought in the same order."""
    _prepare(spark)
    return bought_together(*_orders_lines(spark, data_dir), k)


def ads_trailing_activity(spark: SparkSession, data_dir: str, first: str = "2026-10-01", last: str = BUSINESS_DAY,
                          target: str | None = None) -> DataFrame:
    """Buyers and typical order value of the 1, 7 and 30 days up to each day, from one stored summary per day.

    Only the summaries in ``target`` of days whose orders changed are computed again.
    """
    _prepare(spark)
    path = target or new_run_dir(spark, "order_day_summaries")
    renew_summaries(checkpointed(dws_user_order_grain(spark, data_dir), "user-orders"), path)
    return trailing_activity(spark.read.schema(SUMMARY_TYPE).parquet(path), first, last)


def ads_segment_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Users and pay amount per value segment with shares of the whole."""
    _prepare(spark)
    return ads.segment_report(dws_rfm_segment(spark, data_dir, as_of).withColumnRenamed("m", "total_pay_amount"))


def ads_category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every category at all levels of the tree, each with the categories below it."""
    _prepare(spark)
    return category_tree_sales(*_orders_lines(spark, data_dir), read_table(spark, data_dir, "ods_product_info"),
                               read_table(spark, data_dir, "ods_category_info"))


# ------------------------------------------------------------------ exploration

def _orders_lines(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "ods_order_info"),
            read_table(spark, data_dir, "ods_order_detail"))


def explore_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row in the raw tables."""
    _prepare(spark)
    keys = {"ods_user_info": "user_id", "ods_product_info": "product_id",
            "ods_order_info": "order_id", "ods_order_detail": "detail_id",
            "ods_payment_info": "pay_id"}
    return explore.duplicate_keys({n: (read_table(spark, data_dir, n), k) for n, k in keys.items()})


def explore_blank_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with blank city or province, or missing level or status."""
    _prepare(spark)
    return explore.blank_fields(read_table(spark, data_dir, "ods_user_info"))


def explore_order_amount_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose pay amount is not total − discount + freight."""
    _prepare(spark)
    return explore.order_amount_identity(read_table(spark, data_dir, "ods_order_info"))


def explore_detail_amount_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose total is not price × quantity."""
    _prepare(spark)
    return explore.detail_amount_identity(read_table(spark, data_dir, "ods_order_detail"))


def explore_time_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders recorded as paid before they were created."""
    _prepare(spark)
    return explore.time_anomaly(read_table(spark, data_dir, "ods_order_info"))


def explore_orders_without_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without any order line."""
    _prepare(spark)
    return explore.orders_without_detail(*_orders_lines(spark, data_dir))


def explore_detail_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids referenced by lines but missing from the order table."""
    _prepare(spark)
    return explore.detail_without_order(*_orders_lines(spark, data_dir))


def explore_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header total differs from the sum of their line totals."""
    _prepare(spark)
    return explore.amount_mismatch(*_orders_lines(spark, data_dir))


def explore_special_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose name holds characters other than CJK, Latin letters and digits."""
    _prepare(spark)
    return explore.special_names(read_table(spark, data_dir, "ods_product_info"))


def payment_order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose pay amount disagrees with their successful payments, or one-sided."""
    _prepare(spark)
    return explore.payment_order_reconcile(read_table(spark, data_dir, "ods_order_info"),
                                           read_table(spark, data_dir, "ods_payment_info"))


def order_lookup(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Every loaded version of one order beside the sum of its lines.

    Without ``order_id`` the job inspects the smallest order id that was
    loaded on more than one day (the typical case worth inspecting).
    """
    _prepare(spark)
    orders, lines = _orders_lines(spark, data_dir)
    if order_id is None:
        row = (orders.groupBy("order_id").agg(F.countDistinct("dt").alias("days"))
               .where(F.col("days") > 1).agg(F.min("order_id")).first())
        order_id = row[0] if row and row[0] is not None else -1
    return explore.order_lookup(orders, lines, order_id)


# ------------------------------------------------------------------ data quality

def _users(spark, data_dir):
    return read_table(spark, data_dir, "ods_user_info")


def _dq_errors(spark: SparkSession, name: str, result: rules.RuleResult) -> DataFrame:
    root = new_run_dir(spark, f"dq_{name}")
    if result.errors is not None:
        result.errors.write.mode("overwrite").parquet(f"{root}/errors")
    return result.statistic


MOBILE_RULE = "^1[3-9][0-9]{9}$"
CHANNELS = ["APP", "PC", "MiniProgram"]


def dq_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null check on the users' city."""
    _prepare(spark)
    return _dq_errors(spark, "null", rules.null_check(_users(spark, data_dir), "city"))


def dq_null_rate(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY) -> DataFrame:
    """Share of day-``dt`` orders with an empty payment time."""
    _prepare(spark)
    orders = read_table(spark, data_dir, "ods_order_info")
    res = rules.null_check(orders, "payment_time", F.col("dt") == dt)
    _dq_errors(spark, "null_rate", res)
    total = rules.table_count(orders, F.col("dt") == dt).statistic
    return (res.statistic.select(F.col("statistics_value").alias("actual"))
            .crossJoin(total.select(F.col("statistics_value").alias("expected")))
            .withColumn("check_value", checks.check_value(2, F.col("actual"), F.col("expected"))))


def dq_custom_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom rule: orders with NULL status since 2026-10-25."""
    _prepare(spark)
    res = rules.custom_sql(read_table(spark, data_dir, "ods_order_info"),
                           "count_if(order_status IS NULL)", "null_status", "dt >= '2026-10-25'")
    return res.statistic


def dq_multi_table_accuracy(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY) -> DataFrame:
    """Lines of day ``dt`` whose order id is missing from the order table."""
    _prepare(spark)
    miss, stat = rules.multi_table_accuracy(
        read_table(spark, data_dir, "ods_order_detail"), read_table(spark, data_dir, "ods_order_info"),
        [("order_id", "=", "order_id")], source_filter=F.col("dt") == dt)
    miss.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'dq_accuracy')}/errors")
    return stat


def dq_value_comparison(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY) -> DataFrame:
    """Warehouse rows of day ``dt`` of the order table vs its source extract lines."""
    _prepare(spark)
    return rules.value_comparison(
        read_table(spark, data_dir, "ods_order_info"), F.count(F.lit(1)),
        read_table(spark, data_dir, "landing_tsv"), F.count(F.lit(1)),
        source_filter=F.col("dt") == dt,
        target_filter=(F.col("source_table") == "order_info") & (F.col("dt") == dt))


def dq_field_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names longer than 40 code points."""
    _prepare(spark)
    res = rules.field_length(read_table(spark, data_dir, "ods_product_info"), "product_name", ">", 40)
    return _dq_errors(spark, "length", res)


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by more than one order row."""
    _prepare(spark)
    res = rules.uniqueness(read_table(spark, data_dir, "ods_order_info"), "order_id")
    return _dq_errors(spark, "uniqueness", res)


def dq_regexp(spark: SparkSession, data_dir: str) -> DataFrame:
    """User phones that are not mainland mobile numbers."""
    _prepare(spark)
    return _dq_errors(spark, "regexp", rules.regexp(_users(spark, data_dir), "phone", MOBILE_RULE))


def dq_timeliness(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY) -> DataFrame:
    """Day-``dt`` orders paid within that day."""
    _prepare(spark)
    res = rules.timeliness(read_table(spark, data_dir, "ods_order_info"), "payment_time",
                           f"{dt} 00:00:00", f"{dt} 23:59:59", row_filter=F.col("dt") == dt)
    return _dq_errors(spark, "timeliness", res)


def dq_enumeration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose register channel is NULL or not APP, PC or MiniProgram."""
    _prepare(spark)
    res = rules.enumeration(_users(spark, data_dir), "register_channel", CHANNELS)
    return _dq_errors(spark, "enumeration", res)


def dq_table_count(spark: SparkSession, data_dir: str, dt: str = BUSINESS_DAY) -> DataFrame:
    """Order lines loaded on day ``dt``."""
    _prepare(spark)
    return rules.table_count(read_table(spark, data_dir, "ods_order_detail"),
                             F.col("dt") == dt).statistic


def _baseline(spark, data_dir, kind, data_time):
    _prepare(spark)
    return baselines.baseline(read_table(spark, data_dir, "dq_statistics_value"), kind, data_time)


def dq_baseline_daily(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Mean of each statistic's history within the run's day."""
    return _baseline(spark, data_dir, "daily", data_time)


def dq_baseline_weekly(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Mean of each statistic's history since Monday, before the run's day."""
    return _baseline(spark, data_dir, "weekly", data_time)


def dq_baseline_monthly(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Mean of each statistic's history since the first of the month, before the run's day."""
    return _baseline(spark, data_dir, "monthly", data_time)


def dq_baseline_last7(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Mean of each statistic's history over the previous seven whole days."""
    return _baseline(spark, data_dir, "last7", data_time)


def dq_baseline_last30(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Mean of each statistic's history over the previous thirty whole days."""
    return _baseline(spark, data_dir, "last30", data_time)


def dq_check_evaluate(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Latest statistic of every check vs its last-7-days baseline: ratio above 1.5."""
    _prepare(spark)
    return checks.evaluate(read_table(spark, data_dir, "dq_statistics_value"), data_time,
                           check_type=2, operator=3, threshold=1.5, baseline_kind="last7")


def dq_check_formulas(spark: SparkSession, data_dir: str, data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Every formula and operator for each check against usual, equal, zero and missing baselines."""
    _prepare(spark)
    return checks.formula_grid(read_table(spark, data_dir, "dq_statistics_value"), data_time)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six user-table rules in one pass: nulls, regexps, enums, valids, duplicates, total."""
    _prepare(spark)
    return rules.scorecard(_users(spark, data_dir), {
        "nulls": rules.null_offending("city"),
        "regexps": rules.regexp_offending("phone", MOBILE_RULE),
        "enums": rules.enumeration_offending("register_channel", CHANNELS),
        "valids": rules.length_offending("username", ">", 20),
    }, unique_field="user_id")


def dq_run_with_history(spark: SparkSession, data_dir: str,
                        data_time: str = QUALITY_RUN_TIME) -> DataFrame:
    """Null check on user cities against a fixed 0, recorded with history and error rows."""
    _prepare(spark)
    root = new_run_dir(spark, "dq_run")
    history = f"{root}/dq_statistics_value"
    read_table(spark, data_dir, "dq_statistics_value").write.parquet(history)
    return run_check(rules.null_check(_users(spark, data_dir), "city"), 0.0, check_type=1,
                     operator=3, threshold=0.0, failure_strategy="alert",
                     unique_code="user_city_nulls", data_time=data_time,
                     paths=CheckPaths(history=history, results=f"{root}/dq_execute_result",
                                      errors=f"{root}/errors"))


# ------------------------------------------------------------------ whole warehouse

def warehouse_first_build(spark: SparkSession, data_dir: str, as_of: str = AS_OF, target: str | None = None,
                          prefix: str | None = None) -> DataFrame:
    """Build the whole warehouse from nothing and list what its layers in the catalog then hold.

    Tables lie below ``target`` in the schemas ``<prefix>ods`` to ``<prefix>ads``. By default
    both are new. Given again, the same warehouse is built anew.
    """
    _prepare(spark)
    root = target or new_run_dir(spark, "layers")
    layers = Layers(spark, root, f"built_{root[-12:]}_" if prefix is None else prefix)
    sources = {n: source_rows(spark, data_dir, n) for n in (*extract.DIMENSION_SOURCES, "order_info")}
    copied = ("order_detail", "payment_info")
    sources |= {n: read_table(spark, data_dir, extract.FACT_SOURCES[n]).drop("dt") for n in copied}
    with staged_copies_removed(spark):
        return build_warehouse(layers, sources, as_of, with_copies=copied)


# ------------------------------------------------------------------ daily run

def warehouse_from(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse with the raw tables and the clean fact of every load day."""
    wh = Warehouse(new_run_dir(spark, "warehouse"))
    names = [*extract.DIMENSION_SOURCES.values(), *extract.FACT_SOURCES.values()]
    bootstrap(spark, {n: read_table(spark, data_dir, n) for n in names}, wh)
    return wh


def daily_warehouse_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The T+1 daily run on a warehouse set up from the raw tables; returns the report row."""
    _prepare(spark)
    with staged_copies_removed(spark):
        return daily_run(spark, warehouse_from(spark, data_dir), read_table(spark, data_dir, "landing_tsv"), as_of)


def warehouse_restate_day(spark: SparkSession, data_dir: str, dt: str = "2026-10-30",
                          last: str = BUSINESS_DAY) -> DataFrame:
    """Replace the earlier day ``dt`` of a warehouse with its corrected re-extract.

    Renews everything that depends on it, up to the reports, whose new rows are returned.
    """
    _prepare(spark)
    with staged_copies_removed(spark):
        wh = warehouse_from(spark, data_dir)
        fact = wh.read(spark, "dwd_user_order_clean")
        if first := fact.agg(F.min("dt")).first()[0]:
            sinks.write_partitions(dws.snapshot_backfill(fact, first, last, clustered=True), wh.path("dws_user_day_snapshot"),
                                   clustered=True)
        return restate_day(spark, wh, read_table(spark, data_dir, "landing_tsv"), dt, last)
