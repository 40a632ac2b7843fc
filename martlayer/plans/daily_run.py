"""The restartable T+1 daily run of the warehouse.

For run day ``as_of`` (yesterday Y = as_of − 1) the steps are:

1. ``capture``  – note the orders that today's reload brings or whose lines it
                  changes, and what they counted until then, before anything is replaced;
2. ``reload``   – replace partition Y of the order, line and payment tables
                  with the clean lines of the source re-extract (landing text);
                  dirty lines are left out and written with their reason;
3. ``reconcile``– compare Y's row counts, source vs warehouse, and write the
                  comparison (a difference is reported, the run goes on);
4. ``users``, ``clean`` – recompute the clean fact partitions touched by the reload:
                  Y and the load days of orders whose lines changed; the users that
                  they held are noted before;
5. ``snapshot`` – write the user snapshot partition Y, from the users' totals of the day
                  before and the noted orders (``plans.user_totals``);
6. ``wide``     – renew the user wide table for the users of these partitions; it is
                  rebuilt if the run of the day before did not make one;
7. ``report``   – write the KPI report row (table and text file).

Each finished step leaves a marker under ``_runs/as_of=<as_of>/``; a restart
skips marked steps. Every step replaces whole partitions or tables, so a step
cut short is simply run again.

``restate_day`` does the same for an earlier day and renews all that depends on it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.plans import ads, dwd, dws, explore, user_totals
from martlayer.plans.wide_renewal import renewed_topic_wide
from martlayer.sources import landing as landing_text
from martlayer.sources import sinks

RELOADED = ("order_info", "order_detail", "payment_info")
DIMENSIONS = ("ods_user_info", "ods_product_info", "ods_brand_info", "ods_category_info",
              "dim_code_value")


@dataclass
class Warehouse:
    """Table locations below one root folder (one folder per table)."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        path = self.path(name)
        if name in DIMENSIONS or name in ("dws_user_topic_wide", "ads_user_daily_report"):
            return spark.read.parquet(path)
        return spark.read.schema(sinks.stored_schema(spark, path)).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _fact(spark: SparkSession, wh: Warehouse, dt: str | None = None,
          days: list[str] | None = None) -> DataFrame:
    orders = wh.read(spark, "ods_order_info")
    if days is not None:
        orders = orders.where(F.col("dt").isin(days))
    return dwd.clean_orders(orders, wh.read(spark, "ods_order_detail"),
                            wh.read(spark, "ods_user_info"), wh.read(spark, "ods_product_info"),
                            wh.read(spark, "ods_category_info"), wh.read(spark, "ods_brand_info"),
                            wh.read(spark, "dim_code_value"), dt, few_orders=days is not None)


def bootstrap(spark: SparkSession, tables: dict[str, DataFrame], wh: Warehouse) -> None:
    """Set up a warehouse from raw tables and build its clean fact for every load day."""
    for name, df in tables.items():
        if "dt" in df.columns:
            sinks.write_partitions(df, wh.path(name))
        else:
            sinks.overwrite_table(df, wh.path(name))
    sinks.write_partitions(_fact(spark, wh), wh.path("dwd_user_order_clean"))


def run_steps(spark: SparkSession, run: str, steps: dict[str, Callable[[], None]],
              stop_after: str | None = None) -> bool:
    """Run the steps that have no marker in the folder ``run`` yet; False if stopped before the end."""
    for name, work in steps.items():
        if _exists(spark, f"{run}/{name}"):
            continue
        work()
        spark.range(1).write.mode("overwrite").parquet(f"{run}/{name}")
        if stop_after == name:
            return False
    return True


def note_touched_orders(spark: SparkSession, wh: Warehouse, landing: DataFrame, day: str, run: str) -> None:
    """Store the ids of orders that ``day`` loads, or that have lines in its old or new partition.

    ``created`` is the order's creation day, '' if unknown, and ``lines_changed`` tells whether lines
    are among the changes.
    """
    new = landing.where(F.col("dt") == day)
    parts = [(wh.read(spark, "ods_order_detail").where(F.col("dt") == day), True),
             (landing_text.parse_lines(new, "order_detail"), True), (landing_text.parse_lines(new, "order_info"), False)]
    created = F.when(F.col("create_time").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} "), F.substring("create_time", 1, 10))
    ids = [rows.select("order_id", F.coalesce(created, F.lit("")).alias("created"), F.lit(lines).alias("lines_changed"))
           for rows, lines in parts]
    (reduce(DataFrame.unionByName, ids).where("order_id IS NOT NULL").groupBy("order_id")
     .agg(F.min("created").alias("created"), F.bool_or("lines_changed").alias("lines_changed"))
     .write.mode("overwrite").parquet(f"{run}/touched_orders"))


def has_totals(spark: SparkSession, wh: Warehouse, day: str) -> bool:
    return day in sinks.partition_sizes(spark, wh.path("dws_user_totals"))


def touched_grain(spark: SparkSession, wh: Warehouse, up_to: str, run: str) -> DataFrame:
    """Order grain of the touched orders; no load day before their creation is read."""
    touched = spark.read.parquet(f"{run}/touched_orders")
    fact = wh.read(spark, "dwd_user_order_clean").where(F.col("dt") >= _first_created(touched))
    return dws.order_grain(fact.join(touched, "order_id", "left_semi"), up_to)


def _first_created(touched: DataFrame) -> str:
    return touched.agg(F.min("created")).first()[0] or ""


def reload_day(spark: SparkSession, wh: Warehouse, landing: DataFrame, day: str, run: str) -> None:
    """Replace partition ``day`` of the order, line and payment tables with its clean landing lines."""
    result = landing_text.typed_ingest(landing.where(F.col("dt") == day), tables=RELOADED, max_dirty=None)
    result.rejects.write.mode("overwrite").parquet(f"{run}/rejects")
    for table in RELOADED:
        sinks.replace_partition(result.clean[table], wh.path(f"ods_{table}"), day)


def touched_days(spark: SparkSession, wh: Warehouse, day: str, run: str) -> list[str]:
    """``day`` and the load days of the orders whose lines changed."""
    touched = spark.read.parquet(f"{run}/touched_orders").where("lines_changed")
    days = (wh.read(spark, "ods_order_info").where(F.col("dt") >= _first_created(touched)).join(touched, "order_id", "left_semi")
            .select("dt").distinct().collect())
    return sorted({r[0] for r in days} | {day})


def renew_fact(spark: SparkSession, wh: Warehouse, days: list[str]) -> None:
    """Recompute the clean fact of some load days."""
    sinks.replace_partitions(_fact(spark, wh, days=days), wh.path("dwd_user_order_clean"), days)


def renew_snapshot(spark: SparkSession, wh: Warehouse, day: str, run: str) -> None:
    """Write the snapshot of ``day`` from the totals of the day before.

    Only where these are missing, as on the first run, the whole fact is summed up.
    """
    fact, path = wh.read(spark, "dwd_user_order_clean"), wh.path("dws_user_totals")
    before = dws.shift_day(day, -1)
    if has_totals(spark, wh, before):
        totals = user_totals.carried_totals(
            wh.read(spark, "dws_user_totals").where(F.col("dt") == before), spark.read.parquet(f"{run}/counted_before"),
            touched_grain(spark, wh, day, run), day)
    else:
        totals = user_totals.user_totals(fact, day)
    totals = sinks.replace_partition(totals, path, day).where(F.col("dt") == day)
    sinks.replace_partition(user_totals.snapshot_from_totals(totals, fact, day), wh.path("dws_user_day_snapshot"), day)


def fact_users(spark: SparkSession, wh: Warehouse, days: list[str]) -> DataFrame:
    return wh.read(spark, "dwd_user_order_clean").where(F.col("dt").isin(days)).select("user_id").distinct()


def carry_wide(spark: SparkSession, wh: Warehouse, as_of: str, run: str) -> None:
    """Bring the user wide table of the day before up to ``as_of``."""
    days = touched_days(spark, wh, dws.shift_day(as_of, -1), run)
    changed = spark.read.parquet(f"{run}/users_before").unionByName(fact_users(spark, wh, days)).distinct()
    wide = renewed_topic_wide(wh.read(spark, "dws_user_topic_wide"), wh.read(spark, "dwd_user_order_clean"), changed, as_of)
    sinks.overwrite_table(wide, wh.path("dws_user_topic_wide"))


def rebuild_wide(spark: SparkSession, wh: Warehouse, as_of: str) -> None:
    """Rebuild the user wide table. Only the user metrics, which are read twice, are staged."""
    fact = wh.read(spark, "dwd_user_order_clean")
    metrics = checkpointed(dws.user_order_metrics(fact, as_of), "user_metrics")
    sinks.overwrite_table(dws.user_topic_wide(fact, as_of, metrics=metrics), wh.path("dws_user_topic_wide"))


def daily_run(spark: SparkSession, wh: Warehouse, landing: DataFrame, as_of: str,
              stop_after: str | None = None) -> DataFrame | None:
    """Run (or resume) the daily run of ``as_of``; return the report row.

    ``stop_after`` ends the run after the named step, as an operator stopping
    a run would; calling again resumes from the next step.
    """
    y = dws.shift_day(as_of, -1)
    run = f"{wh.root}/_runs/as_of={as_of}"

    def reconcile():
        counts = explore.reconcile_counts(
            {t: wh.read(spark, f"ods_{t}") for t in RELOADED}, landing, y)
        counts.write.mode("overwrite").parquet(f"{run}/recon_counts")

    before = dws.shift_day(y, -1)
    wide_before = f"{wh.root}/_runs/as_of={y}/wide"

    def capture():
        note_touched_orders(spark, wh, landing, y, run)
        if has_totals(spark, wh, before):
            touched_grain(spark, wh, before, run).write.mode("overwrite").parquet(f"{run}/counted_before")

    def users():
        if _exists(spark, wide_before):
            days = touched_days(spark, wh, y, run)
            fact_users(spark, wh, days).write.mode("overwrite").parquet(f"{run}/users_before")

    def wide():
        # A carried table replaces the one that it is made from: after a stop in between, it is rebuilt.
        begun = f"{run}/wide_begun"
        if _exists(spark, wide_before) and not _exists(spark, begun):
            spark.range(1).write.mode("overwrite").parquet(begun)
            carry_wide(spark, wh, as_of, run)
        else:
            rebuild_wide(spark, wh, as_of)

    def report():
        day = dws.shift_day(as_of, -2)
        before = dws.user_day_snapshot(user_totals.recent_loads(wh.read(spark, "dwd_user_order_clean"), day), day)
        row = ads.daily_report(wh.read(spark, "dws_user_topic_wide"), before, as_of)
        written = sinks.write_partitions(row.withColumn("dt", F.col("stat_date")),
                                         wh.path("ads_user_daily_report"))
        sinks.write_report_text(written.where(F.col("dt") == as_of).drop("dt"),
                                f"{run}/report_text")

    finished = run_steps(spark, run, {
        "capture": capture,
        "reload": lambda: reload_day(spark, wh, landing, y, run),
        "reconcile": reconcile,
        "users": users,
        "clean": lambda: renew_fact(spark, wh, touched_days(spark, wh, y, run)),
        "snapshot": lambda: renew_snapshot(spark, wh, y, run),
        "wide": wide,
        "report": report}, stop_after)
    if not finished:
        return None
    return (wh.read(spark, "ads_user_daily_report").where(F.col("dt") == as_of)
            .select(*ads.REPORT_COLUMNS))


def restate_day(spark: SparkSession, wh: Warehouse, landing: DataFrame, day: str, last_day: str,
                stop_after: str | None = None, name: str = "first") -> DataFrame | None:
    """Replace the loaded day ``day`` with its corrected re-extract and renew what depends on it.

    These are the fact of that day and of the load days of orders whose lines changed, the
    snapshots from the first of these days to ``last_day``, the wide table and the reports
    from the day after ``day`` on. Returns the renewed report rows.

    The steps are kept under ``name``: calling again resumes a stopped restatement and changes
    nothing after a finished one. A second correction of the same day takes another name.
    """
    run = f"{wh.root}/_runs/restated={day}/{name}"
    first_report, last_report = dws.shift_day(day, 1), dws.shift_day(last_day, 1)

    def snapshots():
        days = business_days_between(touched_days(spark, wh, day, run)[0], last_day)
        rows = dws.snapshot_backfill(wh.read(spark, "dwd_user_order_clean"), days[0], days[-1])
        sinks.replace_partitions(rows, wh.path("dws_user_day_snapshot"), days)
        sinks.replace_partition(user_totals.user_totals(wh.read(spark, "dwd_user_order_clean"), last_day),
                                wh.path("dws_user_totals"), last_day)

    def reports():
        rows = ads.report_backfill(wh.read(spark, "ods_order_info"), wh.read(spark, "ods_order_detail"),
                                   first_report, last_report)
        sinks.write_partitions(rows.withColumn("dt", F.col("stat_date")), wh.path("ads_user_daily_report"))

    finished = run_steps(spark, run, {
        "capture": lambda: note_touched_orders(spark, wh, landing, day, run),
        "reload": lambda: reload_day(spark, wh, landing, day, run),
        "clean": lambda: renew_fact(spark, wh, touched_days(spark, wh, day, run)),
        "snapshots": snapshots,
        "wide": lambda: rebuild_wide(spark, wh, last_report),
        "reports": reports}, stop_after)
    if not finished:
        return None
    return (wh.read(spark, "ads_user_daily_report")
            .where(F.col("stat_date").between(first_report, last_report)).select(*ads.REPORT_COLUMNS))


def business_days_between(first: str, last: str) -> list[str]:
    days = [first]
    while days[-1] < last:
        days.append(dws.shift_day(days[-1], 1))
    return days
