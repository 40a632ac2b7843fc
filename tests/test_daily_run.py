"""The daily run resumes after a stop and gives the same report as an uninterrupted run."""

from __future__ import annotations

from compare import diff, duck
from martlayer.oracles import after_reload, oracle_queries
from martlayer.plans.daily_run import Warehouse, bootstrap, daily_run, restate_day
from martlayer.session import new_run_dir
from martlayer.sources.tables import read_table

NAMES = ["ods_user_info", "ods_product_info", "ods_brand_info", "ods_category_info",
         "dim_code_value", "ods_order_info", "ods_order_detail", "ods_payment_info"]
AS_OF = "2026-11-01"


def test_stopped_run_resumes_to_the_same_report(spark, data_root):
    data_dir = f"{data_root}/odd"
    wh = Warehouse(new_run_dir(spark, "resume_test"))
    bootstrap(spark, {n: read_table(spark, data_dir, n) for n in NAMES}, wh)
    landing = read_table(spark, data_dir, "landing_tsv")

    assert daily_run(spark, wh, landing, AS_OF, stop_after="clean") is None
    resumed = daily_run(spark, wh, landing, AS_OF)
    problem = diff(resumed, duck(data_dir), oracle_queries()["daily_warehouse_run"])
    assert not problem, problem

    # a finished run started again skips every step and returns the same row
    again = daily_run(spark, wh, landing, AS_OF)
    assert sorted(again.collect()) == sorted(resumed.collect())


def test_restated_day_renews_facts_and_snapshots(spark, data_root):
    """After a stop and a restart, stored facts and snapshots equal those of the new tables."""
    data_dir, day = f"{data_root}/odd", "2026-10-30"
    wh = Warehouse(new_run_dir(spark, "restate_test"))
    bootstrap(spark, {n: read_table(spark, data_dir, n) for n in NAMES}, wh)
    landing = read_table(spark, data_dir, "landing_tsv")
    assert restate_day(spark, wh, landing, day, "2026-10-31", stop_after="reload") is None
    reports = restate_day(spark, wh, landing, day, "2026-10-31")
    con, sql = duck(data_dir), oracle_queries()
    assert not (problem := diff(reports, con, sql["warehouse_restate_day"])), problem
    fact = wh.read(spark, "dwd_user_order_clean")
    assert not (problem := diff(fact, con, after_reload(sql["dwd_clean_all"], day))), problem
    latest = wh.read(spark, "dws_user_day_snapshot").where("dt = '2026-10-31'")
    assert not (problem := diff(latest, con, after_reload(sql["dws_user_day_snapshot"], day))), problem
