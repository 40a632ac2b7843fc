"""Windows answered from day summaries against exact figures, and renewal of changed days only."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlayer import entrypoints as jobs
from martlayer.plans.trailing_activity import SUMMARY_TYPE, renew_summaries, trailing_activity


def _check(rows, orders, first, last):
    assert len(rows) == 3 * ((last - first).days + 1)
    for r in rows:
        start = r.stat_day - dt.timedelta(days=r.window_days - 1)
        inside = [o for o in orders if start <= o[0] <= r.stat_day]
        buyers, values = {o[1] for o in inside}, sorted(o[2] for o in inside if o[2] is not None)
        assert r.order_count == len(inside)
        assert abs(r.buyer_count - len(buyers)) <= 0.05 * len(buyers)
        for q, value in ((0.5, r.median_pay_amount), (0.9, r.p90_pay_amount)):
            if not values:
                assert value is None
                continue
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (q - 0.01) * len(values)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_windows_are_close_to_exact_figures(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    grain = jobs.dws_user_order_grain(spark, data_dir).select("create_time", "user_id", "order_pay_amount").collect()
    orders = [(dt.date.fromisoformat(r.create_time[:10]), r.user_id, r.order_pay_amount) for r in grain]
    _check(jobs.ads_trailing_activity(spark, data_dir).collect(), orders, dt.date(2026, 10, 1), dt.date(2026, 10, 31))


def test_only_changed_days_are_summed_up_again(spark, tmp_path):
    path = str(tmp_path / "summaries")
    orders = [(1, 1, "2026-10-01 08:00:00", 5), (2, 2, "2026-10-02 08:00:00", None), (1, 3, "2026-10-03 08:00:00", 7), (1, 4, "no date", 1)]
    frame = spark.createDataFrame(orders, "user_id int, order_id int, create_time string, order_pay_amount int").withColumn(
        "order_pay_amount", F.col("order_pay_amount").cast("decimal(16,2)"))
    assert renew_summaries(frame, path) == ["2026-10-01", "2026-10-02", "2026-10-03"]
    assert renew_summaries(frame, path) == []
    changed = frame.where("order_id != 3").withColumn("order_pay_amount", F.when(F.col("order_id") == 1, 6).otherwise(
        F.col("order_pay_amount")).cast("decimal(16,2)"))
    assert renew_summaries(changed, path) == ["2026-10-01", "2026-10-03"]
    rows = trailing_activity(spark.read.schema(SUMMARY_TYPE).parquet(path), "2026-10-01", "2026-10-04").collect()
    _check(rows, [(dt.date(2026, 10, 1), 1, 6), (dt.date(2026, 10, 2), 2, None)], dt.date(2026, 10, 1), dt.date(2026, 10, 4))
    assert renew_summaries(changed, path) == []
