"""Carried user totals and wide tables equal those of the whole history, also after corrections."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F
from test_daily_run import NAMES

from martlayer.plans import daily_run as runs
from martlayer.plans import dws, user_totals
from martlayer.plans.daily_run import Warehouse, bootstrap, daily_run
from martlayer.session import new_run_dir
from martlayer.sources.tables import read_table

FACT = "user_id int, order_id int, create_time string, payment_time string, order_total_amount decimal(16,2), order_pay_amount decimal(16,2), dt string"


def _same(one, other) -> bool:
    return sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, other.select(*one.columns).collect()), key=str)


def test_second_daily_run_carries_the_totals_of_the_first(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/odd"
    wh = Warehouse(new_run_dir(spark, "totals_test"))
    bootstrap(spark, {n: read_table(spark, data_dir, n) for n in NAMES}, wh)
    landing = read_table(spark, data_dir, "landing_tsv")
    daily_run(spark, wh, landing, "2026-10-31")
    with monkeypatch.context() as patch:
        # The history is summed up on the first run only.
        patch.setattr(user_totals, "user_totals", None)
        patch.setattr(runs, "rebuild_wide", None)
        daily_run(spark, wh, landing, "2026-11-01")
    fact, snapshots = wh.read(spark, "dwd_user_order_clean"), wh.read(spark, "dws_user_day_snapshot")
    for day in ("2026-10-30", "2026-10-31"):
        stored = snapshots.where(F.col("dt") == day)
        assert stored.count() > 0
    assert _same(stored, dws.user_day_snapshot(fact, day))
    assert _same(wh.read(spark, "dws_user_topic_wide"), dws.user_topic_wide(fact, "2026-11-01"))
    changed = spark.read.parquet(f"{wh.root}/_runs/as_of=2026-11-01/users_before")
    assert 0 < changed.count() < fact.select("user_id").distinct().count()


def test_carried_totals_follow_corrections(spark):
    """Orders made up for the test come again changed, unchanged or without amounts, or lose their lines."""
    draw = random.Random(9)
    days = [f"2026-10-{d:02}" for d in range(1, 8)]
    amounts = [None, Decimal("0.00"), Decimal("5.50"), Decimal("7.25")]

    def row(order, k):
        paid = days[min(k + draw.randint(0, 1), 6)]
        created = min(days[order % 7], days[k])
        return (order % 9, order, f"{created} 08:00:00", f"{paid} 09:00:00", draw.choice(amounts), draw.choice(amounts), days[k])

    rows, totals = [], None
    for k, day in enumerate(days):
        before = list(rows)
        changed = {draw.randint(0, 40) for _ in range(12)}
        rows = [r if r[1] not in changed or draw.random() < 0.5 else (*r[:4], draw.choice(amounts), r[5], r[6])
                for r in rows if r[1] not in changed or draw.random() < 0.8]
        rows += [draw.choice([row(order, k), *[(*r[:6], day) for r in rows if r[1] == order]]) for order in changed]
        old, fact = (spark.createDataFrame(r, FACT) for r in (before, rows))
        if totals is None:
            totals = user_totals.user_totals(fact, day)
        else:
            touched = F.col("order_id").isin(changed)
            totals = user_totals.carried_totals(totals, dws.order_grain(old.where(touched)), dws.order_grain(fact.where(touched)), day)
        totals = spark.createDataFrame(totals.collect(), totals.schema)
        assert _same(user_totals.snapshot_from_totals(totals, fact, day), dws.user_day_snapshot(fact, day)), day
