"""Snapshots that are clustered for writing, on a few made-up orders."""

from __future__ import annotations

from decimal import Decimal

from martlayer.plans import dws


def test_clustered_snapshots_move_before_their_days_are_expanded(spark):
    rows = spark.createDataFrame(
        [(user, order, f"2026-10-{day:02d} 08:00:00", f"2026-10-{day + 1:02d} 09:00:00", Decimal(order), None, f"2026-10-{day:02d}")
         for order, (user, day) in enumerate([(1, 1), (1, 9), (1, 25), (2, 8), (2, 8), (3, 29), (None, 17)], 1)],
        "user_id bigint, order_id bigint, create_time string, payment_time string, "
        "order_total_amount decimal(16,2), order_pay_amount decimal(16,2), dt string")
    first, last = "2026-10-03", "2026-10-30"
    plain = dws.snapshot_backfill(rows, first, last)
    clustered = dws.snapshot_backfill(rows, first, last, clustered=True)

    assert sorted(map(str, clustered.collect())) == sorted(map(str, plain.collect()))
    # The plan is read from the last step to the first: days are expanded after the rows have moved.
    plan = clustered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence(") < plan.index("RebalancePartitions")
