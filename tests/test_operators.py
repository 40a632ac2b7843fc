"""Operators checked against brute-force answers on small frames built here."""

from __future__ import annotations

import decimal
import random

from martlayer.operators.quantiles import approx_medians, lower_medians


def _lower_median(values):
    present = sorted(v for v in values if v is not None)
    if not present:
        return None
    return present[(len(present) + 1) // 2 - 1]


def test_lower_medians_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for i in range(5000):
        # one value held by a third of the rows, NULLs, negatives and ties
        a = 42 if i % 3 == 0 else rng.randint(-500, 500)
        b = None if i % 11 == 0 else rng.choice([1, 1, 2, 3, 1000000])
        c = decimal.Decimal(rng.randint(0, 10**6)) / 100
        rows.append((a, b, c))
    df = spark.createDataFrame(rows, "a bigint, b bigint, c decimal(12,2)")
    got = lower_medians(df, ["a", "b", "c"], buckets=16).first()
    for i, name in enumerate(["a", "b", "c"]):
        want = _lower_median([r[i] for r in rows])
        assert decimal.Decimal(got[name]) == decimal.Decimal(want), name


def test_lower_medians_of_tiny_and_empty_columns(spark):
    df = spark.createDataFrame([(5, None), (1, None), (None, None)], "a bigint, b bigint")
    got = lower_medians(df, ["a", "b"]).first()
    assert got["a"] == 1
    assert got["b"] is None


def test_approx_median_rank_is_close(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 100000) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    accuracy = 1000
    got = approx_medians(df, ["v"], accuracy=accuracy).first()["v"]
    assert got in set(values)
    ordered = sorted(values)
    n = len(ordered)
    below = sum(1 for v in ordered if v < got)
    at_most = sum(1 for v in ordered if v <= got)
    middle = n / 2
    assert below - n / accuracy <= middle <= at_most + n / accuracy


def test_staged_frame_keeps_rows_and_cuts_lineage(spark):
    from martlayer.operators.materialize import checkpointed

    df = spark.range(1000).selectExpr("id", "id % 7 AS k", "CAST(id AS DECIMAL(12,2)) / 3 AS v")
    staged = checkpointed(df.where("k != 3"), "test_stage")
    assert sorted(staged.collect()) == sorted(df.where("k != 3").collect())
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan and "Range" not in plan
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:").rstrip("/")
    assert all(shared in f for f in staged.inputFiles())
    again = checkpointed(df, "test_stage")
    assert set(again.inputFiles()).isdisjoint(staged.inputFiles())
