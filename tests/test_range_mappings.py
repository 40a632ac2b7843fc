"""Rows without a partner under range conditions, against a comparison of all pairs."""

from __future__ import annotations

import operator
import random

import pytest

from martlayer.quality.rules import multi_table_accuracy

TESTS = {"=": operator.eq, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


@pytest.mark.parametrize("pairs", [
    [("a", "<", "y")], [("a", ">=", "y")], [("k", "=", "g"), ("a", "<=", "y")], [("k", "=", "g"), ("b", "=", "y"), ("a", ">", "x")],
    [("a", "<", "x"), ("b", ">", "y")]])
def test_misses_are_those_of_all_pairs(spark, pairs):
    draw = random.Random(len(pairs))
    values = [None, *range(12)]
    source = [tuple(draw.choice(values) for _ in range(3)) for _ in range(80)]
    target = [tuple(draw.choice(values[:9]) for _ in range(3)) for _ in range(15)]

    def met(s, t):
        one, other = dict(zip("kab", s)), dict(zip("gxy", t))
        return all(None not in (one[a], other[b]) and TESTS[op](one[a], other[b]) for a, op, b in pairs)

    expected = [s for s in source if not any(met(s, t) for t in target)]
    frames = spark.createDataFrame(source, "k int, a int, b int"), spark.createDataFrame(target, "g int, x int, y int")
    miss, totals = multi_table_accuracy(*frames, pairs)
    assert sorted(map(tuple, miss.collect()), key=str) == sorted(expected, key=str) and 0 < len(expected) < 80
    assert tuple(totals.first()) == (len(expected), 15)
    plan = miss._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan or sum(op != "=" for _, op, _ in pairs) > 1
    assert multi_table_accuracy(frames[0], frames[1].limit(0), pairs)[0].count() == 80
