"""Jobs whose result has no single closed form, checked by brute force."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import duck
from martlayer import entrypoints as jobs
from martlayer import oracles
from martlayer.session import shared_root
from martlayer.sources import extract

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("table_set", SETS)
def test_approximate_medians_fall_in_rank_band(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    got = jobs.rfm_median_thresholds_approx(spark, data_dir).collect()
    assert len(got) == 1
    users = jobs.dws_rfm_segment(spark, data_dir).select("r", "f", "m").collect()
    for short in ("r", "f", "m"):
        values = sorted(int(u[short]) for u in users if u[short] is not None)
        med = got[0][f"med_{short}"]
        n = len(values)
        below = sum(1 for v in values if v < med)
        at_most = sum(1 for v in values if v <= med)
        # some occurrence of the value has a rank inside 0.5·n ± 0.01·n
        assert at_most > 0 and below < n, short
        assert below + 1 <= 0.51 * n + 1 and at_most >= 0.49 * n, (short, med, below, at_most, n)


def test_ingest_loads_one_named_table_in_each_mode(spark, data_root, tmp_path):
    data_dir, day = f"{data_root}/odd", oracles.BUSINESS_DAY
    con = duck(data_dir)
    users = jobs.ods_ingest_entry(spark, data_dir, "user_info", "all")
    assert users.count() == con.sql("SELECT COUNT(*) FROM ods_user_info").fetchall()[0][0]
    target = str(tmp_path / "lines")
    lines = jobs.ods_ingest_entry(spark, data_dir, "order_detail", "first", target=target, table="ingested_lines")
    expected = dict(con.sql(
        "SELECT substr(create_time, 1, 10), COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (dt) FROM ods_order_detail) "
        "WHERE try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(create_time) = 19 "
        f"AND create_time < '{oracles.AS_OF}' GROUP BY 1").fetchall())
    assert {r["dt"]: r["count"] for r in lines.groupBy("dt").count().collect()} == expected
    registered = {r[0] for r in spark.sql("SHOW PARTITIONS ingested_lines").collect()}
    assert registered == {f"dt={d}" for d in expected}
    again = jobs.ods_ingest_entry(spark, data_dir, "order_detail", "increment", dt=day, target=target)
    assert {r["dt"]: r["count"] for r in again.groupBy("dt").count().collect()} == expected
    spark.sql("DROP TABLE ingested_lines")


def test_backfill_resumes_and_leaves_no_staged_copies(spark, data_root, tmp_path):
    """Days that the target holds stay as they are; the others are added."""
    data_dir, target = f"{data_root}/odd", str(tmp_path / "snapshots")
    jobs.dws_snapshot_backfill(spark, data_dir, "2026-10-28", "2026-10-29", target=target)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.glob("snapshots/dt=*/*.parquet")}
    whole = jobs.dws_snapshot_backfill(spark, data_dir, "2026-10-28", "2026-10-31", target=target)
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    fresh = jobs.dws_snapshot_backfill(spark, data_dir, "2026-10-28", "2026-10-31")
    assert whole.exceptAll(fresh).isEmpty() and fresh.exceptAll(whole).isEmpty()

    staged = Path(shared_root(spark).removeprefix("file:")) / "_stages"
    left = set(staged.glob("*"))
    jobs.dws_user_topic_wide(spark, data_dir, target=str(tmp_path / "wide"))
    assert set(staged.glob("*")) == left


def test_ingest_rejects_bad_arguments(spark, data_root):
    users = spark.read.parquet(f"{data_root}/sf0.001/ods_user_info.parquet")
    with pytest.raises(ValueError):
        extract.run_ingest(users, "user_info", "sometimes", "/nonexistent")
    with pytest.raises(ValueError):
        extract.run_ingest(users, "user_info", "increment", "/nonexistent", dt="2026-10-31")
    with pytest.raises(ValueError):
        extract.run_ingest(users, "no_such_table", "all", "/nonexistent")
