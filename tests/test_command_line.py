"""Jobs run from the command line, and reconciliations fail there when counts differ."""

from __future__ import annotations

from pathlib import Path

import pytest

from martlayer.__main__ import main
from martlayer.entrypoints import CountsDiffer, ods_first_load, ods_reload_partition
from martlayer.session import shared_root


def test_differing_counts_fail_after_the_report(spark, data_root, capsys):
    folder = Path(shared_root(spark).removeprefix("file:"))
    before = set(folder.glob("recon_counts-*/_SUCCESS"))
    with pytest.raises(CountsDiffer):
        main(["recon_counts", f"{data_root}/sf0.001"])
    assert len(set(folder.glob("recon_counts-*/_SUCCESS")) - before) == 1
    main(["dq_table_count", f"{data_root}/sf0.001", "dt=2026-10-30"])
    assert "statistics_value" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["clean_fact_of_nothing", "/nowhere"])


def test_loads_register_their_partitions(spark, data_root):
    for job, table in ((ods_first_load, "ods_order_info"), (ods_reload_partition, "ods_payment_info")):
        for table_set in ("odd", "sf0.001"):
            loaded = job(spark, f"{data_root}/{table_set}")
            days = {f"dt={r.dt}" for r in loaded.select("dt").distinct().collect()}
            assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()} == days
            assert spark.table(table).count() == loaded.count()
        spark.sql(f"DROP TABLE {table}")
    spark.range(3).write.saveAsTable("ods_order_info")
    with pytest.raises(ValueError):
        ods_first_load(spark, f"{data_root}/odd")
    spark.sql("DROP TABLE ods_order_info")
