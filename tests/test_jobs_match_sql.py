"""Every batch job equals the DuckDB statement of its result.

Each job runs on the smallest sample tables and on the ``odd`` tables, and
its rows are compared, order-insensitively, with the rows DuckDB returns for
the job's SQL over the same Parquet files.
"""

from __future__ import annotations

import pytest

from compare import diff, duck
from martlayer import entrypoints as jobs
from martlayer.oracles import oracle_queries

SQL = oracle_queries()
BATCH = sorted(n for n in SQL if hasattr(jobs, n))
SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(f"{data_root}/{s}") for s in SETS}


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, data_root, connections, name, table_set):
    result = getattr(jobs, name)(spark, f"{data_root}/{table_set}")
    problem = diff(result, connections[table_set], SQL[name])
    assert not problem, f"{name} on {table_set}:\n{problem}"
