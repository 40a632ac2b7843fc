"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["ods_user_info", "ods_product_info", "ods_brand_info", "ods_category_info",
          "dim_code_value", "ods_order_info", "ods_order_detail", "ods_payment_info",
          "landing_tsv", "order_events", "dq_statistics_value"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark={sum(a.values())} duckdb={sum(b.values())} "
             f"only_spark={sum(only_a.values())} only_duckdb={sum(only_b.values())}",
             f"columns={df.columns}"]
    lines += [f"  spark : {r}" for r in list(only_a)[:limit]]
    lines += [f"  duckdb: {r}" for r in list(only_b)[:limit]]
    return "\n".join(lines)
