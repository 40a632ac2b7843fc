"""DuckDB SQL that states what the warehouse jobs return, for testing them.

The SQL lives in ``.sql`` files beside the code of each layer. A file either
holds one statement or several statements introduced by ``-- name: <job>``
lines. Statements may name the relation ``fact`` (the clean fact) and other
job results; ``oracle_queries`` composes them into self-contained statements
over the raw tables (registered as views under their own names) with the
jobs' default parameters.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from martlayer.sources.schemas import LAYOUTS, ORDER_INFO

ROOT = Path(__file__).parent

BUSINESS_DAY = "2026-10-31"
AS_OF = "2026-11-01"
BACKFILL_START = "2026-10-21"
REPORT_BACKFILL_FIRST = "2026-10-22"
QUALITY_RUN_TIME = "2026-10-31 12:00:00"


def _day(day: str, shift: int) -> str:
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=shift)).isoformat()


def read_sql(layer: str, name: str, **params) -> str:
    text = (ROOT / layer / f"{name}.sql").read_text()
    return text.format(**params) if params else text


def named_statements(layer: str, name: str, **params) -> dict[str, str]:
    """Split a multi-statement file on its ``-- name:`` lines."""
    text = read_sql(layer, name, **params)
    out, current, lines = {}, None, []
    for line in text.splitlines():
        if line.startswith("-- name:"):
            if current:
                out[current] = "\n".join(lines).strip()
            current, lines = line.split(":", 1)[1].strip(), []
        else:
            lines.append(line)
    if current:
        out[current] = "\n".join(lines).strip()
    return out


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS (\n{s}\n)" for n, s in ctes) + f"\nSELECT * FROM (\n{body}\n)"


def fact_sql(up_to: str | None = None) -> str:
    clean = read_sql("plans", "clean_order_lines")
    if up_to is None:
        return clean
    for table in ("ods_order_info", "ods_order_detail"):
        clean = clean.replace(table, f"(SELECT * FROM {table} WHERE dt <= '{up_to}')")
    return clean


def wide_ctes(as_of: str, up_to: str | None = None) -> list[tuple[str, str]]:
    return [
        ("fact", fact_sql(up_to)),
        ("metrics", read_sql("plans", "user_order_metrics", as_of=as_of,
                             yesterday=_day(as_of, -1))),
        ("fav", read_sql("plans", "user_favourites")),
        ("seg", read_sql("plans", "rfm_segments")),
    ]


def _report(as_of: str, up_to: str | None = None) -> str:
    snap = read_sql("plans", "user_day_snapshot", start=_day(as_of, -2), end=_day(as_of, -2))
    ctes = wide_ctes(as_of, up_to) + [
        ("wide", read_sql("plans", "user_topic_wide")),
        ("snap", f"SELECT * FROM ({snap}) WHERE dt = '{_day(as_of, -2)}'"),
    ]
    return _with(ctes, read_sql("plans", "daily_report", as_of=as_of))


def _report_backfill(first: str, last: str) -> str:
    days, d = [], first
    while d <= last:
        days.append(d)
        d = _day(d, 1)
    return "\nUNION ALL\n".join(f"SELECT * FROM (\n{_report(a, _day(a, -1))}\n)" for a in days)


def _day_figures(first: str, last: str) -> str:
    cuts, day = [], first
    while day <= _day(last, 2):
        cuts.append(f"SELECT DISTINCT '{day}' AS cut, user_id, order_id, create_time, payment_time, "
                    f"order_total_amount, order_pay_amount FROM (\n{fact_sql(day)}\n)")
        day = _day(day, 1)
    return _with([("seen", "\nUNION ALL\n".join(cuts))],
                 read_sql("plans", "day_figures", first=first, last=last))


def _segment_history(first: str, last: str) -> str:
    days, day = [], first
    while day <= last:
        seen = _with(wide_ctes(day, _day(day, -1))[:2], read_sql("plans", "rfm_segments"))
        days.append(f"SELECT '{day}' AS stat_date, * FROM (\n{seen}\n)")
        day = _day(day, 1)
    return "\nUNION ALL\n".join(days)


def _tsv_parse() -> str:
    cols = []
    for i, (name, dtype) in enumerate(ORDER_INFO, start=1):
        raw = f"f[{i}]"
        if dtype == "string":
            expr = f"CASE WHEN {raw} = '\\N' THEN NULL ELSE {raw} END"
        elif dtype.startswith("decimal"):
            expr = (f"CASE WHEN regexp_full_match({raw}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                    f"THEN TRY_CAST({raw} AS {dtype.upper()}) END")
        else:
            expr = (f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') "
                    f"THEN TRY_CAST({raw} AS {dtype.upper()}) END")
        cols.append(f"{expr} AS {name}")
    return read_sql("sources", "landing_text").replace("{columns}", ",\n  ".join(cols))


def _tsv_roundtrip() -> str:
    """The order rows themselves, each with its landing line."""
    fields = []
    for name, dtype in ORDER_INFO:
        text = f"CAST({name} AS VARCHAR)"
        if dtype == "string":
            for raw, written in (("chr(92)", "\\\\"), ("chr(9)", "\\t"), ("chr(10)", "\\n"), ("chr(13)", "\\r")):
                text = f"replace({text}, {raw}, '{written}')"
        fields.append(f"coalesce({text}, '\\N')")
    columns = ", ".join(name for name, _ in ORDER_INFO)
    return f"SELECT {columns}, dt, concat_ws(chr(9), {', '.join(fields)}) AS line FROM ods_order_info"


INTEGER_TEXT = "[+-]?[0-9]+"
DECIMAL_TEXT = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
TIME_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _typed(raw: str, dtype: str) -> str:
    if dtype == "string":
        return f"CASE WHEN {raw} = '\\N' THEN NULL ELSE {raw} END"
    pattern = DECIMAL_TEXT if dtype.startswith("decimal") else INTEGER_TEXT
    return f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN TRY_CAST({raw} AS {dtype.upper()}) END"


def _checked_lines(source_table: str) -> str:
    """Landing lines of one table with their reject reason (NULL when clean)."""
    columns, times = LAYOUTS[source_table]
    whens = [f"WHEN len(f) <> {len(columns)} THEN 'field_count'"]
    for i, (name, dtype) in enumerate(columns, start=1):
        raw = f"f[{i}]"
        present = f"({raw} IS NOT NULL AND {raw} <> '' AND {raw} <> '\\N')"
        if dtype in ("bigint", "int", "tinyint"):
            ok = f"regexp_full_match({raw}, '{INTEGER_TEXT}') AND TRY_CAST({raw} AS {dtype.upper()}) IS NOT NULL"
        elif dtype.startswith("decimal"):
            ok = f"regexp_full_match({raw}, '{DECIMAL_TEXT}') AND TRY_CAST({raw} AS {dtype.upper()}) IS NOT NULL"
        elif name in times:
            ok = f"regexp_full_match({raw}, '{TIME_TEXT}') AND try_strptime({raw}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
        else:
            continue
        whens.append(f"WHEN {present} AND NOT coalesce({ok}, false) THEN '{name}'")
    typed = ",\n  ".join(f"{_typed(f'f[{i}]', t)} AS {n}" for i, (n, t) in enumerate(columns, start=1))
    return (f"SELECT *, CASE {' '.join(whens)} END AS reason,\n  {typed}\nFROM (\n"
            f"  SELECT source_table, dt, file_name, line_no,\n"
            f"         string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f\n"
            f"  FROM landing_tsv WHERE source_table = '{source_table}')")


def clean_landing_sql(source_table: str, day: str | None = None) -> str:
    """Typed clean lines of a re-extract (optionally of one day), with dt; dirty lines left out."""
    columns, _ = LAYOUTS[source_table]
    cols = ", ".join(n for n, _ in columns)
    where = f" AND dt = '{day}'" if day else ""
    return (f"WITH c AS ({_checked_lines(source_table)})\n"
            f"SELECT {cols}, dt FROM c WHERE reason IS NULL{where}")


def _reloaded(source_table: str, day: str) -> str:
    columns, _ = LAYOUTS[source_table]
    cols = ", ".join(n for n, _ in columns)
    return (f"SELECT {cols}, dt FROM ods_{source_table} WHERE dt <> '{day}'\nUNION ALL\n"
            f"SELECT * FROM ({clean_landing_sql(source_table, day)})")


def _row_differences(source_table: str, key: str, day: str) -> str:
    """Keys of one table and day whose distinct rows differ between re-extract and warehouse."""
    columns = [n for n, _ in LAYOUTS[source_table][0]]
    names = ", ".join(columns)

    def side(rows: str) -> str:
        sets = ", ".join(f"list_sort(array_agg(DISTINCT {c})) AS v_{c}" for c in columns)
        return (f"SELECT {key} AS k, list_sort(array_agg(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in columns)}))) AS rows_, "
                f"{sets} FROM ({rows}) WHERE {key} IS NOT NULL GROUP BY {key}")

    changed = ", ".join(f"CASE WHEN s.v_{c} IS DISTINCT FROM w.v_{c} THEN '{c}' END" for c in columns)
    return (f"SELECT '{source_table}' AS table_name, coalesce(s.k, w.k) AS row_key, CASE WHEN w.k IS NULL THEN 'not_in_warehouse' "
            f"WHEN s.k IS NULL THEN 'not_in_source' ELSE 'changed' END AS difference, CASE WHEN s.k IS NOT NULL AND w.k IS NOT NULL "
            f"THEN list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed_columns\n"
            f"FROM ({side(clean_landing_sql(source_table, day))}) s\n"
            f"FULL JOIN ({side(f'SELECT {names} FROM ods_{source_table} WHERE dt = {day!r}')}) w ON s.k = w.k\n"
            f"WHERE s.rows_ IS DISTINCT FROM w.rows_")


def after_reload(statement: str, day: str) -> str:
    """A statement on the order and line tables after ``day`` was loaded again."""
    for t in ("order_info", "order_detail"):
        statement = statement.replace(f"ods_{t}", f"reloaded_{t}")
    ctes = [(f"reloaded_{t}", _reloaded(t, day)) for t in ("order_info", "order_detail")]
    return _with(ctes, statement)


def _first_build(as_of: str) -> str:
    """What the layers hold after the warehouse is built from its sources."""
    loads = named_statements("sources", "ods_loads", day=BUSINESS_DAY, next_day=as_of, until=as_of)
    valid = loads["ods_first_load"].split("rn = 1", 1)[1]
    ctes = [("loaded_order_info", loads["ods_first_load"])]
    for t in ("order_detail", "payment_info"):
        ctes.append((f"loaded_{t}", f"SELECT DISTINCT * EXCLUDE (dt), substr(create_time, 1, 10) AS dt "
                                    f"FROM ods_{t} WHERE true {valid}"))
    upper = [("fact", fact_sql()), ("days", "SELECT DISTINCT dt AS d FROM ods_order_info"), ("snap", read_sql(
        "plans", "user_day_snapshot", start="2026-09-01", end=_day(as_of, -1)))]
    for t in ("order_info", "order_detail"):
        upper = [(n, s.replace(f"ods_{t}", f"loaded_{t}")) for n, s in upper]
    return _with(ctes + upper, read_sql("plans", "layer_contents"))


def _baseline(kind: str, t: str) -> str:
    day = t[:10]
    d = _dt.date.fromisoformat(day)

    def ts(x: str) -> str:
        return f"TIMESTAMPTZ '{x} 00:00:00+00'"

    bounds = {
        "daily": (ts(day), ts(_day(day, 1))),
        "weekly": (ts((d - _dt.timedelta(days=d.weekday())).isoformat()), ts(day)),
        "monthly": (ts(d.replace(day=1).isoformat()), ts(day)),
        "last7": (ts(_day(day, -7)), ts(day)),
        "last30": (ts(_day(day, -30)), ts(day)),
    }[kind]
    return read_sql("quality", "baselines", lower=bounds[0], upper=bounds[1])


def oracle_queries() -> dict[str, str]:
    """Job name → DuckDB statement with the job's default parameters."""
    q: dict[str, str] = {}
    q.update(named_statements("sources", "ods_loads", day=BUSINESS_DAY,
                              next_day=_day(BUSINESS_DAY, 1), until=BUSINESS_DAY))
    q["ods_tsv_parse"] = _tsv_parse()
    q["ods_tsv_roundtrip"] = _tsv_roundtrip()
    q["ods_typed_ingest_dirty_cap"] = "\nUNION ALL\n".join(
        f"SELECT source_table, dt, file_name, line_no, reason FROM ({_checked_lines(t)}) "
        f"WHERE reason IS NOT NULL" for t in ("order_info", "order_detail", "payment_info"))
    q["ods_reload_partition"] = _reloaded("payment_info", BUSINESS_DAY)
    q["recon_rows"] = "\nUNION ALL\n".join(f"SELECT * FROM (\n{_row_differences(t, key, BUSINESS_DAY)}\n)" for t, key in (
        ("order_info", "order_id"), ("order_detail", "detail_id"), ("payment_info", "pay_id")))
    q["daily_warehouse_run"] = after_reload(_report(AS_OF), BUSINESS_DAY)
    q["warehouse_first_build"] = _first_build(AS_OF)
    q["warehouse_restate_day"] = after_reload(_report_backfill(BUSINESS_DAY, AS_OF), _day(BUSINESS_DAY, -1))
    clean = fact_sql()
    q["dwd_clean_all"] = clean
    q["dwd_clean_day"] = f"SELECT * FROM (\n{clean}\n) WHERE dt = '{BUSINESS_DAY}'"
    snap = read_sql("plans", "user_day_snapshot", start=BUSINESS_DAY, end=BUSINESS_DAY)
    q["dws_user_day_snapshot"] = _with([("fact", clean)], snap)
    q["dws_snapshot_backfill"] = _with([("fact", clean)], read_sql(
        "plans", "user_day_snapshot", start=BACKFILL_START, end=BUSINESS_DAY))
    q["dws_user_favourites"] = _with([("fact", clean)], read_sql("plans", "user_favourites"))
    q["dws_user_top3_favourites"] = _with([("fact", clean)], read_sql("plans", "user_top3_favourites"))
    wide = wide_ctes(AS_OF)
    q["dws_rfm_segment"] = _with(wide[:2], read_sql("plans", "rfm_segments"))
    q["dws_user_topic_wide"] = _with(wide, read_sql("plans", "user_topic_wide"))
    q["fanout_audit"] = _with([("fact", clean)], read_sql("plans", "fanout_audit"))
    q["ads_daily_report"] = _report(AS_OF)
    q["ads_report_backfill"] = _report_backfill(REPORT_BACKFILL_FIRST, AS_OF)
    q["dws_rfm_segment_history"] = _segment_history(REPORT_BACKFILL_FIRST, AS_OF)
    q["ads_day_figures_by_offset"] = _day_figures(BACKFILL_START, _day(BUSINESS_DAY, -2))
    grain = [("fact", clean), ("grain", read_sql("plans", "user_order_grain"))]
    q["dws_user_order_grain"] = _with(grain, "SELECT * FROM grain")
    q["ads_user_retention"] = _with(grain, read_sql("plans", "user_retention", last=BUSINESS_DAY))
    q["ads_segment_report"] = _with(wide + [("wide", read_sql("plans", "user_topic_wide"))],
                                    read_sql("plans", "segment_report"))
    q["ads_bought_together"] = read_sql("plans", "bought_together")
    q["ads_category_tree_sales"] = read_sql("plans", "category_tree_sales")
    q.update(named_statements("plans", "exploration"))
    q.update(named_statements("quality", "rule_statistics", day=BUSINESS_DAY))
    for kind in ("daily", "weekly", "monthly", "last7", "last30"):
        q[f"dq_baseline_{kind}"] = _baseline(kind, QUALITY_RUN_TIME)
    topic = named_statements("streaming", "event_topic")
    checked = [("checked", topic["decoded_with_reason"])]
    dedup = checked + []
    for name in ():
        q[name] = _with(checked, topic[name])
    for name in (
                 ):
        q[name] = _with(dedup, topic[name])
    q["dq_check_formulas"] = read_sql(
        "quality", "check_formulas", t=f"TIMESTAMPTZ '{QUALITY_RUN_TIME}+00'",
        baseline=_baseline("last7", QUALITY_RUN_TIME))
    q["dq_check_evaluate"] = read_sql(
        "quality", "check_evaluate", t=f"TIMESTAMPTZ '{QUALITY_RUN_TIME}+00'",
        baseline=_baseline("last7", QUALITY_RUN_TIME))
    return q
