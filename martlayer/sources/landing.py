"""Landing text → typed rows.

Landing lines are tab-separated fields in the declared column order of their
source table. Parsing keeps blanks apart from NULLs: an empty field is '',
only the text ``\\N`` is NULL. Spark's CSV reader would turn empty fields into
NULL, so lines are split with ``split(line, '\\t', -1)`` instead.

Two readers share the field rules:

* ``parse_lines`` – lenient: wrong field counts are padded or cut, values not
  of their column's type become NULL (the raw-table view);
* ``typed_ingest`` – strict: a line with a wrong field count or a value that
  fails its type is rejected with a reason, and a run (table, day) with more
  rejected lines than the dirty limit is not loaded at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlayer.functions.expressions import TIME_FORMAT
from martlayer.sources.schemas import LAYOUTS

NULL_TEXT = "\\N"
# Characters that cannot stand in a field, and how a written line spells them.
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_TYPES = {"bigint", "int", "tinyint", "smallint"}

DEFAULT_DIRTY_LIMIT = 10


def _fields(line: Column) -> Column:
    """Fields of a line after removing one trailing carriage return."""
    return F.split(F.regexp_replace(line, r"\r\z", ""), "\t", -1)


def _typed_value(raw: Column, dtype: str) -> Column:
    """A field's value in its column type; NULL for \\N, '' (non-text) or bad text."""
    if dtype == "string":
        return F.when(raw == NULL_TEXT, F.lit(None).cast("string")).otherwise(raw)
    pattern = INTEGER_TEXT if dtype in INTEGER_TYPES else DECIMAL_TEXT
    return F.when(raw.rlike(pattern), raw.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def line_text(columns: list[tuple[str, str]]) -> Column:
    """A row as one landing line: tab-separated, NULL as \\N, '' as an empty field.

    Backslash, tab, line feed and carriage return inside text are escaped, so that every
    row is one line with one field per column.
    """
    def field(name: str, dtype: str) -> Column:
        text = F.col(name).cast("string")
        if dtype == "string":
            text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
            for raw, written in ESCAPES:
                text = F.replace(text, F.lit(raw), F.lit(written))
        return F.coalesce(text, F.lit(NULL_TEXT))

    return F.concat_ws("\t", *[field(*c) for c in columns])


def _unescaped(text: Column) -> Column:
    """Text as it was before ``line_text`` escaped it."""
    def plain(part: Column) -> Column:
        for raw, written in ESCAPES:
            part = F.replace(part, F.lit(written), F.lit(raw))
        return part

    # Between escaped backslashes, a backslash can only begin another escape.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def parse_escaped(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of lines written by ``line_text``, with ``dt`` and the ``line``."""
    fields = lines.select(F.split("line", "\t", -1).alias("f"), "dt", "line")

    def value(i: int, dtype: str) -> Column:
        raw = F.get(F.col("f"), F.lit(i))
        return F.when(raw != NULL_TEXT, _unescaped(raw)) if dtype == "string" else _typed_value(raw, dtype)

    return fields.select(*[value(i, t).alias(n) for i, (n, t) in enumerate(columns)], "dt", "line")


def _kind(dtype: str, is_time: bool) -> str:
    """Check kind of a column: its integer or decimal type, 'time' or 'text'."""
    if dtype in INTEGER_TYPES or dtype.startswith("decimal"):
        return dtype
    return "time" if is_time else "text"


def _value_fails(raw: Column, kind: Column, kinds: list[str]) -> Column:
    """True when a present field (neither '' nor \\N) does not hold a value of ``kind``.

    ``kinds`` lists the kinds that can occur, so the test is one small CASE
    over the distinct column types of a layout, not one branch per column.
    """
    present = raw.isNotNull() & (raw != "") & (raw != NULL_TEXT)
    ok = None
    for k in sorted(set(kinds)):
        if k in INTEGER_TYPES:
            cond = raw.rlike(INTEGER_TEXT) & raw.try_cast(k).isNotNull()
        elif k.startswith("decimal"):
            cond = raw.rlike(DECIMAL_TEXT) & raw.try_cast(k).isNotNull()
        elif k == "time":
            cond = raw.rlike(TIME_TEXT) & F.try_to_timestamp(raw, F.lit(TIME_FORMAT)).isNotNull()
        else:
            continue
        ok = F.when(kind == k, cond) if ok is None else ok.when(kind == k, cond)
    ok = F.lit(True) if ok is None else ok.otherwise(F.lit(True))
    return present & ~ok


def _reject_reason(line: Column, source_table: str) -> Column:
    """NULL for a clean line, 'field_count' for a wrong number of fields, else the
    name of the first column whose value fails its type.

    The line is split once and bound to a lambda variable; the per-column
    tests run as one ``transform`` over the layout's kinds. The expression
    stays the same size for any number of columns, and a filter on the reason
    that the optimizer pushes below a projection does not repeat the split.
    """
    columns, times = LAYOUTS[source_table]
    kinds = [_kind(t, name in times) for name, t in columns]
    names = F.array(*[F.lit(name) for name, _ in columns])

    def of_fields(f: Column) -> Column:
        fails = F.transform(F.array(*[F.lit(k) for k in kinds]),
                            lambda k, i: _value_fails(F.get(f, i), k, kinds))
        first = F.array_position(fails, True).cast("int")
        failed_name = F.element_at(
            F.transform(F.array(first), lambda p: F.when(p > 0, F.element_at(names, p))), 1)
        return F.when(F.size(f) != len(columns), F.lit("field_count")).otherwise(failed_name)

    return F.element_at(F.transform(F.array(_fields(line)), of_fields), 1)


def parse_lines(landing: DataFrame, source_table: str) -> DataFrame:
    """Lenient typed view of one source table's landing lines.

    Missing fields are NULL, surplus fields are ignored, values not of their
    column's type are NULL; ``dt``, ``file_name`` and ``line_no`` are carried.
    """
    columns, _ = LAYOUTS[source_table]
    rows = landing.where(F.col("source_table") == source_table).select(
        _fields(F.col("line")).alias("f"), "dt", "file_name", "line_no")
    return rows.select(
        *[_typed_value(F.get(F.col("f"), i), t).alias(name) for i, (name, t) in enumerate(columns)],
        "dt", "file_name", "line_no")


def with_reject_reason(landing: DataFrame, source_table: str) -> DataFrame:
    """Landing lines of one table with ``reason``: NULL when clean, else why it is dirty.

    The reason is 'field_count' for a wrong number of fields, otherwise the
    name of the first column whose value fails its type.
    """
    return landing.where(F.col("source_table") == source_table).select(
        "*", _fields(F.col("line")).alias("f"), _reject_reason(F.col("line"), source_table)
        .alias("reason"))


@dataclass
class IngestResult:
    """Outcome of a typed ingest: clean typed rows per table, rejects, failed runs."""
    clean: dict[str, DataFrame]
    rejects: DataFrame
    failed_runs: list[tuple[str, str, int]]


def typed_ingest(landing: DataFrame, tables=("order_info", "order_detail", "payment_info"),
                 max_dirty: int | None = DEFAULT_DIRTY_LIMIT) -> IngestResult:
    """Validate landing lines; keep clean lines of runs within the dirty limit.

    Each (source_table, dt) is one run. Rejected lines are returned with their
    reason; the dirty count per run is a tiny aggregate (one row per run), so
    only those counts reach the driver. Clean frames hold the typed rows of
    runs that passed, with ``dt``. ``max_dirty=None`` sets no limit: every
    clean line is kept and dirty lines are only left out (a re-extract reload).
    """
    clean, rejects = {}, None
    for table in tables:
        columns, _ = LAYOUTS[table]
        checked = with_reject_reason(landing, table)
        bad = checked.where(F.col("reason").isNotNull()).select(
            "source_table", "dt", "file_name", "line_no", "reason")
        rejects = bad if rejects is None else rejects.unionByName(bad)
        clean[table] = checked.where(F.col("reason").isNull()).select(
            *[_typed_value(F.get(F.col("f"), i), t).alias(name)
              for i, (name, t) in enumerate(columns)], "dt")
    if max_dirty is None:
        return IngestResult(clean=clean, rejects=rejects, failed_runs=[])
    counts = rejects.groupBy("source_table", "dt").count().where(F.col("count") > max_dirty)
    failed = [(r["source_table"], r["dt"], r["count"]) for r in counts.collect()]
    for table in tables:
        bad_days = [dt for (t, dt, _) in failed if t == table]
        if bad_days:
            clean[table] = clean[table].where(~F.col("dt").isin(bad_days))
    return IngestResult(clean=clean, rejects=rejects, failed_runs=failed)
