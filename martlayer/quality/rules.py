"""Data-quality rules as DataFrame functions.

Each rule takes a table (DataFrame), its parameters and an optional row
filter (a SQL predicate string or Column) and returns a ``RuleResult``: the
offending rows ("error output", lazily evaluated, for rules that have them)
and a one-row statistic ``(statistics_name, statistics_value)``. Statistics
are single aggregates, so each rule is one scan with partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlayer.functions.expressions import TIME_FORMAT

# Comparison operators as the rules name them.
OPERATORS = {
    "=": lambda a, b: a == b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "!=": lambda a, b: a != b,
}


@dataclass
class RuleResult:
    """Offending rows (or None) and the one-row statistic of a rule."""
    errors: DataFrame | None
    statistic: DataFrame


def _filtered(df: DataFrame, row_filter) -> DataFrame:
    if row_filter is None:
        return df
    return df.where(F.expr(row_filter) if isinstance(row_filter, str) else row_filter)


def _statistic(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("statistics_value")).select(
        F.lit(name).alias("statistics_name"), "statistics_value")


def _row_rule(df: DataFrame, offending: Column, name: str, row_filter) -> RuleResult:
    rows = _filtered(df, row_filter)
    return RuleResult(errors=rows.where(offending),
                      statistic=_statistic(rows, name, F.count_if(offending)))


def null_offending(field: str) -> Column:
    c = F.col(field)
    return c.isNull() | (c == "")


def null_check(df: DataFrame, field: str, row_filter=None) -> RuleResult:
    """Rows whose field is NULL or exactly '' (statistic ``nulls``)."""
    return _row_rule(df, null_offending(field), "nulls", row_filter)


def length_offending(field: str, operator: str, length: int) -> Column:
    return F.coalesce(OPERATORS[operator](F.char_length(F.col(field)), F.lit(length)),
                      F.lit(False))


def field_length(df: DataFrame, field: str, operator: str, length: int,
                 row_filter=None) -> RuleResult:
    """Rows whose field length in code points meets ``operator length`` (statistic ``valids``)."""
    return _row_rule(df, length_offending(field, operator, length), "valids", row_filter)


def regexp_offending(field: str, pattern: str) -> Column:
    c = F.col(field)
    return c.isNotNull() & ~c.rlike(pattern)


def regexp(df: DataFrame, field: str, pattern: str, row_filter=None) -> RuleResult:
    """Non-NULL rows whose field does not contain a match of ``pattern`` (``regexps``)."""
    return _row_rule(df, regexp_offending(field, pattern), "regexps", row_filter)


def enumeration_offending(field: str, values: list[str]) -> Column:
    c = F.col(field)
    return c.isNull() | ~c.isin(list(values))


def enumeration(df: DataFrame, field: str, values: list[str], row_filter=None) -> RuleResult:
    """Rows whose field is NULL or not exactly one of ``values`` (statistic ``enums``)."""
    return _row_rule(df, enumeration_offending(field, values), "enums", row_filter)


def timeliness(df: DataFrame, field: str, begin_time: str, deadline: str,
               time_format: str = TIME_FORMAT, row_filter=None) -> RuleResult:
    """Rows whose time field parses and lies in [begin_time, deadline] (``timeliness``)."""
    t = F.try_to_timestamp(F.col(field), F.lit(time_format))
    inside = F.coalesce(
        t.between(F.try_to_timestamp(F.lit(begin_time), F.lit(time_format)),
                  F.try_to_timestamp(F.lit(deadline), F.lit(time_format))), F.lit(False))
    return _row_rule(df, inside, "timeliness", row_filter)


def table_count(df: DataFrame, row_filter=None) -> RuleResult:
    """Number of rows passing the filter (statistic ``total``)."""
    rows = _filtered(df, row_filter)
    return RuleResult(errors=None, statistic=_statistic(rows, "total", F.count(F.lit(1))))


def uniqueness(df: DataFrame, field: str, row_filter=None) -> RuleResult:
    """Field values held by more than one row, NULL as one value (``duplicates``).

    As in the rule definition, a filter is accepted but not applied. The error
    output lists each duplicated value with its row count.
    """
    del row_filter
    dup = (df.groupBy(field).agg(F.count(F.lit(1)).alias("row_count"))
           .where(F.col("row_count") > 1))
    return RuleResult(errors=dup, statistic=_statistic(dup, "duplicates", F.count(F.lit(1))))


def custom_sql(df: DataFrame, expression: str, name: str, row_filter=None) -> RuleResult:
    """A caller-supplied aggregate expression over the filtered table is the statistic."""
    rows = _filtered(df, row_filter)
    value = F.coalesce(F.expr(expression), F.lit(0))
    return RuleResult(errors=None, statistic=_statistic(rows, name, value))


# The target value that meets a range condition if any does.
EXTREMES = {"<": F.max, "<=": F.max, ">": F.min, ">=": F.min}


def _without_extreme(src: DataFrame, tgt: DataFrame, equal: list[tuple[str, str]], s_col: str, op: str,
                     t_col: str) -> DataFrame:
    """Rows of ``src`` for which no row of ``tgt`` with equal columns meets ``s_col op t_col``."""
    extreme = EXTREMES[op](t_col).alias("__extreme")
    if not equal:
        return src.where(~F.coalesce(OPERATORS[op](F.col(s_col), tgt.agg(extreme).scalar()), F.lit(False)))
    keys = {f"__k{i}": t for i, (_, t) in enumerate(equal)}
    found = tgt.groupBy(*[F.col(t).alias(k) for k, t in keys.items()]).agg(extreme)
    same = [src[s] == found[k] for (s, _), k in zip(equal, keys)]
    return src.join(found, [*same, OPERATORS[op](src[s_col], found["__extreme"])], "left_anti")


def multi_table_accuracy(source: DataFrame, target: DataFrame,
                         mappings: list[tuple[str, str, str]],
                         source_filter=None, target_filter=None) -> tuple[DataFrame, DataFrame]:
    """Source rows with no target row satisfying every (source col, op, target col) pair.

    Returns (miss rows, one row ``(miss, total)``) where total counts the
    filtered target rows. NULL never matches. Equality pairs give a hash join, and a left
    anti join does not multiply rows. One further ``<``, ``<=``, ``>`` or ``>=`` pair is met by
    the greatest or least target value under the same equal columns, if it is met at all, so
    rows are compared with that value only. Other pairs compare all rows of the two tables.
    """
    src = _filtered(source, source_filter)
    tgt = _filtered(target, target_filter)
    ranged = [m for m in mappings if m[1] in EXTREMES]
    if len(ranged) == 1 and all(op == "=" for _, op, _ in mappings if op not in EXTREMES):
        miss = _without_extreme(src, tgt, [(s, t) for s, op, t in mappings if op == "="], *ranged[0])
    else:
        renamed = tgt.select(*[F.col(c).alias(f"__t_{c}") for c in {t for _, _, t in mappings}])
        terms = [OPERATORS[op](src[s], renamed[f"__t_{t}"]) for s, op, t in mappings]
        miss = src.join(renamed, reduce(Column.__and__, terms), "left_anti")
    stat = (miss.agg(F.count(F.lit(1)).alias("miss"))
            .crossJoin(_filtered(target, target_filter).agg(F.count(F.lit(1)).alias("total"))))
    return miss, stat


def value_comparison(source: DataFrame, source_value: Column, target: DataFrame,
                     target_value: Column, source_filter=None, target_filter=None) -> DataFrame:
    """One aggregate of each table side by side: (statistics_value, comparison_value, equal)."""
    s = _filtered(source, source_filter).agg(source_value.alias("statistics_value"))
    t = _filtered(target, target_filter).agg(target_value.alias("comparison_value"))
    return s.crossJoin(t).withColumn(
        "equal", F.col("statistics_value") == F.col("comparison_value"))


def scorecard(df: DataFrame, row_rules: dict[str, Column], unique_field: str | None = None,
              row_filter=None) -> DataFrame:
    """Several rules over one table in one scan: one row per statistic.

    ``row_rules`` maps a statistic name to its offending-row predicate. Row
    counts are taken per value of ``unique_field`` (partial aggregation), so
    the duplicate count comes out of the same pass; ``total`` is always given.
    """
    rows = _filtered(df, row_filter)
    names = list(row_rules)
    if unique_field is None:
        agg = rows.agg(*[F.count_if(p).alias(n) for n, p in row_rules.items()],
                       F.count(F.lit(1)).alias("total"))
    else:
        per_key = rows.groupBy(unique_field).agg(
            *[F.count_if(p).alias(n) for n, p in row_rules.items()],
            F.count(F.lit(1)).alias("total"))
        agg = per_key.agg(*[F.sum(n).alias(n) for n in names],
                          F.count_if(F.col("total") > 1).alias("duplicates"),
                          F.sum("total").alias("total"))
        names = names + ["duplicates"]
    names = names + ["total"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("statistics_name"),
                 F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("statistics_value"))
        for n in names]))
    return agg.select(pairs.alias("s")).select("s.*")
