"""User service layer: order grain, day snapshots, preferences, value segments, wide table.

Favourites, profiles and the wide table read the clean fact (``plans.dwd``), whose
grain is order × product. Functions that need only the order grain also take
``plans.dwd.order_totals``, which has no line attached. Amount columns of the fact repeat the order's totals on every
line, so every order-level measure is taken on the *order grain*: the distinct
(user, order, create time, payment time, order total, order payable) rows.
Summing the fact's order totals directly inflates revenue by the number of
lines per order (see ``plans.explore.fanout_audit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlayer.functions import expressions as E
from martlayer.operators.materialize import checkpointed
from martlayer.operators.quantiles import VALUE_TYPE, approx_medians, lower_medians, named_medians

GRAIN_COLUMNS = ["user_id", "order_id", "create_time", "payment_time",
                 "order_total_amount", "order_pay_amount"]
MONEY = "decimal(20,2)"
BLOCK_DAYS = 8  # so many days of snapshots are written by the same tasks

SNAPSHOT_COLUMNS = ["user_id", "day_order_count", "day_order_amount", "day_pay_count",
                    "day_pay_amount", "total_order_count", "total_order_amount",
                    "total_pay_amount", "dt"]

# Value segments and their operation strategies, keyed by
# (recent: r <= R, frequent: f >= F, valuable: m >= M); a NULL among r, f, m
# gives the "other" pair. Labels are the warehouse's published ones.
SEGMENTS = [
    ((True, True, True), "重要价值客户", "重点维护，VIP 服务"),
    ((True, False, True), "重要发展客户", "提升消费频次"),
    ((False, True, True), "重要保持客户", "唤回，防止流失"),
    ((False, False, True), "重要挽留客户", "强唤回，优惠刺激"),
    ((True, True, False), "一般价值客户", "提升客单价"),
    ((True, False, False), "一般发展客户", "培养消费习惯"),
    ((False, True, False), "一般保持客户", "提升客单价 + 唤回"),
    ((False, False, False), "一般挽留客户", "低成本触达或放弃"),
]
OTHER_SEGMENT = "其他"
OTHER_STRATEGY = "其他"


def shift_day(day: str, days: int) -> str:
    """'yyyy-MM-dd' shifted by ``days`` (plain Python date arithmetic on a parameter)."""
    import datetime as _dt
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=days)).isoformat()


def order_grain(fact: DataFrame, up_to_dt: str | None = None) -> DataFrame:
    """Distinct order-level rows of the fact, optionally only load days <= ``up_to_dt``."""
    if up_to_dt is not None:
        fact = fact.where(F.col("dt") <= up_to_dt)
    return fact.select(*GRAIN_COLUMNS).distinct()


def user_orders(rows: DataFrame) -> DataFrame:
    """One row per user and order, however many lines and load days the order has.

    Times are the least of the order's rows, compared as text. Totals are taken once;
    where load days disagree, the greatest counts.
    """
    return rows.groupBy("user_id", "order_id").agg(
        F.min("create_time").alias("create_time"), F.min("payment_time").alias("payment_time"),
        F.max("order_total_amount").alias("order_total_amount"),
        F.max("order_pay_amount").alias("order_pay_amount"))


def _day_sum(flag, amount) -> F.Column:
    return F.coalesce(F.sum(F.when(flag, amount)), F.lit(0)).cast(MONEY)


def user_day_snapshot(fact: DataFrame, day: str) -> DataFrame:
    """Per-user counters for business day ``day`` and to-date totals (load days <= day)."""
    g = order_grain(fact, day)
    created = F.col("create_time").startswith(day)
    paid = F.col("payment_time").startswith(day)
    return (g.groupBy("user_id").agg(
        F.count(F.when(created, 1)).alias("day_order_count"),
        _day_sum(created, F.col("order_total_amount")).alias("day_order_amount"),
        F.count(F.when(paid, 1)).alias("day_pay_count"),
        _day_sum(paid, F.col("order_pay_amount")).alias("day_pay_amount"),
        F.count(F.lit(1)).alias("total_order_count"),
        F.sum("order_total_amount").cast(MONEY).alias("total_order_amount"),
        F.sum("order_pay_amount").cast(MONEY).alias("total_pay_amount"),
    ).withColumn("dt", F.lit(day)))


def loaded_grain(rows: DataFrame) -> DataFrame:
    """Order grain with the load day from which each row is there; none is replaced later."""
    return (rows.groupBy(*GRAIN_COLUMNS).agg(F.min("dt").alias("seen_from"))
            .withColumn("seen_until", F.lit(None).cast("string")))


def user_day_states(grain: DataFrame, start: str, end: str, clustered: bool = False) -> DataFrame:
    """Snapshot rows for every day from ``start`` to ``end`` in one pass over the order grain.

    An order-grain row belongs to the snapshots of the days from ``seen_from`` until
    before ``seen_until``. Each grain row therefore contributes (a) to the
    running totals from the first of these days (or ``start``) on, and the opposite
    when it ends, (b) to the day counters of its creation day and of its payment
    day when it is there then. Contributions are pre-aggregated to (user, day), a
    running sum per user carries totals forward, and each aggregated row is
    expanded over the days until the user's next contribution, so the dense
    user × day result is produced without a join and without scanning the
    fact once per day. Besides the snapshot columns it carries
    ``first_create_time`` and ``last_create_time`` (least and greatest create time so far).

    With ``clustered``, rows of the same days come together, ready to be written by day. The
    aggregated rows move for that, once per block of days, before they are expanded.
    """
    since, until = F.col("seen_from"), F.col("seen_until")
    grain = grain.where((since <= end) & (until.isNull() | (until > start)))
    cday = E.text_day("create_time")
    pday = E.text_day("payment_time")
    zero = F.lit(0).cast("bigint")
    null_money = F.lit(None).cast("decimal(16,2)")
    null_text = F.lit(None).cast("string")

    def part(day, n, tot, pay, dn, damt, pn, pamt, ct):
        return F.struct(day.alias("day"), n.alias("n"), tot.alias("tot"), pay.alias("pay"),
                        dn.alias("dn"), damt.alias("damt"), pn.alias("pn"), pamt.alias("pamt"),
                        ct.alias("ct"))

    def there(day):
        return day.between(start, end) & (day >= since) & (until.isNull() | (day < until))

    one = F.lit(1).cast("bigint")
    parts = F.array(
        part(F.greatest(since, F.lit(start)), one, F.col("order_total_amount"),
             F.col("order_pay_amount"), zero, null_money, zero, null_money, F.col("create_time")),
        F.when(until <= end, part(until, -one, -F.col("order_total_amount"),
                                  -F.col("order_pay_amount"), zero, null_money, zero, null_money,
                                  null_text)),
        F.when(there(cday),
               part(cday, zero, null_money, null_money, one, F.col("order_total_amount"),
                    zero, null_money, null_text)),
        F.when(there(pday),
               part(pday, zero, null_money, null_money, zero, null_money, one,
                    F.col("order_pay_amount"), null_text)),
    )
    contrib = (grain.select("user_id", F.explode(parts).alias("p"))
               .where(F.col("p").isNotNull()).select("user_id", "p.*"))
    per_day = contrib.groupBy("user_id", "day").agg(
        F.sum("n").alias("n"), F.sum("tot").alias("tot"), F.sum("pay").alias("pay"),
        F.sum("dn").alias("dn"), F.sum("damt").alias("damt"),
        F.sum("pn").alias("pn"), F.sum("pamt").alias("pamt"),
        F.min("ct").alias("first_ct"), F.max("ct").alias("last_ct"))

    w = Window.partitionBy("user_id").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    end_next = F.date_add(F.to_date(F.lit(end)), 1)
    states = per_day.select(
        "user_id", "day", "dn", "damt", "pn", "pamt",
        F.sum("n").over(running).alias("total_order_count"),
        F.sum("tot").over(running).alias("total_order_amount"),
        F.sum("pay").over(running).alias("total_pay_amount"),
        F.min("first_ct").over(running).alias("first_create_time"),
        F.max("last_ct").over(running).alias("last_create_time"),
        F.coalesce(F.to_date(F.lead("day").over(w)), end_next).alias("next_day"),
    )
    first_day, last_day = F.to_date("day"), F.date_sub("next_day", 1)
    if clustered:
        def block(day):
            return F.floor(F.datediff(day, F.lit(start)) / BLOCK_DAYS).cast("int")

        blocks = F.explode(F.sequence(block(first_day), block(last_day)))
        states = states.select("*", blocks.alias("block")).hint("rebalance", "block")
        block_start = F.date_add(F.lit(start).cast("date"), F.col("block") * BLOCK_DAYS)
        first_day = F.greatest(first_day, block_start)
        last_day = F.least(last_day, F.date_add(block_start, BLOCK_DAYS - 1))
    expanded = states.select("*", F.explode(F.sequence(first_day, last_day)).alias("d"))
    own_day = F.col("d") == F.to_date("day")
    return expanded.select(
        "user_id",
        F.when(own_day, F.col("dn")).otherwise(0).cast("bigint").alias("day_order_count"),
        F.when(own_day, F.coalesce("damt", F.lit(0))).otherwise(0).cast(MONEY)
        .alias("day_order_amount"),
        F.when(own_day, F.col("pn")).otherwise(0).cast("bigint").alias("day_pay_count"),
        F.when(own_day, F.coalesce("pamt", F.lit(0))).otherwise(0).cast(MONEY)
        .alias("day_pay_amount"),
        F.col("total_order_count").cast("bigint").alias("total_order_count"),
        F.col("total_order_amount").cast(MONEY).alias("total_order_amount"),
        F.col("total_pay_amount").cast(MONEY).alias("total_pay_amount"),
        F.date_format("d", "yyyy-MM-dd").alias("dt"),
        "first_create_time", "last_create_time",
    )


def snapshot_backfill(rows: DataFrame, start: str, end: str, clustered: bool = False) -> DataFrame:
    """The user day snapshot of every day from ``start`` to ``end`` (inclusive).

    With ``clustered``, it can be written by day without another shuffle.
    """
    return user_day_states(loaded_grain(rows), start, end, clustered).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- preferences

_ATTRIBUTES = [("payment", "payment_method"), ("brand", "brand_name"), ("category", "category_name")]


def _attribute_counts(fact: DataFrame, drop_blank: bool) -> DataFrame:
    """Rows per (user, attribute, value) over the fact's line rows, repeats counted."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attr"), F.col(c).alias("value")) for a, c in _ATTRIBUTES
    ])).alias("kv")
    long = fact.select("user_id", pairs).select("user_id", "kv.attr", "kv.value")
    if drop_blank:
        long = long.where(E.is_filled("value"))
    return long.groupBy("user_id", "attr", "value").agg(F.count(F.lit(1)).alias("cnt"))


def user_favourites(fact: DataFrame) -> DataFrame:
    """Most used payment method, brand and category per user, all ties kept.

    Tags are ``value + ':1'`` for every value with the user's highest count;
    a NULL value counts as a value but gives no tag. Arrays are sorted by code
    point and may be empty.
    """
    # Moved by user once, the counts are in place for both steps below.
    counts = _attribute_counts(fact, drop_blank=False).repartition("user_id")
    top = (counts.withColumn("best", F.max("cnt").over(Window.partitionBy("user_id", "attr")))
           .where(F.col("cnt") == F.col("best")))
    tag = F.concat(F.col("value"), F.lit(":1"))
    return top.groupBy("user_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("attr") == a, tag))).alias(f"{a}_fav")
        for a, _ in _ATTRIBUTES
    ])


def user_top3_favourites(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most used non-blank values per user and attribute, ties cut by value.

    Values are ordered by count descending, then by value ascending (code
    point order); an attribute with no kept value is NULL.
    """
    counts = _attribute_counts(fact, drop_blank=True)
    w = Window.partitionBy("user_id", "attr").orderBy(F.col("cnt").desc(), F.col("value"))
    top = counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    picked = top.groupBy("user_id").agg(
        F.collect_list(F.struct("attr", "rn", "value")).alias("items"))

    def values_of(attr):
        chosen = F.array_sort(F.filter("items", lambda x: x["attr"] == attr))
        vals = F.transform(chosen, lambda x: x["value"])
        return F.when(F.size(vals) > 0, vals)

    return picked.select("user_id", *[values_of(a).alias(f"{a}_top3") for a, _ in _ATTRIBUTES])


# ---------------------------------------------------------------- value segments

def user_order_metrics(fact: DataFrame, as_of: str) -> DataFrame:
    """Per-user lifecycle, totals and yesterday's counters over the whole order grain.

    Yesterday is ``as_of`` − 1 day. Also carries the recency/frequency/monetary
    base: r = days from the last order day to ``as_of``, f = order-grain rows,
    m = payable total.
    """
    yesterday = shift_day(as_of, -1)
    g = order_grain(fact)
    created = F.col("create_time").startswith(yesterday)
    paid = F.col("payment_time").startswith(yesterday)
    m = g.groupBy("user_id").agg(
        E.text_date(F.min("create_time")).alias("first_order_date"),
        E.text_date(F.max("create_time")).alias("last_order_date"),
        E.text_date(F.min("payment_time")).alias("first_pay_date"),
        E.text_date(F.max("payment_time")).alias("last_pay_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total_amount").cast(MONEY).alias("total_order_amount"),
        F.count(F.when(E.is_filled("payment_time"), 1)).alias("pay_order_count"),
        F.sum("order_pay_amount").cast(MONEY).alias("total_pay_amount"),
        F.count(F.when(created, 1)).alias("is_current_order_ct"),
        _day_sum(created, F.col("order_total_amount")).alias("is_current_order_amout"),
        F.count(F.when(paid, 1)).alias("is_current_pay_ct"),
        _day_sum(paid, F.col("order_pay_amount")).alias("is_current_pay_amout"),
    )
    return m.select(
        "*",
        E.decimal_ratio("is_current_order_amout", F.nullif("is_current_order_ct", F.lit(0)), 2)
        .alias("is_current_avg_price"),
        F.datediff(F.to_date(F.lit(as_of)), F.col("last_order_date")).cast("int").alias("r"),
        F.col("order_count").cast("bigint").alias("f"),
        F.col("total_pay_amount").alias("m"),
    )


def rfm_thresholds(base: DataFrame, exact: bool = True) -> DataFrame:
    """One row (R, F, M): medians of r, f, m over users, truncated to integers.

    ``exact`` gives lower medians; otherwise ``percentile_approx`` values.
    """
    med = lower_medians(base, ["r", "f", "m"]) if exact else approx_medians(base, ["r", "f", "m"])
    return med.select(*[F.col(c).cast("bigint").alias(f"med_{c}") for c in ["r", "f", "m"]])


def segment_columns(recent, frequent, valuable):
    """(segment, strategy) columns from three boolean columns (NULL → other)."""
    seg = strat = None
    for (rr, ff, mm), s_label, t_label in SEGMENTS:
        cond = ((recent if rr else ~recent) & (frequent if ff else ~frequent)
                & (valuable if mm else ~valuable))
        seg = F.when(cond, F.lit(s_label)) if seg is None else seg.when(cond, F.lit(s_label))
        strat = F.when(cond, F.lit(t_label)) if strat is None else strat.when(cond, F.lit(t_label))
    return seg.otherwise(F.lit(OTHER_SEGMENT)), strat.otherwise(F.lit(OTHER_STRATEGY))


def _segmented(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Value segment and strategy of rows that carry r, f, m and their medians."""
    seg, strat = segment_columns(F.col("r") <= F.col("med_r"), F.col("f") >= F.col("med_f"),
                                 F.col("m") >= F.col("med_m"))
    return rows.select(*keys, F.col("r").cast("int").alias("r"), F.col("f").cast("bigint").alias("f"),
                       F.col("m").cast(MONEY).alias("m"), seg.alias("user_segment"),
                       strat.alias("user_operation_strategy"))


def rfm_segments(base: DataFrame) -> DataFrame:
    """Assign each user's value segment and strategy from r, f, m and the medians.

    The thresholds are a single row, joined to every user by broadcast.
    """
    return _segmented(base.crossJoin(F.broadcast(rfm_thresholds(base))), ["user_id"])


def segment_history(versions: DataFrame, first_as_of: str, last_as_of: str) -> DataFrame:
    """Value segment of every user on each run day of a range, days on their own.

    Each day sees the loads before it, and its thresholds are the medians of the users
    known by then. ``versions`` comes from ``dwd.order_versions``.
    """
    states = user_day_states(versions, shift_day(first_as_of, -1), shift_day(last_as_of, -1))
    day = F.date_add(F.to_date("dt"), 1)
    base = checkpointed(states.select(
        F.date_format(day, "yyyy-MM-dd").alias("stat_date"), "user_id",
        F.datediff(day, E.text_date("last_create_time")).alias("r"),
        F.col("total_order_count").alias("f"), F.col("total_pay_amount").alias("m")), "segment-history")
    values = base.select(F.inline(F.array(*[
        F.struct(F.concat_ws(":", F.lit(c), "stat_date").alias("name"), F.col(c).cast(VALUE_TYPE).alias("value"))
        for c in ("r", "f", "m")]))).where("value IS NOT NULL")
    medians = named_medians(values).select(
        F.substring("name", 1, 1).alias("measure"), F.substring("name", 3, 10).alias("stat_date"), "median")
    thresholds = medians.groupBy("stat_date").agg(*[
        F.max(F.when(F.col("measure") == c, F.col("median"))).cast("bigint").alias(f"med_{c}")
        for c in ("r", "f", "m")])
    return _segmented(base.join(thresholds, "stat_date", "left"), ["stat_date", "user_id"])


# ---------------------------------------------------------------- wide table

PROFILE_COLUMNS = ["username", "gender", "age", "phone", "city", "province", "register_date",
                   "register_channel", "user_level", "status"]

WIDE_COLUMNS = (["user_id"] + PROFILE_COLUMNS + [
    "first_order_date", "last_order_date", "first_pay_date", "last_pay_date", "order_count",
    "total_order_amount", "pay_order_count", "total_pay_amount", "is_current_order_ct",
    "is_current_order_amout", "is_current_pay_ct", "is_current_pay_amout",
    "is_current_avg_price", "brand_fav", "category_fav", "payment_fav", "r", "f",
    "user_segment", "user_operation_strategy"])


def user_profiles(fact: DataFrame) -> DataFrame:
    """Each user's profile from its fact row with the greatest load day; masked-out phones blank."""
    latest = fact.groupBy("user_id").agg(
        F.max_by(F.struct(*PROFILE_COLUMNS), F.col("dt")).alias("p"))
    return latest.select("user_id", "p.*").withColumn(
        "phone", F.when(F.col("phone") == E.PHONE_MASK, F.lit("")).otherwise(F.col("phone")))


def user_topic_wide(fact: DataFrame, as_of: str, metrics: DataFrame | None = None) -> DataFrame:
    """One row per ordering user: profile, lifecycle, yesterday, preferences, segment.

    ``metrics`` may pass a materialised ``user_order_metrics`` frame, which is
    read by both the segment step (three median passes) and the final join.
    """
    if metrics is None:
        metrics = user_order_metrics(fact, as_of)
    seg = rfm_segments(metrics.select("user_id", "r", "f", "m")).select(
        "user_id", "user_segment", "user_operation_strategy")
    wide = (user_profiles(fact)
            .join(metrics, "user_id", "left")
            .join(user_favourites(fact), "user_id", "left")
            .join(seg, "user_id", "left"))
    return wide.select(*WIDE_COLUMNS)
