"""Exploration and audit jobs over the raw tables and the clean fact.

Each function answers one question a data team asks of dirty source data:
repeated keys, blank fields, broken amount identities, time anomalies,
orphan keys on either side of the order/line relation, names with special
characters, the revenue inflation of summing at the wrong grain, and a
point inspection of one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlayer.functions import expressions as E
from martlayer.plans.dws import order_grain


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_value, row_count) for key values held by more than one row.

    ``tables`` maps a table name to (frame, key column). Counting is a partial
    aggregation per table, so a value repeated in a third of the rows costs
    one row per map task before the shuffle.
    """
    parts = []
    for name, (df, key) in tables.items():
        parts.append(df.where(F.col(key).isNotNull()).groupBy(key)
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .where(F.col("row_count") > 1)
                     .select(F.lit(name).alias("table_name"),
                             F.col(key).cast("bigint").alias("key_value"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blank_fields(users: DataFrame) -> DataFrame:
    """Users with '' city or province, or NULL level or status, with one flag per reason."""
    city = F.coalesce(F.col("city") == "", F.lit(False))
    province = F.coalesce(F.col("province") == "", F.lit(False))
    return (users.select(
        "user_id", city.alias("blank_city"), province.alias("blank_province"),
        F.col("user_level").isNull().alias("null_level"),
        F.col("status").isNull().alias("null_status"))
        .where("blank_city OR blank_province OR null_level OR null_status"))


def order_amount_identity(orders: DataFrame) -> DataFrame:
    """Order rows whose pay amount is not total − discount + freight (NULL terms skipped)."""
    expected = F.col("total_amount") - F.col("discount_amount") + F.col("freight_amount")
    return (orders.select("order_id", "dt", "total_amount", "discount_amount", "freight_amount",
                          "pay_amount", expected.cast("decimal(14,2)").alias("expected_pay"))
            .where(F.col("expected_pay") != F.col("pay_amount")))


def detail_amount_identity(lines: DataFrame) -> DataFrame:
    """Order lines whose total is not price × quantity; NULL quantities are skipped."""
    amount = (F.col("product_price") * F.col("product_quantity")).cast("decimal(21,2)")
    return (lines.select("detail_id", "dt", amount.alias("line_amount"), "total_amount")
            .where(F.col("line_amount") != F.col("total_amount")))


def time_anomaly(orders: DataFrame) -> DataFrame:
    """Orders whose (non-blank) payment time is before their creation time, as text."""
    return (orders.where((F.col("payment_time") < F.col("create_time"))
                         & (F.col("payment_time") != ""))
            .select("order_id", "dt", "create_time", "payment_time"))


def orders_without_detail(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order ids of the order table that no order line references."""
    return orders.select("order_id").subtract(lines.select("order_id"))


def detail_without_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order ids referenced by order lines but absent from the order table."""
    return lines.select("order_id").subtract(orders.select("order_id"))


def amount_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_id, header total) pairs not equal to (order_id, sum of its line totals).

    Both sides are cast to DECIMAL(22,2) so that equal amounts compare equal
    whatever their scale; the result keeps the header's DECIMAL(12,2).
    """
    header = orders.select("order_id", F.col("total_amount").cast("decimal(22,2)").alias("amt"))
    summed = (lines.groupBy("order_id").agg(F.sum("total_amount").cast("decimal(22,2)")
                                           .alias("amt")))
    return (header.subtract(summed)
            .select("order_id", F.col("amt").cast("decimal(12,2)").alias("total_amount")))


# Code points allowed in product names: the CJK unified ideographs U+4E00–U+9FA5,
# ASCII letters and digits. ASCII spaces are removed before the test.
SPECIAL_CHARACTER = "[^\\x{4E00}-\\x{9FA5}a-zA-Z0-9]"


def special_names(products: DataFrame) -> DataFrame:
    """Products whose name (ASCII spaces removed) has a character outside the allowed set."""
    stripped = F.replace(F.col("product_name"), F.lit(" "), F.lit(""))
    return (products.where(F.col("product_name").isNotNull()
                           & stripped.rlike(SPECIAL_CHARACTER))
            .select("product_id", "product_name"))


def fanout_audit(totals: DataFrame) -> DataFrame:
    """Line rows, orders, line-grain (inflated) and order-grain revenue, and their ratio.

    ``totals`` (``plans.dwd.order_totals``) says how many fact rows repeat an order's total:
    one for each line, or a single one without lines. No line is attached for this.
    """
    repeats = F.coalesce("line_rows", F.lit(1))
    lines = totals.agg(F.coalesce(F.sum(repeats), F.lit(0)).alias("detail_rows"),
                       F.sum(F.col("order_total_amount") * repeats).cast("decimal(30,2)").alias("inflated_amount"))
    orders = order_grain(totals).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_amount").cast("decimal(30,2)").alias("order_amount"))
    return lines.crossJoin(orders).select(
        "detail_rows", "orders", "inflated_amount", "order_amount",
        F.try_divide(F.col("inflated_amount").cast("double"),
                     F.nullif(F.col("order_amount"), F.lit(0)).cast("double")).alias("inflation"))


def order_lookup(orders: DataFrame, lines: DataFrame, order_id: int) -> DataFrame:
    """Every loaded version of one order with the sum and count of its lines (any day)."""
    versions = orders.where(F.col("order_id") == order_id).select(
        "order_id", "dt", "order_status", "total_amount", "pay_amount", "update_time")
    summed = (lines.where(F.col("order_id") == order_id)
              .agg(F.sum("total_amount").cast("decimal(22,2)").alias("line_total"),
                   F.count(F.lit(1)).alias("line_count")))
    return versions.crossJoin(summed)


def latest_orders(orders: DataFrame) -> DataFrame:
    """The newest loaded version of every order.

    Greatest update_time wins (text order is chronological), then the later
    load day. ``max_by`` over a struct is a partial aggregate, so an order
    loaded on many days is reduced map-side.
    """
    cols = orders.columns
    newest = orders.groupBy("order_id").agg(
        F.max_by(F.struct(*cols), F.struct("update_time", "dt")).alias("o"))
    return newest.select("o.*")


def payment_order_reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose pay amount disagrees with their successful payments, or one-sided.

    Order side: the latest version of each order in status 1-3. Payment side:
    successful payments summed per order, each pay_id once.
    """
    o = (latest_orders(orders).where(F.col("order_status").isin(1, 2, 3))
         .select("order_id", F.col("pay_amount").alias("order_pay_amount")))
    p = (payments.where(F.col("payment_status") == 1)
         .select("pay_id", "order_id", "pay_amount").distinct()
         .groupBy("order_id").agg(F.sum("pay_amount").cast("decimal(22,2)").alias("paid_amount")))
    j = o.join(p, "order_id", "full")
    return (j.where(~F.col("order_pay_amount").eqNullSafe(F.col("paid_amount"))
                    | F.col("order_pay_amount").isNull() | F.col("paid_amount").isNull())
            .select("order_id", "order_pay_amount", "paid_amount",
                    (F.col("paid_amount") - F.col("order_pay_amount")).cast("decimal(23,2)")
                    .alias("difference")))


def reconcile_counts(warehouse: dict[str, DataFrame], landing: DataFrame, dt: str) -> DataFrame:
    """Row counts of one load day per table, warehouse vs source extract, and equality.

    ``warehouse`` maps a source table name (order_info, ...) to its ODS table.
    Source counts are the landing lines of that table and day, dirty ones too.
    """
    spark = landing.sparkSession
    names = list(warehouse)
    wh = None
    for name, df in warehouse.items():
        part = df.where(F.col("dt") == dt).agg(F.count(F.lit(1)).alias("warehouse_count")) \
            .select(F.lit(name).alias("table_name"), "warehouse_count")
        wh = part if wh is None else wh.unionByName(part)
    src = (landing.where((F.col("dt") == dt) & F.col("source_table").isin(names))
           .groupBy(F.col("source_table").alias("table_name"))
           .agg(F.count(F.lit(1)).alias("source_count")))
    all_names = spark.createDataFrame([(n,) for n in names], "table_name string")
    return (all_names.join(wh, "table_name", "left").join(src, "table_name", "left")
            .select("table_name",
                    F.coalesce("warehouse_count", F.lit(0)).cast("bigint").alias("warehouse_count"),
                    F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"))
            .withColumn("same", F.col("warehouse_count") == F.col("source_count")))


def stream_differences(events: DataFrame, orders: DataFrame, first: str, last: str) -> DataFrame:
    """Orders created from ``first`` to ``last`` that only the event stream or only the order
    table knows, or whose amounts differ. A missing amount differs from any number."""
    created = (events.where((F.col("event_type") == "create") & F.to_date("event_time").between(first, last))
               .groupBy("order_id").agg(F.min_by(F.struct("amount"), F.struct("event_time", "event_id")).alias("e"))
               .select("order_id", F.lit(True).alias("streamed"), F.col("e.amount").alias("stream_amount")))
    stored = latest_orders(orders).where(E.text_date("create_time").between(first, last)).select(
        "order_id", F.lit(True).alias("stored"), F.col("total_amount").alias("warehouse_amount"))
    difference = (F.when(F.col("stored").isNull(), "not_in_warehouse").when(F.col("streamed").isNull(), "not_in_stream")
                  .when(~F.coalesce(F.col("stream_amount") == F.col("warehouse_amount"), F.lit(False)), "amount"))
    return (created.join(stored, "order_id", "full").withColumn("difference", difference)
            .where("difference IS NOT NULL").select("order_id", "difference", "stream_amount", "warehouse_amount"))
