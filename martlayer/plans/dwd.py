"""Clean fact layer: one row per (valid paid order, order line).

The fact joins each order of a load day that is paid (status 1-3) and paid
after it was created with every order line carrying its id (lines of any load
day), then with the user, the product and, through the product, the category
and the brand. User attributes are decoded to labels, phones are masked,
codes are looked up in the code table, and each row carries its order's
product total and payable amount.

Plan notes
* Orders are the driving side; the load-day filter prunes the partitioned
  order scan. Lines join by order id with a shuffle (both sides grow).
* The order total is a partial aggregate of the lines by order id, joined to the
  orders (``order_totals``). That frame is stored once; jobs that need only
  order-level figures read it without attaching a single line.
* Lines attach with an inner join, which adaptive skew handling can split on
  either side; orders without lines are added back with NULL line columns
  (an outer join could not split its null-supplying line side).
* A product table too large for a broadcast is joined to the lines first, while these
  are short, and users last: no row moves by product with the wide user attributes,
  and the rows of a user end up together. A small one is joined last, without a
  shuffle, as are the names of a few days' lines.
* Joins carry no hints; adaptive execution broadcasts a side when its measured
  size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlayer.functions import expressions as E
from martlayer.operators.materialize import checkpointed

FACT_COLUMNS = [
    "user_id", "username", "gender", "age", "phone", "city", "province", "register_date",
    "register_channel", "user_level", "status", "order_id", "freight_amount",
    "discount_amount", "create_time", "payment_time", "payment_method", "order_status",
    "delivery_time", "receive_time", "order_product_amount", "order_total_amount",
    "order_pay_amount", "product_name", "category_name", "brand_name", "dt",
]

ORDER_COLUMNS = [
    "order_id", "user_id", "freight_amount", "discount_amount", "order_status", "payment_method",
    "payment_time", "delivery_time", "receive_time", "create_time", "dt"]

AMOUNT = "decimal(16,2)"
NAMES_BYTES = 128  # about what a product with its names takes in memory


def code_labels(codes: DataFrame, group: str, prefix: str) -> DataFrame:
    """(value, label) pairs of one code group, ready to join on the value text."""
    return (codes.where(F.col("code_group") == group)
            .select(F.col("code_value").alias(f"{prefix}_code"),
                    F.col("code_label").alias(f"{prefix}_label")))


def valid_orders(orders: DataFrame, dt: str | None = None) -> DataFrame:
    """Orders that count as paid: status 1-3 and payment time after creation time.

    Times compare as text, which is chronological for 'yyyy-MM-dd HH:mm:ss';
    NULL or '' payment times fail.
    """
    if dt is not None:
        orders = orders.where(F.col("dt") == dt)
    return orders.where(F.col("order_status").between(1, 3)
                        & (F.col("payment_time") > F.col("create_time")))


def clean_users(users: DataFrame, codes: DataFrame) -> DataFrame:
    """User attributes decoded to the labels the fact table carries."""
    levels = code_labels(codes, "user_level", "level")
    return (users
            .join(levels, users.user_level.cast("string") == levels.level_code, "left")
            .select(
                F.col("user_id").alias("u_user_id"),
                "username",
                E.decode_gender("gender").alias("gender"),
                "age",
                E.mask_phone("phone").alias("phone"),
                E.blank_default("city", E.BLANK_CITY).alias("city"),
                E.blank_default("province", E.BLANK_PROVINCE).alias("province"),
                "register_date",
                E.decode_channel("register_channel").alias("register_channel"),
                F.col("level_label").alias("user_level"),
                E.decode_status("status").alias("status"),
            ))


def product_names(products: DataFrame, categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Product name with its category and brand names (snowflake second hop)."""
    cats = categories.select(F.col("category_id").alias("c_category_id"), "category_name")
    brs = brands.select(F.col("brand_id").alias("b_brand_id"), "brand_name")
    return (products.select(F.col("product_id").alias("p_product_id"), "product_name",
                            "category_id", "brand_id")
            .join(cats, F.col("category_id") == F.col("c_category_id"), "left")
            .join(brs, F.col("brand_id") == F.col("b_brand_id"), "left")
            .select("p_product_id", "product_name", "category_name", "brand_name"))


def fits_broadcast(products: DataFrame) -> bool:
    """Whether Spark may send the product names to every task instead of shuffling them."""
    limit = products.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return products.count() * NAMES_BYTES <= limit


def line_amounts(lines: DataFrame) -> DataFrame:
    """Order lines with their amount (price × quantity) and load day, ready to join."""
    return lines.select(
        F.col("order_id").alias("l_order_id"), F.col("product_id").alias("l_product_id"),
        (F.col("product_price") * F.col("product_quantity")).cast(AMOUNT)
        .alias("order_product_amount"), F.col("dt").alias("l_dt"))


def order_amounts(line_sum: Column) -> list[Column]:
    """Product total and payable amount of an order from the sum of its lines."""
    total = line_sum.cast(AMOUNT)
    payable = total - F.col("discount_amount") + F.col("freight_amount")
    return [total.alias("order_total_amount"), payable.cast(AMOUNT).alias("order_pay_amount")]


def order_totals(orders: DataFrame, lines: DataFrame, dt: str | None = None) -> DataFrame:
    """Valid orders with their totals, one row per order row; no line is attached.

    Every copy of an (order, load day) row meets every line, so its total is the
    line sum times the number of copies. Orders without lines have NULL totals.
    """
    sums = line_amounts(lines).groupBy("l_order_id").agg(
        F.sum("order_product_amount").alias("line_sum"), F.count(F.lit(1)).alias("line_rows"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("order_id", "dt"))
    return (valid_orders(orders, dt).select(*ORDER_COLUMNS)
            .join(sums, F.col("order_id") == F.col("l_order_id"), "left")
            .withColumn("copies", copies)
            .select(*ORDER_COLUMNS, F.col("line_rows").isNotNull().alias("has_lines"), "line_rows",
                    *order_amounts(F.col("line_sum") * F.col("copies"))))


def order_versions(orders: DataFrame, lines: DataFrame, lines_ahead: int = 0) -> DataFrame:
    """Order-level rows as they stood after each load day.

    A row holds from load day ``seen_from`` until the day before ``seen_until`` (NULL:
    to the end). After load day D it counts orders loaded by D and lines loaded by
    D + ``lines_ahead`` days. An order has a new version only on days that load a row
    or a line of it, so the result grows with the loads, not with the days of a range.
    """
    line_day = F.date_format(F.date_sub(F.to_date("l_dt"), lines_ahead), "yyyy-MM-dd")
    copies = F.count(F.lit(1)).over(Window.partitionBy("order_id", "dt"))
    rows = valid_orders(orders).select(
        "order_id", "user_id", "create_time", "payment_time", "freight_amount", "discount_amount",
        "dt", copies.alias("copies")).distinct()
    loads = (rows.select("order_id", F.col("dt").alias("seen_from"),
                         F.lit(None).cast(AMOUNT).alias("amount"))
             .unionByName(line_amounts(lines).select(
                 F.col("l_order_id").alias("order_id"), line_day.alias("seen_from"),
                 F.col("order_product_amount").alias("amount")))
             .groupBy("order_id", "seen_from").agg(F.sum("amount").alias("amount")))
    by_day = Window.partitionBy("order_id").orderBy("seen_from")
    so_far = F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    states = loads.select("order_id", "seen_from", so_far.cast("decimal(26,2)").alias("line_sum"),
                          F.lead("seen_from").over(by_day).alias("seen_until"))
    return (rows.join(states, "order_id").where(F.col("dt") <= F.col("seen_from"))
            .select("user_id", "order_id", "create_time", "payment_time",
                    *order_amounts(F.col("line_sum") * F.col("copies")), "seen_from", "seen_until")
            .distinct())


def clean_orders(orders: DataFrame, lines: DataFrame, users: DataFrame, products: DataFrame,
                 categories: DataFrame, brands: DataFrame, codes: DataFrame,
                 dt: str | None = None, few_orders: bool = False) -> DataFrame:
    """The clean order × product fact for load day ``dt`` (every load day when None).

    ``few_orders`` tells that ``orders`` are those of some days only, as are those of one ``dt``:
    most lines then belong to none of them.
    """
    def with_names(rows: DataFrame) -> DataFrame:
        return rows.join(product_names(products, categories, brands),
                         F.col("l_product_id") == F.col("p_product_id"), "left").drop("p_product_id")

    names_first = not (few_orders or dt is not None or fits_broadcast(products))
    o = checkpointed(order_totals(orders, lines, dt), "order-totals")
    attached = line_amounts(lines).drop("l_dt")
    if names_first:
        attached = with_names(attached)
    # Lines attach by an inner join of two plain shuffles, so adaptive execution can
    # split a hot order; orders without lines keep one row with NULL line columns.
    with_lines = o.where("has_lines").join(attached, F.col("order_id") == F.col("l_order_id"))
    fact = (with_lines.unionByName(o.where("NOT has_lines"), allowMissingColumns=True)
            .join(clean_users(users, codes), F.col("user_id") == F.col("u_user_id"), "left"))
    if not names_first:
        fact = with_names(fact)
    fact = (fact.join(code_labels(codes, "payment_method", "pay"),
                      F.col("payment_method") == F.col("pay_code"), "left")
            .join(code_labels(codes, "order_status", "ostatus"),
                  F.col("order_status").cast("string") == F.col("ostatus_code"), "left"))
    renamed = {"payment_method": F.col("pay_label"), "order_status": F.col("ostatus_label"),
               "freight_amount": F.col("freight_amount").cast(AMOUNT),
               "discount_amount": F.col("discount_amount").cast(AMOUNT)}
    return fact.select(*[renamed.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])
