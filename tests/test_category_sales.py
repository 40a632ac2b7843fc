"""Sales per category on a small made-up tree, and what a task has to hold for them."""

from __future__ import annotations

import re
from decimal import Decimal

from martlayer.plans.category_sales import category_tree_sales


def test_order_counts_once_per_category_without_a_table_of_orders_by_category(spark):
    categories = spark.createDataFrame(
        [(1, "all", 1, 0), (2, "tea", 2, 1), (3, "cups", 2, 1), (4, "unsold", 2, 1)],
        "category_id int, category_name string, category_level tinyint, parent_id int")
    products = spark.createDataFrame([(10, 2), (11, 3), (12, None)], "product_id bigint, category_id int")
    orders = spark.createDataFrame(
        [(n, 2, "2026-10-30 08:00:00", "2026-10-30 09:00:00", "2026-10-30 09:00:00", "2026-10-30") for n in (1, 2)],
        "order_id bigint, order_status int, create_time string, payment_time string, update_time string, dt string")
    price = Decimal("2.50")
    lines = spark.createDataFrame(
        [(1, 1, 10, price, 2), (2, 1, 11, price, 1), (3, 1, 10, price, None), (4, 2, 10, price, 4),
         (5, 2, 12, price, 1), (6, 2, 99, price, 1), (7, 3, 10, price, 9), (4, 2, 10, price, 4)],
        "detail_id bigint, order_id bigint, product_id bigint, product_price decimal(10,2), product_quantity int")
    sales = category_tree_sales(orders, lines, products, categories)

    found = {r.category_id: (r.order_count, r.quantity, r.amount) for r in sales.collect()}
    assert found == {1: (2, 7, Decimal("17.50")), 2: (2, 6, Decimal("15.00")), 3: (1, 1, Decimal("2.50")),
                     4: (0, 0, Decimal("0.00")), None: (1, 2, Decimal("5.00"))}
    plan = sales._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert grouped and not [keys for keys in grouped if "order_id" in keys and "," in keys]
