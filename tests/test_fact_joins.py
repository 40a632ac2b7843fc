"""The order in which the clean fact joins its tables. All rows are made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from martlayer.plans import dwd, dws

DAY = "2026-10-31"


@pytest.fixture(scope="module")
def tables(spark):
    """Orders 1 (two lines), 2 (no line) and 3 (unknown user); products unknown, missing and listed twice."""
    orders = spark.sql(f"""
        SELECT CAST(o AS bigint) order_id, CAST(u AS bigint) user_id, CAST(0 AS decimal(10,2)) freight_amount,
               CAST(0 AS decimal(10,2)) discount_amount, 2 order_status, '1' payment_method, '{DAY} 09:00:00' payment_time,
               '' delivery_time, '' receive_time, '{DAY} 08:00:00' create_time, '{DAY}' dt
        FROM VALUES (1, 1), (2, 1), (3, 9), (4, NULL), (NULL, 1) AS t(o, u)""")
    lines = spark.sql(f"""
        SELECT CAST(o AS bigint) order_id, CAST(p AS bigint) product_id, CAST(2 AS decimal(10,2)) product_price,
               1 product_quantity, '{DAY}' dt
        FROM VALUES (1, 1), (1, 2), (3, 7), (3, NULL), (4, 1), (5, 1), (NULL, 1) AS t(o, p)""")
    users = spark.sql("""
        SELECT CAST(id AS bigint) user_id, name username, 1 gender, 30 age, '' phone, '' city, '' province,
               '' register_date, 'APP' register_channel, 1 user_level, 1 status
        FROM VALUES (1, 'Ann'), (2, 'Ben') AS t(id, name)""")
    products = spark.sql("""
        SELECT CAST(id AS bigint) product_id, name product_name, CAST(1 AS bigint) category_id, CAST(1 AS bigint) brand_id
        FROM VALUES (1, 'tea'), (2, 'cup'), (2, 'mug') AS t(id, name)""")
    categories = spark.sql("SELECT CAST(1 AS bigint) category_id, 'kitchen' category_name")
    brands = spark.sql("SELECT CAST(1 AS bigint) brand_id, 'own' brand_name")
    codes = spark.sql("SELECT 'payment_method' code_group, '1' code_value, 'card' code_label")
    return orders, lines, users, products, categories, brands, codes


@pytest.fixture
def without_broadcasts(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def names(fact):
    return Counter(map(tuple, fact.select("order_id", "username", "product_name", "brand_name").collect()))


def join_keys(fact):
    """Left keys of the joins, outermost first."""
    return re.findall(r"Join \w+, \((\w+)#", fact._jdf.queryExecution().optimizedPlan().toString())


EXPECTED = Counter([
    (1, "Ann", "tea", "own"), (1, "Ann", "cup", "own"), (1, "Ann", "mug", "own"), (2, "Ann", None, None),
    (3, None, None, None), (3, None, None, None), (4, None, "tea", "own"), (None, "Ann", None, None)])


def test_large_product_table_is_joined_before_the_users(tables, without_broadcasts):
    fact = dwd.clean_orders(*tables)
    assert names(fact) == EXPECTED
    keys = join_keys(fact)
    assert keys.index("user_id") < keys.index("l_product_id")


def test_small_product_table_is_joined_last(tables):
    fact = dwd.clean_orders(*tables)
    assert names(fact) == EXPECTED
    keys = join_keys(fact)
    assert keys.index("l_product_id") < keys.index("user_id")


def test_few_orders_meet_their_lines_before_the_products(tables, without_broadcasts):
    fact = dwd.clean_orders(*tables, few_orders=True)
    assert names(fact) == EXPECTED
    keys = join_keys(fact)
    assert keys.index("l_product_id") < keys.index("order_id")


def test_favourites_move_their_counts_once(spark):
    fact = spark.createDataFrame(
        [(1, "card", "own", "tea"), (1, "card", "other", None), (None, None, "own", "tea")],
        "user_id bigint, payment_method string, brand_name string, category_name string")
    favourites = dws.user_favourites(fact)
    assert {r.user_id: (r.payment_fav, r.brand_fav, r.category_fav) for r in favourites.collect()} == {
        1: (["card:1"], ["other:1", "own:1"], ["tea:1"]), None: ([], ["own:1"], ["tea:1"])}
    plan = dws.user_favourites(fact)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
