"""Sales of every category of the category tree, each with those of the categories below it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.plans.dwd import valid_orders
from martlayer.plans.explore import latest_orders

FIGURES = {"order_count": "bigint", "quantity": "bigint", "amount": "decimal(24,2)"}


def category_ancestors(categories: DataFrame) -> DataFrame:
    """``category_id`` with each category at or above it, once, also if parents form a loop.

    One step per level of the tree; a step goes on only from the pairs it finds new.
    """
    parents = categories.select(F.col("category_id").alias("ancestor"), F.col("parent_id").alias("above"))
    known = categories.select("category_id", F.col("category_id").alias("ancestor"))
    pairs = new = checkpointed(known, "ancestors")
    ids = known.select("ancestor")
    while not new.isEmpty():
        found = (new.join(parents, "ancestor").select("category_id", F.col("above").alias("ancestor"))
                 .join(ids, "ancestor", "left_semi").join(pairs, ["category_id", "ancestor"], "left_anti"))
        new = checkpointed(found.select("category_id", "ancestor"), "ancestors")
        pairs = pairs.unionByName(new)
    return pairs


def category_tree_sales(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Orders, quantity and amount per category, from the latest version of each valid order.

    Categories without sales have zeros. Lines whose product or category is unknown are
    counted in one more row without a category. Copies of a line count once. Every line carries
    the categories at or above its own. The first line of an order also counts the order, once for
    each category that any of its lines carries, so a task holds the lines of one order at a time
    and no table of orders by category.
    """
    above = category_ancestors(categories).groupBy("category_id").agg(F.collect_list("ancestor").alias("path"))
    no_category = F.array(F.lit(None).cast(categories.schema["category_id"].dataType))
    sold = (lines.dropDuplicates(["detail_id"]).select("order_id", "product_id", "product_price", "product_quantity")
            .join(valid_orders(latest_orders(orders)).select("order_id"), "order_id", "left_semi")
            .join(products.select("product_id", "category_id").join(above, "category_id", "left"), "product_id", "left")
            .select("order_id", F.coalesce("path", no_category).alias("path"),
                    F.col("product_quantity").cast("bigint").alias("quantity"),
                    (F.col("product_price") * F.col("product_quantity")).alias("amount"),
                    F.monotonically_increasing_id().alias("line")))
    order = Window.partitionBy("order_id")
    counted = sold.select("path", "quantity", "amount", F.when(
        F.col("line") == F.min("line").over(order),
        F.array_distinct(F.flatten(F.collect_set("path").over(order)))).alias("order_path"))

    def figures_of(path: str, orders: int, quantity: Column, amount: Column) -> Column:
        return F.transform(F.coalesce(path, F.array()), lambda c: F.struct(
            c.alias("ancestor"), F.lit(orders).alias("orders"), quantity.alias("quantity"), amount.alias("amount")))

    nothing = [F.lit(None).cast(counted.schema[c].dataType) for c in ("quantity", "amount")]
    totals = (counted.select(F.inline(F.concat(figures_of("path", 0, F.col("quantity"), F.col("amount")),
                                               figures_of("order_path", 1, *nothing))))
              .groupBy("ancestor").agg(F.sum("orders").alias("order_count"), F.sum("quantity").alias("quantity"),
                                       F.sum("amount").alias("amount")))
    names = categories.select("category_id", "category_name", "category_level")
    figures = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()]
    known = names.join(totals, F.col("category_id") == F.col("ancestor"), "left").select(*names.columns, *figures)
    unknown = totals.where("ancestor IS NULL").select(
        *[F.lit(None).cast(names.schema[c].dataType).alias(c) for c in names.columns], *figures)
    return known.unionByName(unknown)
