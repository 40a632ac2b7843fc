"""Products that are bought in the same orders, for recommendations and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.plans.dwd import valid_orders
from martlayer.plans.explore import latest_orders


def bought_together(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that share most valid orders with it, ties by lower id.

    ``share`` is the part of the product's orders that hold the partner, and ``lift`` how much
    more often that is than in all orders. An order counts once per pair, whatever its lines.
    Pairs are counted once, lower id first, and turned round when their counts are known.
    """
    baskets = checkpointed(
        lines.select("order_id", "product_id").where("product_id IS NOT NULL").distinct()
        .join(valid_orders(latest_orders(orders)).select("order_id"), "order_id", "left_semi"), "baskets")
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (baskets.withColumnRenamed("product_id", "low").join(baskets.withColumnRenamed("product_id", "high"), "order_id")
             .where("low < high").groupBy("low", "high").agg(F.count("*").alias("order_count")))
    sides = F.inline(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("partner_id"))
                               for a, b in (("low", "high"), ("high", "low"))]))
    order = Window.partitionBy("product_id").orderBy(F.desc("order_count"), "partner_id")
    best = pairs.select("order_count", sides).withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= k)
    share = F.col("order_count") / F.col("orders")
    everything = baskets.agg(F.count_distinct("order_id")).scalar()
    return (best.join(held, "product_id")
            .join(held.select(F.col("product_id").alias("partner_id"), F.col("orders").alias("partner_orders")), "partner_id")
            .select("product_id", "partner_rank", "partner_id", "order_count", share.alias("share"),
                    (share / (F.col("partner_orders") / everything)).alias("lift")))
