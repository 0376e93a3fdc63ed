"""What customers do with products: buy them together, and buy what they have viewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import fulfilled, zero_if_null
from shopflow.operators.reports import fulfilled_lines

#: Products of one order that a task pairs with all others of it.
PRODUCTS_PER_PART = 500


def product_pairs(baskets: DataFrame, products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Per pair of products (``a`` < ``b``): the number of orders that contain both.

    ``baskets`` has each product of an order once. A large order is cut into parts, and each part
    meets all of the order's products in a group of its own, so that tasks share its pairs.
    """
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / products_per_part).cast("int").alias("_parts"))
    sized = baskets.join(parts, "order_id")
    one = sized.select("order_id", F.pmod(F.xxhash64("product_id"), "_parts").cast("int").alias("_part"), F.col("product_id").alias("a"))
    every = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("product_id").alias("b"))
    return one.join(every, ["order_id", "_part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """For every product the ``limit`` products found in most fulfilled orders with it."""
    lines = fulfilled_lines(order_lines, shop_orders).join(products.select("product_id"), "product_id", "left_semi")
    pairs = product_pairs(lines.select("order_id", "product_id").distinct())
    mirrored = pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a"), "orders"))
    most = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    ranked = mirrored.toDF("product_id", "companion_id", "orders").withColumn("rank", F.row_number().over(most))
    return ranked.where(F.col("rank") <= limit)


def view_conversion(products: DataFrame, product_views: DataFrame, order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per product: signed-in viewers, and those who bought it at or after their first view.

    A purchase follows the first view exactly if the last purchase does, so one row per customer
    and product is enough from either side.
    """
    first_views = product_views.where("user_id IS NOT NULL").groupBy("product_id", "user_id").agg(F.min("viewed_at").alias("_viewed"))
    orders = shop_orders.where(fulfilled() & F.col("user_id").isNotNull()).select("order_id", "user_id", "order_date")
    bought = order_lines.select("order_id", "product_id").join(orders, "order_id")
    last_purchases = bought.groupBy("product_id", "user_id").agg(F.max("order_date").alias("_bought"))
    per_product = (
        first_views.join(last_purchases, ["product_id", "user_id"], "left")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("_bought") >= F.col("_viewed")).alias("buyers"))
    )
    counts = [zero_if_null(F.col(c), "long").alias(c) for c in ("viewers", "buyers")]
    return products.select("product_id").join(per_product, "product_id", "left").select("product_id", *counts, (F.col("buyers") / F.col("viewers")).alias("conversion"))
