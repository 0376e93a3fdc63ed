"""What single customers do over time: visits, searches that lead to orders, and what to offer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import fulfilled, text_key
from shopflow.functions.timeline import with_latest
from shopflow.operators.shopping import bought_together


def customer_visits(product_views: DataFrame, search_logs: DataFrame, shop_orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Views, searches and orders of each customer, grouped into visits.

    A visit ends when more than ``gap_minutes`` pass without an activity. Repeated deliveries of a
    view count once, and activities without a customer are left out.
    """
    known = F.col("user_id").isNotNull()
    views = product_views.where(known).dropDuplicates(["view_id"]).select("user_id", F.col("viewed_at").alias("at"), F.lit("view").alias("kind"), F.col("view_id").alias("id"), "product_id")
    searches = search_logs.where(known).select("user_id", F.col("searched_at").alias("at"), F.lit("search").alias("kind"), F.col("search_id").alias("id"))
    orders = shop_orders.where(known).select("user_id", F.col("order_date").alias("at"), F.lit("order").alias("kind"), F.col("order_id").alias("id"))
    activities = views.unionByName(searches, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    order = ("at", "kind", "id")
    followed = with_latest(activities, "before", F.col("at"), "user_id", order, itself=False)
    goes_on = F.col("at") <= F.col("before") + F.make_dt_interval(mins=F.lit(gap_minutes))
    started = with_latest(followed, "started_at", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("at")), "user_id", order)
    of_kind = lambda kind: F.count_if(F.col("kind") == kind)
    return started.groupBy("user_id", "started_at").agg(
        F.max("at").alias("ended_at"),
        of_kind("view").alias("views"),
        of_kind("search").alias("searches"),
        of_kind("order").alias("orders"),
        F.count_distinct("product_id").alias("products"),
    )


def search_revenue(search_logs: DataFrame, shop_orders: DataFrame, days: int = 30) -> DataFrame:
    """Per search text, case and accents ignored: its searches, and the fulfilled orders it led to.

    An order is credited to its customer's last search up to the order, if that is at most ``days``
    old. Every text is listed, and NULL is a text of its own.
    """
    search = F.struct("searched_at", "query_text")
    searches = search_logs.where("user_id IS NOT NULL").select(
        "user_id", F.col("searched_at").alias("at"), F.lit(0).alias("is_order"), F.col("search_id").alias("id"), search.alias("search")
    )
    orders = shop_orders.where(fulfilled() & F.col("user_id").isNotNull()).select(
        "user_id", F.col("order_date").alias("at"), F.lit(1).alias("is_order"), F.col("order_id").alias("id"), "total_amount"
    )
    # At equal times searches come first, so that an order sees them.
    events = searches.unionByName(orders, allowMissingColumns=True)
    led = with_latest(events, "led_by", F.col("search"), "user_id", ("at", "is_order", "id")).where("is_order = 1")
    credited = led.where(F.col("led_by.searched_at") >= F.col("at") - F.make_dt_interval(F.lit(days)))
    # Equal texts are added up first, by hash, and only the distinct ones by their collated key.
    by_text = credited.groupBy(F.col("led_by.query_text").alias("query_text")).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    used = search_logs.groupBy("query_text").agg(F.count(F.lit(1)).alias("searches"))
    total = lambda name, dtype: F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)
    return (
        used.unionByName(by_text, allowMissingColumns=True)
        .groupBy(text_key("query_text").alias("_text"))
        .agg(F.min("query_text").alias("query_text"), total("searches", "long"), total("orders", "long"), total("revenue", "decimal(22,2)"))
        .drop("_text")
    )


def recommend_products(accounts: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, limit: int = 10, companions: int = 10) -> DataFrame:
    """For every account up to ``limit`` products it hasn't bought, found most often with those it has.

    Each bought product puts forward its ``companions`` most frequent companions, weighted by the
    orders that contain both.
    """
    buyers = shop_orders.where(fulfilled()).join(accounts.select("user_id"), "user_id", "left_semi").select("order_id", "user_id")
    bought = order_lines.select("order_id", "product_id").join(buyers, "order_id").select("user_id", "product_id").distinct()
    together = bought_together(order_lines, shop_orders, products, companions).select("product_id", "companion_id", "orders")
    offered = bought.join(together, "product_id").groupBy("user_id", F.col("companion_id").alias("product_id")).agg(F.sum("orders").alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    new = offered.join(bought, ["user_id", "product_id"], "left_anti")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
