"""How much of every product the coming days will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import days_before, fulfilled, timestamp

#: A sale this many days old counts half in its product's share.
HALF_LIFE_DAYS = 180
#: Units that every product starts with, so that new ones are expected to sell, too.
PRIOR_UNITS = 0.5
#: Weighted units are added up as whole millionths, so that any order of rows gives the same sum.
MILLION = 1_000_000


def forecast_demand(products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Per product the units expected to sell in ``days`` days from ``as_of``, from earlier orders only.

    The shop as a whole is expected to sell what it sold in as many days before. Each product gets
    its share of all earlier sales of that, old ones counting less. Single products sell so few
    units a month that their last month alone is a poor guide.
    """
    past = shop_orders.where(fulfilled() & (F.col("order_date") < timestamp(as_of))).select("order_id", "order_date")
    age = F.datediff(timestamp(as_of), F.col("order_date"))
    recent = F.when(F.col("order_date") >= days_before(as_of, days), F.col("qty"))
    weighted = F.round(F.col("qty") * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS) * MILLION).cast("long")
    sold = order_lines.select("order_id", "product_id", "qty").join(past, "order_id").groupBy("product_id")
    sold = sold.agg(F.sum(recent).alias("_recent"), F.greatest(F.sum(weighted), F.lit(0)).alias("_weighted"))
    counted = products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("_recent", F.lit(0)).alias("_recent"), (F.coalesce("_weighted", F.lit(0)) + int(PRIOR_UNITS * MILLION)).alias("_weighted")
    )
    shop = counted.agg(F.greatest(F.sum("_recent"), F.lit(0)).alias("_units"), F.sum("_weighted").alias("_total"))
    # One row, so that this join adds two values to each product.
    return counted.crossJoin(F.broadcast(shop)).select("product_id", (F.col("_units") * (F.col("_weighted") / F.col("_total"))).alias("forecast"))
