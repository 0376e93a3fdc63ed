"""Where orders go: the delivery state of each order, and sales by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import fulfilled, text_key, zero_if_null

PLACE = ("country", "state", "city")


def ordered_list(value: str, order: str) -> F.Column:
    """The non-NULL values of a group in the order of another column, repeats kept."""
    pairs = F.collect_list(F.when(F.col(value).isNotNull(), F.struct(order, value)))
    return F.transform(F.sort_array(pairs), lambda pair: pair[value])


def with_addresses(shop_orders: DataFrame, addresses: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Orders with columns of their delivery address, NULL where it is NULL or unknown.

    Orders without an address stay out of the join, where all of them would meet in one task.
    """
    named = shop_orders.where(F.col("address_id").isNotNull()).join(addresses.select("address_id", *columns), "address_id", "left")
    return named.unionByName(shop_orders.where(F.col("address_id").isNull()), allowMissingColumns=True)


def delivery_tracking(shop_orders: DataFrame, shipments: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per order: its city, parcels, what has arrived and when, and tracking numbers."""
    delivered = F.coalesce(F.upper("status") == "DELIVERED", F.lit(False))
    parcels = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_shipments"),
        F.count_if(delivered).alias("_delivered"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.max(F.when(delivered, F.col("delivered_at"))).alias("last_delivered_at"),
        ordered_list("tracking_number", "shipment_id").alias("_numbers"),
    )
    return (
        with_addresses(shop_orders.select("order_id", "address_id", "status"), addresses, ("city",))
        .join(parcels, "order_id", "left")
        .select(
            "order_id",
            F.col("status").alias("order_status"),
            "city",
            zero_if_null(F.col("_shipments"), "long").alias("shipments"),
            zero_if_null(F.col("_delivered"), "long").alias("delivered_shipments"),
            F.coalesce(F.col("_shipments") == F.col("_delivered"), F.lit(False)).alias("fully_delivered"),
            "first_shipped_at",
            "last_delivered_at",
            F.coalesce("_numbers", F.array().cast("array<string>")).alias("tracking_numbers"),
        )
    )


def regional_sales(shop_orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Fulfilled orders, customers and revenue per city, state, country and overall.

    Places are compared without case and accents, NULL is a place, and each shows its smallest
    spelling. Orders are summed up per customer and exact spelling first, so that the levels are
    computed from far fewer rows and a large city is spread over its customers.
    """
    placed = with_addresses(shop_orders.where(fulfilled()).select("address_id", "user_id", "total_amount"), addresses, PLACE)
    per_customer = placed.groupBy(*PLACE, "user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    keyed = per_customer.select("*", *[text_key(c).alias(f"_{c}") for c in PLACE])
    levels = (
        keyed.rollup(*[f"_{c}" for c in PLACE])
        .agg(
            F.bit_count(F.grouping_id()).alias("_open"),
            *[F.min(c).alias(c) for c in PLACE],
            F.sum("orders").alias("orders"),
            F.count_distinct("user_id").alias("customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        )
        .select(
            F.element_at(F.array(*map(F.lit, ("city", "state", "country", "all"))), F.col("_open") + 1).alias("level"),
            *[F.when(F.col("_open") < 3 - n, F.col(c)).alias(c) for n, c in enumerate(PLACE)],
            "orders",
            "customers",
            "revenue",
        )
    )
    nothing = shop_orders.sparkSession.range(1).select(
        F.lit("all").alias("level"), *[F.lit(None).cast("string").alias(c) for c in PLACE], F.lit(0).alias("orders"), F.lit(0).alias("customers"), F.lit(0).alias("revenue")
    )
    return levels.unionByName(nothing.join(levels.select("level"), "level", "left_anti"))
