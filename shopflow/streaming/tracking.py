"""The current state of every order, while orders, payments and shipments arrive apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.streaming.batches import BatchLog, run_available
from shopflow.streaming.ledger import Ledger

#: ``placed`` counts the order's own row: 0 while only payments or shipments are known.
STATE_SCHEMA = (
    "order_id long, placed long, total_amount decimal(12,2), paid_amount decimal(22,2), refunded_amount decimal(22,2), "
    "shipments long, delivered_shipments long"
)


def order_events(shop_orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """What each row of the three tables adds to the state of its order."""
    status = F.upper("payment_status")
    orders = shop_orders.select("order_id", F.lit(1).alias("placed"), "total_amount")
    paid = payments.select(
        "order_id", F.when(status == "SUCCESS", F.col("amount")).alias("paid_amount"), F.when(status == "REFUNDED", F.col("amount")).alias("refunded_amount")
    )
    delivered = F.when(F.upper("status") == "DELIVERED", 1)
    parcels = shipments.select("order_id", F.lit(1).alias("shipments"), delivered.alias("delivered_shipments"))
    return orders.unionByName(paid, allowMissingColumns=True).unionByName(parcels, allowMissingColumns=True)


def summed(events: DataFrame) -> DataFrame:
    """One state per order. States add up like single events, in any order."""
    total = lambda name, dtype: F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)
    return events.groupBy("order_id").agg(
        total("placed", "long"),
        F.max("total_amount").alias("total_amount"),
        total("paid_amount", "decimal(22,2)"),
        total("refunded_amount", "decimal(22,2)"),
        total("shipments", "long"),
        total("delivered_shipments", "long"),
    )


class OrderTracking:
    """A table with one row per order, brought up to date by every batch.

    Payments and shipments may come before their order. They are kept until it arrives, however
    late that is, and the order appears with them. A batch reads and writes only the states of the
    orders that it touches.
    """

    def __init__(self, spark: SparkSession, state_root: str, full_every: int = 16):
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"
        self.states = Ledger(self.log, "orders", spark.createDataFrame([], STATE_SCHEMA), ["order_id"], full_every)

    def handle(self, events: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        added = summed(events).checkpoint()
        earlier = self.states.only(self.states.before(batch_id), added)
        self.log.write(batch_id, self.states.frames(batch_id, summed(earlier.unionByName(added)).checkpoint()))

    def run(self, shop_orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> None:
        """Follows three streams with one checkpoint, so that a restart repeats none of them."""
        run_available(order_events(shop_orders, payments, shipments), self.checkpoint, self.handle)

    def current(self) -> DataFrame:
        return self.states.before().where("placed > 0").drop("placed")
