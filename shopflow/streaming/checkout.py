"""Checkout requests as a stream: carts become orders in the order in which they are requested.

A request succeeds when its cart, account and address exist, the cart can be checked out and no
earlier request has emptied it. Every batch publishes its new orders and their lines, the stock
that fell and the carts it emptied together, under one commit marker. Ids continue from batch
to batch, so neither the split into batches nor a restart changes an order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.operators.checkout import checkable_carts, checkout_clear_carts
from shopflow.operators.inventory import apply_effects, line_effects
from shopflow.operators.maintenance import assign_ids, next_id
from shopflow.schema import TABLES
from shopflow.streaming.batches import BatchLog, run_available
from shopflow.streaming.ledger import Ledger

OUTCOME = "request_id long, cart_id long, order_id long, total_amount decimal(12,2)"


def _known(requests: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Requests whose ``column`` names a row of ``parent``.

    The few keys of a batch pick their parents first, so that a large parent table isn't shuffled.
    """
    named = parent.select(column).join(requests.select(column).distinct(), column, "left_semi")
    return requests.join(named, column, "left_semi")


class CheckoutStream:
    """Orders, order lines, stock and cart lines following a stream of checkout requests."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], state_root: str, full_every: int = 16):
        self.spark = spark
        self.tables = tables
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"
        self.stock = Ledger(self.log, "stock_levels", tables["stock_levels"], ["product_id"], full_every)

    def _earlier(self, name: str, schema: str | StructType, batch_id: int | None) -> DataFrame:
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        rows = self.log.read(name, schema)
        return (rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)).drop("batch_id")

    def _next_ids(self, batch_id: int) -> tuple[int, int]:
        """The next free order id and order line id."""
        done = [b for b in self.log.committed_ids() if b < batch_id]
        if done:
            return tuple(self.log.read_batch("next_ids", done[-1]).select("order_id", "order_item_id").first())
        return next_id(self.tables["shop_orders"], "order_id"), next_id(self.tables["order_lines"], "order_item_id")

    def _new_requests(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Each request once, without those that an earlier batch has handled."""
        low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
        handled = self._earlier("requests", OUTCOME, batch_id).where(F.col("request_id").between(low, high))
        return batch.dropDuplicates(["request_id"]).join(handled.select("request_id"), "request_id", "left_anti")

    def _orders(self, requests: DataFrame, batch_id: int, first_id: int) -> DataFrame:
        """The requests that succeed, with their order ids and totals."""
        t = self.tables
        for parent, column in (("accounts", "user_id"), ("addresses", "address_id"), ("carts", "cart_id")):
            requests = _known(requests, t[parent], column)
        full = requests.join(self._earlier("emptied_carts", "cart_id long", batch_id), "cart_id", "left_anti")
        earliest = full.groupBy("cart_id").agg(F.min_by(F.struct("request_id", "user_id", "address_id", "requested_at"), "request_id").alias("_first"))
        earliest = earliest.select("cart_id", "_first.*").checkpoint()
        lines = t["cart_lines"].join(earliest.select("cart_id"), "cart_id", "left_semi")
        totals = checkable_carts(earliest, lines, t["products"]).select("cart_id", "total_amount")
        return assign_ids(earliest.join(totals, "cart_id"), "request_id", "order_id", start_id=first_id).checkpoint()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        order_id, line_id = self._next_ids(batch_id)
        requests = self._new_requests(batch, batch_id).checkpoint()
        orders = self._orders(requests, batch_id, order_id)
        copied = self.tables["cart_lines"].join(orders.select("cart_id", "order_id", "requested_at"), "cart_id")
        lines = assign_ids(copied, ["order_id", "cart_item_id"], "order_item_id", start_id=line_id).select(
            "order_item_id",
            "order_id",
            "product_id",
            F.col("quantity").alias("qty"),
            F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
            (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("total_price"),
            "requested_at",
        ).checkpoint()
        headers = orders.select(
            "order_id",
            "user_id",
            "address_id",
            F.col("requested_at").alias("order_date"),
            "total_amount",
            F.lit(0).cast("decimal(10,2)").alias("shipping_amount"),
            F.lit("Pending").alias("status"),
        )
        latest = lines.groupBy("product_id").agg(F.max("requested_at").alias("_latest"))
        touched = self.stock.before(batch_id).join(latest.select("product_id"), "product_id", "left_semi")
        stock = apply_effects(touched, line_effects(lines).join(latest, "product_id"), F.greatest("last_updated", "_latest")).checkpoint()
        following = [(order_id + orders.count(), line_id + lines.count())]
        self.log.write(
            batch_id,
            {
                "requests": requests.select("request_id", "cart_id").join(orders.select("request_id", "order_id", "total_amount"), "request_id", "left"),
                "shop_orders": headers,
                "order_lines": lines.drop("requested_at"),
                "emptied_carts": orders.select("cart_id"),
                "next_ids": self.spark.createDataFrame(following, "order_id long, order_item_id long").coalesce(1),
            }
            | self.stock.frames(batch_id, stock),
        )

    def run(self, requests: DataFrame) -> None:
        run_available(requests, self.checkpoint, self.handle)

    def outcome(self) -> DataFrame:
        """One row per request handled: its order and total, both NULL if it failed."""
        return self._earlier("requests", OUTCOME, None)

    def current(self) -> dict[str, DataFrame]:
        """The four tables as the committed batches left them."""
        t = self.tables
        added = {name: self._earlier(name, TABLES[name], None) for name in ("shop_orders", "order_lines")}
        return {name: t[name].unionByName(rows) for name, rows in added.items()} | {
            "stock_levels": self.stock.before(),
            "cart_lines": checkout_clear_carts(t["cart_lines"], self._earlier("emptied_carts", "cart_id long", None).withColumn("order_id", F.lit(None))),
        }
