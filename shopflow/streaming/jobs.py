"""Streaming jobs: stock decrement, view ingest and counts, search counts, order-line ingest.

Each job reads a table as a file stream and handles micro-batches with ``foreachBatch``;
outputs go through ``BatchLog`` so that a replayed batch changes nothing, and the stream's
checkpoint lets a stopped job resume where it left off. ``state_root`` is the job's durable
folder: reuse it to resume, take a new one to start over.

No job keeps unbounded state in memory. Repeated view deliveries are found by an anti join
against the rows already ingested, restricted to the days present in the batch (exact copies
share their timestamp, so a repeat always lands on the same day partition).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shopflow.functions.columns import text_key, timestamp
from shopflow.operators.inventory import apply_effects, combined_effects, segment_effects
from shopflow.operators.reports import merge_text_groups, search_text_groups
from shopflow.schema import TABLES
from shopflow.streaming.batches import BatchLog, run_available
from shopflow.streaming.ledger import Ledger


STOCK_SCHEMA = TABLES["stock_levels"]
ORDERED_SCHEMA = StructType([TABLES["order_lines"][c] for c in ("order_item_id", "product_id", "qty")])
EFFECT_SCHEMA = "product_id long, id_range long, total long, peak long"
#: Order lines whose ids share a range are summed up together.
IDS_PER_RANGE = 1_000_000


class StockStream:
    """Stock levels following a stream of order lines, whatever the order they arrive in.

    Stock is floored at zero after every line in order of their ids, so a late line can change
    what later ones did. The effect of a product's lines is kept for each range of ids, and the
    effects combine in the order of the ranges. Lines are stored by range: a batch reads back
    only the ranges that it adds to, sums them up again and combines them with the others.
    """

    def __init__(
        self, spark: SparkSession, opening: DataFrame, state_root: str, as_of: str | dt.datetime, full_every: int = 16, ids_per_range: int = IDS_PER_RANGE
    ):
        self.opening = opening
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"
        self.as_of = as_of
        self.ids_per_range = ids_per_range
        self.stock = Ledger(self.log, "stock", opening, ["product_id"], full_every)
        self.effects = Ledger(self.log, "effects", spark.createDataFrame([], EFFECT_SCHEMA), ["product_id", "id_range"], full_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        lines = batch.select(*ORDERED_SCHEMA.fieldNames(), F.expr(f"order_item_id div {self.ids_per_range}").alias("id_range"))
        ranges = [row[0] for row in lines.select("id_range").distinct().collect()]
        stored = self.log.read_folders("lines", ORDERED_SCHEMA, "id_range", ranges, extra=[("id_range", LongType())]).where(F.col("batch_id") < batch_id)
        again = self.effects.only(stored.drop("batch_id"), lines.select("product_id", "id_range").distinct()).unionByName(lines)
        changed = segment_effects(again, ["product_id", "id_range"]).select("product_id", "id_range", "total", "peak").checkpoint()
        products = changed.select("product_id").distinct()
        others = self.effects.only(self.effects.before(batch_id), changed, "left_anti").join(products, "product_id", "left_semi")
        effects = combined_effects(others.unionByName(changed), "product_id", "id_range")
        stock = apply_effects(self.opening.join(products, "product_id", "left_semi"), effects, timestamp(self.as_of)).checkpoint()
        frames = {"lines": lines} | self.effects.frames(batch_id, changed) | self.stock.frames(batch_id, stock)
        self.log.write(batch_id, frames, partition_by={"lines": ["id_range"]})

    def run(self, lines: DataFrame) -> None:
        run_available(lines, self.checkpoint, self.handle)

    def current(self) -> DataFrame:
        return self.stock.before()


VIEW_SCHEMA = TABLES["product_views"]
VIEW_KEY_SCHEMA = StructType([VIEW_SCHEMA["view_id"]])
VIEW_COUNT_SCHEMA = "product_id long, view_date date, views long"
SEARCH_COUNT_SCHEMA = "query_text string, freq long"


def _new_views(log: BatchLog, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's first deliveries: one row per view id not committed by an earlier batch."""
    fresh = batch.dropDuplicates(["view_id"]).withColumn("view_date", F.to_date("viewed_at"))
    days = [r[0] for r in fresh.select("view_date").distinct().collect()]
    if not days:
        return fresh
    seen = (
        log.read_folders(name, VIEW_KEY_SCHEMA, "view_date", days, extra=[("view_date", DateType())])
        .where(F.col("batch_id") < batch_id)
        .select("view_id", "view_date")
    )
    return fresh.join(seen, ["view_id", "view_date"], "left_anti")


class ViewIngest:
    """The view feed ingested into a clean table: one row per view id, late rows kept."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        batch.persist()
        try:
            new = _new_views(self.log, "views", batch, batch_id)
            self.log.write(batch_id, {"views": new}, partition_by={"views": ["view_date"]})
        finally:
            batch.unpersist()

    def run(self, views: DataFrame) -> None:
        run_available(views, self.checkpoint, self.handle)

    def table(self) -> DataFrame:
        return self.log.read("views", VIEW_SCHEMA, extra=[("view_date", DateType())]).select(*VIEW_SCHEMA.fieldNames())


class ViewCounts:
    """A table of daily distinct views per product, brought up to date by every batch."""

    def __init__(self, spark: SparkSession, state_root: str, full_every: int = 16):
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"
        self.totals = Ledger(self.log, "totals", spark.createDataFrame([], VIEW_COUNT_SCHEMA), ["product_id", "view_date"], full_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        new = _new_views(self.log, "seen", batch, batch_id).select("view_id", "product_id", "view_date").checkpoint()
        added = new.groupBy("product_id", "view_date").agg(F.count(F.lit(1)).alias("views"))
        earlier = self.totals.only(self.totals.before(batch_id), added)
        totals = earlier.unionByName(added).groupBy("product_id", "view_date").agg(F.sum("views").alias("views")).checkpoint()
        frames = {"seen": new.select("view_id", "view_date")} | self.totals.frames(batch_id, totals)
        self.log.write(batch_id, frames, partition_by={"seen": ["view_date"]})

    def run(self, views: DataFrame) -> None:
        run_available(views, self.checkpoint, self.handle)

    def counts(self) -> DataFrame:
        return self.totals.before()


class SearchCounts:
    """A table of how often every search text was used, brought up to date by every batch."""

    def __init__(self, spark: SparkSession, state_root: str, full_every: int = 16):
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"
        self.totals = Ledger(self.log, "totals", spark.createDataFrame([], SEARCH_COUNT_SCHEMA), [text_key("query_text")], full_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        added = search_text_groups(batch).select("query_text", "freq").checkpoint()
        earlier = self.totals.only(self.totals.before(batch_id), added)
        totals = merge_text_groups(earlier.unionByName(added)).select("query_text", "freq").checkpoint()
        self.log.write(batch_id, self.totals.frames(batch_id, totals))

    def run(self, searches: DataFrame) -> None:
        run_available(searches, self.checkpoint, self.handle)

    def counts(self) -> DataFrame:
        return self.totals.before()


LINE_SCHEMA = TABLES["order_lines"]
QUARANTINE_SCHEMA = StructType([*LINE_SCHEMA.fields, StructField("reason", StringType())])


class OrderLineIngest:
    """Order lines accepted when their order and product are known; the rest quarantined."""

    def __init__(self, spark: SparkSession, shop_orders: DataFrame, products: DataFrame, state_root: str):
        self.orders = shop_orders.select("order_id")
        self.products = products.select("product_id")
        self.log = BatchLog(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id) is not None:
            return
        batch = batch.persist()
        # Only the parents this batch names are kept: the batch's key set is the small side
        # of a semi join, so the parent tables are scanned once and never shuffled.
        orders = self.orders.join(batch.select("order_id").distinct(), "order_id", "left_semi")
        products = self.products.join(batch.select("product_id").distinct(), "product_id", "left_semi")
        checked = batch.join(orders.withColumn("_order_known", F.lit(True)), "order_id", "left").join(
            products.withColumn("_product_known", F.lit(True)), "product_id", "left"
        )
        reason = F.when(F.col("_order_known").isNull(), F.lit("unknown_order")).when(
            F.col("_product_known").isNull(), F.lit("unknown_product")
        )
        checked = checked.withColumn("reason", reason).persist()
        try:
            cols = LINE_SCHEMA.fieldNames()
            self.log.write(
                batch_id,
                {
                    "accepted": checked.where(F.col("reason").isNull()).select(*cols),
                    "quarantine": checked.where(F.col("reason").isNotNull()).select(*cols, "reason"),
                },
            )
        finally:
            checked.unpersist()
            batch.unpersist()

    def run(self, lines: DataFrame) -> None:
        run_available(lines, self.checkpoint, self.handle)

    def accepted(self) -> DataFrame:
        return self.log.read("accepted", LINE_SCHEMA).select(*LINE_SCHEMA.fieldNames())

    def quarantined(self) -> DataFrame:
        return self.log.read("quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())
