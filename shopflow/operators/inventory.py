"""Stock decrement: each order line lowers stock and reserved, floored at zero after every line.

Floor-after-every-step has a closed form. With opening stock ``S`` and running totals
``P1..Pn`` of a product's quantities in line-id order, the final stock is
``max(S, max(Pk)) - Pn``. A segment of lines is summarised by ``(total T, peak M)``, where
``M`` is its highest running total, and segments combine associatively:
``(T1, M1) + (T2, M2) = (T1 + T2, max(M1, T1 + M2))``.

That lets one hot product be spread over many tasks: lines are cut into chunks of the line-id
range (``shopflow.functions.buckets``), each (product, chunk) segment is summarised by a
bounded window, and the chunk summaries of one product are combined by a second window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.buckets import RANGE_COLUMN, add_ranges
from shopflow.functions.columns import timestamp

LINES_PER_CHUNK = 1_000_000


def segment_effects(lines: DataFrame, by: list[str], order: str = "order_item_id", qty: str = "qty") -> DataFrame:
    """Per segment of lines: ``total`` quantity and ``peak`` running total in order."""
    within = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = lines.withColumn("_q", F.col(qty).cast("long")).withColumn("_run", F.sum("_q").over(within))
    return running.groupBy(*by).agg(F.sum("_q").alias("total"), F.max("_run").alias("peak"))


def combined_effects(segments: DataFrame, key: str, order: str) -> DataFrame:
    """Per ``key``: the effect of its segments one after another, by ``order``."""
    earlier = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        segments.withColumn("_before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        .groupBy(key)
        .agg(F.sum("total").alias("total"), F.max(F.col("_before") + F.col("peak")).alias("peak"))
    )


def line_effects(lines: DataFrame, key: str = "product_id", order: str = "order_item_id", qty: str = "qty") -> DataFrame:
    """Per product: ``total`` quantity and ``peak`` running total over its lines in order."""
    chunked = add_ranges(lines.select(key, order, qty), [order], LINES_PER_CHUNK)
    return combined_effects(segment_effects(chunked, [key, RANGE_COLUMN], order, qty), key, RANGE_COLUMN)


def _apply(counter: str) -> F.Column:
    c = F.col(counter)
    return (
        F.when(F.col("total").isNull() | c.isNull(), c)
        .otherwise(F.greatest(c.cast("long"), F.col("peak")) - F.col("total"))
        .cast("int")
        .alias(counter)
    )


def apply_effects(stock_levels: DataFrame, effects: DataFrame, stamp: Column) -> DataFrame:
    """Stock rows after the effects of their products' lines; those touched get ``stamp``."""
    return stock_levels.join(effects, "product_id", "left").select(
        "product_id",
        _apply("stock"),
        _apply("reserved"),
        F.when(F.col("total").isNotNull(), stamp).otherwise(F.col("last_updated")).alias("last_updated"),
    )


def inventory_decrement(stock_levels: DataFrame, new_lines: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Apply order lines to stock rows, as a row-by-row trigger would, in one set-based job.

    Stock and reserved both fall by each line's quantity, floored at 0 after every line; a
    NULL counter stays NULL. Products with a line get ``last_updated = as_of``. Lines for
    products without a stock row change nothing and create no row. Order status is ignored.
    """
    return apply_effects(stock_levels, line_effects(new_lines), timestamp(as_of))
