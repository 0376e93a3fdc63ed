"""Cutting a corpus into contiguous shards of nearly equal size.

Documents are ordered by id. Their sizes are summed per range of ids, the totals of the ranges
give the bytes before each range, and a running sum inside each range gives the bytes before every
document. A shard ends where this prefix sum passes its share of all bytes. Places are found from
ids and sizes alone, so that each text moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.buckets import RANGE_COLUMN, add_ranges

#: Added to the bytes of a text for what a document takes besides.
DOCUMENT_OVERHEAD = 16
#: Documents that one task puts in order.
DOCUMENTS_PER_RANGE = 1_000_000


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text, and a fixed overhead; NULL has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + DOCUMENT_OVERHEAD


def _places(sizes: DataFrame, shards: int, per_range: int) -> DataFrame:
    """``sizes`` (``id``, ``tie``, ``size``) with the shard of each document and its slot in it."""
    ranged = add_ranges(sizes, ["id", "tie"], per_range)
    totals = ranged.groupBy(RANGE_COLUMN).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row per range, so that the window without a partition is small whatever the corpus.
    earlier = Window.orderBy(RANGE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(RANGE_COLUMN, *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("bytes", "rows")), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy(RANGE_COLUMN).orderBy("id", "tie")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
    placed = ranged.join(starts, RANGE_COLUMN).select("id", "tie", "size", shard.alias("shard"), (F.col("rows_before") + F.row_number().over(inside)).alias("row"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("id", "tie", "size", "shard", (F.col("row") - F.col("first")).alias("slot"))


def assign_shards(docs: DataFrame, shards: int, per_range: int = DOCUMENTS_PER_RANGE) -> DataFrame:
    """Adds ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (its place in the shard) to every document.

    A document goes where the middle of its bytes falls, so shards differ from their equal share
    by less than the documents at their borders. Ties in ``doc_id`` are ordered by text; rows
    that are equal in both are interchangeable. NULL ids come first. Columns of ``docs`` with
    one of these names are replaced; all others may have any name.
    """
    others = [docs[name] for name in docs.columns if name.lower() not in ("size", "shard", "slot")]
    own = docs.select(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("tie"), document_size(docs["text"]).alias("size"), F.struct(*others).alias("row"))
    equal = Window.partitionBy("id", "tie")
    places = _places(own.select("id", "tie", "size"), shards, per_range).withColumn("nth", F.row_number().over(equal.orderBy("shard", "slot"))).alias("place")
    rows = own.select("id", "tie", "row").withColumn("nth", F.row_number().over(equal.orderBy("id"))).alias("own")
    same = F.col("own.id").eqNullSafe(F.col("place.id")) & (F.col("own.tie") == F.col("place.tie")) & (F.col("own.nth") == F.col("place.nth"))
    return rows.join(places, same).select("row.*", "size", "shard", "slot")
