"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.storage import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Moves links to the smallest neighbour of their node: those to larger nodes, or to smaller ones."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        ends = ends.union(links.select("b", "a"))
    least = ends.groupBy("node").agg(F.min("other").alias("least")).select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
    moved = ends.join(least, F.col("node") == F.col("of"))
    moved = moved.where("other > node").select("other", "least") if larger else moved.select("other", "least").union(least.select("of", "least"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every node of the links ``(a, b)``.

    Alternately links each node's larger and smaller neighbours to the smallest one, until every
    component is a star around its smallest node. The number of passes grows with the logarithm
    of the longest chain. Links with a NULL end or equal ends are left out.
    """
    pointed = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        pointed = stored(pointed, "components")
        now = pointed.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        pointed = _to_smallest(_to_smallest(pointed, larger=True), larger=False)
    return pointed.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pointed.select("b", "b").distinct())
