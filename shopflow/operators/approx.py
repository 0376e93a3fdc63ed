"""Approximate counts that trade a bounded error for smaller shuffles.

Distinct counts use theta sketches: each task keeps at most ``2**lg_nom_entries`` hashes per
group, partial sketches merge in the shuffle, and a sketch that never filled up is exact. With
``lg_nom_entries = 14`` the relative standard error is about 0.8%; with 16, about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.reports import REVENUE, _fulfilled_category_lines, search_text_groups


def approx_distinct(c: str, lg_nom_entries: int) -> F.Column:
    """Estimated distinct non-NULL values; exact below ``2**lg_nom_entries`` values."""
    return F.expr(f"theta_sketch_estimate(theta_sketch_agg({c}, {int(lg_nom_entries)}))")


def approx_distinct_viewers(product_views: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct signed-in viewers per viewed product (0 when all views are anonymous)."""
    return product_views.groupBy("product_id").agg(
        F.coalesce(approx_distinct("user_id", lg_nom_entries), F.lit(0)).cast("long").alias("viewers")
    )


def approx_category_order_counts(
    order_lines: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    shop_orders: DataFrame,
    lg_nom_entries: int = 16,
) -> DataFrame:
    """Exact fulfilled revenue per category with a sketched distinct-order count.

    One aggregation by category replaces the exact (category, order) grouping.
    """
    per_category = (
        _fulfilled_category_lines(order_lines, products, product_categories, shop_orders)
        .groupBy("category_id")
        .agg(
            F.sum("total_price").cast(REVENUE).alias("revenue"),
            approx_distinct("order_id", lg_nom_entries).cast("long").alias("orders_count"),
        )
    )
    return (
        per_category.join(product_categories.select("category_id", "category_name"), "category_id")
        .select("category_id", "category_name", "revenue", "orders_count")
        .orderBy(F.desc("revenue"), F.asc("category_id"))
    )


def approx_top_search_queries(search_logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter search texts: every group holding at least ``min_share`` of all searches.

    Counts come from the partially aggregated group-by, so each reported frequency is exact
    and the shuffle carries one row per distinct text per task. The row total is read from
    Parquet footers, which costs no scan of the data.
    """
    total = search_logs.count()
    cut = min_share * total
    return (
        search_text_groups(search_logs)
        .where(F.col("freq") >= F.lit(cut))
        .select("query_text", "freq")
        .orderBy(F.desc("freq"), F.asc_nulls_last("query_text"))
    )
