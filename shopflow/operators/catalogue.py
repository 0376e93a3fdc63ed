"""The storefront's product documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import zero_if_null
from shopflow.operators.delivery import ordered_list
from shopflow.operators.reports import rating_stats


def catalogue_documents(
    products: DataFrame, product_categories: DataFrame, stock_levels: DataFrame, product_reviews: DataFrame, product_images: DataFrame
) -> DataFrame:
    """One document per product: category, price, availability, rating and images in order.

    Reviews and images are brought to one row per product before they meet, so that neither
    multiplies the other.
    """
    primary = F.when(F.col("is_primary"), F.struct("image_id", "image_url"))
    images = (
        product_images.where("image_url IS NOT NULL")
        .groupBy("product_id")
        .agg(F.min(primary)["image_url"].alias("primary_image_url"), ordered_list("image_url", "image_id").alias("_urls"))
    )
    return (
        products.select("product_id", "product_name", "brand", "category_id", "price")
        .join(product_categories.select("category_id", "category_name"), "category_id", "left")
        .join(stock_levels.select("product_id", "stock"), "product_id", "left")
        .join(rating_stats(product_reviews), "product_id", "left")
        .join(images, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "brand",
            "category_name",
            "price",
            F.coalesce(F.col("stock") > 0, F.lit(False)).alias("in_stock"),
            "avg_rating",
            zero_if_null(F.col("reviews_count"), "long").alias("reviews_count"),
            "primary_image_url",
            F.coalesce("_urls", F.array().cast("array<string>")).alias("image_urls"),
        )
    )
