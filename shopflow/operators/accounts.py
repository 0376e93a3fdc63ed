"""Accounts that belong to one customer, and merging them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import text_key
from shopflow.functions.components import connected_components

#: Tables that name the account that a row belongs to.
OWNED_TABLES = ("carts", "addresses", "shop_orders", "product_reviews", "product_views", "search_logs")


def _shared(accounts: DataFrame, column: str) -> DataFrame:
    """Links ``(a, b)`` between accounts with one value in ``column``, case and accents ignored.

    Accounts link to the smallest one with the same text, and these to the smallest one of all
    spellings: as many links as accounts, however many share a value.
    """
    filled = accounts.where(F.col(column).isNotNull()).select("user_id", column)
    texts = filled.groupBy(column).agg(F.min("user_id").alias("_least"), F.count(F.lit(1)).alias("_n"))
    keyed = texts.select("_least", text_key(column).alias("_key"))
    spellings = keyed.groupBy("_key").agg(F.min("_least").alias("_top"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    alike = keyed.join(spellings, "_key").select(F.col("_least").alias("a"), F.col("_top").alias("b"))
    return filled.join(texts.where("_n > 1"), column).select(F.col("user_id").alias("a"), F.col("_least").alias("b")).union(alike)


def kept_accounts(accounts: DataFrame) -> DataFrame:
    """``user_id`` and ``kept_user_id``, the smallest id of the accounts it is linked with.

    Accounts are linked by an equal email or phone, directly or through others.
    """
    groups = connected_components(_shared(accounts, "email").union(_shared(accounts, "phone")))
    merged = groups.select(F.col("id").alias("user_id"), F.col("component").alias("_kept"))
    return accounts.select("user_id").join(merged, "user_id", "left").select("user_id", F.coalesce("_kept", "user_id").alias("kept_user_id"))


def merge_accounts(tables: Mapping[str, DataFrame], kept: DataFrame) -> dict[str, DataFrame]:
    """The accounts that stay, and the tables that name accounts with those names replaced.

    Rows without an account stay out of the joins, where all of them would meet in one task.
    """
    gone = kept.where("user_id <> kept_user_id")
    after = {"accounts": tables["accounts"].join(gone.select("user_id"), "user_id", "left_anti").select(*tables["accounts"].columns)}
    for name in OWNED_TABLES:
        table = tables[name]
        named = table.where(F.col("user_id").isNotNull()).join(gone, "user_id", "left")
        owner = F.coalesce("kept_user_id", "user_id").alias("user_id")
        after[name] = named.select(*[owner if c == "user_id" else c for c in table.columns]).unionByName(table.where(F.col("user_id").isNull()))
    return after
