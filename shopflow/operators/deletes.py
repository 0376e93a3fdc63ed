"""Deletes that follow the relationships: cascade, restrict and set-null, as bulk jobs.

Keys to delete arrive as a one-column DataFrame. All doomed keys are collected first, then
restrictions are checked, and only then are rows removed (left anti joins) and references
cleared (left joins to the key set). Key sets of any size work; adaptive execution
broadcasts them when small.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.schema import primary_key


def _keys(keys: DataFrame, name: str = "_key") -> DataFrame:
    first = keys.columns[0]
    return keys.where(F.col(first).isNotNull()).select(F.col(first).cast("long").alias(name)).distinct()


def matching(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the keys."""
    k = _keys(keys)
    return df.join(k, df[column] == k["_key"], "left_semi")


def _listing(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(primary_key(table)).cast("long").alias("row_key"))


@dataclass
class AccountDeletion:
    """Rows doomed by deleting accounts, per table, from one snapshot."""

    accounts: DataFrame
    carts: DataFrame
    cart_lines: DataFrame
    product_reviews: DataFrame


def account_cascade(tables: Mapping[str, DataFrame], user_keys: DataFrame) -> AccountDeletion:
    """Accounts, their carts and reviews (even without an account row) and the carts' lines."""
    carts = matching(tables["carts"], "user_id", user_keys)
    return AccountDeletion(
        accounts=matching(tables["accounts"], "user_id", user_keys),
        carts=carts,
        cart_lines=matching(tables["cart_lines"], "cart_id", carts.select("cart_id")),
        product_reviews=matching(tables["product_reviews"], "user_id", user_keys),
    )


def delete_cascade(tables: Mapping[str, DataFrame], user_keys: DataFrame) -> DataFrame:
    """Every row that deleting the accounts removes, as ``table_name, row_key``."""
    d = account_cascade(tables, user_keys)
    return (
        _listing(d.accounts, "accounts")
        .unionByName(_listing(d.carts, "carts"))
        .unionByName(_listing(d.cart_lines, "cart_lines"))
        .unionByName(_listing(d.product_reviews, "product_reviews"))
        .distinct()
    )


ACCOUNT_SET_NULL = (("shop_orders", "user_id"), ("product_views", "user_id"), ("search_logs", "user_id"))


def delete_set_null(tables: Mapping[str, DataFrame], user_keys: DataFrame) -> DataFrame:
    """Rows whose reference to a deleted account is cleared: ``table_name, column_name, row_key``."""
    parts = [
        matching(tables[t], c, user_keys).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(primary_key(t)).cast("long").alias("row_key")
        )
        for t, c in ACCOUNT_SET_NULL
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def remove(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among the keys (NULL never matches).

    Rows with a NULL ``column`` bypass the join: in a shuffle they would all hash to one
    partition, and a mostly-NULL column (anonymous views) would put them in one task.
    """
    k = _keys(keys)
    present = df.where(F.col(column).isNotNull())
    kept = present.join(k, present[column] == k["_key"], "left_anti")
    return kept.unionByName(df.where(F.col(column).isNull()))


def clear(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, F.Column]:
    """Set ``column`` to NULL where it is among the keys; also returns the 'was cleared' flag.

    As in ``remove``, rows already NULL bypass the join.
    """
    k = _keys(keys).withColumn("_hit", F.lit(True))
    present = df.where(F.col(column).isNotNull())
    joined = present.join(k, present[column] == k["_key"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    dtype = df.schema[column].dataType
    cleared = joined.select(
        *[F.when(hit, F.lit(None).cast(dtype)).otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns],
        hit.alias("_cleared"),
    )
    untouched = df.where(F.col(column).isNull()).withColumn("_cleared", F.lit(False))
    return cleared.unionByName(untouched), F.col("_cleared")


def delete_accounts(tables: Mapping[str, DataFrame], user_keys: DataFrame) -> dict[str, DataFrame]:
    """The new snapshot after deleting accounts: cascades removed, set-null references cleared.

    Cleared tables keep a boolean ``_cleared`` column for bookkeeping; drop it before writing.
    """
    d = account_cascade(tables, user_keys)
    out = {
        "accounts": remove(tables["accounts"], "user_id", user_keys),
        "carts": remove(tables["carts"], "user_id", user_keys),
        "cart_lines": tables["cart_lines"].join(
            d.carts.select(F.col("cart_id").alias("_cid")), F.col("cart_id") == F.col("_cid"), "left_anti"
        ),
        "product_reviews": remove(tables["product_reviews"], "user_id", user_keys),
    }
    for t, c in ACCOUNT_SET_NULL:
        out[t], _ = clear(tables[t], c, user_keys)
    return out


def delete_restrict(tables: Mapping[str, DataFrame], product_keys: DataFrame) -> DataFrame:
    """Cart and order lines that forbid deleting the products: ``table_name, row_key, product_id``."""
    parts = [
        matching(tables[t], "product_id", product_keys).select(
            F.lit(t).alias("table_name"), F.col(primary_key(t)).cast("long").alias("row_key"), "product_id"
        )
        for t in ("cart_lines", "order_lines")
    ]
    return parts[0].unionByName(parts[1]).distinct()


PRODUCT_CASCADE = ("stock_levels", "product_reviews", "product_views")


def delete_products(tables: Mapping[str, DataFrame], product_keys: DataFrame) -> tuple[bool, dict[str, DataFrame]]:
    """Remove products and their stock, reviews and views, unless a cart or order line blocks it.

    Returns ``(refused, tables)``; a refused deletion returns the tables unchanged.
    """
    refused = delete_restrict(tables, product_keys).limit(1).count() > 0
    names = ("products",) + PRODUCT_CASCADE
    if refused:
        return True, {t: tables[t] for t in names}
    return False, {t: remove(tables[t], "product_id", product_keys) for t in names}


def delete_orders(tables: Mapping[str, DataFrame], order_keys: DataFrame) -> dict[str, DataFrame]:
    """Remove orders with their lines and payments; stock is not restored."""
    return {t: remove(tables[t], "order_id", order_keys) for t in ("shop_orders", "order_lines", "payments")}


def delete_categories(tables: Mapping[str, DataFrame], category_keys: DataFrame) -> dict[str, DataFrame]:
    """Remove categories; their products stay with ``category_id`` cleared (``_cleared`` flag kept)."""
    products, _ = clear(tables["products"], "category_id", category_keys)
    return {
        "product_categories": remove(tables["product_categories"], "category_id", category_keys),
        "products": products,
    }
