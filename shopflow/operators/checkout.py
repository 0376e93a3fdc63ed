"""Checkout as a bulk dataflow: any number of carts become pending orders in one job.

A request is ``(cart_id, user_id, address_id)``. A cart can be checked out when it has at
least one line and every line has a quantity, a price and a known product. Checked-out carts
get fresh order ids above the existing maximum, ranked by cart id; their lines become order
lines with fresh ids ranked by cart line id; stock falls through the new lines at once (the
orders stay Pending); and the carts are emptied, their ``carts`` rows kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import timestamp
from shopflow.operators.inventory import inventory_decrement
from shopflow.operators.maintenance import assign_ids, next_id

REQUEST_SCHEMA = "cart_id long, user_id long, address_id long"


class DuplicateRequestError(ValueError):
    """A request set names some cart more than once."""


def reject_repeated_carts(requests: DataFrame) -> None:
    repeated = requests.groupBy("cart_id").count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise DuplicateRequestError(f"carts requested more than once: {[r['cart_id'] for r in repeated]}")


def _line_value() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


def cart_totals(carts: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Per cart: sum of ``quantity * unit_price`` at the stored prices; NULL when nothing adds."""
    per_cart = cart_lines.groupBy("cart_id").agg(F.sum(_line_value()).alias("total_amount"))
    return carts.select("cart_id").join(per_cart, "cart_id", "left").select(
        "cart_id", F.col("total_amount").cast("decimal(12,2)").alias("total_amount")
    )


def checkable_carts(requests: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Requests whose cart has lines, all with quantity, price and a known product; with totals."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    lines = cart_lines.join(known, "product_id", "left")
    bad = F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("_known").isNull()
    per_cart = lines.groupBy("cart_id").agg(
        F.sum(bad.cast("long")).alias("_bad"),
        F.sum(_line_value()).alias("_total"),
    )
    return (
        requests.join(per_cart, "cart_id")
        .where(F.col("_bad") == 0)
        .select("cart_id", "user_id", "address_id", F.col("_total").cast("decimal(12,2)").alias("total_amount"))
    )


def with_delivery_address(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Requests that name no address get their user's oldest one, NULL if there is none."""
    oldest = addresses.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("address_id").alias("_oldest"))
    chosen = F.coalesce("address_id", "_oldest").alias("address_id")
    return requests.join(oldest, "user_id", "left").select(*[chosen if c == "address_id" else c for c in requests.columns])


def checkout_orders(
    requests: DataFrame,
    cart_lines: DataFrame,
    products: DataFrame,
    shop_orders: DataFrame,
    addresses: DataFrame,
    as_of: str | dt.datetime,
) -> DataFrame:
    """New Pending headers, one per checkable cart, ids above the largest order id by cart id."""
    carts = with_delivery_address(checkable_carts(requests, cart_lines, products), addresses)
    with_ids = assign_ids(carts, "cart_id", "order_id", start_id=next_id(shop_orders, "order_id"))
    return with_ids.select(
        "cart_id",
        "order_id",
        "user_id",
        "address_id",
        timestamp(as_of).alias("order_date"),
        "total_amount",
        F.lit(0).cast("decimal(10,2)").alias("shipping_amount"),
        F.lit("Pending").alias("status"),
    )


def checkout_order_items(cart_lines: DataFrame, new_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Copy the lines of checked-out carts into order lines with fresh ids by cart line id."""
    lines = cart_lines.join(new_orders.select("cart_id", "order_id"), "cart_id")
    with_ids = assign_ids(lines, "cart_item_id", "order_item_id", start_id=next_id(order_lines, "order_item_id"))
    return with_ids.select(
        "order_item_id",
        "order_id",
        "product_id",
        F.col("quantity").alias("qty"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        _line_value().cast("decimal(12,2)").alias("total_price"),
    )


def checkout_clear_carts(cart_lines: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Cart lines left once checked-out carts are emptied (lines of unknown carts stay)."""
    return cart_lines.join(new_orders.select("cart_id"), "cart_id", "left_anti").select(*cart_lines.columns)


@dataclass
class CheckoutResult:
    """The four changed tables from one input snapshot, plus the request outcome."""

    outcome: DataFrame  # cart_id, order_id (NULL when the cart was not checked out)
    shop_orders: DataFrame
    order_lines: DataFrame
    stock_levels: DataFrame
    cart_lines: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame


def checkout(
    requests: DataFrame,
    cart_lines: DataFrame,
    products: DataFrame,
    shop_orders: DataFrame,
    order_lines: DataFrame,
    stock_levels: DataFrame,
    addresses: DataFrame,
    as_of: str | dt.datetime,
) -> CheckoutResult:
    """Headers, lines, stock decrement and emptied carts for every checkable request.

    The cart-to-order mapping is materialised once with a reliable checkpoint, so the
    headers, the lines and the outcome written by separate actions share the same ids.
    """
    reject_repeated_carts(requests)
    new_orders = checkout_orders(requests, cart_lines, products, shop_orders, addresses, as_of).checkpoint()
    new_lines = checkout_order_items(cart_lines, new_orders, order_lines).checkpoint()
    outcome = requests.select("cart_id").join(new_orders.select("cart_id", "order_id"), "cart_id", "left")
    headers = new_orders.drop("cart_id").select(*shop_orders.columns)
    return CheckoutResult(
        outcome=outcome,
        shop_orders=shop_orders.unionByName(headers),
        order_lines=order_lines.unionByName(new_lines.select(*order_lines.columns)),
        stock_levels=inventory_decrement(stock_levels, new_lines, as_of),
        cart_lines=checkout_clear_carts(cart_lines, new_orders),
        new_orders=new_orders,
        new_lines=new_lines,
    )
