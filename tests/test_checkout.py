"""Checkout: headers, lines, stock and emptied carts from one snapshot."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, U3, U4, seed
from shopflow.operators import checkout as co
from shopflow.operators.inventory import inventory_decrement

REQ = "cart_id long, user_id long, address_id long"


def loaded(spark):
    """The seed after its own order lines went through the stock trigger."""
    t = seed(spark)
    return t.replace(stock_levels=inventory_decrement(t["stock_levels"], t["order_lines"], AS_OF))


def test_loading_applies_the_trigger(spark):
    t = loaded(spark)
    assert sorted((r["product_id"], r["stock"]) for r in t["stock_levels"].collect()) == [(1, 4), (2, 73), (3, 2), (4, 27), (5, 7)]


def test_cart_totals(spark):
    t = seed(spark)
    carts = spark.createDataFrame([(101, U3, None, None), (102, U1, None, None), (109, U2, None, None)], "cart_id long, user_id long, created_at timestamp_ntz, updated_at timestamp_ntz")
    got = {r["cart_id"]: r["total_amount"] for r in co.cart_totals(carts, t["cart_lines"]).collect()}
    assert got == {101: D("10.40"), 102: D("18.00"), 109: None}


def test_checkout_two_carts(spark):
    t = loaded(spark)
    requests = spark.createDataFrame([(101, U3, 31), (102, U1, 32), (999, U2, None)], REQ)
    r = co.checkout(requests, t["cart_lines"], t["products"], t["shop_orders"], t["order_lines"], t["stock_levels"], t["addresses"], AS_OF)
    assert sorted(tuple(x) for x in r.outcome.collect()) == [(101, 306), (102, 307), (999, None)]
    new = sorted((x["order_id"], x["status"], x["total_amount"]) for x in r.new_orders.collect())
    assert new == [(306, "Pending", D("10.40")), (307, "Pending", D("18.00"))]
    assert sorted(x["order_item_id"] for x in r.new_lines.collect()) == [408, 409, 410]
    assert sorted((x["product_id"], x["stock"]) for x in r.stock_levels.collect()) == [(1, 4), (2, 63), (3, 1), (4, 27), (5, 6)]
    assert [x["cart_item_id"] for x in r.cart_lines.collect()] == [204]
    total = r.new_orders.agg(F.sum("total_amount")).first()[0]
    assert total == r.new_lines.agg(F.sum("total_price")).first()[0]
    again = co.checkout(requests, r.cart_lines, t["products"], r.shop_orders, r.order_lines, r.stock_levels, t["addresses"], AS_OF)
    assert all(x["order_id"] is None for x in again.outcome.collect())


def test_orders_without_an_address_go_to_the_oldest_one(spark):
    t = loaded(spark)
    requests = spark.createDataFrame([(101, U3, None), (102, U1, 32), (103, U4, None)], REQ)
    orders = co.checkout_orders(requests, t["cart_lines"], t["products"], t["shop_orders"], t["addresses"], AS_OF)
    assert {x["cart_id"]: x["address_id"] for x in orders.collect()} == {101: 33, 102: 32, 103: None}


def test_invalid_cart_is_not_checked_out(spark):
    lines = [(201, 101, 1, None, D("1.00"), AS_OF), (202, 102, 77, 1, D("1.00"), AS_OF), (203, 102, 4, 1, D("1.00"), AS_OF)]
    t = seed(spark, cart_lines=lines)
    requests = spark.createDataFrame([(101, U1, None), (102, U2, None)], REQ)
    assert co.checkout_orders(requests, t["cart_lines"], t["products"], t["shop_orders"], t["addresses"], AS_OF).count() == 0


def test_repeated_cart_is_rejected(spark):
    t = loaded(spark)
    requests = spark.createDataFrame([(101, U1, None), (101, U1, None)], REQ)
    with pytest.raises(co.DuplicateRequestError):
        co.checkout(requests, t["cart_lines"], t["products"], t["shop_orders"], t["order_lines"], t["stock_levels"], t["addresses"], AS_OF)


def test_published_checkout_feeds_the_next_jobs(spark, scratch):
    import os

    from shopflow.operators import reports
    from shopflow.plans.changes import run_checkout
    from shopflow.sources.storage import SnapshotStore

    t = loaded(spark)
    requests = spark.createDataFrame([(101, U3, 31), (102, U1, 32)], REQ)
    root = os.path.join(scratch, "out")
    outcome, store, version = run_checkout(spark, t, requests, AS_OF, root)
    assert store.read("added/shop_orders", version=version).count() == outcome.where("order_id IS NOT NULL").count()
    assert "order_lines" not in store.tables(version)  # earlier lines are not written again
    after = t.overlay(SnapshotStore(spark, root))
    assert after["cart_lines"].count() == 1 and after["shop_orders"].count() == 7
    assert after["accounts"].count() == 4
    before = [tuple(r) for r in reports.best_sellers(t["order_lines"], t["shop_orders"], t["products"]).collect()]
    assert [tuple(r) for r in reports.best_sellers(after["order_lines"], after["shop_orders"], after["products"]).collect()] == before
    assert sorted((r["product_id"], r["stock"]) for r in after["stock_levels"].collect()) == [(1, 4), (2, 63), (3, 1), (4, 27), (5, 6)]
