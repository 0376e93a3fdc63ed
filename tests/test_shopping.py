"""Pairs bought together, viewers who buy, sales by place, and the catalogue feed.

Orders, places and pictures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, U3, rows, seed
from shopflow.operators import shopping
from shopflow.operators.delivery import delivery_tracking, regional_sales
from shopflow.plans.publish import catalog_export
from shopflow.sources.storage import SnapshotStore

NO_PRODUCT = (None, None, D("1.00"), None, AS_OF)


def order(order_id, user_id=None, address_id=None, date=AS_OF, total="1.00", status="Shipped"):
    return (order_id, user_id, address_id, date, D(total) if total else None, D("0.00"), status)


def test_large_orders_are_counted_in_parts(spark):
    rng = random.Random(4)
    baskets = {1: list(range(1, 1201)), **{n: rng.sample(range(1, 1201), 3) for n in range(2, 300)}}
    pairs = spark.createDataFrame([(n, p) for n, ps in baskets.items() for p in ps], "order_id long, product_id long")
    counted = {(r["a"], r["b"]): r["orders"] for r in shopping.product_pairs(pairs, products_per_part=100).collect()}
    true = Counter((a, b) for ps in baskets.values() for a in ps for b in ps if a < b)
    assert counted == true


def test_companions_are_ranked_per_product(spark):
    baskets = {1: [1, 2, 2, 3], 2: [1, 2], 3: [1, 3, 9], 4: [1, 2], 5: [4]}
    orders = rows(spark, "shop_orders", [order(n, status="cancelled" if n == 4 else "SHIPPED") for n in baskets])
    lines = rows(spark, "order_lines", [(100 * n + k, n, p, -1, D("1.00"), D("1.00")) for n, ps in baskets.items() for k, p in enumerate(ps)])
    products = rows(spark, "products", [(p, None, "P", *NO_PRODUCT[1:]) for p in range(1, 5)])
    true = Counter(pair for n, ps in baskets.items() if n != 4 for pair in permutations(set(ps) - {9}, 2))
    found = shopping.bought_together(lines, orders, products, limit=1).collect()
    assert {(r["product_id"], r["companion_id"]): r["orders"] for r in found} == {pair: true[pair] for pair in [(1, 2), (2, 1), (3, 1)]}


def test_only_purchases_after_the_first_view_convert(spark):
    t = [AS_OF + dt.timedelta(days=n) for n in range(5)]
    views = [(1, 1, U1, "s", t[1]), (2, 1, U1, "s", t[3]), (1, 1, U1, "s", t[1]), (3, 1, U2, "s", t[2]), (4, 1, U3, "s", t[2]), (5, 1, None, "s", t[0]), (6, 2, None, "s", t[0])]
    orders = [order(1, U1, date=t[0]), order(2, U1, date=t[1]), order(3, U2, date=t[1]), order(4, U3, date=t[4], status="Refunded"), order(5, None, date=t[4])]
    lines = [(n, n, 1, 1, D("1.00"), D("1.00")) for n in range(1, 6)]
    products = rows(spark, "products", [(p, None, "P", *NO_PRODUCT[1:]) for p in (1, 2)])
    got = shopping.view_conversion(products, rows(spark, "product_views", views), rows(spark, "order_lines", lines), rows(spark, "shop_orders", orders))
    assert sorted(map(tuple, got.collect())) == [(1, 3, 1, 1 / 3), (2, 0, 0, None)]


def test_revenue_of_every_level_adds_up(spark):
    t = seed(spark)
    orders = [order(1, U1, 31, total="5.00"), order(2, U1, 32, total=None), order(3, U2, 33, total="2.50"), order(4, U3, 34, total="1.00"), order(5, None, None), order(6, U2, 99), order(7, U2, 33, status="Pending")]
    got = [tuple(r) for r in regional_sales(rows(spark, "shop_orders", orders), t["addresses"]).collect()]
    by_level = {level: sum(r[6] for r in got if r[0] == level) for level in ("city", "state", "country", "all")}
    assert set(by_level.values()) == {D("10.50")} and ("all", None, None, None, 6, 3, D("10.50")) in got
    assert ("city", "UK", "Yorks", "Leeds", 2, 2, D("3.50")) in got and ("country", None, None, None, 2, 1, D("2.00")) in got
    empty = regional_sales(rows(spark, "shop_orders", []), t["addresses"])
    assert [tuple(r) for r in empty.collect()] == [("all", None, None, None, 0, 0, D("0.00"))]


def test_parcels_of_each_order(spark):
    t = seed(spark)
    parcels = [(3, 301, "C", "n3", AS_OF, AS_OF, "delivered"), (2, 301, "C", "n2", None, AS_OF, "Returned"), (1, 301, "C", None, None, None, None), (4, 302, "C", "n4", AS_OF, None, "DELIVERED"), (5, 999, "C", "x", None, None, "Delivered")]
    got = {r["order_id"]: tuple(r)[2:] for r in delivery_tracking(t["shop_orders"], rows(spark, "shipments", parcels), t["addresses"]).collect()}
    assert got[301] == (None, 3, 1, False, AS_OF, AS_OF, ["n2", "n3"])
    assert got[302] == (None, 1, 1, True, AS_OF, None, ["n4"])
    assert got[303] == (None, 0, 0, False, None, None, []) and len(got) == 5


def test_images_and_reviews_do_not_multiply(spark, scratch):
    images = [(13, 3, "c", True), (11, 3, "a", False), (12, 3, "b", True), (10, 3, None, True), (14, 3, "a", None), (15, 99, "x", True)]
    t = seed(spark).replace(product_images=rows(spark, "product_images", images))
    feed = catalog_export(spark, t, scratch)
    cake = feed.where("product_id = 3").first()
    assert (cake["reviews_count"], cake["avg_rating"], cake["primary_image_url"], cake["image_urls"]) == (2, D("4.5000"), "b", ["a", "b", "c", "a"])
    assert feed.count() == 5 and feed.where("product_id = 1").first()["image_urls"] == []
    broken = t.replace(products=t["products"].withColumn("brand", F.raise_error(F.lit("lost")).cast("string")))
    with pytest.raises(Exception, match="lost"):
        catalog_export(spark, broken, scratch)
    assert SnapshotStore(spark, scratch).read("catalogue").count() == 5
