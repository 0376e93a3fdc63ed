"""Visits, credited searches and recommendations. All customers and their doings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, rows, seed
from shopflow.functions.timeline import with_latest
from shopflow.operators import customers


def at(minutes: float) -> dt.datetime:
    return AS_OF + dt.timedelta(minutes=minutes)


def test_latest_value_reaches_over_days(spark):
    rng = random.Random(3)
    events = [(n % 3, at(rng.randrange(0, 20_000, 500)), n, n if rng.random() < 0.2 else None) for n in range(300)]
    df = spark.createDataFrame(events, "who int, at timestamp_ntz, id int, value int")
    for itself in (True, False):
        got = {r["id"]: r["found"] for r in with_latest(df, "found", F.col("value"), "who", ("at", "id"), itself).collect()}
        for who, when, n, _ in events:
            before = [(t, k) for w, t, k, v in events if w == who and v is not None and ((t, k) < (when, n) or itself and k == n)]
            assert got[n] == (max(before)[1] if before else None)


def test_visits_end_after_a_pause(spark):
    midnight = 12 * 60
    views = [(1, 7, U1, "s", at(midnight - 10)), (1, 7, U1, "s", at(midnight - 10)), (2, 8, U1, "s", at(midnight + 20)), (3, 8, None, "s", at(0)), (4, 7, U1, "s", at(midnight + 81))]
    searches = [(1, U1, "x", 0, at(midnight + 50)), (2, U2, "x", 0, at(0))]
    orders = [(1, U1, None, at(midnight + 50), D("1.00"), D("0.00"), "Cancelled")]
    got = customers.customer_visits(rows(spark, "product_views", views), rows(spark, "search_logs", searches), rows(spark, "shop_orders", orders))
    assert sorted(map(tuple, got.collect())) == [
        (U1, at(midnight - 10), at(midnight + 50), 2, 1, 1, 2),
        (U1, at(midnight + 81), at(midnight + 81), 1, 0, 0, 1),
        (U2, at(0), at(0), 0, 1, 0, 0),
    ]


def test_orders_are_credited_to_the_last_search(spark):
    day = 24 * 60
    searches = [(1, U1, "Tea", 0, at(0)), (2, U1, None, 0, at(0)), (3, U1, "tea", 0, at(5)), (4, None, "TÉA", 0, at(6)), (5, U2, "jam", 0, at(0))]
    placed = [(U1, at(0), "2.00"), (U1, at(5), None), (U1, at(5 + 30 * day), "4.00"), (U1, at(6 + 30 * day), "8.00"), (U2, at(-1), "16.00"), (None, at(9), "32.00")]
    orders = [(n, user, None, when, D(total) if total else None, D("9.00"), "shipped") for n, (user, when, total) in enumerate(placed)]
    got = customers.search_revenue(rows(spark, "search_logs", searches), rows(spark, "shop_orders", orders))
    # Of the spellings, "Tea" is the smallest in binary order.
    assert {tuple(r) for r in got.collect()} == {("Tea", 3, 2, D("4.00")), (None, 1, 1, D("2.00")), ("jam", 1, 0, D("0.00"))}


def test_nobody_is_offered_what_they_have(spark):
    t = seed(spark)
    got = customers.recommend_products(t["accounts"], t["shop_orders"], t["order_lines"], t["products"]).collect()
    # U2 bought all that was ever bought with something else; the others' only product was bought alone.
    assert got == []
    more = t.replace(order_lines=t["order_lines"].unionByName(rows(spark, "order_lines", [(408, 302, 1, 1, D("4.50"), D("4.50")), (409, 305, 5, 1, D("2.40"), D("2.40"))])))
    got = customers.recommend_products(more["accounts"], more["shop_orders"], more["order_lines"], more["products"], limit=1).collect()
    assert {tuple(r) for r in got} == {(11, 1, 1, 1), (12, 3, 1, 1), (13, 2, 1, 1)}
