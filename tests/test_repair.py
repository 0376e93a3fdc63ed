"""Broken references in a small shop, made up for the tests, and what is left after their repair."""

from __future__ import annotations

import random
from decimal import Decimal as D

from seed import AS_OF, U1, rows, seed
from shopflow.plans.repair import parents_first, repair_references
from shopflow.schema import TABLES
from shopflow.sources.storage import SnapshotStore
from shopflow.sources.tables import Tables
from shopflow.streaming.tracking import OrderTracking, order_events

GONE = 999


def broken_shop(spark) -> Tables:
    t = seed(spark, payments=[(501, 301, "UPI", "SUCCESS", D("1.00"), AS_OF, None), (502, GONE, "UPI", "SUCCESS", D("1.00"), AS_OF, None)])
    home = ("1", "Quay", "Hull", "Yorks", "HU1", "UK", "Home")
    more = {
        "carts": [(104, GONE, AS_OF, AS_OF), (104, GONE, AS_OF, AS_OF)],
        "cart_lines": [(205, 104, 1, 1, D("1.00"), AS_OF)],
        "addresses": [(35, GONE, *home)],
        "shop_orders": [(306, U1, 35, AS_OF, D("1.00"), D("0.00"), "Shipped"), (307, GONE, 32, AS_OF, D("1.00"), D("0.00"), "Shipped")],
        "product_views": [(707, 1, GONE, "s", AS_OF), (708, GONE, GONE, "s", AS_OF)],
        "products": [(6, GONE, "Scone", "B", D("1.00"), None, AS_OF)],
    }
    frames = {name: t[name].unionByName(rows(spark, name, added)) for name, added in more.items()}
    return t.replace(**frames, shipments=rows(spark, "shipments", []), product_images=rows(spark, "product_images", []))


def test_removals_carry_on_and_clearable_references_are_cleared(spark, scratch):
    tables = broken_shop(spark)
    report = {r["table_name"]: tuple(r)[1:] for r in repair_references(spark, tables, scratch).collect()}
    assert set(report) == set(TABLES)
    assert (report["carts"], report["cart_lines"], report["addresses"]) == ((5, 3, 0), (5, 4, 0), (5, 4, 0))
    assert (report["shop_orders"], report["product_views"], report["products"], report["payments"]) == ((7, 7, 2), (8, 7, 1), (6, 6, 1), (2, 1, 0))
    store = SnapshotStore(spark, scratch)
    orders = {r["order_id"]: (r["user_id"], r["address_id"]) for r in store.read("shop_orders").collect()}
    assert (orders[306], orders[307]) == ((U1, None), (None, 32))
    assert store.read("quarantine/carts").count() == 2 and store.read("cleared/products").first()["category_id"] == GONE

    repaired = Tables(spark, frames={name: store.read(name, schema=TABLES[name]) for name in TABLES})
    again = repair_references(spark, repaired, f"{scratch}/again").collect()
    assert all(r["rows_before"] == r["rows_after"] and r["rows_cleared"] == 0 for r in again)


def test_parents_come_before_their_children():
    ordered = parents_first()
    assert sorted(ordered) == sorted(TABLES) and ordered.index("addresses") < ordered.index("shop_orders") < ordered.index("shipments")


def test_tracking_follows_any_order_of_arrival(spark, scratch):
    rng = random.Random(8)
    orders = [(n, None, None, AS_OF, D(n) if n % 4 else None, D("0.00"), "Pending") for n in range(12)]
    payments = [(n, n % 14, "UPI", rng.choice(["success", "REFUNDED", "Failed", None]), D(n) if n % 5 else None, AS_OF, None) for n in range(60)]
    parcels = [(n, n % 13, "C", None, None, None, rng.choice(["delivered", "Lost", None])) for n in range(40)]
    events = [("shop_orders", r) for r in orders] + [("payments", r) for r in payments] + [("shipments", r) for r in parcels]
    paid = lambda n, status: sum((p[4] or D(0) for p in payments if p[1] == n and (p[3] or "").upper() == status), D("0.00"))
    sent = lambda n: [s for s in parcels if s[1] == n]
    true = sorted((n, o[4], paid(n, "SUCCESS"), paid(n, "REFUNDED"), len(sent(n)), sum(s[6] == "delivered" for s in sent(n))) for n, o in enumerate(orders))
    for name, arrival in {"late orders": events[::-1], "mixed": rng.sample(events, len(events))}.items():
        job = OrderTracking(spark, f"{scratch}/{name}", full_every=3)
        for n, start in enumerate(range(0, len(arrival), 30)):
            part = arrival[start : start + 30]
            tables = [rows(spark, table, [r for t, r in part if t == table]) for table in ("shop_orders", "payments", "shipments")]
            job.handle(order_events(*tables), n)
            job.handle(order_events(*tables), n)
        assert sorted(map(tuple, job.current().collect())) == true, name
