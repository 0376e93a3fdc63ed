"""Checkout requests as a stream: any split into batches and any restart give the same orders."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, U3, U4, seed
from shopflow.operators.inventory import inventory_decrement
from shopflow.schema import FEEDS
from shopflow.streaming.checkout import CheckoutStream

LATER = AS_OF + dt.timedelta(days=1)
REQUESTS = [
    (1, 101, U3, None, LATER),  # no address
    (2, 101, U3, 99, LATER),  # unknown address
    (3, 102, None, 32, LATER),  # no account
    (4, 999, U1, 32, LATER),  # unknown cart
    (5, 101, U2, 33, LATER),  # another's cart is fine
    (6, 101, U3, 33, LATER),  # emptied by request 5
    (7, 103, U4, 31, LATER + dt.timedelta(hours=2)),
    (5, 101, U2, 33, LATER),  # delivered again
    (8, 102, U1, 32, LATER + dt.timedelta(hours=1)),
    (9, 104, U1, 32, LATER),  # a cart without lines
]


@pytest.fixture()
def shop(spark):
    t = AS_OF
    return seed(spark, carts=[(101, U3, t, t), (102, U1, t, t), (103, U4, t, t), (104, U1, t, t)])


def feed(spark, folder, parts, first=0):
    for n, rows in enumerate(parts, start=first):
        spark.createDataFrame(rows, FEEDS["checkout_requests"]).coalesce(1).write.parquet(os.path.join(folder, "feed", f"part{n:03d}"))
    return (
        spark.readStream.schema(FEEDS["checkout_requests"]).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    ).parquet(os.path.join(folder, "feed"))


def state(job):
    tables = job.current()
    rows = {name: sorted(map(tuple, table.drop("last_updated").collect())) for name, table in tables.items()}
    return sorted(map(tuple, job.outcome().collect())), rows, sorted(r[0] for r in tables["stock_levels"].select("last_updated").collect())


@pytest.mark.parametrize("cuts", [[], [5], [2, 4, 7, 8]])
def test_orders_do_not_depend_on_the_split(spark, scratch, shop, cuts):
    borders = [0, *cuts, len(REQUESTS)]
    parts = [REQUESTS[a:b] for a, b in zip(borders, borders[1:])]
    half = (len(parts) + 1) // 2
    root = os.path.join(scratch, "state")
    CheckoutStream(spark, shop, root, full_every=2).run(feed(spark, scratch, parts[:half]))
    job = CheckoutStream(spark, shop, root, full_every=2)  # as after a restart
    job.run(feed(spark, scratch, parts[half:], first=half))

    outcome, tables, stamps = state(job)
    won = {5: (306, D("10.40")), 7: (307, D("3.20")), 8: (308, D("18.00"))}
    assert outcome == sorted((r, c, *won.get(r, (None, None))) for r, c in {(row[0], row[1]) for row in REQUESTS})
    new = [row for row in tables["shop_orders"] if row[0] > 305]
    assert new == [
        (306, U2, 33, LATER, D("10.40"), D("0.00"), "Pending"),
        (307, U4, 31, LATER + dt.timedelta(hours=2), D("3.20"), D("0.00"), "Pending"),
        (308, U1, 32, LATER + dt.timedelta(hours=1), D("18.00"), D("0.00"), "Pending"),
    ]
    lines = [row for row in tables["order_lines"] if row[1] > 305]
    assert [row[0] for row in lines] == [408, 409, 410, 411]
    assert sum(row[5] for row in lines) == sum(row[4] for row in new)
    assert tables["cart_lines"] == []
    expected = inventory_decrement(shop["stock_levels"], job.current()["order_lines"].where("order_id > 305"), AS_OF)
    assert tables["stock_levels"] == sorted(map(tuple, expected.drop("last_updated").collect()))
    assert stamps == sorted([AS_OF, AS_OF, LATER, LATER + dt.timedelta(hours=1), LATER + dt.timedelta(hours=2)])


def test_a_failed_write_publishes_nothing(spark, scratch, shop, monkeypatch):
    job = CheckoutStream(spark, shop, os.path.join(scratch, "state"))
    batch = spark.createDataFrame(REQUESTS, FEEDS["checkout_requests"])
    frames = job.stock.frames
    monkeypatch.setattr(job.stock, "frames", lambda *a: frames(*a) | {"broken": spark.range(1).select(F.raise_error(F.lit("lost")).alias("x"))})
    with pytest.raises(Exception, match="lost"):
        job.handle(batch, 0)
    assert job.outcome().count() == 0 and job.current()["shop_orders"].count() == 5
    monkeypatch.undo()
    job.handle(batch, 0)
    job.handle(batch, 0)
    assert job.current()["shop_orders"].count() == 8
