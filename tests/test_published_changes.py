"""Merged accounts, deleted addresses, the load of delivery tables, and layout by two keys.

Accounts, addresses and parcels are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, U3, U4, rows, seed
from shopflow.operators.accounts import OWNED_TABLES
from shopflow.plans.changes import run_delete_addresses, run_merge_accounts
from shopflow.schema import DELIVERY_TABLES, TABLES
from shopflow.sources.ingest import load_delivery_tables
from shopflow.sources.layout import clustered_write, read_clustered
from shopflow.sources.storage import SnapshotStore


def account(user_id, email, phone):
    return (user_id, "N", email, phone, "h", AS_OF)


def test_a_long_chain_of_accounts_becomes_one(spark, scratch):
    # Neighbours share an email (ignoring case) and a phone in turn, in no order of their ids.
    ids = [(k * 37) % 101 + 100 for k in range(60)]
    chain = [account(u, f"e{k // 2}@x" if k % 2 else f"E{k // 2}@X", f"p{(k + 1) // 2}") for k, u in enumerate(ids)]
    others = [account(1, None, None), account(2, None, None), account(3, "é@x", None), account(4, "E@X", None), account(5, "e@x ", None)]
    t = seed(spark, accounts=chain + others, carts=[(1, ids[30], AS_OF, AS_OF), (2, 4, AS_OF, AS_OF), (3, 999, AS_OF, AS_OF)])
    kept = {r["user_id"]: r["kept_user_id"] for r in run_merge_accounts(spark, t, scratch).collect()}
    assert kept == {u: min(ids) for u in ids} | {1: 1, 2: 2, 3: 3, 4: 3, 5: 5}
    store = SnapshotStore(spark, scratch)
    assert set(store.tables(store.latest())) == {"accounts", *OWNED_TABLES}
    assert sorted(r["user_id"] for r in store.read("accounts").collect()) == sorted({min(ids), 1, 2, 3, 5})
    assert sorted((r["cart_id"], r["user_id"]) for r in store.read("carts").collect()) == [(1, min(ids)), (2, 3), (3, 999)]
    assert all(store.read(name).count() == t[name].count() for name in OWNED_TABLES)


def stored_in_files(spark, folder, name, parts):
    for n, part in enumerate(parts):
        rows(spark, name, part).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))
    return spark.read.schema(TABLES[name]).parquet(os.path.join(folder, name))


def test_files_without_deleted_addresses_stay(spark, scratch):
    address = lambda n, user: (n, user, None, None, "City", None, None, None, "Home")
    order = lambda n, address_id: (n, U4, address_id, AS_OF, D("1.00"), D("0.00"), "Pending")
    tables = {
        "addresses": stored_in_files(spark, scratch, "addresses", [[address(1, U1), address(2, U2)], [address(3, U3), address(4, None)]]),
        "shop_orders": stored_in_files(spark, scratch, "shop_orders", [[order(1, 1), order(2, 3)], [order(3, 99), order(4, None)], [order(5, 2)]]),
    }
    keys = spark.createDataFrame([(U1,), (None,)], "user_id long")
    root = os.path.join(scratch, "out")
    assert sorted(map(tuple, run_delete_addresses(spark, tables, keys, root).collect())) == [("addresses", 4, 3, 0), ("shop_orders", 5, 5, 1)]
    store = SnapshotStore(spark, root)
    after = {name: store.read(name, schema=TABLES[name]) for name in tables}
    assert sorted(r["address_id"] for r in after["addresses"].collect()) == [2, 3, 4]
    assert {r["order_id"]: r["address_id"] for r in after["shop_orders"].collect()} == {1: None, 2: 3, 3: 99, 4: None, 5: 2}
    written_before = {name: set(table.inputFiles()) for name, table in tables.items()}
    kept = {name: len(written_before[name] & set(table.inputFiles())) for name, table in after.items()}
    assert kept == {"addresses": 1, "shop_orders": 2}
    assert sorted(map(tuple, run_delete_addresses(spark, after, keys, root).collect())) == [("addresses", 3, 3, 0), ("shop_orders", 5, 5, 0)]


def test_each_loaded_row_is_written_once(spark, scratch):
    addresses = [(1, U1, None, None, None, None, "1" * 11, None, "depot"), (2, U2, None, None, None, None, None, None, "HOME"), (2, U2, None, None, None, None, None, None, "HOME"), (3, 999, None, None, None, None, None, None, None), (4, None, None, None, None, None, None, None, None)]
    parcels = [(1, 301, None, None, None, None, "x" * 51), (2, 301, None, None, None, None, None), (3, 1, None, None, None, None, None)]
    images = [(1, 1, "u", None), (2, 99, None, None)]
    t = seed(spark, addresses=addresses, shipments=parcels, product_images=images)
    broken = sorted(map(tuple, load_delivery_tables(spark, t, scratch).collect()))
    assert broken == [
        ("addresses", "enum:address_type", 1), ("addresses", "fk:user_id", 3), ("addresses", "length:pincode", 1), ("addresses", "not_null:user_id", 4),
        ("product_images", "fk:product_id", 2), ("product_images", "not_null:image_url", 2), ("shipments", "fk:order_id", 3), ("shipments", "length:status", 1),
    ]
    store = SnapshotStore(spark, scratch)
    for name in DELIVERY_TABLES:
        written = store.read(name).unionByName(store.read(f"quarantine/{name}").drop("rejected_by"))
        key = t[name].columns[0]
        assert sorted(r[0] for r in written.select(key).collect()) == sorted(r[0] for r in t[name].select(key).collect())
    assert {r["address_type"] for r in store.read("addresses").collect()} == {"Home"}


def test_a_filter_on_either_key_skips_files(spark, scratch):
    lines = spark.range(40_000).select(
        F.col("id").alias("order_item_id"), (F.col("id") / 4).cast("long").alias("order_id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("product_id"),
        F.lit(1).alias("qty"), F.lit("1.00").cast("decimal(12,2)").alias("unit_price"), F.lit("1.00").cast("decimal(12,2)").alias("total_price"),
    )
    store, version = clustered_write(spark, {"order_lines": lines}, scratch, ["order_lines"])
    table = read_clustered(store, "order_lines", version)
    assert table.exceptAll(lines).count() == 0 and table.count() == 40_000
    for key, low, high in (("order_id", 2000, 2010), ("product_id", 300, 301)):
        ranges = store.read("order_lines", version=version).groupBy(F.col("_metadata.file_path")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
        read = [r for r in ranges if r["low"] <= high and r["high"] >= low]
        assert len(ranges) >= 16 and len(read) <= len(ranges) / 2
