"""Defaults, generated ids, update stamps, predicate updates, deletes and inserts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, seed
from shopflow.operators import maintenance as m

NEW = dt.datetime(2025, 1, 1)


def test_apply_defaults_keeps_explicit_nulls(spark):
    rows = spark.createDataFrame([(1, None, None, D("5.00"))], "order_id long, user_id long, address_id long, total_amount decimal(12,2)")
    got = m.apply_defaults(rows, "shop_orders", NEW).first()
    assert tuple(got) == (1, None, None, NEW, D("5.00"), D("0.00"), "Pending")
    carts = spark.createDataFrame([(7, None)], "user_id long, created_at timestamp_ntz")
    assert tuple(m.apply_defaults(carts, "carts", NEW).first()) == (None, 7, None, NEW)


@pytest.mark.parametrize("per_bucket,parts", [(1, 1), (3, 7), (1000, 3)])
def test_rank_is_exact_and_independent_of_partitioning(spark, monkeypatch, per_bucket, parts):
    monkeypatch.setattr(m, "ROWS_PER_RANGE", per_bucket)
    keys = [5, 9, 1000, 17, 3, 250, 251, 999999, 42]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r["k"], r["new_id"]) for r in m.assign_ids(rows, "k", "new_id", start_id=100).collect())
    assert got == [(k, 100 + i) for i, k in enumerate(sorted(keys))]


def test_assign_ids_continue_above_existing(spark):
    t = seed(spark)
    got = m.assign_ids(t["cart_lines"].select("cart_item_id"), "cart_item_id", "id", existing=t["order_lines"], existing_key="order_item_id")
    assert sorted(r["id"] for r in got.collect()) == [408, 409, 410, 411]


def test_touch_updated_at(spark):
    old = dt.datetime(2024, 1, 1)
    before = spark.createDataFrame([(1, 5, 0, old), (2, 0, 0, old), (3, None, 1, None), (4, -2, 0, old)], "product_id long, stock int, reserved int, last_updated timestamp_ntz")
    after = before.withColumn("stock", F.when(F.col("stock").isNotNull(), F.greatest(F.col("stock") - 1, F.lit(0))))
    got = sorted(tuple(r) for r in m.touch_updated_at(before, after, "product_id", "last_updated", NEW).collect())
    assert got == [(1, 4, 0, NEW), (2, 0, 0, old), (3, None, 1, None), (4, 0, 0, NEW)]


def test_null_predicate_neither_updates_nor_deletes(spark):
    views = seed(spark)["product_views"].union(spark.createDataFrame([(709, 1, None, "s", AS_OF)], seed(spark)["product_views"].schema))
    kept = m.delete_where(views, F.col("user_id") == U1)
    assert kept.count() == 5 and kept.where("user_id is null").count() == 2
    updated = m.update_where(views, F.col("user_id") == U1, {"session_id": F.lit("x")})
    assert updated.where("session_id = 'x'").count() == 2 and updated.count() == 7


def test_insert_rows_defaults_ids_and_rejection(spark):
    t = seed(spark)
    new = spark.createDataFrame([(U2,)], "user_id long")
    carts = m.insert_rows(new, "carts", t["carts"], NEW, parents={"accounts": t["accounts"]})
    added = carts.where(F.col("user_id") == U2).first()
    assert (added["cart_id"], added["created_at"], added["updated_at"]) == (104, NEW, NEW)
    with pytest.raises(m.RejectedBatch):
        m.insert_rows(spark.createDataFrame([(U2,), (U1,)], "user_id long"), "carts", t["carts"], NEW)
    with pytest.raises(m.RejectedBatch):
        m.insert_rows(spark.createDataFrame([(77,)], "user_id long"), "carts", t["carts"], NEW, parents={"accounts": t["accounts"]})
    # A made-up review with a rating outside 1 to 5.
    bad_review = spark.createDataFrame([(1, U1, 9)], "product_id long, user_id long, rating byte")
    with pytest.raises(m.RejectedBatch):
        m.insert_rows(bad_review, "product_reviews", t["product_reviews"], NEW)


def test_insert_select_opens_stock_rows(spark):
    t = seed(spark, stock_levels=[(1, 3, 0, AS_OF)])
    missing = t["products"].select("product_id").join(t["stock_levels"], "product_id", "left_anti")
    got = m.insert_select(missing, "stock_levels", t["stock_levels"], NEW)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 3, 0, AS_OF), (2, 0, 0, NEW), (3, 0, 0, NEW), (4, 0, 0, NEW), (5, 0, 0, NEW)]


def test_rank_handles_keys_with_huge_gaps(spark, monkeypatch):
    monkeypatch.setattr(m, "ROWS_PER_RANGE", 4)
    keys = list(range(1, 41)) + [10**15, 10**15 + 7, 2 * 10**15]
    rows = spark.createDataFrame([(k,) for k in reversed(keys)], "k long").repartition(5)
    got = sorted((r["k"], r["rank"]) for r in m.rank_rows(rows, "k").collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


def test_ranks_of_large_close_and_single_keys(spark):
    for keys in ([2**60], [2**60, 2**60 + 1, 2**60 + 2], [-(2**63), 0, 2**53 + 1, 2**53 + 2, 2**63 - 1]):
        rows = spark.createDataFrame([(k,) for k in reversed(keys)], "k long")
        assert sorted(tuple(r) for r in m.rank_rows(rows, "k").collect()) == [(k, n + 1) for n, k in enumerate(keys)]


def test_rows_without_a_key_are_ranked_too(spark):
    rows = spark.createDataFrame([("b", None), ("a", None), (None, 1)], "name string, n long")
    ranked = m.rank_rows(rows, ["name", "n"]).collect()
    assert sorted((r["rank"], r["name"]) for r in ranked) == [(1, None), (2, "a"), (3, "b")]


def test_inserted_rows_are_stored_as_additions(spark, scratch):
    from shopflow.plans.changes import run_insert
    from shopflow.sources.storage import ADDED, SnapshotStore
    from shopflow.sources.tables import Tables

    t = Tables(spark, frames=seed(spark))
    searches = spark.createDataFrame([("rye", None), ("rye", U1), ("oat", None)], "query_text string, user_id long")
    count = t["search_logs"].count()
    assert run_insert(spark, searches, "search_logs", t, NEW, scratch).count() == count + 3
    store = SnapshotStore(spark, scratch)
    assert store.read(f"{ADDED}search_logs").count() == 3
    stored = t.overlay(store)["search_logs"]
    assert stored.count() == stored.select(stored.columns[0]).distinct().count() == count + 3
    version = store.latest()
    with pytest.raises(m.RejectedBatch):
        run_insert(spark, spark.createDataFrame([(77,)], "user_id long"), "carts", t, NEW, scratch)
    assert store.latest() == version
