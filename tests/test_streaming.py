"""Streams equal their batch forms for any batch split, after restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from shopflow.operators.inventory import inventory_decrement
from shopflow.operators.reports import search_text_groups
from shopflow.schema import TABLES
from shopflow.streaming import jobs as streams
from shopflow.streaming.batches import stream_table

AS_OF = dt.datetime(2025, 1, 1)
OLD = dt.datetime(2024, 1, 1)


def write_parts(spark, folder, name, parts, first=0):
    """A table as a folder of part files, one per batch, written in order."""
    path = os.path.join(folder, f"{name}.parquet")
    for i, rows in enumerate(parts, start=first):
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(os.path.join(path, f"part{i:03d}"))
    return path


def stream_of(spark, folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(path)


def lines(n0, n1, pid=lambda i: 1 + i % 3, qty=lambda i: 4 if i % 5 else -6):
    return [(i, 9, pid(i), qty(i), D("1.00"), D("1.00")) for i in range(n0, n1)]


def test_stock_stream_equals_batch_across_splits_and_restart(spark, scratch):
    stock = spark.createDataFrame([(1, 10, 3, OLD), (2, 50, None, OLD), (3, None, 8, OLD), (4, 1, 1, OLD)], TABLES["stock_levels"])
    all_lines = lines(1, 40)
    expected = sorted(tuple(r) for r in inventory_decrement(stock, spark.createDataFrame(all_lines, TABLES["order_lines"]), AS_OF).collect())
    data = os.path.join(scratch, "data")
    write_parts(spark, data, "order_lines", [all_lines[:7], all_lines[7:20]])
    state = os.path.join(scratch, "state")
    streams.StockStream(spark, stock, state, AS_OF).run(stream_of(spark, data, "order_lines"))
    write_parts(spark, data, "order_lines", [all_lines[20:33], all_lines[33:]], first=2)
    job = streams.StockStream(spark, stock, state, AS_OF)
    job.run(stream_of(spark, data, "order_lines"))
    assert sorted(tuple(r) for r in job.current().collect()) == expected


def test_late_lines_take_their_place(spark, scratch):
    """Batches in any order give what the lines give in order of their ids."""
    stock = spark.createDataFrame([(1, 5, 5, OLD), (2, 3, None, OLD), (3, 9, 0, OLD), (4, 1, 1, OLD)], TABLES["stock_levels"])
    all_lines = [(1, 9, 1, 10, D("1.00"), D("1.00")), (2, 9, 1, -3, D("1.00"), D("1.00")), *lines(3, 60, qty=lambda i: 5 if i % 4 else -9)]
    expected = sorted(tuple(r) for r in inventory_decrement(stock, spark.createDataFrame(all_lines, TABLES["order_lines"]), AS_OF).collect())
    orders = {"reversed": all_lines[::-1], "interleaved": all_lines[1::2] + all_lines[::2]}
    for name, delivered in orders.items():
        job = streams.StockStream(spark, stock, os.path.join(scratch, name), AS_OF, full_every=3, ids_per_range=10)
        for n, start in enumerate(range(0, len(delivered), 13)):
            job.handle(spark.createDataFrame(delivered[start : start + 13], TABLES["order_lines"]), n)
        assert sorted(tuple(r) for r in job.current().collect()) == expected, name


def test_counts_are_written_as_totals(spark, scratch):
    when = dt.datetime(2024, 12, 1)
    job = streams.SearchCounts(spark, os.path.join(scratch, "s"), full_every=100)
    for n, text in enumerate(["cafe", "Café", "tea", None, None]):
        job.handle(spark.createDataFrame([(n, None, text, 1, when)], TABLES["search_logs"]), n)
    assert [tuple(r) for r in job.log.read_batch("totals_changes", 1).collect()] == [("Café", 2)]
    assert [tuple(r) for r in job.log.read_batch("totals_changes", 4).collect()] == [(None, 2)]


def test_replayed_batch_changes_nothing(spark, scratch):
    stock = spark.createDataFrame([(1, 10, 3, OLD)], TABLES["stock_levels"])
    job = streams.StockStream(spark, stock, os.path.join(scratch, "s"), AS_OF)
    batch = spark.createDataFrame(lines(1, 3, pid=lambda i: 1, qty=lambda i: 2), TABLES["order_lines"])
    job.handle(batch, 0)
    job.handle(batch, 0)
    assert job.current().first()["stock"] == 6


def test_view_ingest_and_counts_drop_repeats_across_batches(spark, scratch):
    day1, day2 = dt.datetime(2024, 12, 30, 10), dt.datetime(2024, 12, 31, 9)
    a = [(1, 7, None, "s", day1), (2, 7, 5, "s", day1), (2, 7, 5, "s", day1)]
    b = [(3, 8, None, None, day2), (1, 7, None, "s", day1), (4, 7, None, "s", day1 - dt.timedelta(days=3))]
    c = [(2, 7, 5, "s", day1), (5, 8, None, "s", dt.datetime(2025, 1, 2, 3))]
    data = os.path.join(scratch, "data")
    write_parts(spark, data, "product_views", [a, b])
    ingest = streams.ViewIngest(spark, os.path.join(scratch, "ingest"))
    counts = streams.ViewCounts(spark, os.path.join(scratch, "counts"))
    ingest.run(stream_of(spark, data, "product_views"))
    counts.run(stream_of(spark, data, "product_views"))
    write_parts(spark, data, "product_views", [c], first=2)
    ingest.run(stream_of(spark, data, "product_views"))
    counts.run(stream_of(spark, data, "product_views"))
    assert sorted(r["view_id"] for r in ingest.table().collect()) == [1, 2, 3, 4, 5]
    got = sorted((r["product_id"], str(r["view_date"]), r["views"]) for r in counts.counts().collect())
    assert got == [(7, "2024-12-27", 1), (7, "2024-12-30", 2), (8, "2024-12-31", 1), (8, "2025-01-02", 1)]


def test_search_counts_merge_labels_across_batches(spark, scratch):
    t = dt.datetime(2024, 12, 1)
    a = [(1, None, "cafe", 1, t), (2, None, None, 1, t)]
    b = [(3, None, "CAFÉ", 1, t), (4, None, "Cafe", 1, t), (5, None, None, 1, t), (6, None, "cafe ", 1, t)]
    data = os.path.join(scratch, "data")
    write_parts(spark, data, "search_logs", [a, b])
    job = streams.SearchCounts(spark, os.path.join(scratch, "st"))
    job.run(stream_of(spark, data, "search_logs"))
    got = sorted((tuple(r) for r in job.counts().collect()), key=repr)
    batch = spark.createDataFrame(a + b, TABLES["search_logs"])
    assert got == sorted((tuple(r) for r in search_text_groups(batch).select("query_text", "freq").collect()), key=repr)
    assert ("CAFE", 2) not in got and ("CAFÉ", 3) in got


def test_order_line_ingest_quarantines_unknown(spark, scratch):
    orders = spark.createDataFrame([(9, None, None, OLD, None, None, "Pending")], TABLES["shop_orders"])
    products = spark.createDataFrame([(1, None, "P", None, None, None, None)], TABLES["products"])
    rows = [(1, 9, 1, 1, D("1.00"), D("1.00")), (2, 8, 1, 1, D("1.00"), D("1.00")), (3, 9, 2, 1, D("1.00"), D("1.00")), (4, 8, 2, 1, D("1.00"), D("1.00"))]
    data = os.path.join(scratch, "data")
    write_parts(spark, data, "order_lines", [rows[:2], rows[2:]])
    job = streams.OrderLineIngest(spark, orders, products, os.path.join(scratch, "st"))
    job.run(stream_of(spark, data, "order_lines"))
    assert [r["order_item_id"] for r in job.accepted().collect()] == [1]
    assert sorted((r["order_item_id"], r["reason"]) for r in job.quarantined().collect()) == [
        (2, "unknown_order"), (3, "unknown_product"), (4, "unknown_order")
    ]


def test_stream_table_reads_single_file_tables(spark, sf0001, scratch):
    counted = []
    q = (
        stream_table(spark, sf0001, "search_logs")
        .writeStream.foreachBatch(lambda df, i: counted.append(df.count()))
        .option("checkpointLocation", os.path.join(scratch, "c"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert sum(counted) == spark.read.parquet(os.path.join(sf0001, "search_logs.parquet")).count()


def test_stock_stream_with_frequent_and_rare_full_snapshots(spark, scratch):
    stock = spark.createDataFrame([(1, 10, 3, OLD), (2, 50, None, OLD), (3, None, 8, OLD), (4, 1, 1, OLD)], TABLES["stock_levels"])
    all_lines = lines(1, 50)
    expected = sorted(tuple(r) for r in inventory_decrement(stock, spark.createDataFrame(all_lines, TABLES["order_lines"]), AS_OF).collect())
    for every in (1, 2, 100):
        job = streams.StockStream(spark, stock, os.path.join(scratch, f"s{every}"), AS_OF, full_every=every)
        for n, start in enumerate(range(1, 50, 9)):
            part = [r for r in all_lines if start <= r[0] < start + 9]
            job.handle(spark.createDataFrame(part, TABLES["order_lines"]), n)
        assert sorted(tuple(r) for r in job.current().collect()) == expected, every
