"""Written outputs read back as written; versions commit whole or not at all."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopflow.plans import jobs, publish
from shopflow.schema import LAYOUTS, TABLES
from shopflow.sources import layout
from shopflow.sources.storage import SnapshotStore, write_folder_per_value, write_tasks
from shopflow.sources.tables import Tables


def multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_snapshot_versions(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "snap"))
    assert store.latest() is None
    v1 = store.publish({"a": spark.range(3), "b": spark.range(2)})
    v2 = store.publish({"a": spark.range(5), "b": spark.range(1)})
    assert store.latest() == v2 > v1
    assert store.read("a").count() == 5 and store.read("a", version=v1).count() == 3


def test_clustered_write_round_trip(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    store, version = layout.clustered_write(spark, t, os.path.join(scratch, "lay"))
    for name in LAYOUTS:
        back = layout.read_clustered(store, name, version)
        assert back.schema == TABLES[name]
        assert multiset(back) == multiset(t[name])
    views = layout.read_clustered(store, "product_views", version)
    plan = views.where(F.col("viewed_at") >= "2024-12-01").where(F.col("product_id") == 7)
    assert plan.count() == t["product_views"].where(F.col("viewed_at") >= "2024-12-01").where("product_id = 7").count()


def test_write_tasks_grow_with_the_files(spark, scratch):
    path = os.path.join(scratch, "ids")
    spark.range(200_000).write.parquet(path)
    table = spark.read.parquet(path)
    few = write_tasks(table)
    assert few == 2 * spark.sparkContext.defaultParallelism
    assert write_tasks(table, bytes_each=10_000) > 2 * few
    spark.range(200_000).write.mode("append").parquet(path)
    assert write_tasks(spark.read.parquet(path), bytes_each=10_000) > 1.8 * write_tasks(table, bytes_each=10_000)


def test_clustered_files_hold_narrow_key_ranges(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    store, version = layout.clustered_write(spark, t, os.path.join(scratch, "lay"), ["order_lines"])
    key = LAYOUTS["order_lines"][0][0]
    ranges = store.read("order_lines", version=version).groupBy(F.input_file_name()).agg(F.min(key), F.max(key)).collect()
    some = t["order_lines"].where(F.col(key).isNotNull()).first()[key]
    assert len(ranges) > 4 and sum(r[1] <= some <= r[2] for r in ranges if r[1] is not None) <= 2


def test_order_history_export(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    out = os.path.join(scratch, "hist")
    returned = publish.order_history_export(spark, t, out)
    direct = publish.reports.order_history(t["shop_orders"], t["order_lines"], t["products"])
    assert multiset(returned) == multiset(direct)
    written = SnapshotStore(spark, out).read("order_history", schema=returned.schema)
    assert multiset(written.select(*returned.columns)) == multiset(returned)
    rows = [(r["user_id"], r["order_date"], r["order_item_id"]) for r in returned.collect()]
    for earlier, later in zip(rows, rows[1:]):
        assert earlier[0] < later[0] or (earlier[0] == later[0] and (earlier[1] > later[1] or (earlier[1] == later[1] and earlier[2] < later[2])))
    users = [n for n in os.listdir(os.path.join(out, f"v={SnapshotStore(spark, out).latest()}", "order_history")) if n.startswith("user_id=")]
    assert len(users) == direct.select("user_id").distinct().count()


def test_a_user_folder_of_the_order_history_holds_its_file_alone(spark, sf0001, scratch):
    publish.order_history_export(spark, Tables(spark, sf0001), scratch)
    tables = os.path.join(scratch, f"v={SnapshotStore(spark, scratch).latest()}", "order_history")
    held = [os.listdir(os.path.join(tables, user)) for user in os.listdir(tables)]
    assert held and all(name.endswith(".parquet") and not name.startswith(".") for names in held for name in names)
    assert sum(map(len, held)) < len(held) + 2 * spark.sparkContext.defaultParallelism


def test_folders_per_value_read_back_as_written(spark, scratch):
    value = F.when(F.col("id") >= 5, F.floor(F.col("id") / 12_000).cast("long"))
    rows = spark.range(0, 50_000, numPartitions=3).select(value.alias("k"), "id", F.lit("é").alias("text"))
    write_folder_per_value(rows, os.path.join(scratch, "out"), "k")
    back = spark.read.schema(rows.schema).parquet(os.path.join(scratch, "out"))
    assert multiset(back.select(*rows.columns)) == multiset(rows)
    assert sorted(os.listdir(os.path.join(scratch, "out"))) == ["k=0", "k=1", "k=2", "k=3", "k=4", "k=__HIVE_DEFAULT_PARTITION__"]


def test_publish_reports_counts_match(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    got = {r["report_name"]: r["row_count"] for r in publish.publish_reports(spark, t, os.path.join(scratch, "rep"), jobs.REPORT_AS_OF, 1000000000001).collect()}
    assert len(got) == 13
    assert got["best_sellers"] == 10
    assert got["product_ratings"] == t["products"].count()


def test_register_views(spark, sf0001):
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, sf0001).collect()}
    assert counts["vw_revenue_per_category"] == jobs.category_revenue_fulfilled(spark, sf0001).count()
    assert spark.sql("SELECT COUNT(*) FROM vw_best_selling_30d").first()[0] == counts["vw_best_selling_30d"]


def test_load_raw_tables(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    got = {r["table_name"]: r for r in __import__("shopflow.sources.ingest", fromlist=["x"]).load_raw_tables(spark, t, os.path.join(scratch, "raw")).collect()}
    assert len(got) == 12
    for name, r in got.items():
        assert r["rows_loaded"] + r["rows_quarantined"] <= r["rows_read"] or name == "product_views"
    assert got["product_views"]["rows_loaded"] == t["product_views"].distinct().count()
    store = SnapshotStore(spark, os.path.join(scratch, "raw"))
    statuses = {r[0] for r in store.read("shop_orders", schema=TABLES["shop_orders"]).select("status").distinct().collect()}
    assert statuses <= {"Pending", "Processing", "Shipped", "Delivered", "Cancelled", "Refunded", None}


def test_shared_sales_reports_equal_the_standalone_ones(spark, sf001):
    t = Tables(spark, sf001)
    shared = publish.standard_reports(t, jobs.REPORT_AS_OF, 1000000000001)
    for name in ("best_sellers", "best_sellers_30d", "category_revenue_all", "units_sold_by_product", "gross_revenue_by_category", "views_vs_sales"):
        alone = getattr(jobs, name)(spark, sf001)
        assert shared[name].schema == alone.schema, name
        if name != "units_sold_by_product":
            assert [tuple(r) for r in shared[name].collect()] == [tuple(r) for r in alone.collect()], name
        assert multiset(shared[name]) == multiset(alone), name


def test_a_failed_table_leaves_the_previous_version_in_place(spark, scratch):
    import pytest

    store = SnapshotStore(spark, os.path.join(scratch, "atomic"))
    first = store.publish({"a": spark.range(3)})
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.publish({"a": spark.range(7), "b": broken})
    assert store.latest() == first
    assert store.read("a").count() == 3
