"""Jobs that write: report publishing, SQL views, the per-user history export, audits.

Every writer publishes a new version under a stable output root and commits it only after
all of its tables are written (``SnapshotStore``); earlier versions stay readable until then
and are never removed by these jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import days_before
from shopflow.operators import integrity, reports
from shopflow.operators.catalogue import catalogue_documents
from shopflow.sources.storage import SnapshotStore, shared_dir, stored, write_tasks


def output_root(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job's versions under the shared folder, one per input root."""
    tag = hashlib.sha1((source or "").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/shopflow/out/{job}/{tag}"


def standard_reports(tables: Mapping[str, DataFrame], as_of: str | dt.datetime, user_id: int) -> dict[str, DataFrame]:
    """The standard reports with default parameters, all built on one input snapshot.

    The per-product sales figures that six reports share come from one pass over the order
    lines (``reports.sales_by_product``), materialised once; only the reports that need
    other shapes (distinct orders per category, recent views, one user's lines) read the
    lines again.
    """
    t = tables
    sales = reports.sales_by_product(t["order_lines"], t["shop_orders"], days_before(as_of, 30)).checkpoint()
    shared = reports.reports_from_sales(sales, t["products"], t["product_categories"])
    views = reports.recent_views(t["product_views"], days_before(as_of, 30))
    recent_units = sales.select("product_id", F.col("qty_recent").alias("qty"))
    versus = reports.rank_views_vs_sales(reports.views_with_sales(t["products"], views, recent_units))
    return {
        "best_sellers": shared["best_sellers"],
        "category_revenue_all": shared["category_revenue_all"],
        "user_order_history": reports.user_order_history(t["shop_orders"], t["order_lines"], t["products"], user_id),
        "most_viewed_products": reports.most_viewed_products(t["product_views"], t["products"], as_of),
        "top_search_queries": reports.top_search_queries(t["search_logs"]),
        "views_vs_sales": versus,
        "product_ratings": reports.product_ratings(t["products"], t["product_reviews"]),
        "monthly_revenue": reports.monthly_revenue(t["shop_orders"], as_of),
        "best_sellers_30d": shared["best_sellers_30d"],
        "category_revenue_fulfilled": reports.category_revenue_fulfilled(
            t["order_lines"], t["products"], t["product_categories"], t["shop_orders"]
        ),
        "units_sold_by_product": shared["units_sold_by_product"],
        "gross_revenue_by_category": shared["gross_revenue_by_category"],
        "low_stock_report": reports.low_stock_report(t["stock_levels"], t["products"]),
    }


def publish_frames(spark: SparkSession, frames: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write each frame to its own folder of one new version; return row counts read back."""
    store = SnapshotStore(spark, out_root)
    version = store.publish(frames)
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda name: (name, store.read(name, version=version).count()), frames))
    return spark.createDataFrame(counts, "report_name string, row_count long")


def publish_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_root: str,
    as_of: str | dt.datetime,
    user_id: int,
) -> DataFrame:
    """Compute the standard reports from one snapshot, write them together, count them back."""
    return publish_frames(spark, standard_reports(tables, as_of, user_id), out_root)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Publish the two analytic views by name for SQL users, replacing earlier definitions."""
    t = tables
    views = {
        "vw_best_selling_30d": reports.best_sellers_30d(t["order_lines"], t["shop_orders"], t["products"], as_of, days),
        "vw_revenue_per_category": reports.category_revenue_fulfilled(
            t["order_lines"], t["products"], t["product_categories"], t["shop_orders"]
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [(name, spark.sql(f"SELECT COUNT(*) FROM {name}").first()[0]) for name in views]
    return spark.createDataFrame(counts, "view_name string, row_count long")


def order_history_export(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Every user's order history written as one folder per user; returns what was written.

    Rows are range-partitioned on (user, date, line) so that a user with very many orders is
    split over several tasks while most users land in one file; each file is sorted newest
    order first. The joined rows are stored before, which gives their size and saves the range
    sampling a second join. They are returned by user, newest order first, from there, since
    listing a folder per user would take the driver long.
    """
    history = stored(reports.order_history(tables["shop_orders"], tables["order_lines"], tables["products"]), "order_history")
    order = ["user_id", F.desc("order_date"), F.asc("order_item_id")]
    laid_out = history.repartitionByRange(write_tasks(history), *order).sortWithinPartitions(*order)
    store = SnapshotStore(spark, out_root)
    store.publish({"order_history": laid_out}, folder_per={"order_history": "user_id"})
    return history.orderBy(*order)


def catalog_export(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write the storefront's feed, a document per product, and return it.

    Readers see the earlier feed until the new one is complete.
    """
    names = ("products", "product_categories", "stock_levels", "product_reviews", "product_images")
    feed = catalogue_documents(*(tables[name] for name in names))
    store = SnapshotStore(spark, out_root)
    return store.read("catalogue", schema=feed.schema, version=store.publish({"catalogue": feed}))


def integrity_audit(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write every violation of every check, with per-rule counts; return the violations."""
    violations = integrity.all_violations(tables).checkpoint()
    store = SnapshotStore(spark, out_root)
    version = store.publish({"violations": violations, "rule_counts": integrity.rule_counts(violations)})
    return store.read("violations", schema=integrity.VIOLATION_SCHEMA, version=version)
