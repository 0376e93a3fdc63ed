"""Ready-to-run jobs: each takes a Spark session and the folder holding the shop's tables.

These are what a scheduler calls. Each reads the tables it needs in their declared schema,
runs one operator with its standard parameters and returns the result as a DataFrame; jobs
that publish data write under the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.

Reports are dated ``REPORT_AS_OF`` unless told otherwise: the close of the 2024 books.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import approx, checkout, customers, delivery, demand, integrity, inventory, reports, search, shopping
from shopflow.plans import changes, publish, repair
from shopflow.sources import catalog, ingest, layout
from shopflow.sources.storage import job_dir
from shopflow.sources.tables import Tables, scan_tables as _scan_tables
from shopflow.streaming import jobs as streams
from shopflow.streaming.batches import stream_table
from shopflow.streaming.checkout import CheckoutStream
from shopflow.streaming.tracking import OrderTracking

REPORT_AS_OF = dt.datetime(2025, 1, 1)
#: Forecasts start here: the last month of the books can show how good they were.
FORECAST_AS_OF = dt.datetime(2024, 12, 1)
#: Account ids start here.
FIRST_USER = 1_000_000_000_001


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def best_sellers(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    t = _t(spark, root)
    return reports.best_sellers(t["order_lines"], t["shop_orders"], t["products"], limit)


def category_revenue_all(spark: SparkSession, root: str, fulfilled_only: bool = False) -> DataFrame:
    t = _t(spark, root)
    return reports.category_revenue_all(t["product_categories"], t["products"], t["order_lines"], t["shop_orders"], fulfilled_only)


def user_order_history(spark: SparkSession, root: str, user_id: int) -> DataFrame:
    t = _t(spark, root)
    return reports.user_order_history(t["shop_orders"], t["order_lines"], t["products"], user_id)


def most_viewed_products(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30, limit: int = 20) -> DataFrame:
    t = _t(spark, root)
    return reports.most_viewed_products(t["product_views"], t["products"], as_of, days, limit)


def top_search_queries(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return reports.top_search_queries(_t(spark, root)["search_logs"], limit)


def views_vs_sales(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30, limit: int = 50) -> DataFrame:
    t = _t(spark, root)
    return reports.views_vs_sales(t["products"], t["product_views"], t["order_lines"], t["shop_orders"], as_of, days, limit)


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.product_ratings(t["products"], t["product_reviews"])


def monthly_revenue(spark: SparkSession, root: str, as_of=REPORT_AS_OF, months: int = 6) -> DataFrame:
    return reports.monthly_revenue(_t(spark, root)["shop_orders"], as_of, months)


def best_sellers_30d(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, root)
    return reports.best_sellers_30d(t["order_lines"], t["shop_orders"], t["products"], as_of, days)


def category_revenue_fulfilled(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.category_revenue_fulfilled(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"])


def units_sold_by_product(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.units_sold_by_product(t["order_lines"], t["products"])


def gross_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.gross_revenue_by_category(t["order_lines"], t["products"], t["product_categories"])


def low_stock_report(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    t = _t(spark, root)
    return reports.low_stock_report(t["stock_levels"], t["products"], threshold)


def restock_candidates(spark: SparkSession, root: str, threshold: int = 10, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, root)
    return reports.restock_candidates(t["stock_levels"], t["products"], t["order_lines"], t["shop_orders"], as_of, threshold, days)


def product_scorecard(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, root)
    return reports.product_scorecard(
        t["products"], t["product_views"], t["order_lines"], t["shop_orders"], t["product_reviews"], t["stock_levels"], as_of, days
    )


def category_monthly_revenue(spark: SparkSession, root: str, as_of=REPORT_AS_OF, months: int = 6) -> DataFrame:
    t = _t(spark, root)
    return reports.category_monthly_revenue(
        t["order_lines"], t["products"], t["product_categories"], t["shop_orders"], as_of, months
    )


def abandoned_carts(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    t = _t(spark, root)
    return reports.abandoned_carts(t["carts"], t["cart_lines"], as_of, days)


def repeat_purchase_rate(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return reports.repeat_purchase_rate(_t(spark, root)["shop_orders"], days)


def cohort_first_year_revenue(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    return reports.cohort_first_year_revenue(_t(spark, root)["shop_orders"], days)


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_method_summary(_t(spark, root)["payments"])


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.customer_order_summary(t["accounts"], t["shop_orders"])


def order_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.order_payment_summary(t["shop_orders"], t["payments"])


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.order_total_reconciliation(t["shop_orders"], t["order_lines"])


def approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_viewers(_t(spark, root)["product_views"])


def approx_top_search_queries(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_search_queries(_t(spark, root)["search_logs"])


def approx_category_order_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_category_order_counts(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"])


def delivery_tracking(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return delivery.delivery_tracking(t["shop_orders"], t["shipments"], t["addresses"])


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return delivery.regional_sales(t["shop_orders"], t["addresses"])


def bought_together(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    t = _t(spark, root)
    return shopping.bought_together(t["order_lines"], t["shop_orders"], t["products"], limit)


def view_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return shopping.view_conversion(t["products"], t["product_views"], t["order_lines"], t["shop_orders"])


def catalog_export(spark: SparkSession, root: str) -> DataFrame:
    return publish.catalog_export(spark, _t(spark, root), publish.output_root(spark, "catalog_export", root))


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the shop's tables with duplicate accounts merged; the account each one became."""
    return changes.run_merge_accounts(spark, _t(spark, root), publish.output_root(spark, "merge_duplicate_accounts", root))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checkout.cart_totals(t["carts"], t["cart_lines"])


def inventory_decrement(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Apply every order line to the stock table, as the order trigger would."""
    t = _t(spark, root)
    return inventory.inventory_decrement(t["stock_levels"], t["order_lines"], as_of)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return _scan_tables(_t(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(_t(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_keys(_t(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_t(spark, root))


def check_enums(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_enums(_t(spark, root))


def customer_visits(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    t = _t(spark, root)
    return customers.customer_visits(t["product_views"], t["search_logs"], t["shop_orders"], gap_minutes)


def search_revenue(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = _t(spark, root)
    return customers.search_revenue(t["search_logs"], t["shop_orders"], days)


def recommend_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    t = _t(spark, root)
    return customers.recommend_products(t["accounts"], t["shop_orders"], t["order_lines"], t["products"], limit)


def forecast_demand(spark: SparkSession, root: str, as_of=FORECAST_AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, root)
    return demand.forecast_demand(t["products"], t["shop_orders"], t["order_lines"], as_of, days)


def search_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    t = _t(spark, root)
    return search.search_products(t["search_logs"], t["products"], limit)


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_rating_range(_t(spark, root)["product_reviews"])


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_types(_t(spark, root))


def check_json(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_json(_t(spark, root)["payments"])


def normalize_enums(spark: SparkSession, root: str) -> DataFrame:
    return integrity.normalize_enums(_t(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the violations of every check (and per-rule counts) and return the violations."""
    return publish.integrity_audit(spark, _t(spark, root), publish.output_root(spark, "integrity_audit", root))


def publish_reports(spark: SparkSession, root: str, as_of=REPORT_AS_OF, user_id: int = FIRST_USER) -> DataFrame:
    """Write the standard reports, one folder each, as one version; the user history is
    for ``user_id`` (by default the first account ever opened)."""
    return publish.publish_reports(spark, _t(spark, root), publish.output_root(spark, "publish_reports", root), as_of, user_id)


def register_views(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return publish.register_views(spark, _t(spark, root), as_of)


def order_history_export(spark: SparkSession, root: str) -> DataFrame:
    return publish.order_history_export(spark, _t(spark, root), publish.output_root(spark, "order_history_export", root))


def create_tables(spark: SparkSession, root: str, database: str = "shop") -> DataFrame:
    """Define the tables in the session catalog for SQL users; row counts through the catalog."""
    return catalog.catalog_counts(spark, database, root)


def clustered_write(spark: SparkSession, root: str) -> DataFrame:
    return layout.clustered_counts(spark, _t(spark, root), job_dir(spark, "clustered_write"))


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_raw_tables(spark, _t(spark, root), publish.output_root(spark, "load_raw_tables", root))


def load_delivery_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_delivery_tables(spark, _t(spark, root), publish.output_root(spark, "load_delivery_tables", root))


def repair_references(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_references(spark, _t(spark, root), publish.output_root(spark, "repair_references", root))


def stream_order_tracking(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Amounts and parcels of every order, after streaming orders, payments and shipments."""
    job = OrderTracking(spark, state_root or job_dir(spark, "stream_order_tracking"))
    job.run(*(stream_table(spark, root, name) for name in ("shop_orders", "payments", "shipments")))
    return job.current()


def stream_inventory_decrement(spark: SparkSession, root: str, as_of=REPORT_AS_OF, state_root: str | None = None) -> DataFrame:
    """Stock levels after streaming every order line through the decrement."""
    state_root = state_root or job_dir(spark, "stream_inventory_decrement")
    job = streams.StockStream(spark, _t(spark, root)["stock_levels"], state_root, as_of)
    job.run(stream_table(spark, root, "order_lines"))
    return job.current()


def stream_checkout(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """What became of every checkout request, after streaming them all."""
    job = CheckoutStream(spark, _t(spark, root), state_root or job_dir(spark, "stream_checkout"))
    job.run(stream_table(spark, root, "checkout_requests"))
    return job.outcome()


def stream_view_ingest(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    job = streams.ViewIngest(spark, state_root or job_dir(spark, "stream_view_ingest"))
    job.run(stream_table(spark, root, "product_views"))
    return job.table()


def stream_view_counts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    job = streams.ViewCounts(spark, state_root or job_dir(spark, "stream_view_counts"))
    job.run(stream_table(spark, root, "product_views"))
    return job.counts()


def stream_search_counts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    job = streams.SearchCounts(spark, state_root or job_dir(spark, "stream_search_counts"))
    job.run(stream_table(spark, root, "search_logs"))
    return job.counts()


def stream_order_line_ingest(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    t = _t(spark, root)
    job = streams.OrderLineIngest(spark, t["shop_orders"], t["products"], state_root or job_dir(spark, "stream_order_line_ingest"))
    job.run(stream_table(spark, root, "order_lines"))
    return job.accepted()
