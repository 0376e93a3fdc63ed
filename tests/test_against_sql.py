"""Every query with reference SQL gives the same rows and columns as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from sqlcheck import duck, rows_of, same_rows
from shopflow.operators import customers_sql, flows_sql, integrity_sql, reports_sql, search_sql
from shopflow.plans import jobs

CASES = {
    "best_sellers": (jobs.best_sellers, reports_sql.BEST_SELLERS_SQL),
    "category_revenue_all": (jobs.category_revenue_all, reports_sql.CATEGORY_REVENUE_ALL_SQL),
    "most_viewed_products": (jobs.most_viewed_products, reports_sql.MOST_VIEWED_PRODUCTS_SQL),
    "top_search_queries": (jobs.top_search_queries, reports_sql.TOP_SEARCH_QUERIES_SQL),
    "views_vs_sales": (jobs.views_vs_sales, reports_sql.VIEWS_VS_SALES_SQL),
    "product_ratings": (jobs.product_ratings, reports_sql.PRODUCT_RATINGS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, reports_sql.MONTHLY_REVENUE_SQL),
    "best_sellers_30d": (jobs.best_sellers_30d, reports_sql.BEST_SELLERS_30D_SQL),
    "category_revenue_fulfilled": (jobs.category_revenue_fulfilled, reports_sql.CATEGORY_REVENUE_FULFILLED_SQL),
    "units_sold_by_product": (jobs.units_sold_by_product, reports_sql.UNITS_SOLD_BY_PRODUCT_SQL),
    "gross_revenue_by_category": (jobs.gross_revenue_by_category, reports_sql.GROSS_REVENUE_BY_CATEGORY_SQL),
    "low_stock_report": (jobs.low_stock_report, reports_sql.LOW_STOCK_REPORT_SQL),
    "order_payment_summary": (jobs.order_payment_summary, reports_sql.ORDER_PAYMENT_SUMMARY_SQL),
    "category_monthly_revenue": (jobs.category_monthly_revenue, reports_sql.CATEGORY_MONTHLY_REVENUE_SQL),
    "abandoned_carts": (jobs.abandoned_carts, reports_sql.ABANDONED_CARTS_SQL),
    "payment_method_summary": (jobs.payment_method_summary, reports_sql.PAYMENT_METHOD_SUMMARY_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, reports_sql.REPEAT_PURCHASE_RATE_SQL),
    "cohort_first_year_revenue": (jobs.cohort_first_year_revenue, reports_sql.COHORT_FIRST_YEAR_REVENUE_SQL),
    "restock_candidates": (jobs.restock_candidates, reports_sql.RESTOCK_CANDIDATES_SQL),
    "product_scorecard": (jobs.product_scorecard, reports_sql.PRODUCT_SCORECARD_SQL),
    "customer_order_summary": (jobs.customer_order_summary, reports_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "order_total_reconciliation": (jobs.order_total_reconciliation, reports_sql.ORDER_TOTAL_RECONCILIATION_SQL),
    "delivery_tracking": (jobs.delivery_tracking, reports_sql.DELIVERY_TRACKING_SQL),
    "regional_sales": (jobs.regional_sales, reports_sql.REGIONAL_SALES_SQL),
    "bought_together": (jobs.bought_together, reports_sql.BOUGHT_TOGETHER_SQL),
    "view_conversion": (jobs.view_conversion, reports_sql.VIEW_CONVERSION_SQL),
    "customer_visits": (jobs.customer_visits, customers_sql.CUSTOMER_VISITS_SQL),
    "search_revenue": (jobs.search_revenue, customers_sql.SEARCH_REVENUE_SQL),
    "recommend_products": (jobs.recommend_products, customers_sql.RECOMMEND_PRODUCTS_SQL),
    "search_products": (jobs.search_products, search_sql.SEARCH_PRODUCTS_SQL),
    "catalog_export": (jobs.catalog_export, reports_sql.CATALOG_EXPORT_SQL),
    "merge_duplicate_accounts": (jobs.merge_duplicate_accounts, integrity_sql.MERGE_DUPLICATE_ACCOUNTS_SQL),
    "load_delivery_tables": (jobs.load_delivery_tables, integrity_sql.LOAD_DELIVERY_TABLES_SQL),
    "repair_references": (jobs.repair_references, integrity_sql.REPAIR_REFERENCES_SQL),
    "stream_order_tracking": (jobs.stream_order_tracking, flows_sql.STREAM_ORDER_TRACKING_SQL),
    "stream_checkout": (jobs.stream_checkout, flows_sql.STREAM_CHECKOUT_SQL),
    "cart_totals": (jobs.cart_totals, flows_sql.CART_TOTALS_SQL),
    "inventory_decrement": (jobs.inventory_decrement, flows_sql.INVENTORY_DECREMENT_SQL),
    "stream_inventory_decrement": (jobs.stream_inventory_decrement, flows_sql.INVENTORY_DECREMENT_SQL),
    "stream_view_ingest": (jobs.stream_view_ingest, flows_sql.STREAM_VIEW_INGEST_SQL),
    "stream_view_counts": (jobs.stream_view_counts, flows_sql.STREAM_VIEW_COUNTS_SQL),
    "stream_search_counts": (jobs.stream_search_counts, flows_sql.STREAM_SEARCH_COUNTS_SQL),
    "stream_order_line_ingest": (jobs.stream_order_line_ingest, flows_sql.STREAM_ORDER_LINE_INGEST_SQL),
    "check_not_null": (jobs.check_not_null, integrity_sql.CHECK_NOT_NULL_SQL),
    "check_primary_keys": (jobs.check_primary_keys, integrity_sql.CHECK_PRIMARY_KEYS_SQL),
    "check_unique": (jobs.check_unique, integrity_sql.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, integrity_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_enums": (jobs.check_enums, integrity_sql.CHECK_ENUMS_SQL),
    "check_rating_range": (jobs.check_rating_range, integrity_sql.CHECK_RATING_RANGE_SQL),
    "check_types": (jobs.check_types, integrity_sql.CHECK_TYPES_SQL),
    "check_json": (jobs.check_json, integrity_sql.CHECK_JSON_SQL),
    "normalize_enums": (jobs.normalize_enums, integrity_sql.NORMALIZE_ENUMS_SQL),
    "scan_tables": (jobs.scan_tables, integrity_sql.SCAN_TABLES_SQL),
    "integrity_audit": (jobs.integrity_audit, integrity_sql.INTEGRITY_AUDIT_SQL),
    "load_raw_tables": (jobs.load_raw_tables, integrity_sql.LOAD_RAW_TABLES_SQL),
    "create_tables": (jobs.create_tables, integrity_sql.CREATE_TABLES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    run, sql = CASES[name]
    df = run(spark, sf001)
    result = duck(sf001).execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert same_rows(rows_of(df), [tuple(r) for r in result.fetchall()])


@pytest.mark.parametrize(
    "name", ["best_sellers", "top_search_queries", "check_unique", "check_json", "inventory_decrement", "integrity_audit"]
)
def test_matches_reference_sql_on_dirty_tables(spark, name):
    odd = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty table set beside the scale folders")
    run, sql = CASES[name]
    assert same_rows(rows_of(run(spark, odd)), [tuple(r) for r in duck(odd).execute(sql).fetchall()])
