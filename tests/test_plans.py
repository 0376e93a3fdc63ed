"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian step."""

from __future__ import annotations

import pytest

from shopflow.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "best_sellers", "category_revenue_all", "most_viewed_products", "top_search_queries", "views_vs_sales",
    "product_ratings", "monthly_revenue", "best_sellers_30d", "category_revenue_fulfilled", "units_sold_by_product",
    "gross_revenue_by_category", "low_stock_report", "restock_candidates", "product_scorecard",
    "customer_order_summary", "order_payment_summary", "order_total_reconciliation", "cart_totals",
    "check_not_null", "check_primary_keys", "check_unique", "check_foreign_keys", "check_enums", "check_types",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_steps(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_filters_and_projection_reach_the_scan(spark, sf0001):
    plan = plan_of(jobs.most_viewed_products(spark, sf0001))
    assert "PushedFilters: [IsNotNull(viewed_at), GreaterThanOrEqual(viewed_at," in plan
    assert "ReadSchema: struct<view_id:bigint,product_id:bigint,viewed_at:timestamp_ntz>" in plan
    history = plan_of(jobs.user_order_history(spark, sf0001, 1000000000001))
    assert "EqualTo(user_id,1000000000001)" in history


def test_searches_are_counted_by_text_before_the_collated_grouping(spark, sf0001):
    plan = plan_of(jobs.top_search_queries(spark, sf0001))
    first = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(keys=[query_text" in first


def test_top_k_does_not_sort_everything(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(jobs.best_sellers(spark, sf0001))


def test_stock_decrement_windows_are_partitioned(spark, sf0001):
    plan = plan_of(jobs.inventory_decrement(spark, sf0001))
    assert "Window" in plan
    assert "SinglePartition" not in plan
