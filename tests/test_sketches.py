"""Approximate counts: exact where the sketch never fills, zero with no signed-in viewer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from seed import seed
from shopflow.operators import approx, reports

T = dt.datetime(2024, 12, 1)


def test_viewers_are_exact_when_few_and_zero_when_anonymous(spark):
    views = [(i, 1, 1000 + i % 37, "s", T) for i in range(1, 400)]
    views += [(500, 2, None, "s", T), (501, 2, None, "s", T), (502, 3, 7, "s", T), (502, 3, 7, "s", T)]
    t = seed(spark, product_views=views)
    got = {r["product_id"]: r["viewers"] for r in approx.approx_distinct_viewers(t["product_views"]).collect()}
    assert got == {1: 37, 2: 0, 3: 1}


def test_category_order_counts_match_exact_below_the_sketch_size(spark):
    t = seed(spark)
    exact = sorted(tuple(r) for r in reports.category_revenue_fulfilled(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"]).collect())
    est = sorted(tuple(r) for r in approx.approx_category_order_counts(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"]).collect())
    assert est == exact
    assert exact[0][2] == D("22.60")


def test_heavy_hitters_keep_groups_above_the_share(spark):
    texts = ["hot"] * 30 + ["HOT"] * 10 + ["warm"] * 2 + [f"cold{i}" for i in range(158)]
    t = seed(spark, search_logs=[(i, None, s, 1, T) for i, s in enumerate(texts)])
    got = [tuple(r) for r in approx.approx_top_search_queries(t["search_logs"], min_share=0.01).collect()]
    assert got == [("HOT", 40), ("warm", 2)]
