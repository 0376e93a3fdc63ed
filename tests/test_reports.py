"""Reports on the hand-made shop, and the edge cases its data does not reach."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from seed import AS_OF, U1, U2, seed
from shopflow.operators import reports

T = AS_OF


def names(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_best_sellers_and_units(spark):
    t = seed(spark)
    assert names(reports.best_sellers(t["order_lines"], t["shop_orders"], t["products"]), "product_name", "qty_sold") == [
        ("Seed roll", 17), ("Plum cake", 3), ("Almond tart", 3), ("Rye loaf", 2)
    ]
    units = sorted(names(reports.units_sold_by_product(t["order_lines"], t["products"]), "product_name", "total_sold"))
    assert units == [("Almond tart", 3), ("Plum cake", 3), ("Rye loaf", 8), ("Seed roll", 17)]


def test_category_reports(spark):
    t = seed(spark)
    expected = [("Cakes", D("72.75")), ("Bread", D("49.60"))]
    all_status = reports.category_revenue_all(t["product_categories"], t["products"], t["order_lines"], t["shop_orders"])
    assert names(all_status, "category_name", "revenue") == expected
    gross = reports.gross_revenue_by_category(t["order_lines"], t["products"], t["product_categories"])
    assert names(gross, "category_name", "revenue") == expected
    ful = reports.category_revenue_fulfilled(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"])
    assert names(ful, "category_name", "revenue", "orders_count") == [
        ("Cakes", D("72.75"), 3), ("Bread", D("22.60"), 2)
    ]


def test_cancelled_order_counts_only_in_all_status_reports(spark):
    base = seed(spark)
    orders = [tuple(r) for r in base["shop_orders"].collect()] + [(306, U1, None, T, D("6.25"), D("0.00"), "Cancelled")]
    lines = [tuple(r) for r in base["order_lines"].collect()] + [(408, 306, 4, 1, D("6.25"), D("6.25"))]
    t = seed(spark, shop_orders=orders, order_lines=lines, product_categories=[(1, "Bread", None), (2, "Cakes", None), (3, "Empty", None)])
    all_status = dict(names(reports.category_revenue_all(t["product_categories"], t["products"], t["order_lines"], t["shop_orders"]), "category_name", "revenue"))
    assert all_status["Cakes"] == D("79.00") and all_status["Empty"] == D("0.00")
    only = dict(names(reports.category_revenue_all(t["product_categories"], t["products"], t["order_lines"], t["shop_orders"], fulfilled_only=True), "category_name", "revenue"))
    assert only["Cakes"] == D("72.75")
    ful = dict(names(reports.category_revenue_fulfilled(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"]), "category_name", "revenue"))
    assert ful["Cakes"] == D("72.75") and "Empty" not in ful
    gross = dict(names(reports.gross_revenue_by_category(t["order_lines"], t["products"], t["product_categories"]), "category_name", "revenue"))
    assert gross["Cakes"] == D("79.00") and "Empty" not in gross


def test_user_history_and_views(spark):
    t = seed(spark)
    hist = reports.user_order_history(t["shop_orders"], t["order_lines"], t["products"], U2)
    assert sorted(names(hist, "order_id", "order_item_id", "product_name")) == [
        (301, 401, "Seed roll"), (301, 402, "Rye loaf"), (303, 404, "Almond tart"), (303, 405, "Seed roll")
    ]
    viewed = reports.most_viewed_products(t["product_views"], t["products"], AS_OF)
    assert names(viewed, "product_name", "views") == [("Plum cake", 3), ("Baguette", 2), ("Almond tart", 1)]
    vs = reports.views_vs_sales(t["products"], t["product_views"], t["order_lines"], t["shop_orders"], AS_OF)
    assert names(vs, "product_name", "views_last_30d", "qty_sold_last_30d") == [
        ("Seed roll", 0, 17), ("Plum cake", 3, 3), ("Almond tart", 1, 3), ("Rye loaf", 0, 2), ("Baguette", 2, 0)
    ]


def test_view_cut_off_is_inclusive_and_open_ended(spark):
    cut = AS_OF - dt.timedelta(days=30)
    views = [
        (1, 1, None, "a", cut),
        (2, 2, None, "b", cut - dt.timedelta(seconds=1)),
        (3, 3, None, "c", AS_OF + dt.timedelta(days=2)),
        (3, 3, None, "c", AS_OF + dt.timedelta(days=2)),
    ]
    t = seed(spark, product_views=views)
    got = names(reports.most_viewed_products(t["product_views"], t["products"], AS_OF), "product_id", "views")
    assert got == [(1, 1), (3, 1)]


def test_ratings_and_monthly_revenue(spark):
    t = seed(spark)
    ratings = names(reports.product_ratings(t["products"], t["product_reviews"]), "product_name", "avg_rating", "reviews_count")
    assert ratings == [
        ("Plum cake", D("4.5000"), 2), ("Rye loaf", D("4.0000"), 1), ("Seed roll", D("2.0000"), 1), ("Almond tart", None, 0), ("Baguette", None, 0)
    ]
    months = names(reports.monthly_revenue(t["shop_orders"], AS_OF), "year_month", "revenue")
    assert months == [("2024-06", D("94.35"))]


def test_rating_mean_rounds_half_up_and_skips_bad_ratings(spark):
    reviews = [(1, 1, U1, 5, None, None, T), (2, 1, U1, 4, None, None, T), (3, 1, U1, 4, None, None, T),
               (4, 1, U1, 0, None, None, T), (5, 1, U1, None, None, None, T), (6, 2, U1, 1, None, None, T),
               (7, 2, U1, 2, None, None, T), (8, 2, U1, 2, None, None, T)]
    t = seed(spark, product_reviews=reviews)
    got = dict((r["product_id"], (r["avg_rating"], r["reviews_count"])) for r in reports.product_ratings(t["products"], t["product_reviews"]).collect())
    assert got[1] == (D("4.3333"), 3)
    assert got[2] == (D("1.6667"), 3)
    assert got[3] == (None, 0)
    order = [r["product_id"] for r in reports.product_ratings(t["products"], t["product_reviews"]).collect()]
    assert order[-3:] == [3, 4, 5]


def test_month_cut_off_clamps_to_month_end(spark):
    as_of = dt.datetime(2024, 8, 31, 15, 0)
    orders = [
        (1, U1, U1, dt.datetime(2024, 2, 29, 0, 0), D("1.00"), D("0.00"), "Delivered"),
        (2, U1, U1, dt.datetime(2024, 2, 28, 23, 59, 59), D("2.00"), D("0.00"), "delivered"),
        (3, U1, U1, dt.datetime(2024, 9, 3), D("4.00"), D("0.00"), "SHIPPED"),
        (4, U1, U1, dt.datetime(2024, 5, 3), D("8.00"), D("0.00"), "Pending"),
        (5, U1, U1, dt.datetime(2024, 5, 3), None, D("0.00"), "Processing"),
    ]
    t = seed(spark, shop_orders=orders)
    assert names(reports.monthly_revenue(t["shop_orders"], as_of), "year_month", "revenue") == [
        ("2024-02", D("1.00")), ("2024-05", None), ("2024-09", D("4.00"))
    ]


def test_search_groups_ignore_case_and_accents(spark):
    texts = ["Cafe", "CAFE", "café", "café", "cafe ", None, None, "", "q1"]
    searches = [(900 + i, None, s, 1, T) for i, s in enumerate(texts)]
    t = seed(spark, search_logs=searches)
    got = names(reports.top_search_queries(t["search_logs"]), "query_text", "freq")
    assert got[0] == ("CAFE", 4)
    assert sorted(got[1:], key=repr) == sorted([(None, 2), ("", 1), ("cafe ", 1), ("q1", 1)], key=repr)
    assert got[1] == (None, 2)


def test_same_name_products_stay_separate(spark):
    products = [(1, 1, "Same", "B", D("1.00"), None, T), (2, 1, "Same", "B", D("1.00"), None, T),
                (3, 2, "P3", "B", D("1.00"), None, T), (4, 3, "P4", "B", D("1.00"), None, T)]
    t = seed(spark, products=products)
    assert sorted(names(reports.units_sold_by_product(t["order_lines"], t["products"]), "product_name", "total_sold")) == [
        ("P3", 3), ("P4", 3), ("Same", 8), ("Same", 17)
    ]


def test_low_stock_and_restock(spark):
    t = seed(spark)
    assert reports.low_stock_report(t["stock_levels"], t["products"], 4).count() == 0
    assert names(reports.low_stock_report(t["stock_levels"], t["products"], 10), "product_name", "stock") == [("Plum cake", 5), ("Baguette", 7)]
    stock = [(1, 31, 0, T), (2, 24, None, T), (3, 8, 0, T), (4, 75, 0, T), (9, -1, 0, T), (5, None, 0, T)]
    t = seed(spark, stock_levels=stock)
    assert names(reports.low_stock_report(t["stock_levels"], t["products"], 20), "product_name", "stock") == [("Plum cake", 8)]
    assert names(reports.low_stock_report(t["stock_levels"], t["products"], 25), "product_id", "reserved") == [(3, 0), (2, None)]
    restock = reports.restock_candidates(t["stock_levels"], t["products"], t["order_lines"], t["shop_orders"], AS_OF, 25)
    assert names(restock, "product_id", "qty_sold_30d") == [(2, 17), (3, 3)]


def test_summaries(spark):
    t = seed(spark)
    pay = {r["order_id"]: r for r in reports.order_payment_summary(t["shop_orders"], t["payments"]).collect()}
    assert pay[303]["paid_amount"] == D("0.00") and pay[303]["attempts"] == 1
    assert pay[302]["paid_amount"] == D("18.00") and pay[302]["attempts"] == 2
    cust = {r["user_id"]: r for r in reports.customer_order_summary(t["accounts"], t["shop_orders"]).collect()}
    assert (cust[U1]["orders"], cust[U1]["fulfilled_orders"], cust[U1]["fulfilled_revenue"]) == (2, 1, D("35.00"))
    recon = names(reports.order_total_reconciliation(t["shop_orders"], t["order_lines"]), "order_id", "difference")
    assert recon == [(305, D("-1.00"))]
    card = reports.product_scorecard(t["products"], t["product_views"], t["order_lines"], t["shop_orders"], t["product_reviews"], t["stock_levels"], AS_OF)
    row = {r["product_id"]: r for r in card.collect()}[3]
    assert (row["views_last_30d"], row["qty_sold_last_30d"], row["reviews_count"], row["stock"]) == (3, 3, 2, 5)


def test_fulfilled_status_ignores_case_only(spark):
    orders = [(301, U1, U1, T, D("1.00"), D("0.00"), "delivered"), (302, U1, U1, T, D("1.00"), D("0.00"), " Delivered"),
              (303, U1, U1, T, D("1.00"), D("0.00"), None), (304, U1, U1, T, D("1.00"), D("0.00"), "Lost")]
    t = seed(spark, shop_orders=orders)
    got = names(reports.best_sellers(t["order_lines"], t["shop_orders"], t["products"]), "product_id", "qty_sold")
    assert got == [(2, 12), (1, 2)]
    assert t["shop_orders"].where(F.col("status").isNull()).count() == 1


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from shopflow.sources.tables import Tables

    base = Tables(spark, sf0001)
    spread = base.replace(**{n: base[n].repartition(7) for n in ("order_lines", "shop_orders", "product_views")})

    def run(t):
        return [
            sorted(tuple(r) for r in reports.best_sellers(t["order_lines"], t["shop_orders"], t["products"]).collect()),
            sorted(tuple(r) for r in reports.views_vs_sales(t["products"], t["product_views"], t["order_lines"], t["shop_orders"], dt.datetime(2025, 1, 1)).collect()),
            sorted(tuple(r) for r in reports.category_revenue_fulfilled(t["order_lines"], t["products"], t["product_categories"], t["shop_orders"]).collect()),
        ]

    assert run(base) == run(spread)


def test_cut_offs_ignore_the_session_time_zone(spark):
    cut = AS_OF - dt.timedelta(days=30)
    t = seed(spark, product_views=[(1, 1, None, "a", cut), (2, 2, None, "b", cut - dt.timedelta(seconds=1))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = names(reports.most_viewed_products(t["product_views"], t["products"], AS_OF), "product_id")
            assert got == [(1,)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeat_purchase_rate(spark):
    d0 = dt.datetime(2024, 3, 5)
    orders = [
        (1, U1, U1, d0, D("1.00"), D("0.00"), "Delivered"),
        (2, U1, U1, d0 + dt.timedelta(days=90), D("1.00"), D("0.00"), "shipped"),
        (3, 12, 12, d0, D("1.00"), D("0.00"), "Delivered"),
        (4, 12, 12, d0 + dt.timedelta(days=90, seconds=1), D("1.00"), D("0.00"), "Delivered"),
        (5, 13, 13, d0, D("1.00"), D("0.00"), "Delivered"),
        (6, 13, 13, d0, D("1.00"), D("0.00"), "Cancelled"),
        (7, None, None, d0, D("1.00"), D("0.00"), "Delivered"),
    ]
    t = seed(spark, shop_orders=orders)
    got = [tuple(r) for r in reports.repeat_purchase_rate(t["shop_orders"]).collect()]
    assert got == [("2024-03", 3, 1, D("0.3333"))]


def test_cohort_first_year_revenue(spark):
    d0 = dt.datetime(2024, 1, 10)
    orders = [
        (1, U1, U1, d0, D("10.00"), D("0.00"), "Delivered"),
        (2, U1, U1, d0 + dt.timedelta(days=364), D("5.00"), D("0.00"), "Delivered"),
        (3, U1, U1, d0 + dt.timedelta(days=365), D("7.00"), D("0.00"), "Delivered"),
        (4, 12, 12, d0 + dt.timedelta(days=40), None, D("0.00"), "Shipped"),
        (5, 13, 13, d0, D("9.00"), D("0.00"), "Cancelled"),
    ]
    t = seed(spark, shop_orders=orders)
    got = [tuple(r) for r in reports.cohort_first_year_revenue(t["shop_orders"]).collect()]
    assert got == [("2024-01", 1, D("15.00")), ("2024-02", 1, D("0.00"))]
