"""Retail reports: best sellers, revenue, ratings, views, searches, history and stock.

Each report is a function from DataFrames to a lazy DataFrame. They share one shape, written
for fact tables far larger than the catalogue: filter the facts at the scan, aggregate them per
product (or order, or user) with map-side partial aggregation, which also absorbs hot
products, and only then join the small aggregate to the catalogue. The catalogue is never
broadcast by hint; adaptive execution broadcasts it when its measured size allows and keeps a
sort-merge join (with skew splitting) when it does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    canonical_enum,
    days_before,
    fulfilled,
    months_before_midnight,
    text_key,
    zero_if_null,
)
from shopflow.schema import RATING_RANGE

REVENUE = "decimal(22,2)"


def fulfilled_order_ids(shop_orders: DataFrame, since: F.Column | None = None) -> DataFrame:
    """Ids of orders whose status counts as a sale, optionally dated on or after ``since``."""
    cond = fulfilled("status")
    if since is not None:
        cond = cond & (F.col("order_date") >= since)
    return shop_orders.where(cond).select("order_id")


def fulfilled_lines(order_lines: DataFrame, shop_orders: DataFrame, since: F.Column | None = None) -> DataFrame:
    """Order lines of existing fulfilled orders. A semi join never multiplies lines."""
    return order_lines.join(fulfilled_order_ids(shop_orders, since), "order_id", "left_semi")


def _names(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name")


def best_sellers(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """All-time units per product over fulfilled orders; the ``limit`` highest."""
    sold = fulfilled_lines(order_lines, shop_orders).groupBy("product_id").agg(F.sum("qty").cast("long").alias("qty_sold"))
    return (
        sold.join(_names(products), "product_id")
        .select("product_id", "product_name", "qty_sold")
        .orderBy(F.desc("qty_sold"), F.asc("product_id"))
        .limit(limit)
    )


def _product_categories(products: DataFrame) -> DataFrame:
    return products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")


def category_revenue_all(
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    shop_orders: DataFrame,
    fulfilled_only: bool = False,
) -> DataFrame:
    """Line revenue for every category, 0.00 when unsold.

    By default every line counts whatever its order's status, even without an order; with
    ``fulfilled_only`` only lines of existing fulfilled orders count.
    """
    lines = fulfilled_lines(order_lines, shop_orders) if fulfilled_only else order_lines
    per_product = lines.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    per_category = (
        per_product.join(_product_categories(products), "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        product_categories.select("category_id", "category_name")
        .join(per_category, "category_id", "left")
        .select("category_id", "category_name", zero_if_null(F.col("revenue"), REVENUE).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category_id"))
    )


HISTORY_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "total_amount",
    "order_item_id",
    "product_id",
    "product_name",
    "qty",
    "unit_price",
    "total_price",
)


def order_history(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its header and product name, keyed by the order's user."""
    headers = shop_orders.where(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", "order_date", "status", "total_amount"
    )
    return (
        headers.join(order_lines, "order_id")
        .join(_names(products), "product_id")
        .select("user_id", *HISTORY_COLUMNS)
    )


def user_order_history(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, user_id: int) -> DataFrame:
    """One user's order lines in any status, newest order first, then by line id.

    The user filter reaches the scan of the orders, and the few orders left meet the lines in
    one join, which adaptive execution broadcasts when they are measured to be small.
    """
    mine = shop_orders.where(F.col("user_id") == F.lit(user_id))
    return (
        order_history(mine, order_lines, products)
        .select(*HISTORY_COLUMNS)
        .orderBy(F.desc("order_date"), F.asc("order_item_id"))
    )


def recent_views(product_views: DataFrame, since: F.Column) -> DataFrame:
    """Distinct view ids per product since a cut-off; repeated deliveries count once."""
    return (
        product_views.where(F.col("viewed_at") >= since)
        .groupBy("product_id")
        .agg(F.count_distinct("view_id").alias("views"))
    )


def most_viewed_products(
    product_views: DataFrame,
    products: DataFrame,
    as_of: str | dt.datetime,
    days: int = 30,
    limit: int = 20,
) -> DataFrame:
    """Products with the most views since ``as_of - days``; later rows count too."""
    return (
        recent_views(product_views, days_before(as_of, days))
        .join(_names(products), "product_id")
        .select("product_id", "product_name", F.col("views").cast("long").alias("views"))
        .orderBy(F.desc("views"), F.asc("product_id"))
        .limit(limit)
    )


def search_text_groups(search_logs: DataFrame) -> DataFrame:
    """Search texts grouped ignoring case and accents; the label is the smallest spelling.

    Grouping by a collated key sorts its input, so equal texts are counted first, by hash, and
    only the distinct ones are grouped by that key.
    """
    texts = search_logs.groupBy("query_text").agg(F.count(F.lit(1)).alias("freq"))
    return merge_text_groups(texts)


def merge_text_groups(texts: DataFrame) -> DataFrame:
    """Counted texts (``query_text``, ``freq``) added up ignoring case and accents."""
    return texts.groupBy(text_key("query_text").alias("text_key")).agg(
        F.min("query_text").alias("query_text"), F.sum("freq").cast("long").alias("freq")
    )


def top_search_queries(search_logs: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most frequent search texts, case and accents ignored; NULL is a group."""
    return (
        search_text_groups(search_logs)
        .select("query_text", "freq")
        .orderBy(F.desc("freq"), F.asc_nulls_last("query_text"))
        .limit(limit)
    )


def recent_fulfilled_units(order_lines: DataFrame, shop_orders: DataFrame, since: F.Column) -> DataFrame:
    """Units and line revenue per product over fulfilled orders dated on or after ``since``."""
    return (
        fulfilled_lines(order_lines, shop_orders, since)
        .groupBy("product_id")
        .agg(F.sum("qty").cast("long").alias("qty"), F.sum("total_price").alias("revenue"))
    )


def views_with_sales(products: DataFrame, views: DataFrame, sales: DataFrame) -> DataFrame:
    """Every product with its recent views and units (``views`` and ``qty`` columns), 0 if none."""
    return (
        _names(products)
        .join(views, "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            zero_if_null(F.col("views"), "long").alias("views_last_30d"),
            zero_if_null(F.col("qty"), "long").alias("qty_sold_last_30d"),
        )
    )


def rank_views_vs_sales(rows: DataFrame, limit: int = 50) -> DataFrame:
    return rows.orderBy(F.desc("qty_sold_last_30d"), F.desc("views_last_30d"), F.asc("product_id")).limit(limit)


def _views_and_sales(
    products: DataFrame,
    product_views: DataFrame,
    order_lines: DataFrame,
    shop_orders: DataFrame,
    as_of: str | dt.datetime,
    days: int,
) -> DataFrame:
    since = days_before(as_of, days)
    views = recent_views(product_views, since)
    sales = recent_fulfilled_units(order_lines, shop_orders, since).select("product_id", "qty")
    return views_with_sales(products, views, sales)


def views_vs_sales(
    products: DataFrame,
    product_views: DataFrame,
    order_lines: DataFrame,
    shop_orders: DataFrame,
    as_of: str | dt.datetime,
    days: int = 30,
    limit: int = 50,
) -> DataFrame:
    """Recent views against recent fulfilled units for every product, zero-filled."""
    return rank_views_vs_sales(_views_and_sales(products, product_views, order_lines, shop_orders, as_of, days), limit)


def rating_stats(product_reviews: DataFrame) -> DataFrame:
    """Per product: mean of valid ratings, exact and rounded half up to 4 places, and count.

    The mean is computed in integers, ``(20000 * sum + n) div (2 * n)`` ten-thousandths, so
    no intermediate decimal rounding can move the last digit.
    """
    low, high = RATING_RANGE
    per = (
        product_reviews.where(F.col("rating").between(low, high))
        .groupBy("product_id")
        .agg(F.sum("rating").cast("long").alias("s"), F.count(F.lit(1)).alias("reviews_count"))
    )
    e4 = F.expr("(20000 * s + reviews_count) div (2 * reviews_count)")
    return per.select(
        "product_id",
        (e4.cast("decimal(20,0)") / F.lit(10000)).cast("decimal(7,4)").alias("avg_rating"),
        "reviews_count",
    )


def product_ratings(products: DataFrame, product_reviews: DataFrame) -> DataFrame:
    """Mean rating and review count for every product; unreviewed ones last with NULL, 0."""
    return (
        _names(products)
        .join(rating_stats(product_reviews), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "avg_rating",
            zero_if_null(F.col("reviews_count"), "long").alias("reviews_count"),
        )
        .orderBy(F.desc_nulls_last("avg_rating"), F.asc("product_id"))
    )


def monthly_revenue(shop_orders: DataFrame, as_of: str | dt.datetime, months: int = 6) -> DataFrame:
    """Header revenue of fulfilled orders per calendar month since the month cut-off."""
    since = months_before_midnight(as_of, months)
    return (
        shop_orders.where((F.col("order_date") >= since) & fulfilled("status"))
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("total_amount").cast(REVENUE).alias("revenue"))
        .orderBy("year_month")
    )


def best_sellers_30d(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    as_of: str | dt.datetime,
    days: int = 30,
) -> DataFrame:
    """Units and line revenue per product over recent fulfilled orders, most units first."""
    sales = recent_fulfilled_units(order_lines, shop_orders, days_before(as_of, days))
    return (
        sales.join(_names(products), "product_id")
        .select(
            "product_id",
            "product_name",
            F.col("qty").alias("total_qty_sold"),
            F.col("revenue").cast(REVENUE).alias("revenue"),
        )
        .orderBy(F.desc("total_qty_sold"), F.asc("product_id"))
    )


def _fulfilled_category_lines(
    order_lines: DataFrame, products: DataFrame, product_categories: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    known = _product_categories(products).join(product_categories.select("category_id"), "category_id", "left_semi")
    return fulfilled_lines(order_lines, shop_orders).select("order_id", "product_id", "total_price").join(known, "product_id")


def category_revenue_fulfilled(
    order_lines: DataFrame, products: DataFrame, product_categories: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """Fulfilled line revenue and exact distinct orders per category; unsold ones absent.

    Lines arrive hash-partitioned by order id from the semi join, which already satisfies the
    (category, order) grouping, so the exact distinct count costs no extra shuffle of lines.
    """
    per_order = (
        _fulfilled_category_lines(order_lines, products, product_categories, shop_orders)
        .groupBy("category_id", "order_id")
        .agg(F.sum("total_price").alias("revenue"))
    )
    per_category = per_order.groupBy("category_id").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("orders_count")
    )
    return (
        per_category.join(product_categories.select("category_id", "category_name"), "category_id")
        .select("category_id", "category_name", "revenue", "orders_count")
        .orderBy(F.desc("revenue"), F.asc("category_id"))
    )


def units_sold_by_product(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product over lines of any status, shown by name only (names may repeat)."""
    per = order_lines.groupBy("product_id").agg(F.sum("qty").cast("long").alias("total_sold"))
    return per.join(_names(products), "product_id").select("product_name", "total_sold").orderBy(F.desc("total_sold"))


def gross_revenue_by_category(order_lines: DataFrame, products: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Recomputed ``qty * unit_price`` per category name, names compared ignoring case/accents."""
    per_product = order_lines.groupBy("product_id").agg(F.sum(F.col("qty") * F.col("unit_price")).alias("revenue"))
    per_category = per_product.join(_product_categories(products), "product_id").join(
        product_categories.select("category_id", "category_name"), "category_id"
    )
    return (
        per_category.groupBy(text_key("category_name").alias("name_key"))
        .agg(F.min("category_name").alias("category_name"), F.sum("revenue").cast(REVENUE).alias("revenue"))
        .select("category_name", "revenue")
        .orderBy(F.desc("revenue"), F.asc("category_name"))
    )


def low_stock(stock_levels: DataFrame, products: DataFrame, threshold: int = 10) -> DataFrame:
    """Stock rows at or below ``threshold`` whose product exists; unordered."""
    return (
        stock_levels.where(F.col("stock").isNotNull() & (F.col("stock") <= F.lit(threshold)))
        .join(_names(products), "product_id")
        .select("product_id", "product_name", "stock", "reserved")
    )


def low_stock_report(stock_levels: DataFrame, products: DataFrame, threshold: int = 10) -> DataFrame:
    """Products whose stock is at or below ``threshold``, lowest first."""
    return low_stock(stock_levels, products, threshold).orderBy(F.asc("stock"), F.asc("product_id"))


def restock_candidates(
    stock_levels: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    shop_orders: DataFrame,
    as_of: str | dt.datetime,
    threshold: int = 10,
    days: int = 30,
) -> DataFrame:
    """Low-stock products with their recent fulfilled units, best sellers first."""
    sold = recent_fulfilled_units(order_lines, shop_orders, days_before(as_of, days)).select("product_id", "qty")
    return (
        low_stock(stock_levels, products, threshold)
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "stock",
            "reserved",
            zero_if_null(F.col("qty"), "long").alias("qty_sold_30d"),
        )
        .orderBy(F.desc("qty_sold_30d"), F.asc("stock"), F.asc("product_id"))
    )


def product_scorecard(
    products: DataFrame,
    product_views: DataFrame,
    order_lines: DataFrame,
    shop_orders: DataFrame,
    product_reviews: DataFrame,
    stock_levels: DataFrame,
    as_of: str | dt.datetime,
    days: int = 30,
) -> DataFrame:
    """One row per product: recent views and units, ratings and stock."""
    return (
        _views_and_sales(products, product_views, order_lines, shop_orders, as_of, days)
        .join(rating_stats(product_reviews), "product_id", "left")
        .join(stock_levels.select("product_id", "stock", "reserved"), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "views_last_30d",
            "qty_sold_last_30d",
            "avg_rating",
            zero_if_null(F.col("reviews_count"), "long").alias("reviews_count"),
            "stock",
            "reserved",
        )
    )


def customer_order_summary(accounts: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per account: orders, fulfilled orders, fulfilled header revenue, last order date."""
    ok = fulfilled("status")
    per_user = (
        shop_orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(ok.cast("long")).alias("fulfilled_orders"),
            F.sum(F.when(ok, F.col("total_amount"))).alias("fulfilled_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        accounts.select("user_id")
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            zero_if_null(F.col("orders"), "long").alias("orders"),
            zero_if_null(F.col("fulfilled_orders"), "long").alias("fulfilled_orders"),
            zero_if_null(F.col("fulfilled_revenue"), REVENUE).alias("fulfilled_revenue"),
            "last_order_date",
        )
    )


def order_payment_summary(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: header total against successful and refunded payment amounts."""
    status = F.upper(F.col("payment_status"))
    per_order = payments.groupBy("order_id").agg(
        F.sum(F.when(status == "SUCCESS", F.col("amount"))).alias("paid_amount"),
        F.sum(F.when(status == "REFUNDED", F.col("amount"))).alias("refunded_amount"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return (
        shop_orders.select("order_id", "status", "total_amount")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            "status",
            "total_amount",
            zero_if_null(F.col("paid_amount"), REVENUE).alias("paid_amount"),
            zero_if_null(F.col("refunded_amount"), REVENUE).alias("refunded_amount"),
            zero_if_null(F.col("attempts"), "long").alias("attempts"),
        )
    )


def order_total_reconciliation(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders with lines whose header total is NULL or differs from their line totals."""
    per_order = order_lines.groupBy("order_id").agg(F.sum("total_price").cast(REVENUE).alias("lines_total"))
    return (
        shop_orders.select("order_id", "total_amount")
        .join(per_order, "order_id")
        .where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))
        .select(
            "order_id",
            "total_amount",
            "lines_total",
            (F.col("total_amount") - F.col("lines_total")).cast("decimal(23,2)").alias("difference"),
        )
    )


def category_monthly_revenue(
    order_lines: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    shop_orders: DataFrame,
    as_of: str | dt.datetime,
    months: int = 6,
) -> DataFrame:
    """Fulfilled line revenue and distinct orders per category and calendar month of the order.

    The month cut-off is the one of ``monthly_revenue``. Lines are grouped by (category,
    month, order) first, which the order-keyed semi join already partitions, and then by
    (category, month).
    """
    since = months_before_midnight(as_of, months)
    recent = shop_orders.where((F.col("order_date") >= since) & fulfilled("status")).select(
        "order_id", F.date_format("order_date", "yyyy-MM").alias("year_month")
    )
    known = _product_categories(products).join(product_categories.select("category_id"), "category_id", "left_semi")
    per_order = (
        order_lines.select("order_id", "product_id", "total_price")
        .join(recent, "order_id")
        .join(known, "product_id")
        .groupBy("category_id", "year_month", "order_id")
        .agg(F.sum("total_price").alias("revenue"))
    )
    per_month = per_order.groupBy("category_id", "year_month").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("orders_count")
    )
    return (
        per_month.join(product_categories.select("category_id", "category_name"), "category_id")
        .select("category_id", "category_name", "year_month", "revenue", "orders_count")
        .orderBy("year_month", F.desc("revenue"), "category_id")
    )


def abandoned_carts(carts: DataFrame, cart_lines: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """Carts with lines whose newest line was added before ``as_of - days``, most valuable first.

    Value is at the prices stored in the lines; lines without quantity or price add nothing.
    """
    per_cart = cart_lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("cart_value"),
        F.max("added_at").alias("last_added"),
    )
    return (
        carts.select("cart_id", "user_id")
        .join(per_cart, "cart_id")
        .where(F.col("last_added") < days_before(as_of, days))
        .select("cart_id", "user_id", "lines", "cart_value", "last_added")
        .orderBy(F.desc_nulls_last("cart_value"), "cart_id")
    )


def payment_method_summary(payments: DataFrame) -> DataFrame:
    """Per payment method (declared spelling; NULL for unknown or missing): attempts by outcome
    and the amount that succeeded."""
    method = canonical_enum(F.col("payment_method"), "payments", "payment_method")
    status = canonical_enum(F.col("payment_status"), "payments", "payment_status")
    return (
        payments.groupBy(method.alias("payment_method"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum((status == "SUCCESS").cast("long")).alias("succeeded"),
            F.sum((status == "FAILED").cast("long")).alias("failed"),
            F.sum((status == "REFUNDED").cast("long")).alias("refunded"),
            F.sum(F.when(status == "SUCCESS", F.col("amount"))).alias("paid_amount"),
        )
        .select(
            "payment_method",
            "attempts",
            zero_if_null(F.col("succeeded"), "long").alias("succeeded"),
            zero_if_null(F.col("failed"), "long").alias("failed"),
            zero_if_null(F.col("refunded"), "long").alias("refunded"),
            zero_if_null(F.col("paid_amount"), REVENUE).alias("paid_amount"),
        )
        .orderBy(F.desc("attempts"), F.asc_nulls_last("payment_method"))
    )


def repeat_purchase_rate(shop_orders: DataFrame, days: int = 90) -> DataFrame:
    """Per cohort (month of a user's first fulfilled order): customers, those with another
    fulfilled order within ``days`` after the first, and their share rounded half up to 4 places.

    Orders are first counted per user and day, with the day's earliest time, so that a user with
    very many orders brings one row per day to the join. That is enough: a second order on the
    first day is within any window of a day or more, and a later day counts by its earliest order.
    """
    orders = shop_orders.where(F.col("user_id").isNotNull() & fulfilled("status"))
    per_day = orders.groupBy("user_id", F.to_date("order_date").alias("_day")).agg(
        F.min("order_date").alias("_earliest"), F.count(F.lit(1)).alias("_orders")
    )
    firsts = per_day.groupBy("user_id").agg(F.min("_earliest").alias("first_date"))
    window_end = F.col("first_date") + F.make_dt_interval(F.lit(days))
    near = F.when(F.col("_earliest") == F.col("first_date"), F.col("_orders")).when(F.col("_earliest") <= window_end, F.lit(1))
    per_user = per_day.join(firsts, "user_id").groupBy("user_id", "first_date").agg(F.sum(near).alias("_n"))
    cohorts = per_user.groupBy(F.date_format("first_date", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum((F.col("_n") >= 2).cast("long")).alias("repeat_customers")
    )
    e4 = F.expr("(20000 * repeat_customers + customers) div (2 * customers)")
    return cohorts.select(
        "cohort_month",
        "customers",
        "repeat_customers",
        (e4.cast("decimal(20,0)") / F.lit(10000)).cast("decimal(7,4)").alias("repeat_rate"),
    ).orderBy("cohort_month")


def sales_by_product(order_lines: DataFrame, shop_orders: DataFrame, since: F.Column) -> DataFrame:
    """One pass over the order lines for every per-product sales figure the reports share.

    Lines meet their order's status and date in one join (left, since lines of any status
    count, even without an order), then one partially aggregated group-by yields per product:
    all lines (count, units, stored and recomputed revenue), fulfilled lines (count, units)
    and recent fulfilled lines (count, units, revenue). The result has one row per product
    with a line, so it is small enough to materialise and reuse.
    """
    headers = shop_orders.select("order_id", fulfilled("status").alias("_ok"), F.col("order_date").alias("_d"))
    lines = order_lines.select("order_id", "product_id", "qty", "unit_price", "total_price").join(headers, "order_id", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    recent = ok & (F.col("_d") >= since)
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines_all"),
        F.sum("qty").cast("long").alias("qty_all"),
        F.sum("total_price").alias("revenue_all"),
        F.sum(F.col("qty") * F.col("unit_price")).alias("gross_all"),
        F.sum(ok.cast("long")).alias("lines_fulfilled"),
        F.sum(F.when(ok, F.col("qty"))).cast("long").alias("qty_fulfilled"),
        F.sum(recent.cast("long")).alias("lines_recent"),
        F.sum(F.when(recent, F.col("qty"))).cast("long").alias("qty_recent"),
        F.sum(F.when(recent, F.col("total_price"))).alias("revenue_recent"),
    )


def reports_from_sales(
    sales: DataFrame, products: DataFrame, product_categories: DataFrame, limit: int = 10
) -> dict[str, DataFrame]:
    """Best sellers (all time and recent), category revenue over all lines, units by product
    and recomputed revenue by category name, all derived from ``sales_by_product``."""
    names = _names(products)
    sold = sales.where(F.col("lines_fulfilled") > 0)
    best = (
        sold.join(names, "product_id")
        .select("product_id", "product_name", F.col("qty_fulfilled").alias("qty_sold"))
        .orderBy(F.desc("qty_sold"), F.asc("product_id"))
        .limit(limit)
    )
    recent = (
        sales.where(F.col("lines_recent") > 0)
        .join(names, "product_id")
        .select(
            "product_id",
            "product_name",
            F.col("qty_recent").alias("total_qty_sold"),
            F.col("revenue_recent").cast(REVENUE).alias("revenue"),
        )
        .orderBy(F.desc("total_qty_sold"), F.asc("product_id"))
    )
    per_category = (
        sales.join(_product_categories(products), "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue_all").alias("revenue"))
    )
    by_category = (
        product_categories.select("category_id", "category_name")
        .join(per_category, "category_id", "left")
        .select("category_id", "category_name", zero_if_null(F.col("revenue"), REVENUE).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category_id"))
    )
    units = (
        sales.join(names, "product_id")
        .select("product_name", F.col("qty_all").alias("total_sold"))
        .orderBy(F.desc("total_sold"))
    )
    gross = (
        sales.join(_product_categories(products), "product_id")
        .join(product_categories.select("category_id", "category_name"), "category_id")
        .groupBy(text_key("category_name").alias("name_key"))
        .agg(F.min("category_name").alias("category_name"), F.sum("gross_all").cast(REVENUE).alias("revenue"))
        .select("category_name", "revenue")
        .orderBy(F.desc("revenue"), F.asc("category_name"))
    )
    return {
        "best_sellers": best,
        "best_sellers_30d": recent,
        "category_revenue_all": by_category,
        "units_sold_by_product": units,
        "gross_revenue_by_category": gross,
    }


def cohort_first_year_revenue(shop_orders: DataFrame, days: int = 365) -> DataFrame:
    """Per cohort (month of a user's first fulfilled order): customers and the fulfilled header
    revenue they brought within ``days`` of their first order (NULL amounts skipped)."""
    orders = shop_orders.where(F.col("user_id").isNotNull() & fulfilled("status")).select(
        "user_id", "order_date", "total_amount"
    )
    firsts = orders.groupBy("user_id").agg(F.min("order_date").alias("first_date"))
    in_year = F.col("order_date") < F.col("first_date") + F.make_dt_interval(F.lit(days))
    per_user = (
        orders.join(firsts, "user_id")
        .groupBy("user_id", "first_date")
        .agg(F.sum(F.when(in_year, F.col("total_amount"))).alias("_rev"))
    )
    return (
        per_user.groupBy(F.date_format("first_date", "yyyy-MM").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_rev"))
        .select("cohort_month", "customers", zero_if_null(F.col("_rev"), REVENUE).alias("first_year_revenue"))
        .orderBy("cohort_month")
    )
