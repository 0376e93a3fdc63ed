"""Deletes along the relationships, on the hand-made shop."""

from __future__ import annotations

from seed import U3, seed
from shopflow.operators import deletes
from shopflow.operators.integrity import check_foreign_keys


def keys(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "k long")


def test_delete_user_cascades_and_clears(spark):
    t = seed(spark)
    doomed = sorted(tuple(r) for r in deletes.delete_cascade(t, keys(spark, U3)).collect())
    assert doomed == [("accounts", U3), ("cart_lines", 201), ("cart_lines", 202), ("carts", 101), ("product_reviews", 603), ("product_reviews", 604)]
    cleared = sorted(tuple(r) for r in deletes.delete_set_null(t, keys(spark, U3)).collect())
    assert cleared == [
        ("product_views", "user_id", 702), ("product_views", "user_id", 706),
        ("search_logs", "user_id", 804), ("search_logs", "user_id", 805), ("shop_orders", "user_id", 302),
    ]
    after = deletes.delete_accounts(t, keys(spark, U3))
    assert after["shop_orders"].where("user_id is null").count() == 1
    assert after["shop_orders"].count() == 5
    new = t.replace(**{n: df.drop("_cleared") if "_cleared" in df.columns else df for n, df in after.items()})
    assert check_foreign_keys(new).count() == 0


def test_delete_product_is_refused_when_lines_refer_to_it(spark):
    t = seed(spark)
    blocking = sorted(tuple(r) for r in deletes.delete_restrict(t, keys(spark, 2)).collect())
    assert blocking == [("cart_lines", 201, 2), ("cart_lines", 204, 2), ("order_lines", 401, 2), ("order_lines", 405, 2)]
    refused, same = deletes.delete_products(t, keys(spark, 2))
    assert refused and same["products"].count() == 5


def test_delete_unsold_product_cascades(spark):
    base = seed(spark)
    products = [tuple(r) for r in base["products"].collect()] + [(6, None, "P6", "B", None, None, None)]
    views = [tuple(r) for r in base["product_views"].collect()] + [(707, 6, None, "s", None)]
    t = seed(spark, products=products, product_views=views, stock_levels=[tuple(r) for r in base["stock_levels"].collect()] + [(6, 1, 0, None)])
    refused, after = deletes.delete_products(t, keys(spark, 6))
    assert not refused
    assert [after[n].count() for n in ("products", "stock_levels", "product_views")] == [5, 5, 6]


def test_delete_order_and_category(spark):
    t = seed(spark)
    after = deletes.delete_orders(t, keys(spark, 302))
    assert sorted(r["order_item_id"] for r in after["order_lines"].collect()) == [401, 402, 404, 405, 406, 407]
    assert after["payments"].count() == 3
    cats = deletes.delete_categories(t, keys(spark, 2))
    p4 = cats["products"].where("product_id = 4").first()
    assert p4["category_id"] is None and p4["_cleared"]
    assert cats["product_categories"].count() == 1
