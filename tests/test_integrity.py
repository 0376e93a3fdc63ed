"""Integrity checks: the clean seed has no violations; each planted fault is found once."""

from __future__ import annotations

from decimal import Decimal as D

from seed import AS_OF, U1, U2, U3, seed
from shopflow.operators import integrity

T = AS_OF


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_seed_is_valid(spark):
    t = seed(spark)
    assert integrity.all_violations(t).count() == 0


def test_planted_faults(spark):
    # Made-up faulty rows for the test: a case-only duplicate email, an over-long phone, a
    # missing name, ratings 0 and 6, an unknown status, an unknown user and broken JSON.
    base = seed(spark)
    accounts = [
        (U1, "User One", "u1@example.com", "0000000001", "h" * 60, T),
        (U2, "User Two", "U1@EXAMPLE.COM", "+91 00000000000002", "h" * 60, T),
        (U3, None, "u3@example.com", None, "h" * 60, T),
        (14, "Four", "u4@example.com", None, "h" * 60, T),
    ]
    reviews = [tuple(r) for r in base["product_reviews"].collect()] + [(605, 1, U1, 0, None, None, T), (606, 1, U1, 6, None, None, T)]
    orders = [tuple(r) for r in base["shop_orders"].collect()] + [(306, U1, U1, T, D("1.00"), D("0.00"), "Lost"), (307, 77, U1, T, D("1.00"), D("0.00"), "pending")]
    payments = [tuple(r) for r in base["payments"].collect()] + [(506, 301, "card", "SUCCESS", D("1.00"), T, "{x"), (507, 301, "Card", "SUCCESS", D("1.00"), T, '{"a": 1, "a": 2}'), (508, 301, "Card", "SUCCESS", D("1.00"), T, "{} x")]
    views = [tuple(r) for r in base["product_views"].collect()] + [(701, 1, U1, "s1", T)]
    t = seed(spark, accounts=accounts, product_reviews=reviews, shop_orders=orders, payments=payments, product_views=views)
    assert found(integrity.check_unique(t)) == [("accounts", "unique:email", U1), ("accounts", "unique:email", U2)]
    assert found(integrity.check_rating_range(t["product_reviews"])) == [("product_reviews", "rating_range", 605), ("product_reviews", "rating_range", 606)]
    assert found(integrity.check_enums(t)) == [("shop_orders", "enum:status", 306)]
    assert found(integrity.check_types(t)) == [("accounts", "length:phone", U2)]
    assert found(integrity.check_json(t["payments"])) == [("payments", "json", 506), ("payments", "json", 508)]
    assert found(integrity.check_not_null(t)) == [("accounts", "not_null:full_name", U3)]
    assert found(integrity.check_primary_keys(t)) == [("product_views", "primary_key", 701)]
    assert found(integrity.check_foreign_keys(t)) == [("shop_orders", "fk:user_id", 307)]


def test_two_null_phones_do_not_collide_and_null_keys_are_reported(spark):
    base = seed(spark)
    carts = [(101, U1, T, T), (None, U2, T, T), (None, U3, T, T)]
    t = seed(spark, carts=carts)
    assert found(integrity.check_unique(t)) == []
    assert found(integrity.check_primary_keys(t)) == [("carts", "primary_key", None)]
    assert base["accounts"].where("phone is null").count() == 2


def test_normalize_enums(spark):
    orders = [(1, U1, U1, T, D("1.00"), D("0.00"), "delivered"), (2, U1, U1, T, D("1.00"), D("0.00"), "delivered"),
              (3, U1, U1, T, D("1.00"), D("0.00"), "Lost"), (4, U1, U1, T, D("1.00"), D("0.00"), None)]
    t = seed(spark, shop_orders=orders)
    got = {(r["table_name"], r["column_name"], r["raw_value"]): (r["canonical"], r["rows"]) for r in integrity.normalize_enums(t).collect()}
    assert got[("shop_orders", "status", "delivered")] == ("Delivered", 2)
    assert got[("shop_orders", "status", "Lost")] == (None, 1)
    assert got[("payments", "payment_method", "COD")] == ("COD", 1)


def test_long_numbers_and_deep_nesting_are_valid_json():
    import pandas as pd

    deep = 50_000
    good = ["9" * 5000, "[" * deep + "]" * deep, '{"a":' * deep + "[1, {}, []]" + "}" * deep + " ", '{"a": 1, "a": 2}', '"\\u00e9"']
    bad = ["[" * deep + "]" * (deep - 1), "[" * deep + "1 2" + "]" * deep, "[" * deep + "1," + "]" * deep, "[" * deep + '{"a"}' + "]" * deep,
           "[" * deep + "]" * deep + "x", "[" * deep + "}" + "]" * deep, "{} x", "NaN", "01", ""]
    valid = integrity._json_validator()
    assert valid(pd.Series([*good, None, *bad])).tolist()[: len(good)] == [True] * len(good)
    assert not any(valid(pd.Series(bad)))


def test_primary_keys_are_counted_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    path = f"{scratch}/carts"
    spark.range(200_000).selectExpr("id % 199999 AS cart_id", "id AS user_id").write.parquet(path)
    monkeypatch.setattr(integrity, "KEY_BYTES_PER_TASK", 100_000, raising=False)
    repeated = integrity.check_primary_keys({"carts": spark.read.parquet(path)})
    assert repeated.rdd.getNumPartitions() > 8
    assert found(repeated) == [("carts", "primary_key", 0)]


def test_missing_values_with_null_and_repeated_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "ref int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "key long")
    assert sorted(r[0] for r in integrity.missing_values(child, "ref", parent, "key").collect()) == [2, 3]
    assert sorted(r[0] for r in integrity.orphans(child, "ref", parent, "key").collect()) == [2, 2, 3]
