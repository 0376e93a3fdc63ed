"""A small bakery: four customers, five products and five orders, one of them cancelled.

All names, figures and texts are made up for the tests. The baguette was never sold, and order
305 charges 1.00 less than its line. Every timestamp is AS_OF unless a test says otherwise, so
no date filter excludes anything.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from shopflow.schema import TABLES
from shopflow.sources.tables import Tables

AS_OF = dt.datetime(2024, 6, 15, 12, 0, 0)
U1, U2, U3, U4 = 11, 12, 13, 14


def rows(spark: SparkSession, table: str, data: list[tuple]):
    return spark.createDataFrame(data, TABLES[table])


def seed(spark: SparkSession, **overrides) -> Tables:
    t = AS_OF
    data = {
        "accounts": [
            (U1, "User One", "u1@example.com", "0000000001", "h" * 60, t),
            (U2, "User Two", "u2@example.com", None, "h" * 60, t),
            (U3, "User Three", "u3@example.com", "0000000003", "h" * 60, t),
            (U4, "User Four", "u4@example.com", None, "h" * 60, t),
        ],
        "product_categories": [(1, "Bread", None), (2, "Cakes", None)],
        "products": [
            (1, 1, "Rye loaf", "B", D("4.50"), None, t),
            (2, 1, "Seed roll", "B", D("0.80"), None, t),
            (3, 2, "Plum cake", "B", D("18.00"), None, t),
            (4, 2, "Almond tart", "B", D("6.25"), None, t),
            (5, 1, "Baguette", "B", D("2.40"), None, t),
        ],
        "stock_levels": [(1, 12, 0, t), (2, 90, 6, t), (3, 5, 0, t), (4, 30, 0, t), (5, 7, 1, t)],
        "carts": [(101, U3, t, t), (102, U1, t, t), (103, U4, t, t)],
        "cart_lines": [
            (201, 101, 2, 10, D("0.80"), t),
            (202, 101, 5, 1, D("2.40"), t),
            (203, 102, 3, 1, D("18.00"), t),
            (204, 103, 2, 4, D("0.80"), t),
        ],
        "shop_orders": [
            (301, U2, None, t, D("18.60"), D("0.00"), "Delivered"),
            (302, U3, None, t, D("18.00"), D("2.50"), "Shipped"),
            (303, U2, None, t, D("22.75"), D("0.00"), "Processing"),
            (304, U1, None, t, D("27.00"), D("0.00"), "Cancelled"),
            (305, U1, None, t, D("35.00"), D("2.50"), "Delivered"),
        ],
        "order_lines": [
            (401, 301, 2, 12, D("0.80"), D("9.60")),
            (402, 301, 1, 2, D("4.50"), D("9.00")),
            (403, 302, 3, 1, D("18.00"), D("18.00")),
            (404, 303, 4, 3, D("6.25"), D("18.75")),
            (405, 303, 2, 5, D("0.80"), D("4.00")),
            (406, 304, 1, 6, D("4.50"), D("27.00")),
            (407, 305, 3, 2, D("18.00"), D("36.00")),
        ],
        "payments": [
            (501, 301, "UPI", "SUCCESS", D("18.60"), t, '{"ref": 1}'),
            (502, 302, "Card", "FAILED", D("18.00"), None, "{}"),
            (503, 302, "Card", "SUCCESS", D("18.00"), t, '{"ref": 3}'),
            (504, 303, "COD", "INITIATED", D("22.75"), None, None),
            (505, 305, "NetBanking", "SUCCESS", D("35.00"), t, None),
        ],
        "product_reviews": [
            (601, 3, U1, 5, "t", "b", t),
            (602, 2, U2, 2, None, None, t),
            (603, 3, U3, 4, "t", None, t),
            (604, 1, U3, 4, None, None, t),
        ],
        "product_views": [
            (701, 3, U1, "s1", t),
            (702, 3, U3, "s2", t),
            (703, 5, U1, "s1", t),
            (704, 4, U2, "s3", t),
            (705, 3, None, "s4", t),
            (706, 5, U3, "s2", t),
        ],
        "addresses": [
            (34, U3, "4", "Mill Lane", "Leeds", "Yorks", "LS1", "UK", "Home"),
            (33, U3, "9", "High Street", "leeds", "Yorks", "LS2", "UK", "Office"),
            (32, U1, "1", "Quay", "Hull", "Yorks", "HU1", "UK", "Home"),
            (31, U2, "7", "Rue Verte", "Lyon", None, "69001", "France", "Home"),
        ],
        "search_logs": [
            (801, U2, "rolls", 2, t),
            (802, U1, "cake", 1, t),
            (803, None, "rolls", 2, t),
            (804, U3, "tart", 1, t),
            (805, U3, "bagel", 0, t),
        ],
    }
    data.update(overrides)
    return Tables(spark, None, {name: rows(spark, name, r) for name, r in data.items()})
