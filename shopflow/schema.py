"""The shop's tables: column types, keys, defaults, enums and relationships.

Everything here is plain data. The operators read it to decide which columns to check,
which relationships to follow on delete and how to lay files out; nothing in this module
touches Spark beyond building ``StructType`` values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY10 = DecimalType(10, 2)
MONEY12 = DecimalType(12, 2)
TS = TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TABLES: dict[str, StructType] = {
    "product_categories": _struct(
        ("category_id", LongType()),
        ("category_name", StringType()),
        ("description", StringType()),
    ),
    "products": _struct(
        ("product_id", LongType()),
        ("category_id", LongType()),
        ("product_name", StringType()),
        ("brand", StringType()),
        ("price", MONEY10),
        ("description", StringType()),
        ("created_at", TS),
    ),
    "stock_levels": _struct(
        ("product_id", LongType()),
        ("stock", IntegerType()),
        ("reserved", IntegerType()),
        ("last_updated", TS),
    ),
    "accounts": _struct(
        ("user_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("password_hash", StringType()),
        ("created_at", TS),
    ),
    "carts": _struct(
        ("cart_id", LongType()),
        ("user_id", LongType()),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "cart_lines": _struct(
        ("cart_item_id", LongType()),
        ("cart_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", MONEY10),
        ("added_at", TS),
    ),
    "shop_orders": _struct(
        ("order_id", LongType()),
        ("user_id", LongType()),
        ("address_id", LongType()),
        ("order_date", TS),
        ("total_amount", MONEY12),
        ("shipping_amount", MONEY10),
        ("status", StringType()),
    ),
    "order_lines": _struct(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("qty", IntegerType()),
        ("unit_price", MONEY12),
        ("total_price", MONEY12),
    ),
    "payments": _struct(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("payment_method", StringType()),
        ("payment_status", StringType()),
        ("amount", MONEY12),
        ("paid_at", TS),
        ("gateway_response", StringType()),
    ),
    "product_reviews": _struct(
        ("review_id", LongType()),
        ("product_id", LongType()),
        ("user_id", LongType()),
        ("rating", ByteType()),
        ("title", StringType()),
        ("body", StringType()),
        ("created_at", TS),
    ),
    "product_views": _struct(
        ("view_id", LongType()),
        ("product_id", LongType()),
        ("user_id", LongType()),
        ("session_id", StringType()),
        ("viewed_at", TS),
    ),
    "search_logs": _struct(
        ("search_id", LongType()),
        ("user_id", LongType()),
        ("query_text", StringType()),
        ("result_count", IntegerType()),
        ("searched_at", TS),
    ),
    "addresses": _struct(
        ("address_id", LongType()),
        ("user_id", LongType()),
        ("house_no", StringType()),
        ("street", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("pincode", StringType()),
        ("country", StringType()),
        ("address_type", StringType()),
    ),
    "shipments": _struct(
        ("shipment_id", LongType()),
        ("order_id", LongType()),
        ("carrier", StringType()),
        ("tracking_number", StringType()),
        ("shipped_at", TS),
        ("delivered_at", TS),
        ("status", StringType()),
    ),
    "product_images": _struct(
        ("image_id", LongType()),
        ("product_id", LongType()),
        ("image_url", StringType()),
        ("is_primary", BooleanType()),
    ),
}

# Delivery and display tables have a load of their own, which also checks their references.
DELIVERY_TABLES: tuple[str, ...] = ("addresses", "shipments", "product_images")

# The tables that the integrity audit and the raw ingest cover.
TABLE_NAMES: tuple[str, ...] = tuple(t for t in TABLES if t not in DELIVERY_TABLES)

# Feeds that other systems deliver; they are read, but aren't tables of the shop.
FEEDS: dict[str, StructType] = {
    "checkout_requests": _struct(
        ("request_id", LongType()),
        ("cart_id", LongType()),
        ("user_id", LongType()),
        ("address_id", LongType()),
        ("requested_at", TS),
    ),
}


def primary_key(table: str) -> str:
    """Every table is keyed by its first column."""
    return TABLES[table].fieldNames()[0]


# Tables whose key is generated on insert (auto-increment); stock_levels is keyed by product.
GENERATED_KEYS: frozenset[str] = frozenset(t for t in TABLES if t != "stock_levels")

# Declared enum lists, in declaration order.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("shop_orders", "status"): (
        "Pending",
        "Processing",
        "Shipped",
        "Delivered",
        "Cancelled",
        "Refunded",
    ),
    ("payments", "payment_method"): ("UPI", "Card", "NetBanking", "COD"),
    ("payments", "payment_status"): ("INITIATED", "SUCCESS", "FAILED", "REFUNDED"),
    ("addresses", "address_type"): ("Home", "Office"),
}

# Order statuses that count as a sale in the sales reports.
FULFILLED_STATUSES: tuple[str, ...] = ("Processing", "Shipped", "Delivered")

# Required columns. Columns a deletion may clear (products.category_id, shop_orders.user_id
# and address_id) are deliberately absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "accounts": ("full_name", "email", "password_hash"),
    "product_categories": ("category_name",),
    "products": ("product_name", "price"),
    "carts": ("user_id",),
    "cart_lines": ("cart_id", "product_id", "quantity", "unit_price"),
    "shop_orders": ("total_amount",),
    "order_lines": ("order_id", "product_id", "qty", "unit_price", "total_price"),
    "payments": ("order_id", "payment_method", "amount"),
    "product_reviews": ("product_id", "user_id", "rating"),
    "product_views": ("product_id",),
    "addresses": ("user_id",),
    "shipments": ("order_id",),
    "product_images": ("product_id", "image_url"),
}

# Text limits in characters (Unicode code points).
CHAR_LIMITS: dict[tuple[str, str], int] = {
    ("accounts", "full_name"): 100,
    ("accounts", "email"): 100,
    ("accounts", "phone"): 15,
    ("accounts", "password_hash"): 255,
    ("product_categories", "category_name"): 100,
    ("product_categories", "description"): 255,
    ("products", "product_name"): 200,
    ("products", "brand"): 100,
    ("product_reviews", "title"): 255,
    ("product_views", "session_id"): 255,
    ("search_logs", "query_text"): 500,
    ("addresses", "house_no"): 100,
    ("addresses", "street"): 255,
    ("addresses", "city"): 100,
    ("addresses", "state"): 100,
    ("addresses", "pincode"): 10,
    ("addresses", "country"): 50,
    ("shipments", "carrier"): 100,
    ("shipments", "tracking_number"): 200,
    ("shipments", "status"): 50,
    ("product_images", "image_url"): 1024,
}

# Text limits in UTF-8 bytes (the 64 KiB text columns).
BYTE_LIMITS: dict[tuple[str, str], int] = {
    ("products", "description"): 65535,
    ("product_reviews", "body"): 65535,
}

RATING_RANGE: tuple[int, int] = (1, 5)

# Columns holding JSON text.
JSON_COLUMNS: tuple[tuple[str, str], ...] = (("payments", "gateway_response"),)

# Unique keys besides the primary keys; text is compared ignoring case and accents.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("accounts", ("email",)),
    ("accounts", ("phone",)),
    ("product_categories", ("category_name",)),
    ("carts", ("user_id",)),
    ("cart_lines", ("cart_id", "product_id")),
)


@dataclass(frozen=True)
class Relationship:
    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str  # "cascade", "restrict" or "set_null"


RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("carts", "user_id", "accounts", "user_id", "cascade"),
    Relationship("shop_orders", "user_id", "accounts", "user_id", "set_null"),
    Relationship("product_reviews", "user_id", "accounts", "user_id", "cascade"),
    Relationship("product_views", "user_id", "accounts", "user_id", "set_null"),
    Relationship("search_logs", "user_id", "accounts", "user_id", "set_null"),
    Relationship("cart_lines", "cart_id", "carts", "cart_id", "cascade"),
    Relationship("order_lines", "order_id", "shop_orders", "order_id", "cascade"),
    Relationship("payments", "order_id", "shop_orders", "order_id", "cascade"),
    Relationship("products", "category_id", "product_categories", "category_id", "set_null"),
    Relationship("stock_levels", "product_id", "products", "product_id", "cascade"),
    Relationship("cart_lines", "product_id", "products", "product_id", "restrict"),
    Relationship("order_lines", "product_id", "products", "product_id", "restrict"),
    Relationship("product_reviews", "product_id", "products", "product_id", "cascade"),
    Relationship("product_views", "product_id", "products", "product_id", "cascade"),
)

# References from and to the delivery and display tables.
DELIVERY_RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("addresses", "user_id", "accounts", "user_id", "cascade"),
    Relationship("shop_orders", "address_id", "addresses", "address_id", "set_null"),
    Relationship("shipments", "order_id", "shop_orders", "order_id", "cascade"),
    Relationship("product_images", "product_id", "products", "product_id", "cascade"),
)

# Column defaults. "as_of" stands for the insert time supplied by the caller.
AS_OF = "as_of"
DEFAULTS: dict[str, dict[str, object]] = {
    "accounts": {"created_at": AS_OF},
    "products": {"created_at": AS_OF},
    "stock_levels": {"stock": 0, "reserved": 0, "last_updated": AS_OF},
    "carts": {"created_at": AS_OF, "updated_at": AS_OF},
    "cart_lines": {"quantity": 1, "added_at": AS_OF},
    "shop_orders": {"order_date": AS_OF, "shipping_amount": "0.00", "status": "Pending"},
    "payments": {"payment_status": "INITIATED"},
    "product_reviews": {"created_at": AS_OF},
    "product_views": {"viewed_at": AS_OF},
    "search_logs": {"searched_at": AS_OF},
}

# File layout by lookup key: (range-sort columns, optional day column to split folders by).
# A trailing row key breaks ties, so a hot value (stock 0, the most frequent search, a
# popular product) is split over several files instead of landing in one task.
LAYOUTS: dict[str, tuple[tuple[str, ...], str | None]] = {
    "products": (("product_id", "category_id"), None),
    "stock_levels": (("stock", "product_id"), None),
    "shop_orders": (("user_id", "order_date", "order_id"), None),
    "order_lines": (("order_id", "product_id", "order_item_id"), None),
    "payments": (("order_id", "payment_id"), None),
    "product_reviews": (("product_id", "review_id"), None),
    "product_views": (("product_id", "viewed_at", "view_id"), "viewed_at"),
    "search_logs": (("query_text", "search_id"), "searched_at"),
}

# Tables whose first two layout keys are interleaved, so that a filter on either skips files.
INTERLEAVED: frozenset[str] = frozenset({"order_lines"})
