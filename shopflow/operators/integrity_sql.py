"""Reference SQL (DuckDB dialect) for the integrity checks and enum normalisation.

Violations are ``table_name, rule, row_key``. Text equality ignoring case and accents is
``lower(strip_accents(x))``; ``length`` counts characters and ``strlen`` counts UTF-8 bytes.
"""

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, 'not_null:full_name' AS rule, user_id AS row_key FROM accounts WHERE full_name IS NULL
  UNION ALL SELECT 'accounts', 'not_null:email', user_id FROM accounts WHERE email IS NULL
  UNION ALL SELECT 'accounts', 'not_null:password_hash', user_id FROM accounts WHERE password_hash IS NULL
  UNION ALL SELECT 'product_categories', 'not_null:category_name', category_id FROM product_categories WHERE category_name IS NULL
  UNION ALL SELECT 'products', 'not_null:product_name', product_id FROM products WHERE product_name IS NULL
  UNION ALL SELECT 'products', 'not_null:price', product_id FROM products WHERE price IS NULL
  UNION ALL SELECT 'carts', 'not_null:user_id', cart_id FROM carts WHERE user_id IS NULL
  UNION ALL SELECT 'cart_lines', 'not_null:cart_id', cart_item_id FROM cart_lines WHERE cart_id IS NULL
  UNION ALL SELECT 'cart_lines', 'not_null:product_id', cart_item_id FROM cart_lines WHERE product_id IS NULL
  UNION ALL SELECT 'cart_lines', 'not_null:quantity', cart_item_id FROM cart_lines WHERE quantity IS NULL
  UNION ALL SELECT 'cart_lines', 'not_null:unit_price', cart_item_id FROM cart_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'shop_orders', 'not_null:total_amount', order_id FROM shop_orders WHERE total_amount IS NULL
  UNION ALL SELECT 'order_lines', 'not_null:order_id', order_item_id FROM order_lines WHERE order_id IS NULL
  UNION ALL SELECT 'order_lines', 'not_null:product_id', order_item_id FROM order_lines WHERE product_id IS NULL
  UNION ALL SELECT 'order_lines', 'not_null:qty', order_item_id FROM order_lines WHERE qty IS NULL
  UNION ALL SELECT 'order_lines', 'not_null:unit_price', order_item_id FROM order_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'order_lines', 'not_null:total_price', order_item_id FROM order_lines WHERE total_price IS NULL
  UNION ALL SELECT 'payments', 'not_null:order_id', payment_id FROM payments WHERE order_id IS NULL
  UNION ALL SELECT 'payments', 'not_null:payment_method', payment_id FROM payments WHERE payment_method IS NULL
  UNION ALL SELECT 'payments', 'not_null:amount', payment_id FROM payments WHERE amount IS NULL
  UNION ALL SELECT 'product_reviews', 'not_null:product_id', review_id FROM product_reviews WHERE product_id IS NULL
  UNION ALL SELECT 'product_reviews', 'not_null:user_id', review_id FROM product_reviews WHERE user_id IS NULL
  UNION ALL SELECT 'product_reviews', 'not_null:rating', review_id FROM product_reviews WHERE rating IS NULL
  UNION ALL SELECT 'product_views', 'not_null:product_id', view_id FROM product_views WHERE product_id IS NULL
)
"""

CHECK_PRIMARY_KEYS_SQL = """
WITH k AS (
  SELECT 'product_categories' AS table_name, category_id AS row_key, COUNT(*) AS n FROM product_categories GROUP BY 2
  UNION ALL SELECT 'products', product_id, COUNT(*) FROM products GROUP BY 2
  UNION ALL SELECT 'stock_levels', product_id, COUNT(*) FROM stock_levels GROUP BY 2
  UNION ALL SELECT 'accounts', user_id, COUNT(*) FROM accounts GROUP BY 2
  UNION ALL SELECT 'carts', cart_id, COUNT(*) FROM carts GROUP BY 2
  UNION ALL SELECT 'cart_lines', cart_item_id, COUNT(*) FROM cart_lines GROUP BY 2
  UNION ALL SELECT 'shop_orders', order_id, COUNT(*) FROM shop_orders GROUP BY 2
  UNION ALL SELECT 'order_lines', order_item_id, COUNT(*) FROM order_lines GROUP BY 2
  UNION ALL SELECT 'payments', payment_id, COUNT(*) FROM payments GROUP BY 2
  UNION ALL SELECT 'product_reviews', review_id, COUNT(*) FROM product_reviews GROUP BY 2
  UNION ALL SELECT 'product_views', view_id, COUNT(*) FROM product_views GROUP BY 2
  UNION ALL SELECT 'search_logs', search_id, COUNT(*) FROM search_logs GROUP BY 2)
SELECT table_name, 'primary_key' AS rule, row_key FROM k WHERE row_key IS NULL OR n > 1
"""

CHECK_UNIQUE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, 'unique:email' AS rule, user_id AS row_key FROM accounts
  WHERE email IS NOT NULL AND lower(strip_accents(email)) IN (
    SELECT lower(strip_accents(email)) FROM accounts WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'accounts', 'unique:phone', user_id FROM accounts
  WHERE phone IS NOT NULL AND lower(strip_accents(phone)) IN (
    SELECT lower(strip_accents(phone)) FROM accounts WHERE phone IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'product_categories', 'unique:category_name', category_id FROM product_categories
  WHERE category_name IS NOT NULL AND lower(strip_accents(category_name)) IN (
    SELECT lower(strip_accents(category_name)) FROM product_categories WHERE category_name IS NOT NULL
    GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'carts', 'unique:user_id', cart_id FROM carts
  WHERE user_id IN (SELECT user_id FROM carts WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'cart_lines', 'unique:cart_id,product_id', l.cart_item_id FROM cart_lines l
  JOIN (SELECT cart_id, product_id FROM cart_lines WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY 1, 2 HAVING COUNT(*) > 1) d
    ON d.cart_id = l.cart_id AND d.product_id = l.product_id
)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'carts' AS table_name, 'fk:user_id' AS rule, cart_id AS row_key FROM carts c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id)
  UNION ALL SELECT 'shop_orders', 'fk:user_id', order_id FROM shop_orders c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id)
  UNION ALL SELECT 'product_reviews', 'fk:user_id', review_id FROM product_reviews c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id)
  UNION ALL SELECT 'product_views', 'fk:user_id', view_id FROM product_views c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id)
  UNION ALL SELECT 'search_logs', 'fk:user_id', search_id FROM search_logs c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id)
  UNION ALL SELECT 'cart_lines', 'fk:cart_id', cart_item_id FROM cart_lines c
  WHERE cart_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM carts p WHERE p.cart_id = c.cart_id)
  UNION ALL SELECT 'order_lines', 'fk:order_id', order_item_id FROM order_lines c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
  UNION ALL SELECT 'payments', 'fk:order_id', payment_id FROM payments c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
  UNION ALL SELECT 'products', 'fk:category_id', product_id FROM products c
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_categories p WHERE p.category_id = c.category_id)
  UNION ALL SELECT 'stock_levels', 'fk:product_id', product_id FROM stock_levels c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
  UNION ALL SELECT 'cart_lines', 'fk:product_id', cart_item_id FROM cart_lines c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
  UNION ALL SELECT 'order_lines', 'fk:product_id', order_item_id FROM order_lines c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
  UNION ALL SELECT 'product_reviews', 'fk:product_id', review_id FROM product_reviews c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
  UNION ALL SELECT 'product_views', 'fk:product_id', view_id FROM product_views c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
)
"""

CHECK_ENUMS_SQL = """
SELECT 'payments' AS table_name, 'enum:payment_method' AS rule, payment_id AS row_key FROM payments
WHERE payment_method IS NOT NULL AND upper(payment_method) NOT IN ('UPI', 'CARD', 'NETBANKING', 'COD')
UNION ALL
SELECT 'payments', 'enum:payment_status', payment_id FROM payments
WHERE payment_status IS NOT NULL AND upper(payment_status) NOT IN ('INITIATED', 'SUCCESS', 'FAILED', 'REFUNDED')
UNION ALL
SELECT 'shop_orders', 'enum:status', order_id FROM shop_orders
WHERE status IS NOT NULL
  AND upper(status) NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'REFUNDED')
"""

CHECK_RATING_RANGE_SQL = """
SELECT 'product_reviews' AS table_name, 'rating_range' AS rule, review_id AS row_key
FROM product_reviews WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
"""

CHECK_TYPES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, 'length:full_name' AS rule, user_id AS row_key FROM accounts WHERE length(full_name) > 100
  UNION ALL SELECT 'accounts', 'length:email', user_id FROM accounts WHERE length(email) > 100
  UNION ALL SELECT 'accounts', 'length:phone', user_id FROM accounts WHERE length(phone) > 15
  UNION ALL SELECT 'accounts', 'length:password_hash', user_id FROM accounts WHERE length(password_hash) > 255
  UNION ALL SELECT 'product_categories', 'length:category_name', category_id FROM product_categories
    WHERE length(category_name) > 100
  UNION ALL SELECT 'product_categories', 'length:description', category_id FROM product_categories
    WHERE length(description) > 255
  UNION ALL SELECT 'products', 'length:product_name', product_id FROM products WHERE length(product_name) > 200
  UNION ALL SELECT 'products', 'length:brand', product_id FROM products WHERE length(brand) > 100
  UNION ALL SELECT 'products', 'length:description', product_id FROM products WHERE strlen(description) > 65535
  UNION ALL SELECT 'product_reviews', 'length:title', review_id FROM product_reviews WHERE length(title) > 255
  UNION ALL SELECT 'product_reviews', 'length:body', review_id FROM product_reviews WHERE strlen(body) > 65535
  UNION ALL SELECT 'product_views', 'length:session_id', view_id FROM product_views WHERE length(session_id) > 255
  UNION ALL SELECT 'search_logs', 'length:query_text', search_id FROM search_logs WHERE length(query_text) > 500
)
"""

CHECK_JSON_SQL = """
SELECT 'payments' AS table_name, 'json' AS rule, payment_id AS row_key
FROM payments WHERE gateway_response IS NOT NULL AND NOT json_valid(gateway_response)
"""

NORMALIZE_ENUMS_SQL = """
SELECT 'shop_orders' AS table_name, 'status' AS column_name, status AS raw_value,
       CASE upper(status) WHEN 'PENDING' THEN 'Pending' WHEN 'PROCESSING' THEN 'Processing'
         WHEN 'SHIPPED' THEN 'Shipped' WHEN 'DELIVERED' THEN 'Delivered'
         WHEN 'CANCELLED' THEN 'Cancelled' WHEN 'REFUNDED' THEN 'Refunded' END AS canonical,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM shop_orders WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'payments', 'payment_method', payment_method,
       CASE upper(payment_method) WHEN 'UPI' THEN 'UPI' WHEN 'CARD' THEN 'Card'
         WHEN 'NETBANKING' THEN 'NetBanking' WHEN 'COD' THEN 'COD' END,
       CAST(COUNT(*) AS BIGINT)
FROM payments WHERE payment_method IS NOT NULL GROUP BY payment_method
UNION ALL
SELECT 'payments', 'payment_status', payment_status,
       CASE upper(payment_status) WHEN 'INITIATED' THEN 'INITIATED' WHEN 'SUCCESS' THEN 'SUCCESS'
         WHEN 'FAILED' THEN 'FAILED' WHEN 'REFUNDED' THEN 'REFUNDED' END,
       CAST(COUNT(*) AS BIGINT)
FROM payments WHERE payment_status IS NOT NULL GROUP BY payment_status
"""

SCAN_TABLES_SQL = """
SELECT 'product_categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) * 3 - COUNT(category_id) - COUNT(category_name) - COUNT(description) AS BIGINT) AS null_cells
FROM product_categories
UNION ALL SELECT 'products', COUNT(*), COUNT(*) * 7 - COUNT(product_id) - COUNT(category_id) - COUNT(product_name)
  - COUNT(brand) - COUNT(price) - COUNT(description) - COUNT(created_at) FROM products
UNION ALL SELECT 'stock_levels', COUNT(*), COUNT(*) * 4 - COUNT(product_id) - COUNT(stock) - COUNT(reserved)
  - COUNT(last_updated) FROM stock_levels
UNION ALL SELECT 'accounts', COUNT(*), COUNT(*) * 6 - COUNT(user_id) - COUNT(full_name) - COUNT(email) - COUNT(phone)
  - COUNT(password_hash) - COUNT(created_at) FROM accounts
UNION ALL SELECT 'carts', COUNT(*), COUNT(*) * 4 - COUNT(cart_id) - COUNT(user_id) - COUNT(created_at)
  - COUNT(updated_at) FROM carts
UNION ALL SELECT 'cart_lines', COUNT(*), COUNT(*) * 6 - COUNT(cart_item_id) - COUNT(cart_id) - COUNT(product_id)
  - COUNT(quantity) - COUNT(unit_price) - COUNT(added_at) FROM cart_lines
UNION ALL SELECT 'shop_orders', COUNT(*), COUNT(*) * 7 - COUNT(order_id) - COUNT(user_id) - COUNT(address_id)
  - COUNT(order_date) - COUNT(total_amount) - COUNT(shipping_amount) - COUNT(status) FROM shop_orders
UNION ALL SELECT 'order_lines', COUNT(*), COUNT(*) * 6 - COUNT(order_item_id) - COUNT(order_id) - COUNT(product_id)
  - COUNT(qty) - COUNT(unit_price) - COUNT(total_price) FROM order_lines
UNION ALL SELECT 'payments', COUNT(*), COUNT(*) * 7 - COUNT(payment_id) - COUNT(order_id) - COUNT(payment_method)
  - COUNT(payment_status) - COUNT(amount) - COUNT(paid_at) - COUNT(gateway_response) FROM payments
UNION ALL SELECT 'product_reviews', COUNT(*), COUNT(*) * 7 - COUNT(review_id) - COUNT(product_id) - COUNT(user_id)
  - COUNT(rating) - COUNT(title) - COUNT(body) - COUNT(created_at) FROM product_reviews
UNION ALL SELECT 'product_views', COUNT(*), COUNT(*) * 5 - COUNT(view_id) - COUNT(product_id) - COUNT(user_id)
  - COUNT(session_id) - COUNT(viewed_at) FROM product_views
UNION ALL SELECT 'search_logs', COUNT(*), COUNT(*) * 5 - COUNT(search_id) - COUNT(user_id) - COUNT(query_text)
  - COUNT(result_count) - COUNT(searched_at) FROM search_logs
"""

CREATE_TABLES_SQL = """
SELECT table_name, row_count FROM (
""" + SCAN_TABLES_SQL + """
)
UNION ALL SELECT 'addresses', COUNT(*) FROM addresses
UNION ALL SELECT 'shipments', COUNT(*) FROM shipments
UNION ALL SELECT 'product_images', COUNT(*) FROM product_images
"""

# Every check over one snapshot, one row per (table, rule, row key).
INTEGRITY_AUDIT_SQL = (
    "SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(
        f"SELECT * FROM ({q})"
        for q in (
            CHECK_NOT_NULL_SQL,
            CHECK_PRIMARY_KEYS_SQL,
            CHECK_UNIQUE_SQL,
            CHECK_FOREIGN_KEYS_SQL,
            CHECK_ENUMS_SQL,
            CHECK_RATING_RANGE_SQL,
            CHECK_TYPES_SQL,
            CHECK_JSON_SQL,
        )
    )
    + ")"
)

# Rows rejected on load: those reported by a rule decided by the row alone.
_ROW_RULES = " UNION ALL ".join(
    f"SELECT table_name, row_key FROM ({q})"
    for q in (CHECK_NOT_NULL_SQL, CHECK_ENUMS_SQL, CHECK_RATING_RANGE_SQL, CHECK_TYPES_SQL, CHECK_JSON_SQL)
)

_TABLE_KEYS = (
    ("product_categories", "category_id"),
    ("products", "product_id"),
    ("stock_levels", "product_id"),
    ("accounts", "user_id"),
    ("carts", "cart_id"),
    ("cart_lines", "cart_item_id"),
    ("shop_orders", "order_id"),
    ("order_lines", "order_item_id"),
    ("payments", "payment_id"),
    ("product_reviews", "review_id"),
    ("product_views", "view_id"),
    ("search_logs", "search_id"),
)

LOAD_RAW_TABLES_SQL = (
    f"WITH rejected AS ({_ROW_RULES})\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows_read,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}
    WHERE {k} NOT IN (SELECT row_key FROM rejected WHERE table_name = '{t}'))) AS BIGINT) AS rows_loaded,
  CAST((SELECT COUNT(*) FROM {t}
    WHERE {k} IN (SELECT row_key FROM rejected WHERE table_name = '{t}')) AS BIGINT) AS rows_quarantined"""
        for t, k in _TABLE_KEYS
    )
)

def _broken(table: str, rule: str, condition: str) -> str:
    """Rows of a table that meet a condition, as rows of violations; the key is the first column."""
    key = {"addresses": "address_id", "shipments": "shipment_id", "product_images": "image_id", "shop_orders": "order_id"}[table]
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, {key} AS row_key FROM {table} WHERE {condition}"


LOAD_DELIVERY_TABLES_SQL = " UNION ALL ".join(
    [
        _broken("addresses", "not_null:user_id", "user_id IS NULL"),
        _broken("shipments", "not_null:order_id", "order_id IS NULL"),
        _broken("product_images", "not_null:product_id", "product_id IS NULL"),
        _broken("product_images", "not_null:image_url", "image_url IS NULL"),
        _broken("addresses", "enum:address_type", "UPPER(address_type) NOT IN ('HOME', 'OFFICE')"),
        _broken("addresses", "length:house_no", "LENGTH(house_no) > 100"),
        _broken("addresses", "length:street", "LENGTH(street) > 255"),
        _broken("addresses", "length:city", "LENGTH(city) > 100"),
        _broken("addresses", "length:state", "LENGTH(state) > 100"),
        _broken("addresses", "length:pincode", "LENGTH(pincode) > 10"),
        _broken("addresses", "length:country", "LENGTH(country) > 50"),
        _broken("shipments", "length:carrier", "LENGTH(carrier) > 100"),
        _broken("shipments", "length:tracking_number", "LENGTH(tracking_number) > 200"),
        _broken("shipments", "length:status", "LENGTH(status) > 50"),
        _broken("product_images", "length:image_url", "LENGTH(image_url) > 1024"),
        _broken("addresses", "fk:user_id", "user_id NOT IN (SELECT user_id FROM accounts)"),
        _broken("shipments", "fk:order_id", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
        _broken("product_images", "fk:product_id", "product_id NOT IN (SELECT product_id FROM products)"),
        _broken("shop_orders", "fk:address_id", "address_id NOT IN (SELECT address_id FROM addresses)"),
    ]
)

# Groups grow by their links until the smallest id has reached every account of them.
MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE keyed AS (
  SELECT user_id, LOWER(STRIP_ACCENTS(email)) AS email, LOWER(STRIP_ACCENTS(phone)) AS phone FROM accounts),
links AS (
  SELECT a.user_id AS a, b.user_id AS b FROM keyed a JOIN keyed b ON a.email = b.email
  UNION SELECT a.user_id, b.user_id FROM keyed a JOIN keyed b ON a.phone = b.phone),
reached AS (
  SELECT user_id, user_id AS other FROM accounts
  UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT user_id, MIN(other) AS kept_user_id FROM reached GROUP BY user_id
"""


def _intact(column: str, parent: str) -> str:
    return f"({column} IS NULL OR {column} IN (SELECT {column} FROM {parent}))"


# Per table: which rows stay, and which of those lose a reference. Only carts and addresses lose
# rows that others refer to.
_REPAIRS = {
    "accounts": ("TRUE", "FALSE"),
    "product_categories": ("TRUE", "FALSE"),
    "products": ("TRUE", f"NOT {_intact('category_id', 'product_categories')}"),
    "stock_levels": (_intact("product_id", "products"), "FALSE"),
    "product_images": (_intact("product_id", "products"), "FALSE"),
    "addresses": (_intact("user_id", "accounts"), "FALSE"),
    "carts": (_intact("user_id", "accounts"), "FALSE"),
    "cart_lines": (f"{_intact('cart_id', 'kept_carts')} AND {_intact('product_id', 'products')}", "FALSE"),
    "shop_orders": ("TRUE", f"NOT ({_intact('user_id', 'accounts')} AND {_intact('address_id', 'kept_addresses')})"),
    "order_lines": (f"{_intact('order_id', 'shop_orders')} AND {_intact('product_id', 'products')}", "FALSE"),
    "payments": (_intact("order_id", "shop_orders"), "FALSE"),
    "shipments": (_intact("order_id", "shop_orders"), "FALSE"),
    "product_reviews": (f"{_intact('product_id', 'products')} AND {_intact('user_id', 'accounts')}", "FALSE"),
    "product_views": (_intact("product_id", "products"), f"NOT {_intact('user_id', 'accounts')}"),
    "search_logs": ("TRUE", f"NOT {_intact('user_id', 'accounts')}"),
}

REPAIR_REFERENCES_SQL = f"""
WITH kept_carts AS (SELECT * FROM carts WHERE {_intact('user_id', 'accounts')}),
kept_addresses AS (SELECT * FROM addresses WHERE {_intact('user_id', 'accounts')})
""" + "UNION ALL ".join(
    f"SELECT '{table}' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER ({stays}) AS rows_after, COUNT(*) FILTER ({stays} AND {cleared}) AS rows_cleared FROM {table}\n"
    for table, (stays, cleared) in _REPAIRS.items()
)
