"""Reference SQL (DuckDB dialect) for cart totals, the stock decrement and the stream jobs.

The stock decrement is stated by its closed form: with running totals ``P1..Pn`` of a
product's quantities in line-id order, final stock is ``max(stock, max(Pk)) - Pn``.
"""

CART_TOTALS_SQL = """
WITH l AS (SELECT cart_id, SUM(quantity * unit_price) AS t FROM cart_lines GROUP BY cart_id)
SELECT c.cart_id, CAST(l.t AS DECIMAL(12,2)) AS total_amount
FROM carts c LEFT JOIN l ON l.cart_id = c.cart_id
"""

INVENTORY_DECREMENT_SQL = """
WITH run AS (
  SELECT product_id,
         SUM(qty) OVER (PARTITION BY product_id ORDER BY order_item_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
         SUM(qty) OVER (PARTITION BY product_id) AS t
  FROM order_lines),
e AS (SELECT product_id, MAX(p) AS peak, MAX(t) AS total FROM run GROUP BY product_id)
SELECT s.product_id,
       CAST(CASE WHEN e.total IS NULL OR s.stock IS NULL THEN s.stock
                 ELSE greatest(s.stock, e.peak) - e.total END AS INTEGER) AS stock,
       CAST(CASE WHEN e.total IS NULL OR s.reserved IS NULL THEN s.reserved
                 ELSE greatest(s.reserved, e.peak) - e.total END AS INTEGER) AS reserved,
       CASE WHEN e.total IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE s.last_updated END AS last_updated
FROM stock_levels s LEFT JOIN e ON e.product_id = s.product_id
"""

STREAM_VIEW_INGEST_SQL = """
SELECT DISTINCT view_id, product_id, user_id, session_id, viewed_at FROM product_views
"""

STREAM_VIEW_COUNTS_SQL = """
SELECT product_id, CAST(viewed_at AS DATE) AS view_date, CAST(COUNT(DISTINCT view_id) AS BIGINT) AS views
FROM product_views
GROUP BY 1, 2
"""

STREAM_SEARCH_COUNTS_SQL = """
SELECT MIN(query_text) AS query_text, CAST(COUNT(*) AS BIGINT) AS freq
FROM search_logs
GROUP BY lower(strip_accents(query_text))
"""

STREAM_ORDER_LINE_INGEST_SQL = """
SELECT * FROM order_lines
WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)
"""

# The first request of a cart that names a known account and address wins it.
STREAM_CHECKOUT_SQL = """
WITH asked AS (SELECT DISTINCT * FROM checkout_requests),
valid AS (
  SELECT cart_id, SUM(quantity * unit_price) AS total
  FROM cart_lines l
  GROUP BY cart_id
  HAVING COUNT(*) FILTER (quantity IS NULL OR unit_price IS NULL OR product_id NOT IN (SELECT product_id FROM products)) = 0),
won AS (
  SELECT r.cart_id, MIN(r.request_id) AS request_id
  FROM asked r
  WHERE r.cart_id IN (SELECT cart_id FROM carts) AND r.cart_id IN (SELECT cart_id FROM valid)
    AND r.user_id IN (SELECT user_id FROM accounts) AND r.address_id IN (SELECT address_id FROM addresses)
  GROUP BY r.cart_id),
orders AS (
  SELECT w.request_id, v.total, (SELECT MAX(order_id) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY w.request_id) AS order_id
  FROM won w JOIN valid v ON v.cart_id = w.cart_id)
SELECT a.request_id, a.cart_id, CAST(o.order_id AS BIGINT) AS order_id, CAST(o.total AS DECIMAL(12,2)) AS total_amount
FROM asked a LEFT JOIN orders o ON o.request_id = a.request_id
"""

STREAM_ORDER_TRACKING_SQL = """
WITH paid AS (
  SELECT order_id, SUM(amount) FILTER (UPPER(payment_status) = 'SUCCESS') AS paid, SUM(amount) FILTER (UPPER(payment_status) = 'REFUNDED') AS refunded
  FROM payments GROUP BY order_id),
parcels AS (
  SELECT order_id, COUNT(*) AS shipments, COUNT(*) FILTER (UPPER(status) = 'DELIVERED') AS delivered FROM shipments GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(COALESCE(p.refunded, 0) AS DECIMAL(22,2)) AS refunded_amount,
       COALESCE(s.shipments, 0) AS shipments, COALESCE(s.delivered, 0) AS delivered_shipments
FROM shop_orders o LEFT JOIN paid p ON p.order_id = o.order_id LEFT JOIN parcels s ON s.order_id = o.order_id
"""
