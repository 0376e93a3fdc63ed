"""Reference SQL (DuckDB dialect) for the reports at their default parameters.

Each constant states, over the tables registered as views under their own names, what the
report of the same name returns. Tests run it in DuckDB and compare with the Spark result.
Text compared ignoring case and accents is grouped on ``lower(strip_accents(text))``, which
agrees with the Unicode collation on the shop's text. ``as_of`` is 2025-01-01 00:00:00, so the
30-day cut-off is 2024-12-02 and the 6-month cut-off 2024-07-01.
"""

# Order statuses that count as a sale, upper-cased.
FULFILLED = "('PROCESSING', 'SHIPPED', 'DELIVERED')"

BEST_SELLERS_SQL = f"""
WITH sold AS (
  SELECT product_id, CAST(SUM(qty) AS BIGINT) AS qty_sold
  FROM order_lines
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE upper(status) IN {FULFILLED})
  GROUP BY product_id)
SELECT p.product_id, p.product_name, s.qty_sold
FROM sold s JOIN products p ON p.product_id = s.product_id
ORDER BY s.qty_sold DESC, p.product_id
LIMIT 10
"""

CATEGORY_REVENUE_ALL_SQL = """
WITH per_category AS (
  SELECT p.category_id, SUM(l.total_price) AS revenue
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  WHERE p.category_id IS NOT NULL
  GROUP BY p.category_id)
SELECT c.category_id, c.category_name, CAST(COALESCE(r.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM product_categories c LEFT JOIN per_category r ON r.category_id = c.category_id
ORDER BY revenue DESC, c.category_id
"""

MOST_VIEWED_PRODUCTS_SQL = """
SELECT v.product_id, p.product_name, CAST(COUNT(DISTINCT v.view_id) AS BIGINT) AS views
FROM product_views v JOIN products p ON p.product_id = v.product_id
WHERE v.viewed_at >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY v.product_id, p.product_name
ORDER BY views DESC, v.product_id
LIMIT 20
"""

TOP_SEARCH_QUERIES_SQL = """
SELECT MIN(query_text) AS query_text, CAST(COUNT(*) AS BIGINT) AS freq
FROM search_logs
GROUP BY lower(strip_accents(query_text))
ORDER BY freq DESC, query_text ASC NULLS LAST
LIMIT 20
"""

VIEWS_VS_SALES_SQL = f"""
WITH v AS (
  SELECT product_id, COUNT(DISTINCT view_id) AS n FROM product_views
  WHERE viewed_at >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY product_id),
s AS (
  SELECT product_id, SUM(qty) AS q FROM order_lines
  WHERE order_id IN (SELECT order_id FROM shop_orders
                     WHERE order_date >= TIMESTAMP '2024-12-02 00:00:00' AND upper(status) IN {FULFILLED})
  GROUP BY product_id)
SELECT p.product_id, p.product_name,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS views_last_30d,
       CAST(COALESCE(s.q, 0) AS BIGINT) AS qty_sold_last_30d
FROM products p LEFT JOIN v ON v.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
ORDER BY qty_sold_last_30d DESC, views_last_30d DESC, p.product_id
LIMIT 50
"""

# The mean in ten-thousandths, rounded half up in integers, then scaled exactly.
PRODUCT_RATINGS_SQL = """
WITH r AS (
  SELECT product_id, CAST(SUM(rating) AS BIGINT) AS s, COUNT(*) AS c
  FROM product_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id)
SELECT p.product_id, p.product_name,
       CAST(CAST((20000 * r.s + r.c) // (2 * r.c) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(7,4))
         AS avg_rating,
       CAST(COALESCE(r.c, 0) AS BIGINT) AS reviews_count
FROM products p LEFT JOIN r ON r.product_id = p.product_id
ORDER BY avg_rating DESC NULLS LAST, p.product_id
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-07-01 00:00:00' AND upper(status) IN {FULFILLED}
GROUP BY 1
ORDER BY 1
"""

BEST_SELLERS_30D_SQL = f"""
WITH s AS (
  SELECT product_id, CAST(SUM(qty) AS BIGINT) AS q, SUM(total_price) AS r FROM order_lines
  WHERE order_id IN (SELECT order_id FROM shop_orders
                     WHERE order_date >= TIMESTAMP '2024-12-02 00:00:00' AND upper(status) IN {FULFILLED})
  GROUP BY product_id)
SELECT p.product_id, p.product_name, s.q AS total_qty_sold, CAST(s.r AS DECIMAL(22,2)) AS revenue
FROM s JOIN products p ON p.product_id = s.product_id
ORDER BY total_qty_sold DESC, p.product_id
"""

CATEGORY_REVENUE_FULFILLED_SQL = f"""
WITH l AS (
  SELECT l.order_id, l.total_price, p.category_id
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE upper(status) IN {FULFILLED}))
SELECT c.category_id, c.category_name,
       CAST(SUM(l.total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders_count
FROM l JOIN product_categories c ON c.category_id = l.category_id
GROUP BY c.category_id, c.category_name
ORDER BY revenue DESC, c.category_id
"""

UNITS_SOLD_BY_PRODUCT_SQL = """
SELECT p.product_name, CAST(SUM(l.qty) AS BIGINT) AS total_sold
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name
ORDER BY total_sold DESC
"""

GROSS_REVENUE_BY_CATEGORY_SQL = """
WITH x AS (
  SELECT c.category_name, l.qty * l.unit_price AS v
  FROM order_lines l
  JOIN products p ON p.product_id = l.product_id
  JOIN product_categories c ON c.category_id = p.category_id)
SELECT MIN(category_name) AS category_name, CAST(SUM(v) AS DECIMAL(22,2)) AS revenue
FROM x
GROUP BY lower(strip_accents(category_name))
ORDER BY revenue DESC, category_name
"""

LOW_STOCK_REPORT_SQL = """
SELECT s.product_id, p.product_name, s.stock, s.reserved
FROM stock_levels s JOIN products p ON p.product_id = s.product_id
WHERE s.stock IS NOT NULL AND s.stock <= 10
ORDER BY s.stock, s.product_id
"""

RESTOCK_CANDIDATES_SQL = f"""
WITH sold AS (
  SELECT product_id, SUM(qty) AS q FROM order_lines
  WHERE order_id IN (SELECT order_id FROM shop_orders
                     WHERE order_date >= TIMESTAMP '2024-12-02 00:00:00' AND upper(status) IN {FULFILLED})
  GROUP BY product_id)
SELECT s.product_id, p.product_name, s.stock, s.reserved, CAST(COALESCE(q.q, 0) AS BIGINT) AS qty_sold_30d
FROM stock_levels s
JOIN products p ON p.product_id = s.product_id
LEFT JOIN sold q ON q.product_id = s.product_id
WHERE s.stock IS NOT NULL AND s.stock <= 10
ORDER BY qty_sold_30d DESC, s.stock, s.product_id
"""

PRODUCT_SCORECARD_SQL = f"""
WITH v AS (
  SELECT product_id, COUNT(DISTINCT view_id) AS n FROM product_views
  WHERE viewed_at >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY product_id),
s AS (
  SELECT product_id, SUM(qty) AS q FROM order_lines
  WHERE order_id IN (SELECT order_id FROM shop_orders
                     WHERE order_date >= TIMESTAMP '2024-12-02 00:00:00' AND upper(status) IN {FULFILLED})
  GROUP BY product_id),
r AS (
  SELECT product_id, CAST(SUM(rating) AS BIGINT) AS s, COUNT(*) AS c
  FROM product_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id)
SELECT p.product_id, p.product_name,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS views_last_30d,
       CAST(COALESCE(s.q, 0) AS BIGINT) AS qty_sold_last_30d,
       CAST(CAST((20000 * r.s + r.c) // (2 * r.c) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(7,4))
         AS avg_rating,
       CAST(COALESCE(r.c, 0) AS BIGINT) AS reviews_count,
       st.stock, st.reserved
FROM products p
LEFT JOIN v ON v.product_id = p.product_id
LEFT JOIN s ON s.product_id = p.product_id
LEFT JOIN r ON r.product_id = p.product_id
LEFT JOIN stock_levels st ON st.product_id = p.product_id
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS (
  SELECT user_id, COUNT(*) AS n,
         SUM(CASE WHEN upper(status) IN {FULFILLED} THEN 1 ELSE 0 END) AS f,
         SUM(CASE WHEN upper(status) IN {FULFILLED} THEN total_amount END) AS r,
         MAX(order_date) AS last_order_date
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.user_id,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS orders,
       CAST(COALESCE(o.f, 0) AS BIGINT) AS fulfilled_orders,
       CAST(COALESCE(o.r, 0) AS DECIMAL(22,2)) AS fulfilled_revenue,
       o.last_order_date
FROM accounts a LEFT JOIN o ON o.user_id = a.user_id
"""

ORDER_PAYMENT_SUMMARY_SQL = """
WITH p AS (
  SELECT order_id,
         SUM(CASE WHEN upper(payment_status) = 'SUCCESS' THEN amount END) AS paid,
         SUM(CASE WHEN upper(payment_status) = 'REFUNDED' THEN amount END) AS refunded,
         COUNT(*) AS n
  FROM payments GROUP BY order_id)
SELECT o.order_id, o.status, o.total_amount,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(COALESCE(p.refunded, 0) AS DECIMAL(22,2)) AS refunded_amount,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS attempts
FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, SUM(total_price) AS t FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(l.t AS DECIMAL(22,2)) AS lines_total,
       CAST(o.total_amount - l.t AS DECIMAL(23,2)) AS difference
FROM shop_orders o JOIN l ON l.order_id = o.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> l.t
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH l AS (
  SELECT p.category_id, strftime(o.order_date, '%Y-%m') AS year_month, l.order_id, l.total_price
  FROM order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  WHERE o.order_date >= TIMESTAMP '2024-07-01 00:00:00' AND upper(o.status) IN {FULFILLED})
SELECT c.category_id, c.category_name, l.year_month,
       CAST(SUM(l.total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders_count
FROM l JOIN product_categories c ON c.category_id = l.category_id
GROUP BY c.category_id, c.category_name, l.year_month
ORDER BY l.year_month, revenue DESC, c.category_id
"""

ABANDONED_CARTS_SQL = """
WITH l AS (
  SELECT cart_id, COUNT(*) AS lines, CAST(SUM(quantity * unit_price) AS DECIMAL(12,2)) AS cart_value,
         MAX(added_at) AS last_added
  FROM cart_lines GROUP BY cart_id)
SELECT c.cart_id, c.user_id, CAST(l.lines AS BIGINT) AS lines, l.cart_value, l.last_added
FROM carts c JOIN l ON l.cart_id = c.cart_id
WHERE l.last_added < TIMESTAMP '2024-12-25 00:00:00'
ORDER BY l.cart_value DESC NULLS LAST, c.cart_id
"""

PAYMENT_METHOD_SUMMARY_SQL = """
WITH p AS (
  SELECT CASE upper(payment_method) WHEN 'UPI' THEN 'UPI' WHEN 'CARD' THEN 'Card'
           WHEN 'NETBANKING' THEN 'NetBanking' WHEN 'COD' THEN 'COD' END AS payment_method,
         upper(payment_status) AS s, amount
  FROM payments)
SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE s = 'SUCCESS') AS BIGINT) AS succeeded,
       CAST(COUNT(*) FILTER (WHERE s = 'FAILED') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE s = 'REFUNDED') AS BIGINT) AS refunded,
       CAST(COALESCE(SUM(amount) FILTER (WHERE s = 'SUCCESS'), 0) AS DECIMAL(22,2)) AS paid_amount
FROM p GROUP BY payment_method
ORDER BY attempts DESC, payment_method NULLS LAST
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH o AS (
  SELECT user_id, order_date FROM shop_orders WHERE user_id IS NOT NULL AND upper(status) IN {FULFILLED}),
f AS (SELECT user_id, MIN(order_date) AS first_date FROM o GROUP BY user_id),
u AS (
  SELECT f.user_id, f.first_date,
         COUNT(*) FILTER (WHERE o.order_date <= f.first_date + INTERVAL 90 DAY) AS n
  FROM f JOIN o ON o.user_id = f.user_id GROUP BY f.user_id, f.first_date),
c AS (
  SELECT strftime(first_date, '%Y-%m') AS cohort_month, COUNT(*) AS customers,
         COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers
  FROM u GROUP BY 1)
SELECT cohort_month, CAST(customers AS BIGINT) AS customers, CAST(repeat_customers AS BIGINT) AS repeat_customers,
       CAST(CAST((20000 * repeat_customers + customers) // (2 * customers) AS DECIMAL(18,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(7,4)) AS repeat_rate
FROM c ORDER BY cohort_month
"""

COHORT_FIRST_YEAR_REVENUE_SQL = f"""
WITH o AS (
  SELECT user_id, order_date, total_amount FROM shop_orders
  WHERE user_id IS NOT NULL AND upper(status) IN {FULFILLED}),
f AS (SELECT user_id, MIN(order_date) AS first_date FROM o GROUP BY user_id),
u AS (
  SELECT f.user_id, f.first_date,
         SUM(o.total_amount) FILTER (WHERE o.order_date < f.first_date + INTERVAL 365 DAY) AS rev
  FROM f JOIN o ON o.user_id = f.user_id GROUP BY f.user_id, f.first_date)
SELECT strftime(first_date, '%Y-%m') AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COALESCE(SUM(rev), 0) AS DECIMAL(22,2)) AS first_year_revenue
FROM u GROUP BY 1 ORDER BY 1
"""

DELIVERY_TRACKING_SQL = """
SELECT o.order_id, o.status AS order_status, ANY_VALUE(a.city) AS city, COUNT(s.shipment_id) AS shipments,
       COUNT(*) FILTER (UPPER(s.status) = 'DELIVERED') AS delivered_shipments,
       COUNT(s.shipment_id) > 0 AND COUNT(s.shipment_id) = COUNT(*) FILTER (UPPER(s.status) = 'DELIVERED') AS fully_delivered,
       MIN(s.shipped_at) AS first_shipped_at, MAX(s.delivered_at) FILTER (UPPER(s.status) = 'DELIVERED') AS last_delivered_at,
       COALESCE(LIST(s.tracking_number ORDER BY s.shipment_id) FILTER (s.tracking_number IS NOT NULL), []) AS tracking_numbers
FROM shop_orders o
LEFT JOIN addresses a ON a.address_id = o.address_id
LEFT JOIN shipments s ON s.order_id = o.order_id
GROUP BY o.order_id, o.status
"""

_PLACED = """
placed AS (
  SELECT country, state, city, o.user_id, total_amount,
         LOWER(STRIP_ACCENTS(country)) AS kc, LOWER(STRIP_ACCENTS(state)) AS ks, LOWER(STRIP_ACCENTS(city)) AS kt
  FROM shop_orders o LEFT JOIN addresses a ON a.address_id = o.address_id
  WHERE UPPER(o.status) IN ('PROCESSING', 'SHIPPED', 'DELIVERED'))
"""
_SOLD = "COUNT(*) AS orders, COUNT(DISTINCT user_id) AS customers, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) AS revenue"

# One statement per level, as each groups by other columns.
REGIONAL_SALES_SQL = f"""
WITH {_PLACED}
SELECT 'city' AS level, MIN(country) AS country, MIN(state) AS state, MIN(city) AS city, {_SOLD} FROM placed GROUP BY kc, ks, kt
UNION ALL SELECT 'state', MIN(country), MIN(state), NULL, {_SOLD} FROM placed GROUP BY kc, ks
UNION ALL SELECT 'country', MIN(country), NULL, NULL, {_SOLD} FROM placed GROUP BY kc
UNION ALL SELECT 'all', NULL, NULL, NULL, {_SOLD} FROM placed
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT l.order_id, l.product_id
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE UPPER(o.status) IN ('PROCESSING', 'SHIPPED', 'DELIVERED') AND l.product_id IN (SELECT product_id FROM products)),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders
  FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND b.product_id <> a.product_id
  GROUP BY a.product_id, b.product_id)
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS INTEGER) AS rank FROM pairs)
WHERE rank <= 10
"""

VIEW_CONVERSION_SQL = """
WITH first_views AS (
  SELECT product_id, user_id, MIN(viewed_at) AS viewed_at FROM product_views WHERE user_id IS NOT NULL GROUP BY product_id, user_id),
counted AS (
  SELECT v.product_id, COUNT(*) AS viewers,
         COUNT(*) FILTER (EXISTS (
           SELECT 1 FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
           WHERE l.product_id = v.product_id AND o.user_id = v.user_id AND o.order_date >= v.viewed_at
             AND UPPER(o.status) IN ('PROCESSING', 'SHIPPED', 'DELIVERED'))) AS buyers
  FROM first_views v GROUP BY v.product_id)
SELECT p.product_id, COALESCE(c.viewers, 0) AS viewers, COALESCE(c.buyers, 0) AS buyers, c.buyers / c.viewers AS conversion
FROM products p LEFT JOIN counted c ON c.product_id = p.product_id
"""

CATALOG_EXPORT_SQL = f"""
WITH rated AS ({PRODUCT_RATINGS_SQL}),
images AS (
  SELECT product_id, MIN_BY(image_url, image_id) FILTER (is_primary) AS primary_image_url, LIST(image_url ORDER BY image_id) AS image_urls
  FROM product_images WHERE image_url IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, p.brand, c.category_name, p.price, COALESCE(s.stock > 0, FALSE) AS in_stock,
       r.avg_rating, r.reviews_count, i.primary_image_url, COALESCE(i.image_urls, []) AS image_urls
FROM products p
LEFT JOIN product_categories c ON c.category_id = p.category_id
LEFT JOIN stock_levels s ON s.product_id = p.product_id
LEFT JOIN rated r ON r.product_id = p.product_id
LEFT JOIN images i ON i.product_id = p.product_id
"""
