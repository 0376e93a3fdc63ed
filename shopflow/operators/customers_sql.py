"""DuckDB SQL that states what the jobs in ``customers`` return with their standard parameters."""

from shopflow.operators.reports_sql import BOUGHT_TOGETHER_SQL

CUSTOMER_VISITS_SQL = """
WITH activities AS (
  SELECT user_id, viewed_at AS t, 'view' AS kind, product_id FROM (SELECT DISTINCT * FROM product_views)
  UNION ALL SELECT user_id, searched_at, 'search', NULL FROM search_logs
  UNION ALL SELECT user_id, order_date, 'order', NULL FROM shop_orders),
marked AS (
  SELECT *, COALESCE(t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, FALSE) AS starts
  FROM activities WHERE user_id IS NOT NULL),
numbered AS (
  SELECT *, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked)
SELECT user_id, MIN(t) AS started_at, MAX(t) AS ended_at, COUNT(*) FILTER (kind = 'view') AS views,
       COUNT(*) FILTER (kind = 'search') AS searches, COUNT(*) FILTER (kind = 'order') AS orders, COUNT(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, visit
"""

SEARCH_REVENUE_SQL = """
WITH credited AS (
  SELECT o.order_id, ANY_VALUE(o.total_amount) AS total_amount, ARG_MAX(s.search_id, (s.searched_at, s.search_id)) AS search_id
  FROM shop_orders o JOIN search_logs s ON s.user_id = o.user_id AND s.searched_at BETWEEN o.order_date - INTERVAL 30 DAY AND o.order_date
  WHERE UPPER(o.status) IN ('PROCESSING', 'SHIPPED', 'DELIVERED')
  GROUP BY o.order_id),
led AS (SELECT search_id, COUNT(*) AS orders, SUM(total_amount) AS revenue FROM credited GROUP BY search_id)
SELECT MIN(s.query_text) AS query_text, COUNT(*) AS searches, CAST(COALESCE(SUM(l.orders), 0) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(l.revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM search_logs s LEFT JOIN led l ON l.search_id = s.search_id
GROUP BY LOWER(STRIP_ACCENTS(s.query_text))
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH together AS ({BOUGHT_TOGETHER_SQL}),
bought AS (
  SELECT DISTINCT o.user_id, l.product_id
  FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
  WHERE UPPER(o.status) IN ('PROCESSING', 'SHIPPED', 'DELIVERED') AND o.user_id IN (SELECT user_id FROM accounts)),
offered AS (
  SELECT b.user_id, t.companion_id AS product_id, CAST(SUM(t.orders) AS BIGINT) AS score
  FROM bought b JOIN together t ON t.product_id = b.product_id
  GROUP BY b.user_id, t.companion_id)
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
  FROM offered WHERE (user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM bought))
WHERE rank <= 10
"""
