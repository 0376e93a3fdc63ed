"""DuckDB SQL that states what the catalogue search returns with its standard parameters."""

SEARCH_PRODUCTS_SQL = r"""
WITH texts AS (
  SELECT product_id, REGEXP_EXTRACT_ALL(LOWER(STRIP_ACCENTS(CONCAT_WS(' ', product_name, brand, description))), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM products),
found AS (
  SELECT product_id, word, COUNT(*) AS f, ANY_VALUE(len) AS len
  FROM (SELECT product_id, LEN(words) AS len, UNNEST(words) AS word FROM texts) GROUP BY product_id, word),
holders AS (SELECT word, COUNT(*) AS n FROM found GROUP BY word),
searches AS (
  SELECT MIN(query_text) AS query_text, LOWER(STRIP_ACCENTS(query_text)) AS folded
  FROM search_logs WHERE query_text IS NOT NULL GROUP BY folded),
wanted AS (
  SELECT query_text, UNNEST(LIST_DISTINCT(REGEXP_EXTRACT_ALL(folded, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM searches),
shop AS (SELECT COUNT(*) AS all_products, AVG(LEN(words)) AS mean_length FROM texts),
scored AS (
  SELECT query_text, product_id,
         ROUND(SUM(LN(1 + (all_products - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2::DOUBLE * f / (f + 0.3::DOUBLE + 0.9::DOUBLE * len / mean_length)), 6) AS score
  FROM wanted JOIN found USING (word) JOIN holders USING (word) CROSS JOIN shop
  GROUP BY query_text, product_id)
SELECT * FROM (
  SELECT query_text, CAST(ROW_NUMBER() OVER (PARTITION BY query_text ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score FROM scored)
WHERE rank <= 10
"""
