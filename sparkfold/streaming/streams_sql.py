"""DuckDB statements for the final state of the streaming loaders."""

from sparkfold.plans.pricing_sql import CATEGORY_YEAR_AVERAGES_SQL, PRICE_RISE_ORDERS_SQL

ORDER_LINES_STREAM_INGEST_SQL = """
SELECT * FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  AND l.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1"""

COMMENTS_STREAM_LOAD_SQL = """
SELECT * FROM comments c
WHERE body IS NOT NULL AND commented_at IS NOT NULL AND member_id IS NOT NULL
  AND post_id IS NOT NULL
  AND member_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
  AND post_id IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
  AND (reply_to_id IS NULL
       OR reply_to_id IN (SELECT comment_id FROM comments WHERE comment_id IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY comment_id) = 1"""

CATEGORY_YEAR_AVERAGE_STREAM_SQL = CATEGORY_YEAR_AVERAGES_SQL

PRICE_RISE_ALERTS_STREAM_SQL = PRICE_RISE_ORDERS_SQL

ORDER_LINE_HEADER_STREAM_SQL = """
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
h AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
SELECT l.line_id, l.order_id, l.product_id, l.order_qty, l.unit_price, l.unit_price_discount,
       h.revision, h.order_date, h.status, h.customer_id, h.currency_code
FROM l JOIN h ON l.order_id = h.order_id"""
