"""DuckDB statements for the price-trend jobs, written independently of the
Spark plans. Each statement reads the raw tables registered as views under their own
names. The tests run both and compare rows."""

# Cleaned inputs shared by every statement: one row per line_id, the highest-revision
# header per order, one rate row per currency_rate_id.
_CLEAN = """
lines AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1
),
headers AS (
  SELECT * FROM order_headers WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC NULLS LAST) = 1
),
rates AS (
  SELECT * FROM currency_rates
  QUALIFY row_number() OVER (PARTITION BY currency_rate_id ORDER BY currency_rate_id) = 1
)"""

_ORDER_PERIMETER = _CLEAN + """,
perimeter AS (
  SELECT l.line_id, l.order_qty, l.unit_price, l.unit_price_discount,
         CAST(l.unit_price AS DOUBLE) * (1 - l.unit_price_discount)
           / coalesce(r.average_rate, 1.0) AS unit_price_adjusted,
         CAST(year(h.order_date) AS INTEGER) AS order_year,
         s.category_id, s.category_name, r.average_rate AS currency_rate
  FROM lines l
  JOIN headers h ON l.order_id = h.order_id
  JOIN products p ON l.product_id = p.product_id
  JOIN product_subcategories s ON p.subcategory_id = s.subcategory_id
  JOIN customer_accounts c ON h.customer_id = c.customer_id
  JOIN territories t ON c.territory_id = t.territory_id
  LEFT JOIN rates r ON h.currency_rate_id = r.currency_rate_id
  WHERE rtrim(lower(t.country_region_code)) IN ('us', 'ca')
),
averages AS (
  SELECT category_id, category_name, order_year AS year,
         CASE WHEN sum(order_qty) <> 0
              THEN sum(unit_price_adjusted * order_qty) / sum(order_qty) END AS avg_price,
         CAST(sum(order_qty) AS BIGINT) AS quantity
  FROM perimeter
  GROUP BY category_id, category_name, order_year
)"""

_ORDER_CHANGES = _ORDER_PERIMETER + """,
lagged AS (
  SELECT category_id, category_name, year, avg_price,
         lag(avg_price) OVER (PARTITION BY category_id ORDER BY year) AS previous_avg_price
  FROM averages
),
changes AS (
  SELECT *, CASE WHEN previous_avg_price <> 0
                 THEN (avg_price - previous_avg_price) / previous_avg_price END AS change
  FROM lagged
)"""

ORDER_LINE_PERIMETER_SQL = "WITH " + _ORDER_PERIMETER + """
SELECT * FROM perimeter"""

CATEGORY_YEAR_AVERAGES_SQL = "WITH " + _ORDER_PERIMETER + """
SELECT * FROM averages"""

CATEGORY_PRICE_CHANGES_SQL = "WITH " + _ORDER_CHANGES + """
SELECT * FROM changes"""

PRICE_RISE_ORDERS_SQL = "WITH " + _ORDER_CHANGES + """
SELECT * FROM changes WHERE change > 0.2"""

CATEGORY_SHARE_OF_REVENUE_SQL = "WITH " + _ORDER_PERIMETER + """,
revenue AS (
  SELECT category_id, category_name, order_year AS year,
         sum(unit_price_adjusted * order_qty) AS revenue
  FROM perimeter GROUP BY category_id, category_name, order_year
)
SELECT r.category_id, r.category_name, r.year, r.revenue, y.year_revenue,
       CASE WHEN y.year_revenue <> 0 THEN r.revenue / y.year_revenue END AS share
FROM revenue r
LEFT JOIN (SELECT year, sum(revenue) AS year_revenue FROM revenue GROUP BY year) y
  ON r.year = y.year"""

PRICE_RISE_CALENDAR_SQL = "WITH " + _ORDER_PERIMETER + """,
calendar AS (
  SELECT a.category_id, a.category_name, a.year, a.avg_price, b.avg_price AS previous_avg_price,
         CASE WHEN b.avg_price <> 0 THEN (a.avg_price - b.avg_price) / b.avg_price END AS change
  FROM averages a JOIN averages b ON a.category_id = b.category_id AND b.year = a.year - 1
)
SELECT * FROM calendar WHERE change > 0.2"""

_WAREHOUSE_FACTS = _CLEAN + """,
facts AS (
  SELECT l.line_id,
         CASE WHEN h.online_order THEN 'internet' ELSE 'reseller' END AS channel,
         l.product_id,
         CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date)
              AS INTEGER) AS order_date_key,
         h.currency_code, h.territory_id, l.order_qty, l.unit_price, l.unit_price_discount
  FROM lines l JOIN headers h ON l.order_id = h.order_id
)"""

_WAREHOUSE_LINES = _WAREHOUSE_FACTS + """,
day_rates AS (
  SELECT to_currency_code AS currency_code,
         CAST(strftime(rate_date, '%Y%m%d') AS INTEGER) AS order_date_key, average_rate
  FROM rates WHERE to_currency_code <> 'USD'
  QUALIFY row_number() OVER (PARTITION BY to_currency_code, CAST(rate_date AS DATE)
                             ORDER BY currency_rate_id DESC) = 1
),
wh_lines AS (
  SELECT f.line_id, rtrim(lower(t.country_name)) AS country, s.category_name,
         CAST(f.order_date_key // 10000 AS INTEGER) AS order_year, f.order_qty,
         CAST(f.unit_price AS DOUBLE) * (1 - f.unit_price_discount)
           / CASE WHEN f.currency_code = 'USD' THEN 1.0 ELSE r.average_rate END
           AS unit_price_adjusted
  FROM facts f
  JOIN territories t ON f.territory_id = t.territory_id
  LEFT JOIN day_rates r
    ON f.currency_code = r.currency_code AND f.order_date_key = r.order_date_key
  JOIN products p ON f.product_id = p.product_id
  JOIN product_subcategories s ON p.subcategory_id = s.subcategory_id
  WHERE f.currency_code = 'USD' OR r.currency_code IS NOT NULL
),
wh_averages AS (
  SELECT country, category_name, order_year AS year,
         CASE WHEN sum(order_qty) <> 0
              THEN sum(unit_price_adjusted * order_qty) / sum(order_qty) END AS avg_price
  FROM wh_lines
  GROUP BY country, category_name, order_year
)"""


def _warehouse_rises(countries: tuple[str, ...]) -> str:
    listed = ", ".join("'" + c.lower().rstrip(" ") + "'" for c in countries)
    return "WITH " + _WAREHOUSE_LINES + f""",
kept AS (
  SELECT category_name, order_year AS year,
         CASE WHEN sum(order_qty) <> 0
              THEN sum(unit_price_adjusted * order_qty) / sum(order_qty) END AS avg_price
  FROM wh_lines WHERE country IN ({listed})
  GROUP BY category_name, order_year
),
lagged AS (
  SELECT *, lag(avg_price) OVER (PARTITION BY category_name ORDER BY year) AS previous_avg_price
  FROM kept
),
changes AS (
  SELECT *, CASE WHEN previous_avg_price <> 0
                 THEN (avg_price - previous_avg_price) / previous_avg_price END AS change
  FROM lagged
)"""


WAREHOUSE_SALES_FACTS_SQL = "WITH " + _WAREHOUSE_FACTS + """
SELECT * FROM facts"""

PRICE_RISE_WAREHOUSE_SQL = _warehouse_rises(("United States", "Canada")) + """
SELECT * FROM changes WHERE change > 0.2"""

PRICE_RISE_TERRITORY_CANADA_SQL = _warehouse_rises(("Canada",)) + """
SELECT * FROM changes WHERE change > 0.2"""

PRICE_RISE_ROW_COUNT_CANADA_SQL = _warehouse_rises(("Canada",)) + """
SELECT CAST(count(*) AS BIGINT) AS n FROM changes WHERE change > 0.2"""

PRICE_RISE_ALL_TERRITORIES_SQL = "WITH " + _WAREHOUSE_LINES + """,
lagged AS (
  SELECT *, lag(avg_price) OVER (PARTITION BY country, category_name ORDER BY year)
              AS previous_avg_price
  FROM wh_averages
),
changes AS (
  SELECT *, CASE WHEN previous_avg_price <> 0
                 THEN (avg_price - previous_avg_price) / previous_avg_price END AS change
  FROM lagged
)
SELECT * FROM changes WHERE change > 0.2"""

_GRID = _warehouse_rises(("United States", "Canada")) + """,
names AS (SELECT DISTINCT category_name FROM kept),
years AS (SELECT DISTINCT year FROM kept),
grid AS (
  SELECT n.category_name, y.year, k.avg_price
  FROM names n CROSS JOIN years y
  LEFT JOIN kept k ON k.category_name IS NOT DISTINCT FROM n.category_name AND k.year = y.year
)"""

CATEGORY_YEAR_GRID_SQL = _GRID + """
SELECT * FROM grid"""

CATEGORY_YEAR_PIVOT_SQL = _GRID + """
SELECT category_name,
       max(CASE WHEN year = 2019 THEN avg_price END) AS average_2019,
       max(CASE WHEN year = 2020 THEN avg_price END) AS average_2020,
       max(CASE WHEN year = 2021 THEN avg_price END) AS average_2021
FROM grid GROUP BY category_name"""

VALIDATE_TERRITORY_SQL = """
WITH requested(requested_name) AS (
  VALUES ('United States'), ('caNADa'), ('Atlantis '), ('Mexico')
)
SELECT DISTINCT requested_name FROM requested
WHERE requested_name IS NOT NULL
  AND rtrim(lower(requested_name)) NOT IN (
    SELECT rtrim(lower(country_name)) FROM territories WHERE country_name IS NOT NULL)"""

JOIN_COUNT_AUDIT_SQL = """
WITH s1 AS (SELECT order_id, product_id FROM order_lines),
s2 AS (SELECT s1.*, h.customer_id, h.currency_rate_id
       FROM s1 JOIN order_headers h ON s1.order_id = h.order_id),
s3 AS (SELECT s2.*, p.subcategory_id FROM s2 JOIN products p ON s2.product_id = p.product_id),
s4 AS (SELECT s3.* FROM s3 JOIN product_subcategories s ON s3.subcategory_id = s.subcategory_id),
s5 AS (SELECT s4.*, c.territory_id
       FROM s4 JOIN customer_accounts c ON s4.customer_id = c.customer_id),
s6 AS (SELECT s5.* FROM s5 JOIN territories t ON s5.territory_id = t.territory_id),
s7 AS (SELECT s6.* FROM s6 LEFT JOIN currency_rates r ON s6.currency_rate_id = r.currency_rate_id),
counts AS (
  SELECT 1 AS step_no, 'order_lines' AS step, count(*) AS n FROM s1
  UNION ALL SELECT 2, 'order_headers', count(*) FROM s2
  UNION ALL SELECT 3, 'products', count(*) FROM s3
  UNION ALL SELECT 4, 'product_subcategories', count(*) FROM s4
  UNION ALL SELECT 5, 'customer_accounts', count(*) FROM s5
  UNION ALL SELECT 6, 'territories', count(*) FROM s6
  UNION ALL SELECT 7, 'currency_rates', count(*) FROM s7
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(n AS BIGINT) AS n,
       CAST(coalesce(n - lag(n) OVER (ORDER BY step_no), 0) AS BIGINT) AS delta
FROM counts"""

PRICE_REPORT_RECONCILIATION_SQL = "WITH " + _WAREHOUSE_LINES + """,
orders_side AS (""" + "SELECT * FROM (WITH " + _ORDER_PERIMETER + """ SELECT * FROM perimeter)),
matched AS (
  SELECT coalesce(o.category_name, w.category_name) AS category_name,
         coalesce(o.order_year, w.order_year) AS year, coalesce(o.order_qty, w.order_qty) AS qty,
         CASE WHEN w.line_id IS NULL THEN 'orders' WHEN o.line_id IS NULL THEN 'warehouse' ELSE 'both' END AS presence,
         o.unit_price_adjusted AS o_price, w.unit_price_adjusted AS w_price
  FROM orders_side o FULL JOIN (
    SELECT * FROM wh_lines WHERE country IN ('united states', 'canada')) w ON o.line_id = w.line_id)
SELECT category_name, year, presence, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS quantity,
       CASE WHEN presence <> 'warehouse' THEN coalesce(sum(o_price * qty), 0) END AS orders_value,
       CASE WHEN presence <> 'orders' THEN coalesce(sum(w_price * qty), 0) END AS warehouse_value
FROM matched GROUP BY category_name, year, presence"""
