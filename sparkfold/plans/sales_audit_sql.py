"""DuckDB statements for the sales profiles and audits."""

from sparkfold.plans.pricing_sql import _WAREHOUSE_FACTS

_CURRENT_HEADERS = """
headers AS (
  SELECT * FROM order_headers WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC NULLS LAST) = 1
)"""

ORDER_STATUS_COUNTS_SQL = """
SELECT CAST(status AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS n
FROM order_headers GROUP BY status"""

CURRENCY_PAIR_COUNTS_SQL = """
WITH rates AS (
  SELECT * FROM currency_rates
  QUALIFY row_number() OVER (PARTITION BY currency_rate_id ORDER BY currency_rate_id) = 1
)
SELECT r.from_currency_code, r.to_currency_code, CAST(count(*) AS BIGINT) AS n
FROM order_headers h LEFT JOIN rates r ON h.currency_rate_id = r.currency_rate_id
GROUP BY r.from_currency_code, r.to_currency_code"""

DISCOUNT_VALUE_COUNTS_SQL = """
SELECT CAST(unit_price_discount AS DOUBLE) AS unit_price_discount, CAST(count(*) AS BIGINT) AS n
FROM order_lines GROUP BY 1"""

MISSING_RATE_DAYS_SQL = "WITH " + _CURRENT_HEADERS + """,
days AS (
  SELECT DISTINCT currency_code, CAST(order_date AS DATE) AS day FROM headers
  WHERE currency_code <> 'USD' AND order_date IS NOT NULL
)
SELECT currency_code, CAST(count(*) AS BIGINT) AS order_days,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM currency_rates r
         WHERE r.to_currency_code = days.currency_code
           AND CAST(r.rate_date AS DATE) = days.day)) AS BIGINT) AS days_without_rate
FROM days GROUP BY currency_code"""


def _orphans(child: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}.{column}->{parent}' AS rule, CAST(count(*) AS BIGINT) AS violations "
            f"FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")


SALES_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join([
    _orphans("order_lines", "order_id", "order_headers", "order_id"),
    _orphans("order_lines", "product_id", "products", "product_id"),
    _orphans("order_headers", "customer_id", "customer_accounts", "customer_id"),
    _orphans("order_headers", "territory_id", "territories", "territory_id"),
    _orphans("order_headers", "currency_rate_id", "currency_rates", "currency_rate_id"),
    _orphans("customer_accounts", "territory_id", "territories", "territory_id"),
    _orphans("products", "subcategory_id", "product_subcategories", "subcategory_id"),
])


def _key(table: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(columns)
    null_test = " OR ".join(f"{c} IS NULL" for c in columns)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    return f"""SELECT '{table}({','.join(columns)})' AS key_name,
  CAST((SELECT count(*) FROM (SELECT {cols} FROM {table} WHERE {not_null}
        GROUP BY {cols} HAVING count(*) > 1)) AS BIGINT) AS repeated_values,
  CAST((SELECT count(*) FROM {table} WHERE {not_null})
     - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE {not_null})) AS BIGINT)
     AS surplus_rows,
  CAST((SELECT count(*) FROM {table} WHERE {null_test}) AS BIGINT) AS null_keys"""


SALES_KEY_AUDIT_SQL = "\nUNION ALL\n".join([
    _key("order_lines", ("line_id",)),
    _key("order_lines", ("order_id", "line_number")),
    _key("order_headers", ("order_id",)),
    _key("order_headers", ("order_id", "revision")),
    _key("products", ("product_id",)),
    _key("customer_accounts", ("customer_id",)),
    _key("currency_rates", ("currency_rate_id",)),
])


def _nulls(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(*) AS BIGINT) AS total FROM {table}")


SALES_NULL_AUDIT_SQL = "\nUNION ALL\n".join([
    _nulls("order_lines", "unit_price"), _nulls("order_lines", "unit_price_discount"),
    _nulls("order_lines", "order_qty"), _nulls("order_headers", "customer_id"),
    _nulls("order_headers", "order_date"), _nulls("order_headers", "currency_rate_id"),
    _nulls("customer_accounts", "territory_id"), _nulls("products", "subcategory_id"),
    _nulls("currency_rates", "average_rate"),
])

SALE_TERRITORY_MISMATCH_SQL = "WITH " + _CURRENT_HEADERS + """
SELECT h.order_id, h.customer_id, h.territory_id AS sale_territory_id,
       c.territory_id AS customer_territory_id
FROM headers h JOIN customer_accounts c ON h.customer_id = c.customer_id
WHERE h.territory_id IS DISTINCT FROM c.territory_id"""

CATEGORY_NAMESAKES_SQL = """
SELECT category_name, CAST(count(DISTINCT category_id) AS BIGINT) AS ids
FROM product_subcategories
WHERE category_id IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_name HAVING count(DISTINCT category_id) >= 2"""

ORDER_HEADER_UPSERT_SQL = """
SELECT * FROM order_headers WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC NULLS LAST) = 1"""

ORDER_REVISION_STATUS_CHANGES_SQL = """
WITH ranked AS (
  SELECT order_id, status,
         row_number() OVER (PARTITION BY order_id ORDER BY revision, status NULLS FIRST) AS up,
         row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, status DESC NULLS LAST)
           AS down
  FROM order_headers WHERE order_id IS NOT NULL AND revision IS NOT NULL
),
ends AS (
  SELECT order_id,
         max(CASE WHEN up = 1 THEN status END) AS first_status,
         max(CASE WHEN down = 1 THEN status END) AS current_status
  FROM ranked GROUP BY order_id
)
SELECT CAST(first_status AS INTEGER) AS first_status,
       CAST(current_status AS INTEGER) AS current_status, CAST(count(*) AS BIGINT) AS orders
FROM ends WHERE first_status IS DISTINCT FROM current_status
GROUP BY first_status, current_status"""


WAREHOUSE_JOIN_AUDIT_SQL = "WITH " + _WAREHOUSE_FACTS + """,
s1 AS (SELECT row_number() OVER () AS id, * FROM facts),
s2 AS (SELECT row_number() OVER () AS id, s1.id AS before, s1.* EXCLUDE (id)
       FROM s1 JOIN territories t ON t.territory_id = s1.territory_id),
s3 AS (SELECT row_number() OVER () AS id, s2.id AS before, s2.* EXCLUDE (id, before), p.subcategory_id
       FROM s2 JOIN products p ON p.product_id = s2.product_id),
s4 AS (SELECT row_number() OVER () AS id, s3.id AS before, s3.* EXCLUDE (id, before)
       FROM s3 JOIN product_subcategories c ON c.subcategory_id = s3.subcategory_id),
s5 AS (SELECT s4.id AS before FROM s4 JOIN (
         SELECT to_currency_code, CAST(strftime(rate_date, '%Y%m%d') AS INTEGER) AS day FROM currency_rates
         UNION ALL SELECT DISTINCT 'USD', order_date_key FROM facts) r
       ON r.to_currency_code = s4.currency_code AND r.day = s4.order_date_key),
steps AS (
  SELECT 1 AS step_no, 'sales' AS step, count(*) AS n, count(*) AS matched FROM s1
  UNION ALL SELECT 2, 'territories', count(*), count(DISTINCT before) FROM s2
  UNION ALL SELECT 3, 'products', count(*), count(DISTINCT before) FROM s3
  UNION ALL SELECT 4, 'product_subcategories', count(*), count(DISTINCT before) FROM s4
  UNION ALL SELECT 5, 'currency_rates', count(*), count(DISTINCT before) FROM s5)
SELECT step_no, step, n, coalesce(lag(n) OVER (ORDER BY step_no) - matched, 0) AS lost, n - matched AS added
FROM steps"""
