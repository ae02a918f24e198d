"""DuckDB statements for the rule jobs, written without the library's code."""

_BLOG = """
breach(table_name, rule, row_id) AS (
  SELECT 'members', 'not_null', member_id FROM members
  WHERE member_id IS NULL OR username IS NULL OR email IS NULL OR registered_at IS NULL
  UNION SELECT 'posts', 'not_null', post_id FROM posts
  WHERE post_id IS NULL OR title IS NULL OR body IS NULL OR published_at IS NULL
     OR published_flag IS NULL OR member_id IS NULL
  UNION SELECT 'follows', 'not_null', follow_id FROM follows
  WHERE follow_id IS NULL OR followed_at IS NULL OR follower_id IS NULL OR following_id IS NULL
  UNION SELECT 'comments', 'not_null', comment_id FROM comments
  WHERE comment_id IS NULL OR body IS NULL OR commented_at IS NULL OR member_id IS NULL OR post_id IS NULL
  UNION SELECT 'members', 'primary_key', member_id FROM ({members}) GROUP BY 2, 3 HAVING count(*) > 1 OR member_id IS NULL
  UNION SELECT 'posts', 'primary_key', post_id FROM ({posts}) GROUP BY 2, 3 HAVING count(*) > 1 OR post_id IS NULL
  UNION SELECT 'follows', 'primary_key', follow_id FROM ({follows}) GROUP BY 2, 3 HAVING count(*) > 1 OR follow_id IS NULL
  UNION SELECT 'comments', 'primary_key', comment_id FROM ({comments}) GROUP BY 2, 3 HAVING count(*) > 1 OR comment_id IS NULL
  UNION SELECT 'posts', 'foreign_key', post_id FROM posts
  WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = posts.member_id)
  UNION SELECT 'follows', 'foreign_key', follow_id FROM follows
  WHERE follower_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = follower_id)
     OR following_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = following_id)
  UNION SELECT 'comments', 'foreign_key', comment_id FROM comments c
  WHERE c.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = c.member_id)
     OR c.post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = c.post_id)
  UNION SELECT 'comments', 'reply', comment_id FROM comments c
  WHERE reply_to_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comments o WHERE o.comment_id = c.reply_to_id)
  UNION SELECT 'follows', 'not_self', follow_id FROM follows WHERE follower_id = following_id
  UNION SELECT 'posts', 'flag', post_id FROM posts
  WHERE published_flag IS NULL OR NOT (lower(trim(published_flag)) IN ('true', 'false')
        OR regexp_full_match(trim(published_flag), '[+-]?[0-9]*'))
  UNION SELECT 'members', 'max_length', member_id FROM members WHERE length(username) > 50 OR length(email) > 50
  UNION SELECT 'posts', 'max_length', post_id FROM posts WHERE length(title) > 100
)"""

_TABLES = ("members", "posts", "follows", "comments")


def _orphans(child: str, row: str, column: str, parent: str, key: str) -> str:
    return (f"UNION SELECT '{child}', '{child}.{column}->{parent}', {row} FROM {child} c WHERE c.{column} "
            f"IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")


RULE_BREACH_LIST_SQL = ("WITH " + _BLOG.format(**{t: f"SELECT DISTINCT * FROM {t}" for t in _TABLES})
                        + "\nSELECT * FROM breach\n" + "\n".join((
    _orphans("order_lines", "line_id", "order_id", "order_headers", "order_id"),
    _orphans("order_lines", "line_id", "product_id", "products", "product_id"),
    _orphans("order_headers", "order_id", "customer_id", "customer_accounts", "customer_id"),
    _orphans("order_headers", "order_id", "territory_id", "territories", "territory_id"),
    _orphans("order_headers", "order_id", "currency_rate_id", "currency_rates", "currency_rate_id"),
    _orphans("customer_accounts", "customer_id", "territory_id", "territories", "territory_id"),
    _orphans("products", "product_id", "subcategory_id", "product_subcategories", "subcategory_id"),
)) + """
UNION SELECT 'order_lines', 'order_lines(order_id,line_number)', line_id
FROM (SELECT line_id, count(*) OVER (PARTITION BY order_id, line_number) AS n
      FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL AND line_number IS NOT NULL) WHERE n > 1""")

# Rows left out of comments: those below one that is left out, found by walking down the replies.
BLOG_CLEAN_LOAD_SQL = "WITH RECURSIVE " + _BLOG.format(**{t: f"SELECT * FROM {t}" for t in _TABLES}) + """,
m AS (SELECT DISTINCT row_id FROM breach WHERE table_name = 'members'),
p AS (SELECT row_id FROM breach WHERE table_name = 'posts'
      UNION SELECT post_id FROM posts WHERE member_id IN (SELECT row_id FROM m WHERE row_id IS NOT NULL)),
f AS (SELECT row_id FROM breach WHERE table_name = 'follows'
      UNION SELECT follow_id FROM follows
      WHERE follower_id IN (SELECT row_id FROM m WHERE row_id IS NOT NULL)
         OR following_id IN (SELECT row_id FROM m WHERE row_id IS NOT NULL)),
c(row_id) AS (
  (SELECT row_id FROM breach WHERE table_name = 'comments'
   UNION SELECT comment_id FROM comments
   WHERE member_id IN (SELECT row_id FROM m WHERE row_id IS NOT NULL)
      OR post_id IN (SELECT row_id FROM p WHERE row_id IS NOT NULL))
  UNION SELECT comment_id FROM comments JOIN c ON reply_to_id = c.row_id),
gone AS (SELECT 'members' AS table_name, row_id FROM m UNION SELECT 'posts', row_id FROM p
         UNION SELECT 'follows', row_id FROM f UNION SELECT 'comments', row_id FROM c)
SELECT g.table_name, g.row_id,
       CASE WHEN EXISTS (SELECT 1 FROM breach b WHERE b.table_name = g.table_name
                         AND b.row_id IS NOT DISTINCT FROM g.row_id) THEN 'rule' ELSE 'parent' END AS cause
FROM gone g"""
