"""DuckDB statements for the blog checks."""


def _nulls(table: str, columns: tuple[str, ...]) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {table}"
            for c in columns]


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _nulls("members", ("member_id", "username", "email", "registered_at"))
    + _nulls("posts", ("post_id", "title", "body", "published_at", "published_flag", "member_id"))
    + _nulls("follows", ("follow_id", "followed_at", "follower_id", "following_id"))
    + _nulls("comments", ("comment_id", "body", "commented_at", "member_id", "post_id")))


def _keys(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, "
            f"CAST(count(*) AS BIGINT) AS n FROM {table} GROUP BY {key} "
            f"HAVING count(*) >= 2 OR {key} IS NULL")


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join([
    _keys("members", "member_id"), _keys("posts", "post_id"),
    _keys("follows", "follow_id"), _keys("comments", "comment_id")])


def _fk(child: str, column: str, parent: str, key: str, row_id: str) -> str:
    return (f"SELECT '{child}.{column}->{parent}' AS rule, CAST(c.{row_id} AS BIGINT) AS row_id, "
            f"CAST(c.{column} AS BIGINT) AS missing_id FROM {child} c "
            f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join([
    _fk("posts", "member_id", "members", "member_id", "post_id"),
    _fk("follows", "follower_id", "members", "member_id", "follow_id"),
    _fk("follows", "following_id", "members", "member_id", "follow_id"),
    _fk("comments", "member_id", "members", "member_id", "comment_id"),
    _fk("comments", "post_id", "posts", "post_id", "comment_id"),
])

CHECK_SELF_REFERENCE_SQL = """
SELECT c.comment_id, c.reply_to_id FROM comments c
WHERE c.reply_to_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM comments p WHERE p.comment_id = c.reply_to_id)"""

CHECK_FOLLOW_NOT_SELF_SQL = """
SELECT follow_id, follower_id AS member_id FROM follows WHERE follower_id = following_id"""

CHECK_MAX_LENGTH_SQL = """
SELECT 'members' AS table_name, 'username' AS column_name, CAST(member_id AS BIGINT) AS row_id,
       CAST(length(username) AS INTEGER) AS text_length FROM members WHERE length(username) > 50
UNION ALL
SELECT 'members', 'email', member_id, CAST(length(email) AS INTEGER) FROM members
WHERE length(email) > 50
UNION ALL
SELECT 'posts', 'title', post_id, CAST(length(title) AS INTEGER) FROM posts
WHERE length(title) > 100"""

NORMALIZE_FLAGS_SQL = """
WITH f AS (SELECT post_id, published_flag, trim(published_flag) AS t FROM posts)
SELECT post_id, published_flag,
  CASE WHEN t IS NULL THEN NULL
       WHEN lower(t) = 'true' THEN TRUE
       WHEN lower(t) = 'false' THEN FALSE
       WHEN regexp_full_match(t, '[+-]?[0-9]*') THEN regexp_matches(t, '[1-9]')
       ELSE NULL END AS published,
  CASE WHEN t IS NULL THEN FALSE
       WHEN lower(t) IN ('true', 'false') THEN FALSE
       WHEN regexp_full_match(t, '[+-]?[0-9]*') THEN FALSE
       ELSE TRUE END AS rejected
FROM f"""

AUDIT_NARROW_TEXT_SQL = """
SELECT member_id, email, regexp_replace(email, '[^\\x00-\\xFF]', '?', 'g') AS narrowed
FROM members
WHERE email IS NOT NULL AND email <> regexp_replace(email, '[^\\x00-\\xFF]', '?', 'g')"""

_LOST = r"[^\x00-\x7F\x{A0}-\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]"

NARROW_TEXT_EXPORT_SQL = "WITH texts AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, row_number() OVER () AS row_no, {column} AS value FROM {table}"
    for table, column in (("members", "username"), ("members", "email"), ("posts", "title"),
                          ("posts", "body"), ("comments", "body"))) + f"""),
lost AS (SELECT table_name, column_name, row_no, unnest(regexp_extract_all(value, '{_LOST}')) AS character FROM texts)
SELECT table_name, column_name, unicode(character) AS code_point, character,
       count(*) AS occurrences, count(DISTINCT row_no) AS row_count
FROM lost GROUP BY ALL"""

FILTER_UNICODE_EQ_SQL = """
WITH probe AS (
  SELECT username AS p FROM members
  WHERE username <> regexp_replace(username, '[^\\x00-\\xFF]', '?', 'g')
  ORDER BY member_id, username LIMIT 1
)
SELECT m.member_id, m.username FROM members m, probe
WHERE rtrim(lower(m.username)) = rtrim(lower(probe.p))"""

COMMENT_THREAD_ROOTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT ON (comment_id) comment_id, reply_to_id FROM comments
  WHERE comment_id IS NOT NULL
),
walk(comment_id, cur, parent, depth) AS (
  SELECT comment_id, comment_id, reply_to_id, 0 FROM nodes
  UNION ALL
  SELECT w.comment_id, n.comment_id, n.reply_to_id, w.depth + 1
  FROM walk w JOIN nodes n ON n.comment_id = w.parent
  WHERE w.depth <= (SELECT count(*) FROM nodes)
)
SELECT n.comment_id,
       max(CASE WHEN w.parent IS NULL THEN w.cur END) AS root_id,
       CAST(max(CASE WHEN w.parent IS NULL THEN w.depth END) AS INTEGER) AS depth
FROM nodes n LEFT JOIN walk w ON w.comment_id = n.comment_id
GROUP BY n.comment_id"""

COMMENT_THREAD_SIZES_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT ON (comment_id) comment_id, reply_to_id, post_id FROM comments
  WHERE comment_id IS NOT NULL
),
down(root_id, comment_id, depth) AS (
  SELECT comment_id, comment_id, 0 FROM nodes WHERE reply_to_id IS NULL
  UNION ALL
  SELECT d.root_id, n.comment_id, d.depth + 1
  FROM down d JOIN nodes n ON n.reply_to_id = d.comment_id
)
SELECT d.root_id, r.post_id, CAST(count(*) AS BIGINT) AS comments,
       CAST(max(d.depth) AS INTEGER) AS max_depth
FROM down d JOIN nodes r ON r.comment_id = d.root_id
GROUP BY d.root_id, r.post_id"""

MEMBER_FOLLOW_COUNTS_SQL = """
WITH ids AS (SELECT DISTINCT member_id FROM members WHERE member_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT follower_id, following_id FROM follows
  WHERE follower_id IS NOT NULL AND following_id IS NOT NULL AND follower_id <> following_id
)
SELECT i.member_id,
  CAST((SELECT count(*) FROM pairs p WHERE p.following_id = i.member_id) AS BIGINT) AS followers,
  CAST((SELECT count(*) FROM pairs p WHERE p.follower_id = i.member_id) AS BIGINT) AS following
FROM ids i"""


def rule_counts_sql(batch_filter: dict[str, str] | None = None) -> str:
    """Per-table rule counts of the blog load; ``batch_filter`` (a condition on alias ``t``
    per table) limits the counted rows to a batch while keys and references are judged
    against every row, as when a batch is checked against rows already stored."""
    where = batch_filter or {}

    def count(table: str, rule: str, condition: str) -> str:
        scope = f" AND ({where[table]})" if table in where else ""
        return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, "
                f"CAST(count(*) FILTER (WHERE ({condition}){scope}) AS BIGINT) AS violations "
                f"FROM {table} t")

    def pk(table: str, key: str) -> str:
        return (f"t.{key} IS NULL OR (SELECT count(*) FROM {table} o WHERE o.{key} = t.{key}) > 1")

    def fk(column: str, parent: str, key: str) -> str:
        return (f"(t.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.{key} = t.{column}))")

    def nulls(columns: tuple[str, ...]) -> str:
        return " OR ".join(f"t.{c} IS NULL" for c in columns)

    flag_ok = ("lower(trim(t.published_flag)) IN ('true', 'false') "
               "OR regexp_full_match(trim(t.published_flag), '[+-]?[0-9]*')")
    parts = [
        count("members", "not_null", nulls(("member_id", "username", "email", "registered_at"))),
        count("members", "primary_key", pk("members", "member_id")),
        count("members", "max_length", "coalesce(length(t.username) > 50, false) "
                                       "OR coalesce(length(t.email) > 50, false)"),
        count("posts", "not_null", nulls(("post_id", "title", "body", "published_at",
                                          "published_flag", "member_id"))),
        count("posts", "primary_key", pk("posts", "post_id")),
        count("posts", "foreign_key", fk("member_id", "members", "member_id")),
        count("posts", "flag", f"t.published_flag IS NULL OR NOT ({flag_ok})"),
        count("posts", "max_length", "coalesce(length(t.title) > 100, false)"),
        count("follows", "not_null", nulls(("follow_id", "followed_at", "follower_id",
                                            "following_id"))),
        count("follows", "primary_key", pk("follows", "follow_id")),
        count("follows", "foreign_key", fk("follower_id", "members", "member_id") + " OR "
              + fk("following_id", "members", "member_id")),
        count("follows", "not_self", "coalesce(t.follower_id = t.following_id, false)"),
        count("comments", "not_null", nulls(("comment_id", "body", "commented_at", "member_id",
                                             "post_id"))),
        count("comments", "primary_key", pk("comments", "comment_id")),
        count("comments", "foreign_key", fk("member_id", "members", "member_id") + " OR "
              + fk("post_id", "posts", "post_id")),
        count("comments", "reply", fk("reply_to_id", "comments", "comment_id")),
    ]
    return "\nUNION ALL\n".join(parts)


VALIDATED_LOAD_SQL = rule_counts_sql()

MEMBER_FEED_SQL = """
WITH pairs AS (
  SELECT DISTINCT follower_id, following_id FROM follows
  WHERE follower_id <> following_id
    AND follower_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
    AND following_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)),
published AS (
  SELECT DISTINCT post_id, member_id, published_at FROM posts
  WHERE lower(trim(published_flag)) = 'true'
     OR (regexp_full_match(trim(published_flag), '[+-]?[0-9]*')
         AND regexp_matches(published_flag, '[1-9]'))),
feed AS (
  SELECT follower_id AS member_id, row_number() OVER (
           PARTITION BY follower_id ORDER BY published_at DESC NULLS LAST, post_id DESC NULLS LAST)
           AS position,
         post_id, following_id AS author_id, published_at
  FROM pairs JOIN published ON published.member_id = following_id)
SELECT member_id, CAST(position AS INTEGER) AS position, post_id, author_id, published_at
FROM feed WHERE position <= 10"""
