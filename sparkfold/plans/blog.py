"""Constraint-checked loading of the blog tables (members, posts, follows, comments).

The blog schema declares required columns, primary keys, references between the tables,
a flag column, a rule that a member cannot follow themself, replies that must point to an
existing comment, and maximum text lengths. Spark's Parquet tables enforce none of
these, so each rule is checked over whole tables here and a batch is appended only when
every count is zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.text import (
    LATIN_1,
    WINDOWS_1252,
    CharacterSet,
    flag_rejected,
    lost_characters,
    narrow_text,
    parse_flag,
)
from sparkfold.operators.graph import distinct_degrees, resolve_roots
from sparkfold.operators.quality import (
    flag_known,
    missing_values,
    null_counts,
    orphan_rows,
    over_length,
    repeated_keys,
    rule_violations,
)
from sparkfold.session import run_location
from sparkfold.sources.schemas import schema_of
from sparkfold.sources.tables import append_rows, create_table, read_table, union_all, write_table

BLOG_TABLES = ("members", "posts", "follows", "comments")

# Declared blog schema: the first column of each table is its primary key.
REQUIRED = {
    "members": ("member_id", "username", "email", "registered_at"),
    "posts": ("post_id", "title", "body", "published_at", "published_flag", "member_id"),
    "follows": ("follow_id", "followed_at", "follower_id", "following_id"),
    "comments": ("comment_id", "body", "commented_at", "member_id", "post_id"),
}
PRIMARY_KEY = {"members": "member_id", "posts": "post_id", "follows": "follow_id",
               "comments": "comment_id"}
# References: (child table, column, parent table).
REFERENCES = (
    ("posts", "member_id", "members"),
    ("follows", "follower_id", "members"),
    ("follows", "following_id", "members"),
    ("comments", "member_id", "members"),
    ("comments", "post_id", "posts"),
)
MAX_LENGTH = {"members": {"username": 50, "email": 50}, "posts": {"title": 100}}
# Rules checked per table, parents before children.
TABLE_RULES = {
    "members": ("not_null", "primary_key", "max_length"),
    "posts": ("not_null", "primary_key", "foreign_key", "flag", "max_length"),
    "follows": ("not_null", "primary_key", "foreign_key", "not_self"),
    "comments": ("not_null", "primary_key", "foreign_key", "reply"),
}


@dataclass(frozen=True)
class BlogTables:
    members: DataFrame
    posts: DataFrame
    follows: DataFrame
    comments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BlogTables":
        return cls(*(read_table(spark, folder, name) for name in BLOG_TABLES))

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def rule_name(child: str, column: str, parent: str) -> str:
    return f"{child}.{column}->{parent}"


# ---------------------------------------------------------------------------------------
# Row-level checks over stored tables


def check_not_null(t: BlogTables) -> DataFrame:
    """Nulls per required column, zeros included: (table_name, column_name, violations)."""
    return union_all(null_counts(t.get(name), name, cols) for name, cols in REQUIRED.items())


def check_primary_key(t: BlogTables) -> DataFrame:
    """Key values on two or more rows and null key groups: (table_name, key_value, n)."""
    return union_all(repeated_keys(t.get(name), name, key) for name, key in PRIMARY_KEY.items())


def check_foreign_key(t: BlogTables) -> DataFrame:
    """Rows whose reference matches no parent: (rule, row_id, missing_id)."""
    return union_all(
        orphan_rows(t.get(child), column, t.get(parent), PRIMARY_KEY[parent],
                    rule_name(child, column, parent), PRIMARY_KEY[child])
        for child, column, parent in REFERENCES)


def check_self_reference(comments: DataFrame) -> DataFrame:
    """Replies to a comment that does not exist: (comment_id, reply_to_id)."""
    missing = missing_values(comments, "reply_to_id", comments, "comment_id").select(
        F.col("value").alias("reply_to_id"))
    return (comments.select("comment_id", "reply_to_id")
            .join(missing, "reply_to_id", "left_semi").select("comment_id", "reply_to_id"))


def follows_self(follows: DataFrame) -> Column:
    return F.col("follower_id") != F.col("following_id")


def check_follow_not_self(follows: DataFrame) -> DataFrame:
    """Follows where a member follows themself: (follow_id, member_id)."""
    return rule_violations(follows, follows_self(follows)).select(
        "follow_id", F.col("follower_id").alias("member_id"))


def check_max_length(t: BlogTables) -> DataFrame:
    """Text over the declared length: (table_name, column_name, row_id, text_length)."""
    return union_all(over_length(t.get(name), name, limits, PRIMARY_KEY[name])
                     for name, limits in MAX_LENGTH.items())


def normalize_flags(posts: DataFrame) -> DataFrame:
    """Raw publish flags as booleans, with rejects marked:
    (post_id, published_flag, published, rejected)."""
    return posts.select("post_id", "published_flag",
                        parse_flag("published_flag").alias("published"),
                        flag_rejected("published_flag").alias("rejected"))


def audit_narrow_text(members: DataFrame, characters: CharacterSet = LATIN_1) -> DataFrame:
    """Emails that a column for ``characters`` would corrupt: (member_id, email, narrowed)."""
    narrowed = narrow_text("email", characters)
    return (members.where(F.col("email").isNotNull())
            .select("member_id", "email", narrowed.alias("narrowed"))
            .where(F.col("email") != F.col("narrowed")))


EXPORTED_TEXTS = {"members": ("username", "email"), "posts": ("title", "body"), "comments": ("body",)}


def narrow_text_export(t: BlogTables, characters: CharacterSet = WINDOWS_1252,
                       prefix: str = "narrow_") -> DataFrame:
    """Write the tables with texts as named tables ``<prefix><table>``, their texts as a system that
    can only store ``characters`` keeps them, and report what each column loses.

    Losses: (table_name, column_name, code_point, character, occurrences, row_count), counted in
    each task before they are shuffled.
    """
    losses = []
    for name, columns in EXPORTED_TEXTS.items():
        table = t.get(name)
        write_table(table.withColumns({c: narrow_text(c, characters) for c in columns}), f"{prefix}{name}")
        for column in columns:
            lost = table.select(lost_characters(column, characters).alias("lost")).where(F.size("lost") > 0)
            counted = F.concat(
                F.transform("lost", lambda c: F.struct(c.alias("character"), F.lit(1).alias("all"), F.lit(0).alias("rows"))),
                F.transform(F.array_distinct("lost"), lambda c: F.struct(
                    c.alias("character"), F.lit(0).alias("all"), F.lit(1).alias("rows"))))
            losses.append(lost.select(F.inline(counted)).groupBy("character")
                          .agg(F.sum("all").alias("occurrences"), F.sum("rows").alias("row_count"))
                          .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                                  F.ascii("character").alias("code_point"), "character", "occurrences", "row_count"))
    return union_all(losses)


def filter_text_eq(df: DataFrame, column: str, probe: DataFrame) -> DataFrame:
    """Rows whose ``column`` equals the one-row ``probe`` text, ignoring case and trailing
    spaces, compared as Unicode text (never a narrowed copy)."""
    key = F.rtrim(F.lower(F.col(column)))
    probe_key = probe.select(F.rtrim(F.lower(F.col("probe"))).alias("_key")).limit(1)
    return df.withColumn("_key", key).join(F.broadcast(probe_key), "_key").drop("_key")


def first_wide_username(members: DataFrame) -> DataFrame:
    """One row ``probe``: the username of the lowest member_id (then the smallest username)
    among usernames holding a code point beyond the single-byte range."""
    wide = members.where(F.col("username") != narrow_text("username"))
    return (wide.select(F.struct("member_id", "username").alias("_k"))
            .agg(F.min("_k").alias("_k")).where(F.col("_k").isNotNull())
            .select(F.col("_k.username").alias("probe")))


def filter_unicode_eq(members: DataFrame) -> DataFrame:
    """Members whose username equals the first non-Latin username: (member_id, username)."""
    return filter_text_eq(members, "username", first_wide_username(members)).select(
        "member_id", "username")


def member_feed(members: DataFrame, posts: DataFrame, follows: DataFrame,
                size: int = 10) -> DataFrame:
    """The newest published posts by the members that each member follows:
    (member_id, position, post_id, author_id, published_at), at most ``size`` a member.

    Only an author's newest ``size`` posts can reach a feed, so that many meet the followers
    and a busy author costs no more than any other. Row-number limits cut before the shuffle.
    """
    def newest(df: DataFrame, key: str) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("published_at"), F.desc("post_id"))
        return (df.withColumn("position", F.row_number().over(order))
                .where(F.col("position") <= size))

    known = members.select("member_id").distinct()
    pairs = (follows.select(F.col("follower_id").alias("member_id"), F.col("following_id").alias("author_id"))
             .where(F.col("member_id") != F.col("author_id")).distinct()
             .join(known, "member_id", "left_semi")
             .join(known.select(F.col("member_id").alias("author_id")), "author_id", "left_semi"))
    published = (posts.where(parse_flag("published_flag"))
                 .select("post_id", F.col("member_id").alias("author_id"), "published_at").distinct())
    feed = newest(pairs.join(newest(published, "author_id").drop("position"), "author_id"), "member_id")
    return feed.select("member_id", "position", "post_id", "author_id", "published_at")


def posts_with_required_author(posts: DataFrame, table: str) -> DataFrame:
    """Create ``table`` for posts without an author, add the required column ``member_id`` to
    it, and append ``posts``. Fails before appending if any post lacks an author."""
    spark = posts.sparkSession
    columns = ["post_id", "title", "body", "published_at", "published_flag"]
    write_table(posts.select(columns).limit(0), table)
    spark.sql(f"ALTER TABLE `{table}` ADD COLUMNS (member_id BIGINT)")
    if not posts.where(F.col("member_id").isNull()).isEmpty():
        raise ValueError("posts without a member_id")
    posts.select(*columns, "member_id").write.insertInto(table)
    return spark.table(table)


def stored_flags(posts: DataFrame, table: str, constants: tuple[str, ...] = ("-", "2")) -> DataFrame:
    """Store the publish flags of ``posts`` as ``table``, append one row without a post for each
    of the flag texts ``constants``, and read the table back: (post_id, published)."""
    spark = posts.sparkSession
    write_table(posts.select("post_id", parse_flag("published_flag").alias("published")), table)
    rows = spark.createDataFrame([(None, text) for text in constants], "post_id long, flag string")
    rows.select("post_id", parse_flag("flag").alias("published")).write.insertInto(table)
    return spark.table(table)


def thread_roots(comments: DataFrame) -> DataFrame:
    """Each comment's top-level ancestor and depth: (comment_id, root_id, depth)."""
    nodes = (comments.select("comment_id", "reply_to_id")
             .where(F.col("comment_id").isNotNull()).dropDuplicates(["comment_id"]))
    return resolve_roots(nodes, "comment_id", "reply_to_id")


def thread_sizes(comments: DataFrame) -> DataFrame:
    """Size and depth of every thread: (root_id, post_id, comments, max_depth).

    One row per top-level comment (null reply_to_id); ``comments`` counts the comments
    whose reply chain ends there, the top-level one included, and ``max_depth`` is the
    deepest reply. Comments on broken or looping chains belong to no thread. The count
    per root combines map-side, so one very large thread costs one row per partition.
    """
    resolved = thread_roots(comments).where(F.col("root_id").isNotNull())
    sizes = resolved.groupBy("root_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("comments"),
        F.max("depth").cast("int").alias("max_depth"))
    posts = (comments.select(F.col("comment_id").alias("root_id"), "post_id")
             .where(F.col("root_id").isNotNull()).dropDuplicates(["root_id"]))
    return sizes.join(posts, "root_id", "left").select("root_id", "post_id", "comments",
                                                       "max_depth")


def member_follow_counts(members: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct followers and followed accounts per member: (member_id, followers, following)."""
    ids = members.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    degrees = distinct_degrees(follows, "follower_id", "following_id").select(
        F.col("node").alias("member_id"), F.col("in_n").alias("followers"),
        F.col("out_n").alias("following"))
    return (ids.join(degrees, "member_id", "left")
            .select("member_id",
                    F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    F.coalesce("following", F.lit(0)).cast("bigint").alias("following")))


# ---------------------------------------------------------------------------------------
# Batch validation


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for flag in flags:
        out = out | flag
    return out


def _flagged(name: str, batch: DataFrame, context: BlogTables) -> DataFrame:
    """``batch`` rows of table ``name`` with one boolean column per rule of the table.

    Keys and references are judged against ``context`` (stored plus batch rows).
    """
    key = PRIMARY_KEY[name]
    df = batch
    flags = {"not_null": _any([F.col(c).isNull() for c in REQUIRED[name]])}
    # Only the batch's own keys and references are looked up in the context, so the
    # stored rows are read once per check and never grouped or shuffled as a whole.
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    key_counts = (context.get(name).select(key).join(batch_keys, key, "left_semi")
                  .groupBy(key).agg(F.count(F.lit(1)).alias("_holders")))
    df = df.join(key_counts, key, "left")
    flags["primary_key"] = F.col(key).isNull() | (F.coalesce(F.col("_holders"), F.lit(0)) > 1)
    fk_flags = []
    for child, column, parent in REFERENCES:
        if child != name:
            continue
        flag = f"_fk_{column}"
        df = flag_known(df, column, context.get(parent), PRIMARY_KEY[parent], flag)
        fk_flags.append(F.col(column).isNotNull() & F.col(flag).isNull())
    if fk_flags:
        flags["foreign_key"] = _any(fk_flags)
    if name == "posts":
        flags["flag"] = F.col("published_flag").isNull() | flag_rejected("published_flag")
    if name == "follows":
        flags["not_self"] = F.coalesce(F.col("follower_id") == F.col("following_id"),
                                       F.lit(False))
    if name == "comments":
        df = flag_known(df, "reply_to_id", context.comments, "comment_id", "_reply_known")
        flags["reply"] = F.col("reply_to_id").isNotNull() & F.col("_reply_known").isNull()
    if name in MAX_LENGTH:
        flags["max_length"] = _any([F.coalesce(F.length(c) > n, F.lit(False))
                                    for c, n in MAX_LENGTH[name].items()])
    return df.select(*[flags[r].alias(r) for r in TABLE_RULES[name]])


def rule_counts(batch: BlogTables, context: BlogTables) -> DataFrame:
    """Batch rows breaking each rule, zeros included: (table_name, rule, violations).

    Tables are checked parents first: members, posts, follows, comments.
    """
    parts = []
    for name in BLOG_TABLES:
        flagged = _flagged(name, batch.get(name), context)
        rules = TABLE_RULES[name]
        counts = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
        cells = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in rules])
        parts.append(counts.select(F.explode(cells).alias("_c")).select(
            F.lit(name).alias("table_name"), F.col("_c.rule").alias("rule"),
            F.col("_c.n").cast("bigint").alias("violations")))
    return union_all(parts)


STORED_SCHEMAS = {
    "members": schema_of("members"),
    "posts": T.StructType([f if f.name != "published_flag"
                           else T.StructField("published", T.BooleanType(), True)
                           for f in schema_of("posts").fields]),
    "follows": schema_of("follows"),
    "comments": schema_of("comments"),
}


def _stored_form(name: str, df: DataFrame) -> DataFrame:
    if name == "posts":
        df = df.withColumn("published_flag", parse_flag("published_flag")) \
               .withColumnRenamed("published_flag", "published")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMAS[name].fields])


# The four tables are stored together, each as one column of records, so that a load is a single
# write: Spark makes its files visible when all of them are complete.
STORE_SCHEMA = T.StructType([T.StructField(name, schema) for name, schema in STORED_SCHEMAS.items()])


def append_tables(tables: BlogTables, location: str) -> None:
    """Add the rows of all four tables to the stored blog at ``location``."""
    records = [_stored_form(name, tables.get(name)).select(F.struct("*").alias(name)) for name in BLOG_TABLES]
    whole = records[0]
    for part in records[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    append_rows(whole, location)


def stored_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` of the stored blog, which starts empty; only its own column is read."""
    return (create_table(spark, location, STORE_SCHEMA).where(F.col(name).isNotNull())
            .select(f"{name}.*"))


def _as_context(location: str, batch: BlogTables) -> BlogTables:
    """Stored plus batch rows, in batch layout (flags are not needed for context)."""
    frames = {}
    for name in BLOG_TABLES:
        incoming = batch.get(name)
        stored = stored_table(incoming.sparkSession, location, name)
        if name == "posts":
            stored = stored.withColumn("published_flag", F.lit(None).cast("string")) \
                           .drop("published")
        frames[name] = incoming.unionByName(stored.select(*incoming.columns))
    return BlogTables(**frames)


def validated_load(batch: BlogTables, location: str) -> DataFrame:
    """Check ``batch`` against every rule with the rows stored at ``location`` as context, then
    append all four tables only if every count is zero; otherwise write nothing.

    Returns the per-rule summary (table_name, rule, violations). The batch frames should
    be stable inputs (files, or checkpointed frames) so the rows written are the rows
    checked.
    """
    summary_rows = rule_counts(batch, _as_context(location, batch)).collect()
    summary = batch.members.sparkSession.createDataFrame(
        summary_rows, "table_name string, rule string, violations bigint")
    if all(row["violations"] == 0 for row in summary_rows):
        append_tables(batch, location)
    return summary


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(BlogTables.read(spark, folder))


def check_primary_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key(BlogTables.read(spark, folder))


def check_foreign_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_key(BlogTables.read(spark, folder))


def check_self_reference_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_self_reference(read_table(spark, folder, "comments"))


def check_follow_not_self_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_follow_not_self(read_table(spark, folder, "follows"))


def check_max_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_max_length(BlogTables.read(spark, folder))


def normalize_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_flags(read_table(spark, folder, "posts"))


def audit_narrow_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_narrow_text(read_table(spark, folder, "members"))


def narrow_text_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return narrow_text_export(BlogTables.read(spark, folder))


def filter_unicode_eq_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_unicode_eq(read_table(spark, folder, "members"))


def comment_thread_roots_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_roots(read_table(spark, folder, "comments"))


def comment_thread_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_sizes(read_table(spark, folder, "comments"))


def member_follow_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_follow_counts(read_table(spark, folder, "members"),
                                read_table(spark, folder, "follows"))


def member_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_feed(*(read_table(spark, folder, name) for name in ("members", "posts", "follows")))


def add_required_column_job(spark: SparkSession, folder: str,
                            table: str = "authored_posts") -> DataFrame:
    return posts_with_required_author(read_table(spark, folder, "posts"), table)


def append_constant_rows_job(spark: SparkSession, folder: str,
                             table: str = "publish_flags") -> DataFrame:
    return stored_flags(read_table(spark, folder, "posts"), table)


def validated_load_job(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Validate the four tables as one batch into an empty store and load them if clean."""
    return validated_load(BlogTables.read(spark, folder), location or run_location(spark, "blog_store"))

