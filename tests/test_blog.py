"""Blog checks against independent DuckDB statements, and small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sparkfold.plans import blog as B
from sparkfold.plans import blog_sql as Q
from sparkfold.sources.schemas import schema_of
from tests.oracle import assert_same_rows, collected

CASES = [
    (B.check_not_null_job, Q.CHECK_NOT_NULL_SQL),
    (B.check_primary_key_job, Q.CHECK_PRIMARY_KEY_SQL),
    (B.check_foreign_key_job, Q.CHECK_FOREIGN_KEY_SQL),
    (B.check_self_reference_job, Q.CHECK_SELF_REFERENCE_SQL),
    (B.check_follow_not_self_job, Q.CHECK_FOLLOW_NOT_SELF_SQL),
    (B.check_max_length_job, Q.CHECK_MAX_LENGTH_SQL),
    (B.normalize_flags_job, Q.NORMALIZE_FLAGS_SQL),
    (B.audit_narrow_text_job, Q.AUDIT_NARROW_TEXT_SQL),
    (B.filter_unicode_eq_job, Q.FILTER_UNICODE_EQ_SQL),
    (B.comment_thread_roots_job, Q.COMMENT_THREAD_ROOTS_SQL),
    (B.member_follow_counts_job, Q.MEMBER_FOLLOW_COUNTS_SQL),
    (B.comment_thread_sizes_job, Q.COMMENT_THREAD_SIZES_SQL),
    (B.member_feed_job, Q.MEMBER_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


T0 = dt.datetime(2020, 1, 1)


def _tables(spark, members=(), posts=(), follows=(), comments=()):
    return B.BlogTables(
        spark.createDataFrame(list(members), schema_of("members")),
        spark.createDataFrame(list(posts), schema_of("posts")),
        spark.createDataFrame(list(follows), schema_of("follows")),
        spark.createDataFrame(list(comments), schema_of("comments")))


def _violations(summary):
    return {(r.table_name, r.rule): r.violations for r in summary.collect() if r.violations}


def test_flags_follow_text_to_bit_rules(spark):
    posts = spark.createDataFrame(
        [(i, "t", "b", T0, flag, 1) for i, flag in enumerate(
            ["-", "2", "0", "", "-3", "TRUE", "yes", "1.5", None, " 1 "])], schema_of("posts"))
    got = {r.published_flag: (r.published, r.rejected) for r in B.normalize_flags(posts).collect()}
    assert got["-"] == (False, False) and got["2"] == (True, False)
    assert got["0"] == (False, False) and got[""] == (False, False)
    assert got["-3"] == (True, False) and got["TRUE"] == (True, False)
    assert got["yes"] == (None, True) and got["1.5"] == (None, True)
    assert got[None] == (None, False) and got[" 1 "] == (True, False)


def test_clean_batch_loads_and_rerun_is_rejected(spark, scratch):
    batch = _tables(
        spark,
        members=[(1, "ann", "ann@example.com", T0), (2, "bob", "bob@example.com", T0)],
        posts=[(10, "hello", "body", T0, "1", 1)],
        follows=[(100, T0, 1, 2), (101, T0, 1, 2)],
        comments=[(1000, "top", T0, 2, 10, None), (1001, "reply", T0, 1, 10, 1000)])
    location = f"{scratch}/blog-clean"
    assert _violations(B.validated_load(batch, location)) == {}
    assert B.stored_table(spark, location, "members").count() == 2
    assert B.stored_table(spark, location, "posts").first().published is True
    again = _violations(B.validated_load(batch, location))
    assert again[("members", "primary_key")] == 2
    assert B.stored_table(spark, location, "members").count() == 2


def test_each_broken_rule_is_counted(spark, scratch):
    # Made-up rows, each breaking one rule of the blog schema.
    batch = _tables(
        spark,
        members=[(1, "ann", None, T0), (2, "x" * 51, "b@example.com", T0),
                 (2, "dup", "c@example.com", T0)],
        posts=[(10, "t", "b", T0, "yes", 9)],
        follows=[(100, T0, 1, 1)],
        comments=[(1000, "c", T0, 1, 10, 99)])
    location = f"{scratch}/blog-broken"
    got = _violations(B.validated_load(batch, location))
    assert got == {("members", "not_null"): 1, ("members", "primary_key"): 2,
                   ("members", "max_length"): 1, ("posts", "foreign_key"): 1,
                   ("posts", "flag"): 1, ("follows", "not_self"): 1,
                   ("comments", "reply"): 1}
    assert B.stored_table(spark, location, "members").count() == 0


def test_thread_roots_handle_missing_parents_and_cycles(spark):
    comments = spark.createDataFrame(
        [(1, "a", T0, 1, 1, None), (2, "b", T0, 1, 1, 1), (3, "c", T0, 1, 1, 2),
         (4, "d", T0, 1, 1, 77), (5, "e", T0, 1, 1, 4), (6, "f", T0, 1, 1, 7),
         (7, "g", T0, 1, 1, 6), (8, "h", T0, 1, 1, 7)], schema_of("comments"))
    got = {r.comment_id: (r.root_id, r.depth) for r in B.thread_roots(comments).collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[3] == (1, 2)
    assert got[4] == (None, None) and got[5] == (None, None)
    assert got[6] == (None, None) and got[8] == (None, None)


def test_thread_sizes_count_resolved_comments_only(spark):
    comments = spark.createDataFrame(
        [(1, "a", T0, 1, 10, None), (2, "b", T0, 1, 10, 1), (3, "c", T0, 1, 10, 2),
         (9, "i", T0, 1, 10, 1), (4, "d", T0, 1, 11, 77), (6, "f", T0, 1, 12, 7),
         (7, "g", T0, 1, 12, 6), (5, "e", T0, 1, 13, None)], schema_of("comments"))
    got = sorted(tuple(r) for r in B.thread_sizes(comments).collect())
    assert got == [(1, 10, 4, 2), (5, 13, 1, 0)]


def test_follow_counts_ignore_self_and_repeats(spark):
    members = spark.createDataFrame([(1, "a", None, T0), (2, "b", None, T0), (3, "c", None, T0)],
                                    schema_of("members"))
    follows = spark.createDataFrame(
        [(1, T0, 2, 1), (2, T0, 2, 1), (3, T0, 3, 1), (4, T0, 1, 1), (5, T0, 9, 1),
         (6, T0, None, 2)], schema_of("follows"))
    got = {r.member_id: (r.followers, r.following)
           for r in B.member_follow_counts(members, follows).collect()}
    assert got == {1: (3, 0), 2: (0, 1), 3: (0, 1)}


def test_long_chain_resolves_fully(spark, broadcast_setting):
    rows = [(1, "a", T0, 1, 1, None)] + [(i, "r", T0, 1, 1, i - 1) for i in range(2, 61)]
    rows += [(100, "x", T0, 1, 1, 101), (101, "y", T0, 1, 1, 100), (102, "z", T0, 1, 1, 58)]
    comments = spark.createDataFrame(rows, schema_of("comments"))
    got = {r.comment_id: (r.root_id, r.depth) for r in B.thread_roots(comments).collect()}
    assert all(got[i] == (1, i - 1) for i in range(1, 61))
    assert got[100] == (None, None) and got[101] == (None, None)
    assert got[102] == (1, 58)


def test_load_that_fails_half_way_stores_nothing(spark, scratch):
    location = f"{scratch}/blog-partial"
    rows = _tables(spark, members=[(1, "ann", "a@example.com", T0)],
                   comments=[(1000, "top", T0, 1, 10, None)])
    failing = B.BlogTables(rows.members, rows.posts, rows.follows, rows.comments.withColumn(
        "body", F.raise_error(F.lit("made-up failure while comments are written")).cast("string")))
    assert B.stored_table(spark, location, "members").count() == 0
    with pytest.raises(Exception, match="made-up failure"):
        B.append_tables(failing, location)
    assert B.stored_table(spark, location, "members").count() == 0
    B.append_tables(rows, location)
    assert [B.stored_table(spark, location, name).count() for name in B.BLOG_TABLES] == [1, 0, 0, 1]


@pytest.fixture(params=["10MB", "1k"], ids=["broadcast", "shuffled"])
def broadcast_setting(spark, request):
    """Run once with the default broadcast limit and once with a limit that makes joins shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_parent_resolves_every_comment_once(spark, broadcast_setting):
    # Made-up thread: 300 direct replies to comment 1, a reply chain of 12 under reply 2,
    # a second root 1000 and a comment whose parent is missing.
    rows = [(1, "root", T0, 1, 1, None), (1000, "root", T0, 1, 2, None),
            (1001, "lost", T0, 1, 2, 999)]
    rows += [(i, "r", T0, 1, 1, 1) for i in range(2, 302)]
    rows += [(400 + i, "c", T0, 1, 1, 2 if i == 0 else 399 + i) for i in range(12)]
    comments = spark.createDataFrame(rows, schema_of("comments"))
    resolved = B.thread_roots(comments)
    got = {r.comment_id: (r.root_id, r.depth) for r in resolved.collect()}
    assert resolved.count() == len(rows) == len(got)
    assert got[1] == (1, 0) and got[1000] == (1000, 0) and got[1001] == (None, None)
    assert all(got[i] == (1, 1) for i in range(2, 302))
    assert all(got[400 + i] == (1, i + 2) for i in range(12))


def test_feed_holds_the_newest_published_posts_of_followed_members(spark):
    later = T0 + dt.timedelta(days=1)
    members = spark.createDataFrame([(i, "m", "e", T0) for i in (1, 2, 3, 3)], schema_of("members"))
    posts = spark.createDataFrame(
        [(10, "t", "b", T0, "1", 2), (11, "t", "b", later, "true", 2), (12, "t", "b", later, "0", 2),
         (13, "t", "b", later, "yes", 2), (14, "t", "b", later, "1", 3), (15, "t", "b", T0, "1", 9)],
        schema_of("posts"))
    follows = spark.createDataFrame(
        [(1, T0, 1, 2), (2, T0, 1, 2), (3, T0, 1, 3), (4, T0, 3, 3), (5, T0, 1, 9), (6, T0, 8, 2)],
        schema_of("follows"))
    feed = sorted(tuple(r) for r in B.member_feed(members, posts, follows, size=2).collect())
    assert feed == [(1, 1, 14, 3, later), (1, 2, 11, 2, later)]


def test_required_author_is_added_and_checked(spark):
    posts = spark.createDataFrame([(1, "t", None, T0, " 1", 5), (2, None, "b", None, None, 6)],
                                  schema_of("posts"))
    for _ in range(2):
        stored = B.posts_with_required_author(posts, "authored_posts_test")
        assert sorted(r.member_id for r in stored.collect()) == [5, 6]
        assert stored.columns[-1] == "member_id" and stored.where("title = 't'").count() == 1
    nameless = spark.createDataFrame([(3, "t", "b", T0, "1", None)], schema_of("posts"))
    with pytest.raises(ValueError):
        B.posts_with_required_author(posts.union(nameless), "authored_posts_test")
    assert spark.table("authored_posts_test").count() == 0


def test_constant_flags_are_appended_to_the_stored_ones(spark):
    posts = spark.createDataFrame([(1, "t", "b", T0, "yes", 5), (2, "t", "b", T0, "+1", 5)],
                                  schema_of("posts"))
    for _ in range(2):
        stored = B.stored_flags(posts, "publish_flags_test")
        assert sorted(map(str, stored.collect())) == sorted(map(str, [
            Row(post_id=1, published=None), Row(post_id=2, published=True),
            Row(post_id=None, published=False), Row(post_id=None, published=True)]))
