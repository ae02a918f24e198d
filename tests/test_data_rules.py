"""Rules given as data: breaches, and the largest set of rows that keeps all rules."""

from __future__ import annotations

import pytest

from sparkfold.operators.rules import KeyRule, ReferenceRule, RowRule, breaches, rows_to_leave_out
from sparkfold.plans import data_rules, data_rules_sql
from sparkfold.plans.blog import BLOG_TABLES, BlogTables, rule_counts
from sparkfold.sources.tables import read_table
from tests.oracle import assert_same_rows

RULES = (KeyRule("people", "key", ("id",), required=True), RowRule("people", "named", "name IS NULL"),
         KeyRule("notes", "key", ("id",), required=True), ReferenceRule("notes", "author", "person", "people"),
         ReferenceRule("notes", "answer", "answers", "notes"))


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_jobs_equal_their_statements(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(data_rules.rule_breach_list_job(spark, folder), folder, data_rules_sql.RULE_BREACH_LIST_SQL)
    assert_same_rows(data_rules.blog_clean_load_job(spark, folder), folder, data_rules_sql.BLOG_CLEAN_LOAD_SQL)


def test_kept_rows_break_no_rule(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        data_rules.blog_clean_load_job(spark, folder, "checked_")
        kept = {name: spark.table(f"checked_{name}") for name in BLOG_TABLES}
        assert dict(kept["posts"].dtypes)["published"] == "boolean"
        kept["posts"] = kept["posts"].withColumnRenamed("published", "published_flag").selectExpr(
            "post_id", "title", "body", "published_at", "string(published_flag) AS published_flag", "member_id")
        t = BlogTables(**kept)
        assert {row.violations for row in rule_counts(t, t).collect()} == {0}
        left = spark.table("checked_quarantine").where("table_name = 'comments'")
        comments = read_table(spark, folder, "comments")
        assert kept["comments"].count() + comments.join(
            left, comments.comment_id.eqNullSafe(left.row_id), "left_semi").count() == comments.count()


def people_and_notes(spark, notes):
    people = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "d")], "id long, name string")
    return {"people": people, "notes": spark.createDataFrame(notes, "id long, person long, answers long")}


def test_removal_follows_long_chains_and_spares_circles(spark):
    chain = [(100 + i, 1, 100 + i - 1) for i in range(1, 45)]
    notes = [(100, 2, None), *chain,            # the first author breaks a rule, so 45 notes go
             (10, 1, 11), (11, 1, 12), (12, 1, 10), (13, 1, 10),    # a circle with a tail stays
             (20, 1, 21), (21, 3, 20), (22, 1, 20),                 # a circle with a bad author goes
             (30, 1, 99), (31, 1, 30), (40, None, None), (None, 1, None)]
    found = {(row.table_name, row.row_id): row.cause
             for row in rows_to_leave_out(people_and_notes(spark, notes), RULES).collect()}
    assert found == {("people", 2): "rule", ("people", 3): "rule", ("notes", 30): "rule", ("notes", None): "rule",
                     **{("notes", i): "parent" for i in (*range(100, 145), 20, 21, 22, 31)}}


def test_copies_share_a_key_only_where_wanted(spark):
    tables = people_and_notes(spark, [(1, 1, None), (1, 1, None), (2, 1, None), (2, 3, None)])
    key = [rule for rule in RULES if rule.table == "notes" and rule.rule == "key"]
    assert [row.row_id for row in breaches(tables, key).collect()] == [2]
    assert sorted(row.row_id for row in breaches(tables, key, copies_count=True).collect()) == [1, 2]
    assert breaches(tables, []).count() == 0


def test_dropping_a_rule_drops_its_rows_only(spark):
    tables = people_and_notes(spark, [(1, 9, None), (2, 1, 7), (3, 9, 7)])
    everything = {tuple(row) for row in breaches(tables, RULES).collect()}
    for i, rule in enumerate(RULES):
        rest = {tuple(row) for row in breaches(tables, RULES[:i] + RULES[i + 1:]).collect()}
        assert rest == {row for row in everything if row[:2] != (rule.table, rule.rule)}


def test_parents_must_come_first(spark):
    tables = people_and_notes(spark, [(1, 1, None)])
    with pytest.raises(ValueError, match="before"):
        rows_to_leave_out({"notes": tables["notes"], "people": tables["people"]}, RULES)
