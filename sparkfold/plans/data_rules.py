"""The declared rules of the blog and sales tables as one list, and the jobs that apply it.

``rule_breach_list`` names every row that breaks a rule, so that it can be mended.
``clean_load`` stores all blog rows that can be stored together without breaking a rule and puts
the others into quarantine, with those that depend on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import parse_flag
from sparkfold.operators.rules import (KeyRule, ReferenceRule, RowRule, Rule, breaches, row_id,
                                       rows_to_leave_out)
from sparkfold.plans.blog import BLOG_TABLES, MAX_LENGTH, PRIMARY_KEY, REFERENCES, REQUIRED
from sparkfold.plans.pricing import SALES_TABLES
from sparkfold.plans.sales_audit import SALES_REFERENCES
from sparkfold.sources.tables import read_table, write_table

BLOG_RULES: tuple[Rule, ...] = (
    *(RowRule(table, "not_null", " OR ".join(f"{column} IS NULL" for column in columns))
      for table, columns in REQUIRED.items()),
    *(KeyRule(table, "primary_key", (key,), required=True) for table, key in PRIMARY_KEY.items()),
    *(ReferenceRule(table, "foreign_key", column, parent) for table, column, parent in REFERENCES),
    ReferenceRule("comments", "reply", "reply_to_id", "comments"),
    RowRule("follows", "not_self", "follower_id = following_id"),
    # The texts that convert to a boolean, see parse_flag.
    RowRule("posts", "flag", r"published_flag IS NULL OR NOT (lower(trim(published_flag)) IN ('true', 'false')"
                             r" OR trim(published_flag) RLIKE r'\A[+-]?[0-9]*\z')"),
    *(RowRule(table, "max_length", " OR ".join(f"length({column}) > {most}" for column, most in limits.items()))
      for table, limits in MAX_LENGTH.items()),
)
SALES_RULES: tuple[Rule, ...] = (
    *(ReferenceRule(child, f"{child}.{column}->{parent}", column, parent)
      for child, column, parent, _ in SALES_REFERENCES),
    KeyRule("order_lines", "order_lines(order_id,line_number)", ("order_id", "line_number")),
)


def rule_breach_list_job(spark: SparkSession, folder: str,
                         rules: Sequence[Rule] = BLOG_RULES + SALES_RULES) -> DataFrame:
    """Every blog and sales row that breaks one of ``rules``: (table_name, rule, row_id)."""
    return breaches({name: read_table(spark, folder, name) for name in BLOG_TABLES + SALES_TABLES}, rules)


def clean_load(tables: Mapping[str, DataFrame], rules: Sequence[Rule], prefix: str) -> DataFrame:
    """Store every row of ``tables`` that can stay without breaking a rule, as the named tables
    ``<prefix><table>``, and the others as ``<prefix>quarantine``, which is returned.

    Publish flags are stored as booleans. Rows left out: (table_name, row_id, cause).
    """
    out = write_table(rows_to_leave_out(tables, rules), f"{prefix}quarantine")
    for name, table in tables.items():
        gone = out.where(F.col("table_name") == name).select(F.col("row_id").alias(row_id(table)))
        kept = table.where(F.col(row_id(table)).isNotNull()).join(gone, row_id(table), "left_anti")
        if "published_flag" in kept.columns:
            kept = (kept.withColumn("published_flag", parse_flag("published_flag"))
                    .withColumnRenamed("published_flag", "published"))
        write_table(kept, f"{prefix}{name}")
    return out


def blog_clean_load_job(spark: SparkSession, folder: str, prefix: str = "clean_") -> DataFrame:
    """Load the blog tables without the rows that break a rule or depend on one that does."""
    return clean_load({name: read_table(spark, folder, name) for name in BLOG_TABLES}, BLOG_RULES, prefix)
