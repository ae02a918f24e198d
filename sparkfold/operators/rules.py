"""Checking tables against rules that are given as data.

A rule names the table it judges and says what breaks it: a condition on single rows, a key that
rows may not share, or a reference that must find its parent. The functions here know no table:
another table or rule changes the list of rules and nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.graph import below_marked
from sparkfold.operators.quality import missing_values
from sparkfold.session import cut_lineage
from sparkfold.sources.tables import union_all

BREACH = "table_name string, rule string, row_id bigint"


@dataclass(frozen=True)
class RowRule:
    """Broken by every row for which the SQL condition ``broken`` is true; null passes."""

    table: str
    rule: str
    broken: str


@dataclass(frozen=True)
class KeyRule:
    """Broken by rows that share all ``columns`` with another row, and by nulls in them if the
    key is ``required``."""

    table: str
    rule: str
    columns: tuple[str, ...]
    required: bool = False


@dataclass(frozen=True)
class ReferenceRule:
    """Broken by rows whose value in ``column`` is in no row of ``parent``; null passes."""

    table: str
    rule: str
    column: str
    parent: str


Rule = RowRule | KeyRule | ReferenceRule


def row_id(table: DataFrame) -> str:
    """The column by which the rows of a table are named: its first."""
    return table.columns[0]


def _row_breaches(table: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Breaches of all ``rules`` on single rows, found in one pass over the table."""
    broken = F.array_compact(F.array(*[F.when(F.expr(f"({rule.broken})"), F.lit(rule.rule)) for rule in rules]))
    return table.select(F.explode(broken).alias("rule"), F.col(row_id(table)).alias("row_id"))


def _key_breaches(table: DataFrame, rule: KeyRule, copies_count: bool) -> DataFrame:
    """Rows that share a key. Only rows of suspicious keys are compared in full, so copies of
    whole rows can be told from different rows without sorting the table."""
    named = table.select(F.struct(*rule.columns).alias("_key"), "*")
    filled = " AND ".join(f"{column} IS NOT NULL" for column in rule.columns)

    def shared(rows: DataFrame) -> DataFrame:
        return (rows.where(filled).groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select("_key"))

    suspicious = named.join(shared(named), "_key", "left_semi")
    if not copies_count:
        suspicious = suspicious.distinct()
        suspicious = suspicious.join(shared(suspicious), "_key", "left_semi")
    if rule.required:
        suspicious = suspicious.union(named.where(f"NOT ({filled})"))
    return suspicious.select(F.lit(rule.rule).alias("rule"), F.col(row_id(table)).alias("row_id"))


def _reference_breaches(tables: Mapping[str, DataFrame], rule: ReferenceRule) -> DataFrame:
    child, parent = tables[rule.table], tables[rule.parent]
    missing = missing_values(child, rule.column, parent, row_id(parent)).select(F.col("value").alias("_missing"))
    return (child.join(missing, F.col(rule.column) == F.col("_missing"), "left_semi")
            .select(F.lit(rule.rule).alias("rule"), F.col(row_id(child)).alias("row_id")))


def breaches(tables: Mapping[str, DataFrame], rules: Sequence[Rule], copies_count: bool = False) -> DataFrame:
    """Every row that breaks a rule: table_name, rule and row_id, the row's first column.

    Several rows or columns under one id and rule give one row. Rows that are equal in every
    column share a key only if ``copies_count``.
    """
    found = []
    for name in dict.fromkeys(rule.table for rule in rules):
        own = [rule for rule in rules if rule.table == name]
        on_rows = [rule for rule in own if isinstance(rule, RowRule)]
        parts = [_row_breaches(tables[name], on_rows)] if on_rows else []
        for rule in own:
            if isinstance(rule, KeyRule):
                parts.append(_key_breaches(tables[name], rule, copies_count))
            elif isinstance(rule, ReferenceRule):
                parts.append(_reference_breaches(tables, rule))
        found.append(union_all(parts).select(F.lit(name).alias("table_name"), "rule", F.col("row_id").cast("bigint")))
    if not found:
        return next(iter(tables.values())).sparkSession.createDataFrame([], BREACH)
    return union_all(found).distinct()


def rows_to_leave_out(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """The fewest rows without which no rule is broken: table_name, row_id and cause.

    The cause is ``rule`` for rows that break a rule themselves, and ``parent`` for those that
    only refer to a row left out, directly or through others. Rows that refer to each other in a
    circle stay if nothing else speaks against them. Tables must be listed in ``tables`` after
    those they refer to.
    """
    order = list(tables)
    broken = cut_lineage(breaches(tables, rules, copies_count=True).select("table_name", "row_id").distinct())
    out: dict[str, DataFrame] = {}
    for name, table in tables.items():
        key, own = row_id(table), broken.where(F.col("table_name") == name).select("row_id")
        references = [rule for rule in rules if isinstance(rule, ReferenceRule) and rule.table == name]
        late = [rule.parent for rule in references if order.index(rule.parent) > order.index(name)]
        if late:
            raise ValueError(f"{name} refers to {late[0]}, which must be listed before it")
        fallen = [own.withColumn("cause", F.lit("rule"))]
        for rule in references:
            if rule.parent != name:
                parents = out[rule.parent].select(F.col("row_id").alias(rule.column))
                fallen.append(table.join(parents, rule.column, "left_semi")
                              .select(F.col(key).alias("row_id"), F.lit("parent").alias("cause")))
        # "rule" comes after "parent" in the alphabet, so it wins.
        marked = union_all(fallen).groupBy("row_id").agg(F.max("cause").alias("cause"))
        for rule in references:
            if rule.parent == name:
                marked = cut_lineage(marked)
                below = below_marked(table.select(key, rule.column), key, rule.column, marked.select("row_id"))
                marked = marked.union(below.select("row_id", F.lit("parent")))
        out[name] = cut_lineage(marked)
    return union_all(rows.select(F.lit(name).alias("table_name"), "row_id", "cause") for name, rows in out.items())
