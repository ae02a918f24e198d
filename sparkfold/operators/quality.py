"""Whole-table constraint checks: required columns, keys, references, row rules and
declared text lengths.

Each check returns the offending rows or a per-rule count instead of rejecting rows one by
one. Reference checks aggregate the child's distinct values before the anti-join, so a
value held by a large share of the rows (a very popular member, a best-selling product)
is shuffled once per partition, not once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.sources.tables import union_all


def null_counts(df: DataFrame, table: str, columns: Sequence[str],
                name: str = "violations", with_total: bool = False) -> DataFrame:
    """Rows where each column is null, in one pass: (table_name, column_name, <name>)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    if with_total:
        aggs.append(F.count(F.lit(1)).alias("_total"))
    counts = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"))
             for i, c in enumerate(columns)]
    exploded = counts.select(F.explode(F.array(*cells)).alias("_c"),
                             *(["_total"] if with_total else []))
    out = [F.lit(table).alias("table_name"), F.col("_c.column_name").alias("column_name"),
           F.col("_c.n").cast("bigint").alias(name)]
    if with_total:
        out.append(F.col("_total").cast("bigint").alias("total"))
    return exploded.select(*out)


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, plus the null group if any:
    (table_name, key_value, n)."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") >= 2) | F.col("key_value").isNull()).select(
        F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"),
        F.col("n").cast("bigint"))


def missing_values(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``child[column]`` that match no ``parent[key]``,
    with the number of child rows holding each: (value, rows)."""
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(key).alias("value")).where(F.col("value").isNotNull())
    return values.join(keys, "value", "left_anti")


def flag_known(batch: DataFrame, column: str, stored: DataFrame, key: str,
               flag: str) -> DataFrame:
    """Add boolean ``flag`` to ``batch``: its ``column`` value occurs as ``stored[key]``
    (null when it does not, or when the value is null).

    Only the batch's distinct values are looked up: they are semi-joined against the
    stored table, so Spark can broadcast the (small) values and stream the stored rows
    through once, instead of de-duplicating or shuffling the whole stored table for every
    incoming batch. For a batch as large as the stored table the joins are planned as
    shuffles like any other.
    """
    wanted = batch.select(column).where(F.col(column).isNotNull()).distinct()
    found = (stored.select(F.col(key).alias(column))
             .join(wanted, column, "left_semi").distinct()
             .withColumn(flag, F.lit(True)))
    return batch.join(found, column, "left")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, key: str, rule: str,
                row_id: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent: (rule, row_id, missing_id)."""
    missing = missing_values(child, column, parent, key).select(
        F.col("value").alias(column))
    return (child.select(row_id, column).join(missing, column, "left_semi")
            .select(F.lit(rule).alias("rule"), F.col(row_id).cast("bigint").alias("row_id"),
                    F.col(column).cast("bigint").alias("missing_id")))


def orphan_count(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows whose non-null reference matches no parent."""
    return missing_values(child, column, parent, key).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))


def rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows that break ``rule``; a null outcome passes, as a check constraint does."""
    return df.where(F.coalesce(~rule, F.lit(False)))


def over_length(df: DataFrame, table: str, limits: dict[str, int], row_id: str) -> DataFrame:
    """Values longer than their declared length, in code points:
    (table_name, column_name, row_id, text_length)."""
    parts = []
    for column, limit in limits.items():
        parts.append(df.where(F.length(column) > limit).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(row_id).cast("bigint").alias("row_id"),
            F.length(column).cast("int").alias("text_length")))
    return union_all(parts)


def key_profile(df: DataFrame, key_name: str, columns: Sequence[str]) -> DataFrame:
    """(key_name, repeated_values, surplus_rows, null_keys) for one declared key.

    Rows with a null in any key column count only as null keys. One grouping by the key
    (map-side combined) feeds all three counts.
    """
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    groups = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_null", any_null))
    valid = ~F.col("_null")
    return groups.agg(
        F.count_if(valid & (F.col("n") > 1)).cast("bigint").alias("repeated_values"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).cast("bigint")
        .alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
    ).select(F.lit(key_name).alias("key_name"), "repeated_values", "surplus_rows",
             "null_keys")
