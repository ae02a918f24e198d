"""General relational operators: profiles, ranking, pivots and gap filling. Each is a thin
composition of built-in DataFrame operations, written so that aggregations combine map-side
and ranking filters become partial group limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, columns: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per distinct value (or value combination); null is its own group."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def with_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    name: str = "rn") -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ties broken by ``order`` only).

    Filtering the row number on a literal lets Spark apply a partial per-group limit before
    the shuffle, so even a group holding most rows ships at most ``k`` rows per partition.
    """
    return with_row_number(df, keys, order, rank_name).where(F.col(rank_name) <= k)


def pivot_columns(df: DataFrame, key: str, pivot: str, value: str, values: Sequence[object],
                  prefix: str) -> DataFrame:
    """Spread ``value`` into one ``<prefix><v>`` column per listed pivot value.

    Every key of ``df`` gets a row, even one with no listed value. Passing the values
    avoids a discovery job.
    """
    wide = df.groupBy(key).pivot(pivot, list(values)).agg(F.max(value))
    return wide.select(key, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])


def densify_grid(df: DataFrame, row_key: str, col_key: str, value: str) -> DataFrame:
    """Fill the grid of observed ``row_key`` by observed ``col_key`` values.

    Missing cells get a null ``value``. The distinct column values travel as one array (a
    scalar subquery) that every distinct row key unfolds, so no two tables are paired.
    """
    values = df.select(col_key).distinct().agg(F.collect_list(F.struct(col_key))).scalar()
    cells = df.select(row_key).distinct().select(row_key, F.inline(values))
    filled = df.groupBy(row_key, col_key).agg(F.first(value).alias(value)).toDF("_row", "_col", value)
    return cells.join(filled, F.col(row_key).eqNullSafe(F.col("_row"))
                      & F.col(col_key).eqNullSafe(F.col("_col")), "left").select(
        row_key, col_key, value)
