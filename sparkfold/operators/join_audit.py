"""Rows that a chain of joins loses and multiplies, for any list of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage_observed


@dataclass(frozen=True)
class Join:
    """An inner join with ``table``: its columns in ``on`` must equal those of the rows so far."""

    name: str
    table: DataFrame
    on: Mapping[str, str]


def audit_joins(name: str, start: DataFrame, joins: Sequence[Join]) -> DataFrame:
    """Row counts after every join: (step_no, step, n, lost, added).

    ``lost`` counts rows of the step before that match nothing, ``added`` the matches beyond the
    first, so n is the previous n - lost + added. Null keys match nothing.

    Rows are never multiplied here. They are counted by the columns that later joins still need,
    and tables by their keys, so every join meets two reduced sides and multiplies counts. A key
    that many rows share costs one row a task.
    """
    def needed(after: int) -> list[str]:
        return sorted({column for join in joins[after:] for column in join.on.values()})

    carried = [column for column in needed(0) if column in start.columns]
    rows, seen = cut_lineage_observed(
        start.groupBy(carried).agg(F.count(F.lit(1)).alias("_rows")), n=F.coalesce(F.sum("_rows"), F.lit(0)))
    steps = [(1, name, seen["n"], 0, 0)]
    for i, join in enumerate(joins, start=1):
        table = join.table.where(" AND ".join(f"`{key}` IS NOT NULL" for key in join.on))
        keys = [F.col(key).alias(f"_on{j}") for j, key in enumerate(join.on)]
        match = [F.col(column) == F.col(f"_on{j}") for j, column in enumerate(join.on.values())]
        held = table.groupBy(keys).agg(F.count(F.lit(1)).alias("_matches"))
        met, seen = cut_lineage_observed(
            rows.join(held, match, "left").drop(*(f"_on{j}" for j in range(len(keys)))),
            lost=F.coalesce(F.sum(F.when(F.col("_matches").isNull(), F.col("_rows"))), F.lit(0)),
            added=F.coalesce(F.sum(F.col("_rows") * (F.col("_matches") - 1)), F.lit(0)))
        steps.append((i + 1, join.name, steps[-1][2] - seen["lost"] + seen["added"], seen["lost"], seen["added"]))
        brought = [column for column in needed(i) if column in table.columns and column not in met.columns]
        met = met.where(F.col("_matches").isNotNull())
        if brought:
            held = table.groupBy(*keys, *brought).agg(F.count(F.lit(1)).alias("_matches"))
            met = met.drop("_matches").join(held, match)
        rows = met.groupBy([column for column in needed(i) if column in met.columns]).agg(F.sum(F.col("_rows") * F.col("_matches")).alias("_rows"))
    return start.sparkSession.createDataFrame(steps, "step_no int, step string, n long, lost long, added long")
