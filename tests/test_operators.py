"""General operators on small hand-built frames with nulls, ties and repeated rows, plus
the plan shapes they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.expressions import (
    ci_in,
    null_default,
    relative_change,
    squared_distance,
    to_decimal,
    weighted_mean,
    year_of,
)
from sparkfold.operators.quality import flag_known, key_profile, missing_values, orphan_count
from sparkfold.operators.relational import (
    pivot_columns,
    top_k_per_group,
    value_counts,
)
from sparkfold.sources.tables import union_all


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark):
    rows = [("a", 2019, 10.0, 1), ("a", 2019, None, 3), ("a", 2021, 30.0, 1),
            ("b", 2019, 5.0, 2), ("b", 2019, 5.0, 2), (None, 2020, 7.0, 1),
            ("c", None, 1.0, 0)]
    return spark.createDataFrame(rows, "cat string, year int, price double, qty int")


def test_value_counts_keep_the_null_group(sales):
    got = {tuple(r) for r in value_counts(sales, "cat").collect()}
    assert got == {("a", 3), ("b", 2), (None, 1), ("c", 1)}


def test_weighted_mean_keeps_the_weight_of_a_null_value(sales):
    got = {(r.cat, r.year): r.avg for r in sales.groupBy("cat", "year").agg(
        weighted_mean("price", "qty").alias("avg")).collect()}
    assert got[("a", 2019)] == pytest.approx(2.5)
    assert got[("c", None)] is None  # zero total weight gives null, not an error


def test_relative_change_is_null_for_a_zero_or_missing_base(spark):
    df = spark.createDataFrame([(12.0, 10.0), (1.0, 0.0), (1.0, None)], "cur double, prev double")
    got = [r.c for r in df.select(relative_change("cur", "prev").alias("c")).collect()]
    assert got[0] == pytest.approx(0.2) and got[1] is None and got[2] is None


def test_top_k_per_group_breaks_ties_by_the_given_order_and_limits_early(spark):
    df = spark.createDataFrame([("g", 1.0, 3), ("g", 1.0, 1), ("g", 0.5, 9), ("h", 2.0, 4)],
                               "g string, score double, id int")
    top = top_k_per_group(df, ["g"], [F.col("score"), F.col("id")], 2)
    assert sorted((r.g, r.id, r.rank) for r in top.collect()) == [
        ("g", 1, 2), ("g", 9, 1), ("h", 4, 1)]
    assert "WindowGroupLimit" in _plan(top)


def test_pivot_columns_keep_every_key_and_ignore_unlisted_values(sales):
    wide = pivot_columns(sales, "cat", "year", "price", [2019, 2020], "average_")
    got = {r.cat: (r.average_2019, r.average_2020) for r in wide.collect()}
    assert got["a"] == (10.0, None) and got["c"] == (None, None) and got[None] == (None, 7.0)


def test_scalar_helpers(spark):
    import datetime as dt
    df = spark.createDataFrame([(None, dt.datetime(2021, 3, 4, 5, 6), 1.23456, "  CAnada  ")],
                               "x int, ts timestamp_ntz, d double, name string")
    row = df.select(null_default("x", 7).alias("x"), year_of("ts").alias("y"),
                    to_decimal("d", 8, 4).alias("dec"), ci_in("name", ["canada "]).alias("ci"),
                    squared_distance([F.lit(1.0), F.lit(2.0)], [F.lit(0.0), F.lit(4.0)])
                    .alias("sq")).first()
    assert row.x == 7 and row.y == 2021 and str(row.dec) == "1.2346" and row.sq == 5.0
    assert row.ci is False  # leading spaces count; only trailing ones are ignored


def test_to_decimal_raises_on_overflow(spark):
    with pytest.raises(Exception):
        spark.range(1).select(to_decimal(F.lit(10000.0), 8, 4)).collect()


def test_reference_checks_count_rows_of_missing_parents(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None), (5, 12)],
                                  "id int, parent_id int")
    parent = spark.createDataFrame([(11,), (12,), (12,), (None,)], "pid int")
    assert [tuple(r) for r in missing_values(child, "parent_id", parent, "pid").collect()] == [
        (10, 2)]
    assert orphan_count(child, "parent_id", parent, "pid").first().violations == 2
    flagged = {r.id: r.known for r in flag_known(child, "parent_id", parent, "pid", "known")
               .collect()}
    assert flagged == {1: None, 2: None, 3: True, 4: None, 5: True}


def test_key_profile_counts_repeats_surplus_and_null_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (2, 1), (None, 1), (None, 2)],
                               "a int, b int")
    row = key_profile(df, "t(a)", ["a"]).first()
    assert (row.repeated_values, row.surplus_rows, row.null_keys) == (1, 2, 2)


def test_union_matches_columns_by_name_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "v string, id int")
    assert sorted(tuple(r) for r in union_all([a, b]).collect()) == [(1, "x"), (2, "y"), (2, "y")]
