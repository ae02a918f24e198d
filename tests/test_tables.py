"""Tables written by jobs: named results that are replaced, typed creation and appends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkfold.sources.tables import append_rows, create_table, write_table


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_named_table_is_replaced_and_earlier_results_stay(spark):
    first = write_table(spark.createDataFrame([(1, "a")], "k int, v string"), "replaced_rows")
    # The new rows are read from the table that they replace.
    grown = spark.table("replaced_rows").union(spark.createDataFrame([(2, "b")], "k int, v string"))
    write_table(grown, "replaced_rows")
    assert rows(spark.table("replaced_rows")) == [(1, "a"), (2, "b")]
    assert rows(first) == [(1, "a")]
    write_table(spark.createDataFrame([(3.5,)], "other double"), "replaced_rows")
    assert rows(spark.table("replaced_rows")) == [(3.5,)]


def test_failed_write_leaves_the_table(spark):
    write_table(spark.createDataFrame([(1,)], "k int"), "kept_rows")
    with pytest.raises(Exception, match="made-up failure"):
        write_table(spark.range(1).select(F.raise_error(F.lit("made-up failure")).cast("int").alias("k")), "kept_rows")
    assert rows(spark.table("kept_rows")) == [(1,)]


def test_table_that_owns_its_files_is_refused(spark):
    spark.createDataFrame([(1,)], "k int").write.saveAsTable("owned_rows")
    with pytest.raises(ValueError, match="owned_rows"):
        write_table(spark.createDataFrame([(2,)], "k int"), "owned_rows")
    assert rows(spark.table("owned_rows")) == [(1,)]


def test_create_table_then_append(spark, scratch):
    location = os.path.join(scratch, "created")
    schema = spark.createDataFrame([], "id bigint, name string").schema
    assert create_table(spark, location, schema).count() == 0
    append_rows(spark.createDataFrame([(7, "x"), (8, None)], schema), location)
    assert rows(create_table(spark, location, schema)) == [(7, "x"), (8, None)]
