"""Neighbour search with samples far from the rest, and flags that end in a newline."""

from __future__ import annotations

import pytest

from sparkfold.functions.text import flag_rejected, parse_flag
from sparkfold.operators.neighbours import SearchSpec, _near_pairs, nearest_neighbours


@pytest.mark.parametrize("exact", [True, False])
def test_far_probes_and_far_training_points(spark, exact):
    train = [(i, "near", 4.5 + i / 10, 1.0) for i in range(20)] + [(99, "far", 1e6, 1.0)]
    probes = [(1, 5.0, 1.0), (2, 150.0, 1.0), (3, 1e30, 1.0)]
    found = {row.probe_id: [n.train_id for n in row.neighbours] for row in nearest_neighbours(
        spark.createDataFrame(train, "train_id long, label string, a double, b double"),
        spark.createDataFrame(probes, "probe_id long, a double, b double"),
        SearchSpec(("a", "b"), k=2), exact=exact).collect()}
    assert set(found) == {1, 2, 3} and all(found.values())
    if exact:
        assert found[1] == [5, 4] and found[2] == [19, 18]


def test_only_near_rows_of_a_block_are_ranked(spark):
    """One block holds all 4,000 training rows; ranking gets the nearest of them, ties included."""
    train = [(i, "one", float(i * 7919 % 1000), 1.0) for i in range(4000)]
    ranked = _near_pairs(
        spark.createDataFrame([(0.0, 1.0, 10), (400.0, 1.0, 10)], "a double, b double, _e int"), 2,
        spark.createDataFrame(train, "train_id long, label string, a double, b double"),
        SearchSpec(("a", "b"), k=6), 6, [10]).collect()
    for probe in (0.0, 400.0):
        found = sorted((row.score, row.train_id) for row in ranked if row._p0 == probe)
        every = sorted(((a - probe) ** 2, i) for i, _, a, _ in train)
        assert found[:6] == every[:6] and found == every[:len(found)]
        assert len(found) < 100


def test_flags_ending_in_a_newline_are_rejects(spark):
    flags = spark.createDataFrame([("1\n",), ("\n",), ("1",), ("",)], "flag string")
    rows = flags.select(parse_flag("flag"), flag_rejected("flag")).collect()
    assert [tuple(row) for row in rows] == [(None, True), (None, True), (True, False), (False, False)]


def test_named_results_survive_a_second_run(spark):
    from sparkfold.sources.tables import write_table
    first = write_table(spark.range(3), "named_result")
    write_table(spark.range(5), "named_result")
    assert (first.count(), spark.table("named_result").count()) == (3, 5)
