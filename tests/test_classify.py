"""Flower classifier against a brute-force DuckDB scan of all pairs, plus hand-built
tie and rounding cases."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkfold.operators.neighbours import SearchSpec, reduce_locations
from sparkfold.plans import classify as C
from sparkfold.plans import classify_sql as Q
from sparkfold.sources.schemas import schema_of
from tests.oracle import assert_same_rows, collected

CASES = [
    (C.knn_batch_job, Q.KNN_BATCH_SQL),
    (C.knn_batch_lateral_job, Q.KNN_BATCH_LATERAL_SQL),
    (C.knn_predict_row_job, Q.KNN_PREDICT_ROW_SQL),
    (C.knn_score_to_table_job, Q.KNN_SCORE_TO_TABLE_SQL),
    (C.knn_neighbour_votes_job, Q.KNN_NEIGHBOUR_VOTES_SQL),
    (C.knn_accuracy_job, Q.KNN_ACCURACY_SQL),
    (C.knn_confusion_counts_job, Q.KNN_CONFUSION_COUNTS_SQL),
    (C.knn_choose_k_job, Q.KNN_CHOOSE_K_SQL),
    (C.flower_sample_audit_job, Q.FLOWER_SAMPLE_AUDIT_SQL),
    (C.knn_nearest_neighbour_job, Q.KNN_NEAREST_NEIGHBOUR_SQL),
    (C.knn_neighbours_job, Q.KNN_NEIGHBOURS_SQL),
    (C.knn_single_job, Q.KNN_SINGLE_SQL),
    (C.knn_single_unrounded_job, Q.KNN_SINGLE_UNROUNDED_SQL),
    (C.knn_neighbour_distances_job, Q.KNN_NEIGHBOUR_DISTANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:2] + CASES[7:9] + CASES[-1:],
                         ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_brute_force_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_approximate_agrees_with_exact(spark, sf001):
    exact = {r.sample_id: r.prediction for r in C.knn_batch_job(spark, sf001).collect()}
    approx = {r.sample_id: r.prediction for r in C.knn_batch_approximate_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    agree = sum(approx[i] == exact[i] for i in exact)
    assert agree >= 0.95 * len(exact)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    a = C.knn_batch(samples)
    b = C.knn_batch(samples.repartition(7, "recorded_at"))
    assert collected(a) == collected(b)


T0 = dt.datetime(2020, 1, 1)


def _samples(spark, rows):
    # Made-up measurements: only the first feature varies, the new row sits at the origin.
    data = [(i, split, x, 0.0, 0.0, 0.0, label, T0) for i, split, x, label in rows]
    return spark.createDataFrame(data, schema_of("flower_samples"))


def test_ties_break_on_id_then_label(spark):
    samples = _samples(spark, [(1, "train", 1.0, "a"), (2, "train", 2.0, "b"),
                               (3, "train", 3.0, "b"), (4, "train", 4.0, "c"),
                               (5, "train", 5.0, "c"), (6, "train", -5.0, "a"),
                               (7, "new", 0.0, "a")])
    one = C.new_sample_vote(samples, SearchSpec(C.FEATURES, k=1)).first()
    assert one.prediction == "a"
    five = C.new_sample_neighbours(samples).collect()
    assert [r.sample_id for r in five] == [1, 2, 3, 4, 5]
    assert C.new_sample_vote(samples).first().asDict() == {"prediction": "b", "votes": 2}


def test_rounding_changes_the_neighbour(spark):
    samples = _samples(spark, [(1, "train", 0.006, "a"), (2, "train", 0.001, "b"),
                               (3, "new", 0.0, "x")])
    rounded = C.new_sample_vote(samples, SearchSpec(C.FEATURES, k=1, scale=4)).first()
    exact = C.new_sample_vote(samples, SearchSpec(C.FEATURES, k=1, scale=None)).first()
    assert rounded.prediction == "a" and exact.prediction == "b"


def test_repeated_locations_keep_smallest_ids(spark):
    # Many made-up training rows at one point, a few elsewhere.
    rows = [(i, "train", 1.0, "hot") for i in range(100, 400)]
    rows += [(10, "train", 1.5, "cold"), (11, "train", 9.0, "far"), (1, "new", 1.0, "x")]
    samples = _samples(spark, rows)
    got = C.new_sample_neighbours(samples).collect()
    assert [r.sample_id for r in got] == [100, 101, 102, 103, 104]


def test_probe_far_outside_the_training_box(spark):
    rows = [(i, "train", float(i), "l%d" % (i % 3)) for i in range(1, 40)]
    rows += [(1000, "new", 5000.0, "x")]
    got = C.new_sample_neighbours(_samples(spark, rows)).collect()
    assert [r.sample_id for r in got] == [39, 38, 37, 36, 35]


def test_plan_has_partial_group_limit_and_no_python(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    train = C.training_rows(C.prepare_samples(samples))
    text = reduce_locations(train, C.SPEC, 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_neighbour_distances_with_few_training_samples(spark):
    # Made-up samples: three training rows, a test row at 0, one far away at 10 and one
    # with a missing measurement (it takes no part).
    samples = _samples(spark, [(1, "train", 1.0, "a"), (2, "train", 2.0, "b"),
                               (3, "train", 4.0, "a"), (4, "test", 0.0, "a"),
                               (5, "test", 10.0, "b"), (6, "test", None, "a")])
    got = {r.sample_id: r for r in C.neighbour_distances(samples).collect()}
    assert sorted(got) == [4, 5]
    assert (got[4].neighbours, got[4].nearest_score, got[4].kth_score) == (3, 1.0, None)
    assert got[4].mean_score == pytest.approx((1.0 + 4.0 + 16.0) / 3)
    assert (got[5].nearest_score, got[5].actual) == (36.0, "b")
    assert got[5].mean_score == pytest.approx((36.0 + 64.0 + 81.0) / 3)
