"""Flower classification by k nearest neighbours on four measurements.

Samples are de-duplicated by ``sample_id`` (re-sent copies are identical), labels are the
species lower-cased and trimmed, and rows with a missing measurement take no part. The
split column names training rows ('train'), test rows ('test') and new rows ('new').
Scores are squared Euclidean distances rounded to four decimals unless stated otherwise;
neighbours are ranked by (score, training id) and votes go to the most frequent label,
ties to the smallest label.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.text import normalize_label
from sparkfold.operators.neighbours import (SearchSpec, label_tallies, nearest_neighbours, nearest_to_row,
                                            search_effort, vote)
from sparkfold.session import table_location
from sparkfold.sources.tables import append_rows, create_table, read_table, write_table

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
K = 5
SPEC = SearchSpec(FEATURES, k=K, scale=4)
SPLITS = ("train", "test", "new")


def prepare_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_id with its normalised label."""
    return (samples.dropDuplicates(["sample_id"])
            .select("sample_id", "split", *[F.col(f).cast("double") for f in FEATURES],
                    normalize_label("species").alias("label")))


def training_rows(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("split") == "train").select(
        F.col("sample_id").alias("train_id"), "label", *FEATURES)


def probe_rows(samples: DataFrame, split: str = "test") -> DataFrame:
    return samples.where(F.col("split") == split).select(
        F.col("sample_id").alias("probe_id"), "label", *FEATURES)


def newest_row(samples: DataFrame) -> DataFrame:
    """The 'new' row with the smallest sample_id, as a one-row probe frame."""
    return probe_rows(samples, "new").orderBy("probe_id").limit(1)


def classify(samples: DataFrame, probes: DataFrame, spec: SearchSpec = SPEC,
             exact: bool = True) -> DataFrame:
    """Predictions for probe rows: (probe_id, label, neighbours, prediction, votes)."""
    found = nearest_neighbours(training_rows(samples), probes, spec, exact=exact)
    winner = vote(F.col("neighbours"))
    return (probes.select("probe_id", "label").join(found, "probe_id")
            .select("probe_id", "label", "neighbours",
                    winner["label"].alias("prediction"), winner["votes"].alias("votes"))
            .where(F.col("prediction").isNotNull()))


def knn_batch(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """Prediction of every test sample: (sample_id, prediction, votes)."""
    return classify(prepare_samples(samples), probe_rows(prepare_samples(samples)), spec) \
        .select(F.col("probe_id").alias("sample_id"), "prediction", "votes")


def knn_batch_approximate(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """Predictions from one block search per test sample, without the exactness proof:
    (sample_id, prediction)."""
    prepared = prepare_samples(samples)
    return classify(prepared, probe_rows(prepared), spec, exact=False).select(
        F.col("probe_id").alias("sample_id"), "prediction")


def predict_ids(samples: DataFrame, ids: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """Table function: the prediction for each requested test sample id.

    ``ids`` has one column ``sample_id``. Ids that are not test rows, or whose row has a
    missing measurement, return no row. Returns (sample_id, actual, prediction).
    """
    prepared = prepare_samples(samples)
    wanted = ids.select(F.col("sample_id").alias("probe_id")).distinct()
    probes = probe_rows(prepared).join(wanted, "probe_id", "left_semi")
    return classify(prepared, probes, spec).select(
        F.col("probe_id").alias("sample_id"), F.col("label").alias("actual"), "prediction")


def neighbour_votes(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """Votes per label among each test sample's neighbours: (sample_id, label, votes)."""
    prepared = prepare_samples(samples)
    found = nearest_neighbours(training_rows(prepared), probe_rows(prepared), spec)
    return (found.select(F.col("probe_id").alias("sample_id"),
                         F.explode(label_tallies(F.col("neighbours"))).alias("t"))
            .select("sample_id", F.col("t.label").alias("label"), F.col("t.votes").alias("votes")))


def neighbour_distances(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """How far each test sample's nearest training samples lie, to flag predictions that
    rest on distant neighbours: (sample_id, actual, neighbours, nearest_score, kth_score,
    mean_score).

    ``neighbours`` is how many were found (at most k), ``kth_score`` the k-th smallest
    score (null when fewer than k training samples exist) and ``mean_score`` the mean over
    the neighbours found. Test samples without any neighbour give no row.
    """
    prepared = prepare_samples(samples)
    probes = probe_rows(prepared)
    found = nearest_neighbours(training_rows(prepared), probes, spec)
    scores = F.transform("neighbours", lambda n: n["score"])
    count = F.size(scores)
    return (probes.select("probe_id", "label").join(found, "probe_id")
            .where(count > 0)
            .select(F.col("probe_id").alias("sample_id"), F.col("label").alias("actual"),
                    count.cast("int").alias("neighbours"),
                    F.element_at(scores, 1).alias("nearest_score"),
                    F.when(count >= spec.k, F.element_at(scores, spec.k)).alias("kth_score"),
                    (F.aggregate(scores, F.lit(0.0), lambda total, x: total + x) / count)
                    .alias("mean_score")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """(classified, correct, accuracy) of (actual, prediction) rows."""
    return predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("classified"),
        F.count_if(F.col("prediction") == F.col("actual")).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.when(F.col("classified") > 0,
                                    F.col("correct") / F.col("classified")))


def labelled_predictions(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    prepared = prepare_samples(samples)
    return classify(prepared, probe_rows(prepared), spec).select(
        F.col("probe_id").alias("sample_id"), F.col("label").alias("actual"), "prediction")


def confusion_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("actual", "prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def choose_k(samples: DataFrame, max_k: int = 10, spec: SearchSpec = SPEC) -> DataFrame:
    """Leave-one-out accuracy of every k from 1 to ``max_k`` on the training rows.

    One search for the ``max_k`` nearest other training rows serves every k. Returns
    (k, classified, correct, accuracy, best).
    """
    prepared = prepare_samples(samples)
    train = training_rows(prepared)
    probes = train.select(F.col("train_id").alias("probe_id"), "label", *FEATURES)
    wide = SearchSpec(spec.features, k=max_k, scale=spec.scale, levels=spec.levels)
    found = nearest_neighbours(train, probes, wide, exclude_self=True)
    rows = (probes.select("probe_id", "label").join(found, "probe_id")
            .select("label", "neighbours", F.explode(F.sequence(F.lit(1), F.lit(max_k)))
                    .alias("k")))
    winner = vote(F.col("neighbours"), F.col("k"))
    scored = rows.select(F.col("k").cast("int").alias("k"), F.col("label").alias("actual"),
                         winner["label"].alias("prediction")).where(
        F.col("prediction").isNotNull())
    per_k = scored.groupBy("k").agg(
        F.count(F.lit(1)).cast("bigint").alias("classified"),
        F.count_if(F.col("prediction") == F.col("actual")).cast("bigint").alias("correct"))
    per_k = per_k.withColumn("accuracy", F.col("correct") / F.col("classified"))
    ranking = Window.orderBy(F.col("accuracy").desc(), F.col("k").asc())
    return (per_k.withColumn("best", F.row_number().over(ranking) == 1)
            .select("k", "classified", "correct", "accuracy", "best"))


def new_sample_neighbours(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """Neighbours of the newest sample: (neighbour_rank, sample_id, prediction, actual,
    score) with scores as decimal(18,4)."""
    prepared = prepare_samples(samples)
    probe = newest_row(prepared)
    found = nearest_to_row(training_rows(prepared), probe, spec)
    return (probe.select("probe_id", F.col("label").alias("actual")).join(found, "probe_id")
            .select("actual", F.explode("neighbours").alias("n"))
            .select(F.col("n.rank").cast("int").alias("neighbour_rank"),
                    F.col("n.train_id").alias("sample_id"),
                    F.col("n.label").alias("prediction"), "actual",
                    F.col("n.score").cast("decimal(18,4)").alias("score")))


def new_sample_vote(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """Majority vote for the newest sample: (prediction, votes)."""
    prepared = prepare_samples(samples)
    found = nearest_to_row(training_rows(prepared), newest_row(prepared), spec)
    winner = vote(F.col("neighbours"))
    return found.select(winner["label"].alias("prediction"), winner["votes"].alias("votes")) \
        .where(F.col("prediction").isNotNull())


RESULTS_SCHEMA = "run_id string, sample_id bigint, prediction string, actual string"


def score_to_table(samples: DataFrame, location: str, spec: SearchSpec = SPEC) -> DataFrame:
    """Classify every test sample after rounding its features to four decimals, append
    (sample_id, prediction, actual) to the results table in one write, and return the rows
    this run appended."""
    spark = samples.sparkSession
    prepared = prepare_samples(samples)
    probes = probe_rows(prepared).select(
        "probe_id", "label", *[F.round(f, 4).alias(f) for f in FEATURES])
    run_id = uuid.uuid4().hex
    rows = classify(prepared, probes, spec).select(
        F.lit(run_id).alias("run_id"), F.col("probe_id").alias("sample_id"), "prediction",
        F.col("label").alias("actual"))
    table = create_table(spark, location, _schema(spark, RESULTS_SCHEMA))
    append_rows(rows, location)
    return (spark.read.schema(table.schema).parquet(location)
            .where(F.col("run_id") == run_id).drop("run_id"))


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def sample_audit(samples: DataFrame) -> DataFrame:
    """Quality profile of the stored samples: (rule, row_count) for repeated ids, missing
    measurements, unknown splits, label spellings and missing labels."""
    any_null = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
    label = F.col("species")
    counts = samples.agg(
        (F.count(F.lit(1)) - F.count_distinct("sample_id")).alias("repeated_sample_id"),
        F.count_if(any_null).alias("null_feature"),
        F.count_if(F.col("split").isNull() | ~F.col("split").isin(*SPLITS)).alias("unknown_split"),
        F.count_if(label.isNotNull() & (label != normalize_label(label))).alias("label_variant"),
        F.count_if(label.isNull()).alias("null_label"))
    rules = ["repeated_sample_id", "null_feature", "unknown_split", "label_variant", "null_label"]
    cells = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("row_count"))
                      for r in rules])
    return counts.select(F.explode(cells).alias("c")).select("c.rule", "c.row_count")


def register_prediction_function(samples: DataFrame, name: str = "predict_flower",
                                 spec: SearchSpec = SPEC) -> None:
    """Make ``name(sample_id)`` a table function of the session: SQL text can call it for one id
    or, with LATERAL, for every row of a table.

    It returns one row (prediction, votes) from the nearest training rows other than the sample
    itself, and none for a null or unknown id or a sample with a missing measurement. All samples
    are classified once, by one search, and stored as the table ``<name>_results`` that the
    function looks up, so calling it for a whole table is a plain join.
    """
    spark, prepared = samples.sparkSession, prepare_samples(samples)
    probes = prepared.select(F.col("sample_id").alias("probe_id"), *FEATURES)
    winner = vote(F.col("neighbours"))
    found = nearest_neighbours(training_rows(prepared), probes, spec, exclude_self=True).select(
        F.col("probe_id").alias("sample_id"), winner["label"].alias("prediction"), winner["votes"].alias("votes"))
    write_table(found.where(F.col("prediction").isNotNull()), f"{name}_results")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT)
        RETURNS TABLE (prediction STRING, votes BIGINT)
        RETURN SELECT r.prediction, r.votes FROM {name}_results r WHERE r.sample_id = {name}.id""")


def label_review(samples: DataFrame) -> DataFrame:
    """Training and test flowers whose label contradicts their nearest training flowers:
    (sample_id, split, label, prediction, votes)."""
    register_prediction_function(samples)
    return samples.sparkSession.sql("""
        SELECT s.sample_id, s.split, s.label, p.prediction, p.votes
        FROM {samples} s, LATERAL predict_flower(s.sample_id) p
        WHERE s.split IN ('train', 'test') AND s.label <> p.prediction""", samples=prepare_samples(samples))


def probe_candidates(samples: DataFrame, spec: SearchSpec = SPEC) -> DataFrame:
    """How many training rows the exact search scores for each test sample, and in how many
    rounds: (sample_id, rounds, candidates)."""
    prepared = prepare_samples(samples)
    return search_effort(training_rows(prepared), probe_rows(prepared), spec).withColumnRenamed(
        "probe_id", "sample_id")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flower_samples")


def knn_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return knn_batch(_samples(spark, folder))


def knn_batch_lateral_job(spark: SparkSession, folder: str) -> DataFrame:
    samples = _samples(spark, folder)
    ids = samples.where(F.col("split") == "test").select("sample_id")
    return predict_ids(samples, ids)


def knn_predict_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of the test row with the smallest id."""
    prepared = prepare_samples(_samples(spark, folder))
    probe = probe_rows(prepared).orderBy("probe_id").limit(1)
    found = nearest_to_row(training_rows(prepared), probe, SPEC)
    return (found.select(F.col("probe_id").alias("sample_id"),
                         vote(F.col("neighbours"))["label"].alias("prediction"))
            .where(F.col("prediction").isNotNull()))


def knn_score_to_table_job(spark: SparkSession, folder: str,
                           table: str = "knn_results") -> DataFrame:
    return score_to_table(_samples(spark, folder), table_location(spark, table))


def knn_neighbour_votes_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbour_votes(_samples(spark, folder))


def knn_neighbour_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbour_distances(_samples(spark, folder))


def knn_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return accuracy(labelled_predictions(_samples(spark, folder)))


def knn_confusion_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_counts(labelled_predictions(_samples(spark, folder)))


def knn_batch_approximate_job(spark: SparkSession, folder: str) -> DataFrame:
    return knn_batch_approximate(_samples(spark, folder))


def flower_label_review_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_review(_samples(spark, folder))


def knn_probe_candidates_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return probe_candidates(_samples(spark, folder))


def knn_choose_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return choose_k(_samples(spark, folder))


def flower_sample_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_audit(_samples(spark, folder))


def knn_nearest_neighbour_job(spark: SparkSession, folder: str) -> DataFrame:
    one = SearchSpec(FEATURES, k=1, scale=4)
    return new_sample_neighbours(_samples(spark, folder), one).select(
        "sample_id", "prediction", "actual", "score")


def knn_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_sample_neighbours(_samples(spark, folder))


def knn_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_sample_vote(_samples(spark, folder))


def knn_single_unrounded_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_sample_vote(_samples(spark, folder), SearchSpec(FEATURES, k=K, scale=None))
