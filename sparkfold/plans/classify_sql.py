"""DuckDB statements for the flower classifier: a brute-force scan of every
(probe, training row) pair. Fine for checking small tables; the Spark jobs never form
all pairs."""

_SAMPLES = """
dedup AS (
  SELECT * FROM flower_samples
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY sample_id) = 1
),
samples AS (
  SELECT sample_id, split, sepal_length AS f1, sepal_width AS f2, petal_length AS f3,
         petal_width AS f4, lower(trim(species)) AS label
  FROM dedup
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
train AS (SELECT * FROM samples WHERE split = 'train')"""


def _score(rounded: bool) -> str:
    raw = ("(t.f1 - p.f1) * (t.f1 - p.f1) + (t.f2 - p.f2) * (t.f2 - p.f2)"
           " + (t.f3 - p.f3) * (t.f3 - p.f3) + (t.f4 - p.f4) * (t.f4 - p.f4)")
    if not rounded:
        return raw
    # Half away from zero on the decimal form of the double, as Spark's round does.
    return f"CAST(round(CAST({raw} AS DECIMAL(38, 12)), 4) AS DOUBLE)"


def _neighbours(probes: str, k: int, rounded: bool = True, exclude_self: bool = False) -> str:
    other = "WHERE t.sample_id <> p.sample_id" if exclude_self else ""
    return f"""
probes AS ({probes}),
pairs AS (
  SELECT p.sample_id AS probe, p.label AS actual, t.sample_id AS train_id, t.label,
         {_score(rounded)} AS score
  FROM probes p, train t {other}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY probe ORDER BY score, train_id) AS rank FROM pairs
),
near AS (SELECT * FROM ranked WHERE rank <= {k}),
votes AS (
  SELECT probe, actual, label, count(*) AS votes FROM near GROUP BY probe, actual, label
),
winner AS (
  SELECT * FROM votes
  QUALIFY row_number() OVER (PARTITION BY probe ORDER BY votes DESC, label) = 1
)"""


_TEST = "SELECT * FROM train WHERE false UNION ALL SELECT * FROM samples WHERE split = 'test'"
_NEW = ("SELECT * FROM samples WHERE sample_id = "
        "(SELECT min(sample_id) FROM dedup WHERE split = 'new')")

KNN_BATCH_SQL = "WITH " + _SAMPLES + "," + _neighbours(_TEST, 5) + """
SELECT probe AS sample_id, label AS prediction, CAST(votes AS BIGINT) AS votes FROM winner"""

KNN_BATCH_LATERAL_SQL = "WITH " + _SAMPLES + "," + _neighbours(_TEST, 5) + """
SELECT probe AS sample_id, actual, label AS prediction FROM winner"""

KNN_PREDICT_ROW_SQL = "WITH " + _SAMPLES + "," + _neighbours(
    "SELECT * FROM samples WHERE split = 'test' AND sample_id = "
    "(SELECT min(sample_id) FROM dedup WHERE split = 'test')", 5) + """
SELECT probe AS sample_id, label AS prediction FROM winner"""

KNN_SCORE_TO_TABLE_SQL = "WITH " + _SAMPLES + "," + _neighbours(
    "SELECT sample_id, split, round(f1, 4) AS f1, round(f2, 4) AS f2, round(f3, 4) AS f3, "
    "round(f4, 4) AS f4, label FROM samples WHERE split = 'test'", 5) + """
SELECT probe AS sample_id, label AS prediction, actual FROM winner"""

KNN_NEIGHBOUR_VOTES_SQL = "WITH " + _SAMPLES + "," + _neighbours(_TEST, 5) + """
SELECT probe AS sample_id, label, CAST(votes AS BIGINT) AS votes FROM votes"""

KNN_NEIGHBOUR_DISTANCES_SQL = "WITH " + _SAMPLES + "," + _neighbours(_TEST, 5) + """
SELECT probe AS sample_id, actual, CAST(count(*) AS INTEGER) AS neighbours,
       min(score) AS nearest_score, max(score) FILTER (WHERE rank = 5) AS kth_score,
       avg(score) AS mean_score
FROM near GROUP BY probe, actual"""

KNN_ACCURACY_SQL = "WITH " + _SAMPLES + "," + _neighbours(_TEST, 5) + """
SELECT CAST(count(*) AS BIGINT) AS classified,
       CAST(count(*) FILTER (WHERE label = actual) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = actual) / count(*) END
         AS accuracy
FROM winner"""

KNN_CONFUSION_COUNTS_SQL = "WITH " + _SAMPLES + "," + _neighbours(_TEST, 5) + """
SELECT actual, label AS prediction, CAST(count(*) AS BIGINT) AS n FROM winner
GROUP BY actual, label"""

KNN_NEAREST_NEIGHBOUR_SQL = "WITH " + _SAMPLES + "," + _neighbours(_NEW, 1) + """
SELECT train_id AS sample_id, label AS prediction, actual,
       CAST(score AS DECIMAL(18, 4)) AS score FROM near"""

KNN_NEIGHBOURS_SQL = "WITH " + _SAMPLES + "," + _neighbours(_NEW, 5) + """
SELECT CAST(rank AS INTEGER) AS neighbour_rank, train_id AS sample_id, label AS prediction,
       actual, CAST(score AS DECIMAL(18, 4)) AS score FROM near"""

KNN_SINGLE_SQL = "WITH " + _SAMPLES + "," + _neighbours(_NEW, 5) + """
SELECT label AS prediction, CAST(votes AS BIGINT) AS votes FROM winner"""

KNN_SINGLE_UNROUNDED_SQL = "WITH " + _SAMPLES + "," + _neighbours(_NEW, 5, rounded=False) + """
SELECT label AS prediction, CAST(votes AS BIGINT) AS votes FROM winner"""

KNN_CHOOSE_K_SQL = "WITH " + _SAMPLES + "," + _neighbours(
    "SELECT * FROM train", 10, exclude_self=True) + """,
ks AS (SELECT range AS k FROM range(1, 11)),
kvotes AS (
  SELECT n.probe, n.actual, ks.k, n.label, count(*) AS votes
  FROM near n JOIN ks ON n.rank <= ks.k GROUP BY n.probe, n.actual, ks.k, n.label
),
kwin AS (
  SELECT * FROM kvotes
  QUALIFY row_number() OVER (PARTITION BY probe, k ORDER BY votes DESC, label) = 1
),
per_k AS (
  SELECT CAST(k AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS classified,
         CAST(count(*) FILTER (WHERE label = actual) AS BIGINT) AS correct
  FROM kwin GROUP BY k
)
SELECT k, classified, correct, correct / classified AS accuracy,
       row_number() OVER (ORDER BY correct / classified DESC, k) = 1 AS best
FROM per_k"""

FLOWER_SAMPLE_AUDIT_SQL = """
SELECT 'repeated_sample_id' AS rule,
       CAST(count(*) - count(DISTINCT sample_id) AS BIGINT) AS row_count FROM flower_samples
UNION ALL
SELECT 'null_feature', CAST(count(*) FILTER (WHERE sepal_length IS NULL OR sepal_width IS NULL
       OR petal_length IS NULL OR petal_width IS NULL) AS BIGINT) FROM flower_samples
UNION ALL
SELECT 'unknown_split', CAST(count(*) FILTER (WHERE split IS NULL
       OR split NOT IN ('train', 'test', 'new')) AS BIGINT) FROM flower_samples
UNION ALL
SELECT 'label_variant', CAST(count(*) FILTER (WHERE species IS NOT NULL
       AND species <> lower(trim(species))) AS BIGINT) FROM flower_samples
UNION ALL
SELECT 'null_label', CAST(count(*) FILTER (WHERE species IS NULL) AS BIGINT) FROM flower_samples"""


FLOWER_LABEL_REVIEW_SQL = "WITH " + _SAMPLES + "," + _neighbours("SELECT * FROM samples", 5, exclude_self=True) + """
SELECT w.probe AS sample_id, s.split, w.actual AS label, w.label AS prediction, CAST(w.votes AS BIGINT) AS votes
FROM winner w JOIN samples s ON s.sample_id = w.probe
WHERE s.split IN ('train', 'test') AND w.label <> w.actual"""
