"""Session helpers: a tuned local session for tests and scripts, and the shared folder
where jobs write tables and cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Rows of a few numbers that are sent to every executor at most; they take up to 100 MB there.
BROADCAST_ROWS = 1_000_000


def build_session(master: str = "local[*]", app: str = "sparkfold",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables written by jobs and checkpoints that cut lineage live under it, so every
    executor sees them. A machine-local temporary folder is never used.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(directory)
    return directory.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Location of a named table written by a job."""
    return f"{shared_dir(spark)}/sparkfold/tables/{name}"


def run_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job (streams, empty-start stores)."""
    return f"{shared_dir(spark)}/sparkfold/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and return it read back.

    Used inside iterative jobs so plans stay small and a lost executor recomputes from
    the written stage rather than from the start. One write job per call, unlike an eager
    RDD checkpoint, which computes its input twice.
    """
    location = f"{shared_dir(df.sparkSession)}/sparkfold/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def cut_lineage_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`cut_lineage`, also returning aggregate ``metrics`` computed by the same write
    job (for example how many rows are still open), so no second job reads them."""
    observation = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    staged = cut_lineage(observed)
    return staged, observation.get


def cut_lineage_of_keys(keys: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for rows of a few numbers by which long texts are looked up.

    Up to ``BROADCAST_ROWS`` of them are sent to every executor when they are joined, so that
    the texts stay where they are; with more, Spark shuffles both sides.
    """
    staged, seen = cut_lineage_observed(keys, rows=F.count(F.lit(1)))
    return F.broadcast(staged) if seen["rows"] <= BROADCAST_ROWS else staged
