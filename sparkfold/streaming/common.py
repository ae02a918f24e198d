"""Shared pieces of the streaming loaders: file sources with a fixed schema, and folders that
streams add to through Spark's Parquet file sink, which commits every micro-batch once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkfold.session import cut_lineage
from sparkfold.sources.schemas import schema_of


def _fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stream_path(spark: SparkSession, location: str) -> str:
    """A path a file stream can watch: folders as they are; a single file as a one-name
    glob of its folder (file streams watch folders)."""
    fs, path = _fs_and_path(spark, location)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{path.getParent().toString()}/{{{path.getName()}}}"
    return location


def read_stream(spark: SparkSession, location: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving at ``location`` with table ``table``'s schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, location))


def known_keys(table: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct values of ``key``, each with a true ``flag``, written once so that every
    micro-batch of a stream reads only them and not the whole table."""
    return cut_lineage(table.select(key).where(F.col(key).isNotNull()).distinct()
                       .withColumn(flag, F.lit(True)))


def append_stream(rows: DataFrame, location: str, checkpoint: str) -> None:
    """Add all that the stream ``rows`` has to offer now to the Parquet folder ``location``, and stop.

    The next call with the same ``checkpoint`` goes on from there; a micro-batch that is repeated
    after a stop is not stored twice.
    """
    run_to_end(rows.writeStream.format("parquet").option("path", location)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")

