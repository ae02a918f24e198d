"""Reading the raw tables and writing job tables.

Raw tables are Parquet files ``<folder>/<name>.parquet`` read with their declared schema.
Job output tables are Parquet folders at an explicit location, so they survive a new
session and live on storage every executor can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.session import run_location
from sparkfold.sources.schemas import schema_of


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (e.g. highest revision).

    The filter on a literal row number lets Spark insert a partial group limit before the
    shuffle, so a key held by many rows ships at most one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
              .where(F.col("_rank") == 1).drop("_rank"))


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder, point table ``name`` at it, and return it read back.

    Earlier runs keep their folders, so results read from them stay valid (``df`` may read the
    table itself) and a write that fails leaves the table as it was. A table of the same columns
    is switched in one step; with other columns it is defined anew. A table whose files Spark
    manages is refused, since redefining it would delete them.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"table {name} owns its files; choose another name or drop it first")
    location = run_location(spark, name)
    df.write.parquet(location)
    if exists and spark.table(name).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.read.parquet(location)


def create_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed table at ``location`` unless one is there already."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        spark.createDataFrame([], schema).write.mode("append").parquet(location)
    return spark.read.schema(schema).parquet(location)


def append_rows(df: DataFrame, location: str) -> None:
    """Append the rows of ``df`` to the table at ``location`` in one write."""
    df.write.mode("append").parquet(location)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping repeated rows."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
