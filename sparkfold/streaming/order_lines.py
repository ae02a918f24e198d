"""Streaming ingest of order lines, and the category price tables kept current from them.

Order-line files arrive in a folder. Re-sent copies share a ``line_id``; the stream keeps
the first copy with a stateful de-duplication (its state lives in the checkpoint, so a
restart neither loses nor repeats a line). Lines whose order or product is unknown are
stored apart with the reason. Late lines are accepted like any other: no watermark
drops them, which is why the de-duplication state is kept for every line id (use the
RocksDB state store provider for large streams).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.plans.pricing import (
    ORDER_COUNTRY_CODES,
    RISE_THRESHOLD,
    SalesTables,
    category_year_averages,
    price_changes,
    price_lines,
    priced_orders,
    rises_above,
)
from sparkfold.session import cut_lineage, run_location
from sparkfold.sources.schemas import schema_of
from sparkfold.sources.tables import read_table, write_table
from sparkfold.streaming.common import append_stream, known_keys, read_stream, run_to_end

LINE_SCHEMA = schema_of("order_lines")
CHECKED_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def ingest_order_lines(spark: SparkSession, source: str, headers: DataFrame, products: DataFrame,
                       stored: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Check every order line that has arrived at ``source``, add it to the folder ``stored``, and stop.

    Column ``reason`` is null for a clean line and else says why the line is quarantined.
    Restarting with the same ``checkpoint`` continues with the files not yet processed.
    """
    lines = (read_stream(spark, source, "order_lines", max_files_per_trigger)
             .dropDuplicates(["line_id"])
             .join(known_keys(headers, "order_id", "_order_known"), "order_id", "left")
             .join(known_keys(products, "product_id", "_product_known"), "product_id", "left"))
    reason = (F.when(F.col("order_id").isNull(), F.lit("null order_id"))
              .when(F.col("_order_known").isNull(), F.lit("unknown order_id"))
              .when(F.col("product_id").isNull(), F.lit("null product_id"))
              .when(F.col("_product_known").isNull(), F.lit("unknown product_id")))
    append_stream(lines.select(*LINE_SCHEMA.names, reason.alias("reason")), stored, checkpoint)


def clean_lines(spark: SparkSession, stored: str) -> DataFrame:
    return (spark.read.schema(CHECKED_SCHEMA).parquet(stored)
            .where(F.col("reason").isNull()).drop("reason"))


def quarantined_lines(spark: SparkSession, stored: str) -> DataFrame:
    return spark.read.schema(CHECKED_SCHEMA).parquet(stored).where(F.col("reason").isNotNull())


def maintain_category_tables(spark: SparkSession, source: str, t: SalesTables,
                             averages: str, checkpoint: str, alerts: str | None = None,
                             countries: Sequence[str] = ORDER_COUNTRY_CODES,
                             threshold: float = RISE_THRESHOLD,
                             max_files_per_trigger: int | None = None) -> None:
    """Keep the named tables ``averages`` and ``alerts`` current as order lines arrive.

    The checkpoint holds the running sums of every category-year, so a micro-batch only reads its
    own lines. It yields the whole (small) table of averages, which replaces the one before;
    repeating a micro-batch after a stop therefore counts nothing twice. Price rises are found
    anew in those averages: a late line can add, change or remove one, also that of the next year.
    Orders are priced once per call.
    """
    lines = (read_stream(spark, source, "order_lines", max_files_per_trigger)
             .dropDuplicates(["line_id"]))
    orders = cut_lineage(priced_orders(t, countries))

    def store(current: DataFrame, _: int) -> None:
        stored = write_table(current, averages)
        if alerts is not None:
            changes = price_changes(stored, ["category_id", "category_name"], series=["category_id"])
            write_table(rises_above(changes, threshold), alerts)

    run_to_end(category_year_averages(price_lines(lines, orders, t))
               .writeStream.outputMode("complete").foreachBatch(store)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables: the order_lines file is replayed as the stream.


def order_lines_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    run = run_location(spark, "order_lines_ingest")
    ingest_order_lines(spark, f"{folder}/order_lines.parquet",
                       read_table(spark, folder, "order_headers"),
                       read_table(spark, folder, "products"), f"{run}/lines", f"{run}/checkpoint")
    return clean_lines(spark, f"{run}/lines")


def category_year_average_stream_job(spark: SparkSession, folder: str,
                                     table: str = "streamed_category_averages") -> DataFrame:
    maintain_category_tables(spark, f"{folder}/order_lines.parquet", SalesTables.read(spark, folder),
                             table, f"{run_location(spark, table)}/checkpoint")
    return spark.table(table)


def price_rise_alerts_stream_job(spark: SparkSession, folder: str,
                                 table: str = "price_rise_alerts") -> DataFrame:
    maintain_category_tables(spark, f"{folder}/order_lines.parquet", SalesTables.read(spark, folder),
                             f"{table}_averages", f"{run_location(spark, table)}/checkpoint", alerts=table)
    return spark.table(table)
