"""Order lines joined with order headers that arrive as a stream of their own, in any order.

Spark's join of two streams keeps the rows of both sides in its state, so a line waits for its
header however long, and a later revision of a header meets the lines that came before it. The
stream only adds rows, one for each line and revision, through Spark's file sink, which commits
every micro-batch once; readers take the row of the highest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import run_location
from sparkfold.sources.tables import latest_per_key
from sparkfold.streaming.common import append_stream, read_stream

LINE = ("order_id", "line_id", "product_id", "order_qty", "unit_price", "unit_price_discount")
HEADER = ("order_id", "revision", "order_date", "status", "customer_id", "currency_code")


def join_arrived(spark: SparkSession, lines: str, headers: str, joined: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Join all files that have arrived at ``lines`` and ``headers`` since the last call with the
    same ``checkpoint``, adding to the folder ``joined``.

    The state holds every line and header for ever, so large streams should use the RocksDB state
    store provider.
    """
    arrived_lines = read_stream(spark, lines, "order_lines", max_files_per_trigger).select(*LINE)
    arrived_headers = read_stream(spark, headers, "order_headers", max_files_per_trigger).select(*HEADER)
    append_stream(arrived_lines.join(arrived_headers, "order_id"), joined, checkpoint)


def lines_with_headers(spark: SparkSession, joined: str) -> DataFrame:
    """One row per line whose order has a header, with the header of highest revision."""
    return latest_per_key(spark.read.parquet(joined), ["line_id"], [F.desc("revision")]).select(
        "line_id", *(name for name in LINE if name != "line_id"), *(name for name in HEADER if name != "order_id"))


def order_line_header_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both tables of ``folder`` to their end and return the joined lines."""
    run = run_location(spark, "order_line_headers")
    source = folder.rstrip("/")
    join_arrived(spark, f"{source}/order_lines.parquet", f"{source}/order_headers.parquet",
                 f"{run}/joined", f"{run}/checkpoint")
    return lines_with_headers(spark, f"{run}/joined")
