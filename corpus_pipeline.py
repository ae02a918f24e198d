"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps; its result
is written as Parquet and read again for the next stage. Run it with
``run(spark, folder)``.

Every stage takes an empty table and keeps null and empty texts. Each row is judged by its own
text, so rows that repeat a ``doc_id`` may part ways in the toxicity stage; the two stages after it
remove all rows of a ``doc_id``. Rows without one are never removed as copies or passages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import byte_bpe, decontamination, minhash_dedup, secret_scan, toxicity
from sparkfold.llm.text import read_documents
from sparkfold.session import cut_lineage, cut_lineage_of_keys


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity lies below the threshold of their language."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_on(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = minhash_dedup.duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(cut_lineage_of_keys(copies), "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.contaminated(docs, benchmark)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` to match."""
    model = secret_scan.train_on(docs)
    return (docs.withColumn("text", secret_scan.redacted(F.col("text"), model))
            .withColumn("n_chars", F.length("text").cast("long")))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encoded_documents(docs, path, "text").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
