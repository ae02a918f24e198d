"""Token counts of whole documents without their token ids.

A byte-level BPE never merges across pre-tokens, so a document's count is the sum over its
distinct pre-tokens of frequency times pieces. The tokenizer sees each distinct pre-token
once; documents are joined to those counts by pre-token inside the task that read them,
because their frequency tables are larger than the texts themselves: a join in Spark writes
more than twice the input to disk.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import read_documents
from sparkfold.llm.tokenizer_file import PieceTokenizer


@functools.cache
def load(path: str) -> PieceTokenizer:
    """The tokenizer file at ``path`` with the number of tokens of each pre-token."""
    return PieceTokenizer(path, len)


def count(texts: list[str], path: str) -> list[int]:
    """Tokens of each text; a special string inside a text is one token."""
    counts = []
    for pieces, tokens in load(path).pieces(texts):
        each = dict(zip(pieces, tokens))
        counts.append(sum(times * each[piece] for piece, times in Counter(pieces).items()))
    return counts


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of ``text`` under the byte-level BPE tokenizer file at ``path``,
    without begin or end tokens. Null and empty text have none."""
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(count(batch.tolist(), path), dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def counted_documents(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has more than ``limit``
    tokens. Repeated rows are kept; columns other than ``doc_id`` and ``text`` are not read."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level BPE."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return counted_documents(read_documents(spark, folder), path)
