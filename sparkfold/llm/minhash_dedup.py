"""Near-duplicate documents by ProbMinHash over weighted five-word shingles.

Every shingle of a document sends out a Poisson process of arrivals, faster the heavier it
is; an arrival claims a random register of the signature if it is the earliest there. Two
documents agree on a register with the probability Jaccard similarity of their shingles.
Arrivals later than every register's holder change nothing, so most shingles stop after one.
Bands of registers are bucket keys; documents that share a bucket are verified by the exact
Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.groups import (GOLDEN, candidate_groups, connected_components, lowest_linked,
                                  meets, mix, paired_blocks)
from sparkfold.llm.text import read_documents, word_hashes
from sparkfold.session import cut_lineage, cut_lineage_of_keys

WORDS = 5
BANDS, ROWS = 25, 5
REGISTERS = 128
BLOCK_WORDS = 300_000
BLOCK_DOCS, BLOCK_SHINGLES = 700, 500_000
COLUMNS = 4096


def weighted_shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, hash and weight of each distinct shingle. Repeats weigh in by the logarithm
    of their number; a text of fewer than five words is one shingle."""
    padded = np.where(lengths > 0, np.maximum(lengths, WORDS), 0)
    starts = np.cumsum(padded) - padded
    flat = np.zeros(padded.sum() + WORDS, np.uint64)
    place = np.arange(len(words)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    flat[place] = words
    shingle = np.zeros(len(flat) - WORDS, np.uint64)
    for offset in range(WORDS):
        shingle = mix(shingle + GOLDEN + flat[offset:offset + len(shingle)])
    count = np.maximum(padded - WORDS + 1, 0)
    doc = np.repeat(np.arange(len(lengths)), count)
    shingle = shingle[np.arange(len(doc)) + np.repeat(starts - (np.cumsum(count) - count), count)]
    # Document number and hash share one sortable integer.
    both, times = np.unique(doc.astype(np.uint64) << np.uint64(44) | shingle >> np.uint64(20),
                            return_counts=True)
    return ((both >> np.uint64(44)).astype(np.int64), both & np.uint64((1 << 44) - 1),
            1 + np.log(times))


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The shingle that holds each register of each document."""
    earliest = np.full(docs * REGISTERS, np.inf)
    holder = np.zeros(docs * REGISTERS, np.uint64)
    latest = np.full(docs, np.inf)
    time = np.zeros(len(doc))
    state = mix(shingle)
    while len(doc):
        state = state + GOLDEN
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        going = time < latest[doc]
        doc, shingle, weight, time, state = (
            part[going] for part in (doc, shingle, weight, time, state))
        register = doc * REGISTERS + (draw[going] % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        holder[register[won]] = shingle[won]
        changed = np.unique(doc)
        latest[changed] = earliest.reshape(docs, REGISTERS)[changed].max(axis=1)
    return holder.reshape(docs, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        keys = mix(keys + GOLDEN + signature[:, row:BANDS * ROWS:ROWS])
    return keys.view(np.int64)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``words`` of every row by its band ``keys`` (none for a text without words)."""
    for batch in batches:
        words = batch["words"]
        ends = np.asarray(words.offsets)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + BLOCK_WORDS, "right")) - 1
            last = max(first + 1, last)
            hashes = np.asarray(words.values[ends[first]:ends[last]]).view(np.uint64)
            lengths = np.diff(ends[first:last + 1]).astype(np.int64)
            keys = band_keys(signatures(*weighted_shingles(hashes, lengths), last - first))
            bounds = np.append(0, np.cumsum(np.where(lengths > 0, BANDS, 0))).astype(np.int32)
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [rows["node"], rows["print"], rows["check"],
                 pa.ListArray.from_arrays(bounds, keys[lengths > 0].ravel())],
                ["node", "print", "check", "keys"])
            first = last


def shingle_set(words: Column) -> Column:
    """Distinct 32-bit hashes of the five-word shingles of a column of word hashes."""
    def shingle(start: Column) -> Column:
        return F.hash(*[F.get(words, start + i) for i in range(WORDS)])
    last = F.greatest(F.size(words) - WORDS, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), shingle))


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two sets, through the members that two or more share."""
    sizes = np.fromiter(map(len, sets), np.float32, len(sets))
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = times[member] > 1
    column = (np.cumsum(times > 1) - 1)[member[shared]]
    row = row[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        held, index = np.unique(row[part], return_inverse=True)
        present = np.zeros((len(held), COLUMNS), np.float32)
        present[index, column[part] - begin] = 1
        common[np.ix_(held, held)] += present @ present.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles
    (letters and digits, lower case) is at least ``similarity``; links chain into groups.
    Returns one row per row of ``docs``: doc_id, group_id (smallest doc_id of the group) and
    kept (whether it is that document). Documents that are null, empty or have no word link
    with nothing. Rows that repeat a doc_id share its group. Rows without a doc_id have no
    group and are kept. Columns other than ``doc_id`` and ``text`` are not read.
    """
    def verified(group: pd.DataFrame) -> pd.DataFrame:
        near = jaccard(group["shingles"].tolist()) >= similarity
        near &= meets(group["block"].to_numpy(), group["low"].iat[0], group["high"].iat[0])
        ids = group["node"].to_numpy()
        lowest = lowest_linked(ids, near)
        return pd.DataFrame({"node": ids, "other": lowest})[lowest != ids]

    ids = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    texts = ids.where(F.col("node").isNotNull())
    signed = cut_lineage(
        texts.select("node", word_hashes(F.col("text")).alias("words"))
        .select("node", "words", F.xxhash64("words").alias("print"),
                F.xxhash64(F.lit(1), "words").alias("check"))
        .mapInArrow(_with_keys, "node long, print long, check long, keys array<long>"))
    # Equal sequences of words are copies: one of them stands for all in the comparison.
    worded = signed.where(F.size("keys") > 0)
    first = worded.groupBy("print", "check").agg(F.min("node").alias("other"))
    copies = cut_lineage(worded.join(first, ["print", "check"]).select("node", "other")
                         .where(F.col("node") != F.col("other")))
    groups = cut_lineage_of_keys(candidate_groups(worded.join(copies, "node", "left_anti")
                                                  .select("node", F.explode("keys").alias("key"))))
    members = cut_lineage(
        texts.join(groups, "node").select("node", "component", word_hashes(F.col("text")).alias("words"))
        .select("node", "component", shingle_set(F.col("words")).alias("shingles"),
                F.size("words").alias("size")))
    near = (paired_blocks(members, BLOCK_DOCS, "size", BLOCK_SHINGLES)
            .groupBy("component", "low", "high")
            .applyInPandas(verified, "node long, other long"))
    linked = connected_components(copies.union(near))
    return (ids.select("node").join(linked, "node", "left")
            .select(F.col("node").alias("doc_id"),
                    F.coalesce("component", "node").alias("group_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id"))))


def minhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group stays."""
    return duplicate_groups(read_documents(spark, folder))
