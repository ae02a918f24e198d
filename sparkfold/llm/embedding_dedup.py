"""Near-duplicate vectors by randomised-rotation binary codes.

After a random rotation a unit vector is well described by the signs of its coordinates.
Stored with how well the signs fit (the correction factor), they give an unbiased estimate of
its inner product with any other vector, and a bound on the error. Only pairs whose bound
reaches the threshold are recomputed exactly. Candidates come from the largest coordinates
under further rotations: close vectors often agree on them.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.groups import (GOLDEN, candidate_groups, connected_components, lowest_linked,
                                  meets, mix, paired_blocks)
from sparkfold.session import cut_lineage

RECALL = 0.999
BLOCK_ROWS = 1000
# Standard errors that an estimate may be off before a pair is dropped unseen.
CONFIDENCE = 5.0


@functools.cache
def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def largest_coordinate(unit: np.ndarray, seed: int) -> np.ndarray:
    """Which coordinate of each rotated vector is the largest, and its sign, as one number."""
    turned = unit @ rotation(unit.shape[1], seed)
    index = np.abs(turned).argmax(axis=1)
    return 2 * index + (turned[np.arange(len(unit)), index] > 0)


def key_shape(rows: int, dimensions: int, cosine: float) -> tuple[int, int]:
    """Coordinates in a key, and keys for each vector.

    Keys are long enough that unrelated vectors rarely share one, and as many as it takes for
    a pair at the threshold to share one with probability ``RECALL``.
    """
    dimensions = max(dimensions, 2)
    a, b = np.random.default_rng(0).standard_normal((2, 20_000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    b = cosine * a + math.sqrt(1 - cosine * cosine) * b
    agree = float((largest_coordinate(a, 0) == largest_coordinate(b, 0)).mean())
    length = 1
    while True:
        keys = math.ceil(math.log(1 - RECALL) / math.log(1 - min(agree ** length, RECALL)))
        if rows * keys < 0.1 * (2 * dimensions) ** length:
            return length, keys
        length += 1


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary code (packed bits) and correction factor of each vector."""
    turned = unit.astype(np.float32) @ rotation(unit.shape[1], 0)
    factor = np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])
    return np.packbits(turned > 0, axis=1), factor


def could_reach(unit: np.ndarray, code: np.ndarray, factor: np.ndarray, cosine: float) -> np.ndarray:
    """Whether the estimate for (row, column) allows a cosine of ``cosine`` or more."""
    dimensions = unit.shape[1]
    signs = np.unpackbits(code, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    turned = unit.astype(np.float32) @ rotation(dimensions, 0)
    estimate = turned @ signs.T / (math.sqrt(dimensions) * factor)
    error = np.sqrt(np.maximum(1 - factor ** 2, 0) / max(dimensions - 1, 1)) / factor
    return estimate + CONFIDENCE * error >= cosine - 1e-6


def links_between(unit: np.ndarray, wanted: np.ndarray, cosine: float) -> np.ndarray:
    """Which of the ``wanted`` pairs have a cosine of ``cosine`` or more, computed exactly."""
    linked = np.zeros_like(wanted)
    row, column = np.nonzero(np.triu(wanted | wanted.T))
    for first in range(0, len(row), 50_000):
        i, j = row[first:first + 50_000], column[first:first + 50_000]
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
        linked[i[near], j[near]] = linked[j[near], i[near]] = True
    return linked


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and component of every vector.

    Two vectors (columns ``vec_id`` and ``embedding``) are linked if their cosine is at least
    ``cosine``. Returns one row per row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links lead to) and kept (whether it is that vector).
    Vectors that are null, empty or zero, or hold a null or a value that is not finite, link
    with nothing, and so do vectors of different lengths. A repeated row counts as another
    vector. Rows without a vec_id have no links. Other columns are not read.
    """
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                unit = unit_rows(part["embedding"].tolist())
                code, factor = encode(unit)
                marks = np.tile(np.arange(keys, dtype=np.uint64) + np.uint64(size << 32), (len(unit), 1))
                for seed in range(length * keys):
                    largest = largest_coordinate(unit.astype(np.float32), seed + 1)
                    marks[:, seed % keys] = mix(marks[:, seed % keys] + GOLDEN + largest.astype(np.uint64))
                yield part.assign(code=[row.tobytes() for row in code],
                                  factor=factor.astype(np.float64), keys=list(marks.view(np.int64)))

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        unit = unit_rows(group["embedding"].tolist())
        code = np.stack([np.frombuffer(one, np.uint8) for one in group["code"]])
        wanted = could_reach(unit, code, group["factor"].to_numpy(), cosine)
        wanted &= meets(group["block"].to_numpy(), group["low"].iat[0], group["high"].iat[0])
        linked = links_between(unit, wanted, cosine)
        ids = group["node"].to_numpy()
        found = pd.DataFrame({"node": ids, "other": lowest_linked(ids, linked),
                              "links": linked @ group["copies"].to_numpy()})
        return found[found["links"] > 0]

    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"),
                          F.when(usable, F.col("embedding")).alias("embedding"))
    prints = rows.select("vec_id", "embedding",
                         F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")).alias("print"),
                         F.xxhash64(F.lit(1), "embedding").alias("check"))
    # Equal vectors are compared once, as one row with a number of copies.
    distinct = cut_lineage(prints.where(F.col("print").isNotNull()).groupBy("print", "check").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.any_value("embedding").alias("embedding")))
    shape = distinct.agg(F.count(F.lit(1)), F.mode(F.size("embedding"))).first()
    length, keys = key_shape(shape[0], shape[1] or 1, cosine)
    kind = dict(distinct.dtypes)["embedding"]
    codes = cut_lineage(distinct.select("node", "copies", "embedding").mapInPandas(
        coded, f"node long, copies long, embedding {kind}, code binary, factor double, "
               "keys array<long>"))
    groups = candidate_groups(codes.select("node", F.explode("keys").alias("key")))
    members = codes.drop("keys").join(groups, "node").withColumn("size", F.lit(1))
    found = cut_lineage(paired_blocks(members, BLOCK_ROWS, "size", BLOCK_ROWS)
                        .groupBy("component", "low", "high")
                        .applyInPandas(compared, "node long, other long, links long"))
    described = (distinct.select("print", "check", "node", "copies")
                 .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(connected_components(found.select("node", "other")), "node", "left"))
    return prints.select("vec_id", "print", "check").join(described, ["print", "check"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.95."""
    return linked_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
