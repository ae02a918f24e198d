"""Grouping rows that links connect, without pairing every row with every other.

Similarity operators here work in three steps: rows that share a bucket key form candidate
groups; rows of a group are compared in blocks of bounded size; the links found are joined
into components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage_observed

# Constants of the SplitMix64 generator: its step and its two multipliers.
GOLDEN, FIRST, SECOND = (np.uint64(c) for c in
                         (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for every 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * FIRST
    x = (x ^ (x >> np.uint64(27))) * SECOND
    return x ^ (x >> np.uint64(31))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``node`` and ``other``, 64-bit ids).

    Returns node and component, the smallest id that links lead to. Nodes without a link to
    another node are left out, nulls too. Each round ties the neighbours of a node to the
    smallest one among them, first the larger neighbours and then the smaller, which takes a
    number of rounds that grows with the logarithm of the component size. No node's
    neighbours are gathered in one place.
    """
    ties = (links.where(F.col("node") != F.col("other"))
            .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("low"))
            .distinct())
    state = {"rows": F.count(F.lit(1)), "digest": F.bit_xor(F.xxhash64("node", "low"))}
    ties, seen = cut_lineage_observed(ties, **state)
    while seen["rows"]:
        both = ties.union(ties.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = (both.where(F.col("other") > F.col("node")).join(lowest, "node")
                  .select(F.col("other").alias("node"), "low").distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = (larger.join(lowest, "node").where(F.col("low") != F.col("lowest"))
                   .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
        before = seen
        ties, seen = cut_lineage_observed(
            smaller.union(lowest.toDF("node", "low")).distinct(), **state)
        if seen == before:
            break
    members = ties.select("node", F.col("low").alias("component"))
    return members.union(ties.select("low", "low").distinct())


def candidate_groups(keys: DataFrame) -> DataFrame:
    """Groups of rows connected by shared bucket keys (columns ``node`` and ``key``).

    Each row is tied to the smallest row of each of its buckets, so that a bucket costs as
    many ties as it has rows. Returns node and component; rows alone in all their buckets
    are left out.
    """
    buckets = (keys.groupBy("key").agg(F.min("node").alias("other"), F.max("node").alias("last"))
               .where(F.col("other") != F.col("last")))
    return connected_components(keys.join(buckets, "key").select("node", "other"))


def paired_blocks(members: DataFrame, rows: int, size: str, limit: int) -> DataFrame:
    """Deal each group's members to pairs of blocks, so that any two of them meet once.

    ``members`` has ``component`` and ``node``. A group is cut into as many blocks as keep
    ``rows`` rows and ``limit`` units of column ``size`` in one. Adds ``block`` (the member's
    own), ``low`` and ``high``: rows of equal (component, low, high) are to be compared,
    members of one block only where low equals high.
    """
    needed = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / rows), F.ceil(F.sum(size) / limit), F.lit(1)).alias("blocks"))
    return (members.join(needed, "component")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
            .drop("with", "blocks"))


def meets(block: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which rows are to be compared in the pair of blocks ``low`` and ``high``."""
    if low == high:
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def lowest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that links lead to from each row (``linked`` is symmetric)."""
    label, far = ids, np.iinfo(np.int64).max
    while True:
        reached = np.where(linked, label[None, :], far).min(axis=1, initial=far)
        lower = np.minimum(label, reached)
        if (lower == label).all():
            return label
        label = lower
