"""Passages that repeat with a period, found in tiles of every scale.

Periods are dealt to octaves. For the octave of periods from P to 2P a text is cut into tiles at
every P-th word, each reaching over its neighbours. A passage that repeats three times covers the
whole core of at least one tile, so tiles whose core does not begin like a later part of the tile
are left out early. The others are solved one by one: the Z-function at a tile's boundary gives,
for every period at once, how far the words agree with those one period on. The fragments found
stay in the row of their text and are stitched there where they touch, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.groups import GOLDEN, mix

LEAST_WORDS, LEAST_REPEATS = 24, 3
# The first octave holds all periods below 2 * BASE. A passage of 24 words that repeats three
# times agrees with itself, one period on, over 16 words or more: over a whole core of 8.
BASE = 8
FRAGMENTS = "periods array<long>, starts array<long>, ends array<long>"


def word_numbers(text: str) -> np.ndarray:
    """A number for each word of ``text`` (parted by ASCII white space), equal for equal words."""
    numbers: dict[bytes, int] = {}
    found = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in found), np.int32, len(found))


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Scale, boundary and words of each tile whose core may repeat within the scale's periods.

    The tile at boundary b holds the words from b - scale up to b + 4 * scale."""
    if len(words) < LEAST_WORDS:
        return
    gram = np.zeros(len(words) - BASE + 1, np.uint64)
    for offset in range(BASE):
        gram = mix(gram + GOLDEN + words[offset:offset + len(gram)].astype(np.uint64))
    scale = BASE
    while LEAST_REPEATS * scale <= len(words) or scale == BASE:
        bounds = np.arange(0, len(gram), scale)
        repeats = np.zeros(len(bounds), bool)
        if scale == BASE:
            for period in range(1, BASE):
                own = bounds[bounds + period < len(gram)]
                repeats[:len(own)] |= gram[own] == gram[own + period]
        # The periods of an octave lead from a boundary into the following core.
        same = gram[scale:] == np.repeat(gram[bounds], scale)[:len(gram) - scale]
        if same.any():
            repeats[np.flatnonzero(same) // scale] = True
        for at in bounds[repeats].tolist():
            yield scale, at, words[max(at - scale, 0):at + 4 * scale]
        scale *= 2


def z_function(values: list[int]) -> list[int]:
    """For every place, how many values from there on equal those at the beginning."""
    size = len(values)
    z = [0] * size
    left = right = 0
    for i in range(1, size):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < size and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def divisors(number: int) -> Iterator[int]:
    """The number divided by each of its prime factors."""
    rest, factor = number, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            yield number // factor
            while rest % factor == 0:
                rest //= factor
        factor += 1


def fragments(scale: int, start: int, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches around the core of a tile whose words equal those
    one period on; only for the smallest period of a stretch."""
    before = min(scale, start)
    ahead = z_function(words[before:].tolist())
    for period in range(1 if scale == BASE else scale, min(2 * scale, len(ahead))):
        agree = ahead[period]
        if agree < scale or any(ahead[part] >= scale + period - part for part in divisors(period)):
            continue
        differs = np.flatnonzero(words[:before] != words[period:period + before])
        back = before - 1 - int(differs[-1]) if len(differs) else before
        yield period, start - back, start + agree


def _with_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the fragments of all tiles of each text, ordered by period and place."""
    for batch in batches:
        found = [np.array(sorted(fragment for tile in tiles(word_numbers(text or "")) for fragment in fragments(*tile)),
                          np.int64).reshape(-1, 3).T for text in batch["text"]]
        yield batch.assign(**{name: [one[i] for one in found] for i, name in enumerate(("periods", "starts", "ends"))})


def stitched() -> Column:
    """Runs made of fragments that touch or overlap: an array of (start, period, length) in that
    order. Fragments of one period begin and end in the same order."""
    def parted(i: Column) -> Column:
        """Whether fragment ``i`` continues no run of the one before; true beyond either end."""
        return F.coalesce((F.get("periods", i) != F.get("periods", i - 1))
                          | (F.get("starts", i) > F.get("ends", i - 1)), F.lit(True))

    numbers = F.when(F.size("periods") > 0, F.sequence(F.lit(0), F.size("periods") - 1)).otherwise(
        F.array().cast("array<int>"))
    runs = F.zip_with(F.filter(numbers, parted), F.filter(numbers, lambda i: parted(i + 1)), lambda first, last: F.struct(
        F.get("starts", first).alias("start"), F.get("periods", first).alias("period"),
        (F.get("ends", last) - F.get("starts", first) + F.get("periods", first)).alias("length")))
    return F.sort_array(F.filter(runs, lambda run: run["length"] >= F.greatest(
        F.lit(LEAST_WORDS), LEAST_REPEATS * run["period"])))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document with the passages in which words repeat with a period.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of at least 24
    words and of three times its smallest period q that cannot grow: all its words equal those q
    on. Returns doc_id, text and ``runs``, an array of (start, period, length) in that order, one
    row per row. Null and empty texts have no runs. Rows that repeat a ``doc_id``, and rows
    without one, each get the runs of their own text. Other columns are not read.
    """
    # The id travels as text, since pandas would turn whole numbers with nulls into fractions.
    kind = docs.schema["doc_id"].dataType
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(_with_fragments, f"doc_id string, text string, {FRAGMENTS}")
            .select(F.col("doc_id").cast(kind), "text", stitched().alias("runs")))


def collapsed(text: Column, runs: Column) -> Column:
    """The words of ``text`` joined by single spaces, each run cut to its first period."""
    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([_without_repeats(one, own) for one, own in zip(texts, found)], dtype=object)

    return cut(F.coalesce(text, F.lit("")), F.transform(runs, lambda run: F.array(
        run["start"] + run["period"], run["start"] + run["length"])))


def _without_repeats(text: str, repeats: list) -> str:
    words = text.encode("utf-8", "surrogatepass").split()
    if len(repeats):
        # Repeats may overlap: a word goes if more of them have begun than ended.
        change = np.zeros(len(words) + 1, np.int64)
        begins, ends = np.stack(repeats).T
        np.add.at(change, begins, 1)
        np.add.at(change, ends, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def run_digest(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with most repeats (of several, the first, then the one of smaller
    period; nulls without runs) and SHA-256 values of all runs and of the collapsed text."""
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda one, other: F.when(
        other["length"] * one["period"] > one["length"] * other["period"], other).otherwise(one))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(
        ",", run["start"], run["length"], run["period"])), "\n")
    return (periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256)
                    .alias("runs_sha256"),
                    F.sha2(collapsed(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256")))
