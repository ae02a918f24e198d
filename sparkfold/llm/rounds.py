"""Training a model on all rows of a table, part by part.

One task learns the first part. Then many tasks go on from the common weights, each with a part
of its own, and their changes are averaged. Each round takes more parts than the one before, as
the better a model is, the less do its parts disagree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A part has about so many texts and characters at most.
PART_TEXTS, PART_CHARS = 2000, 5_000_000
# How many times as many parts a round takes as the one before, and the most it takes.
WIDER, WIDEST = 4, 256
# Weights that travel together.
BLOCK = 1 << 14

Weights = list[np.ndarray]


def parts_for(texts: int, chars: int) -> int:
    """How many parts a table of so many texts and characters is cut into."""
    return max(1, math.ceil(texts / PART_TEXTS), math.ceil(chars / PART_CHARS))


def _split(flat: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([one.size for one in like])
    return [part.reshape(one.shape) for part, one in zip(np.split(flat, ends[:-1]), like)]


def _averaged(blocks: pd.DataFrame) -> pd.DataFrame:
    """The mean change of each weight over the parts that changed it."""
    total, times = 0.0, 0
    for change in blocks["change"]:
        own = np.frombuffer(change, np.float32)
        total, times = total + own.astype(np.float64), times + (own != 0)
    mean = (total / np.maximum(times, 1)).astype(np.float32)
    return pd.DataFrame({"block": blocks["block"].iloc[:1], "change": [mean.tobytes()]})


def train_in_rounds(rows: DataFrame, parts: int, weights: Weights,
                    learn: Callable[[pd.DataFrame, Weights, bool], Weights]) -> Weights:
    """The weights after every row of ``rows`` was learnt.

    ``rows`` has a column ``part`` from 0 to ``parts`` - 1. ``learn`` takes the rows of a part, the
    common weights, and whether they are still untrained; it returns new weights of the same shapes.
    """
    first, width = 0, 1
    while first < parts:
        flat, untrained = np.concatenate([one.ravel() for one in weights]).astype(np.float32), first == 0

        def changes(part: pd.DataFrame) -> pd.DataFrame:
            new = learn(part, [one.copy() for one in _split(flat, weights)], untrained)
            change = np.concatenate([one.ravel() for one in new]).astype(np.float32) - flat
            starts = [i for i in range(0, len(change), BLOCK) if change[i:i + BLOCK].any()]
            return pd.DataFrame({"block": np.array(starts, np.int64),
                                 "change": [change[i:i + BLOCK].tobytes() for i in starts]})

        moved = flat.copy()
        for row in (rows.where(F.col("part").between(first, first + width - 1))
                    .groupBy("part").applyInPandas(changes, "block long, change binary")
                    .groupBy("block").applyInPandas(_averaged, "block long, change binary").collect()):
            moved[row["block"]:row["block"] + BLOCK] += np.frombuffer(row["change"], np.float32)
        weights = _split(moved, weights)
        first, width = first + width, min(width * WIDER, WIDEST)
    return weights
