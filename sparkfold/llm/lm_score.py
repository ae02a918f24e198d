"""Masked pseudo-likelihood of documents.

A small network predicts each word from the two words before and the two after it; a
document's score is the sum of the log-probabilities of all its words. The words of the
vocabulary are the leaves of a binary tree, sorted by their endings and balanced by how often
they occur. At each branch the network tells which side the word is on, so every word depends
on its context, at the cost of a few branches instead of the whole vocabulary. Words outside
the vocabulary share one leaf and are spelled: by letter pairs, counted over all rare words
of the corpus.

The network learns from all texts, in rounds. In a round every task goes on from the common
weights with its own texts, and the changes are averaged for each row of the weights.
"""

from __future__ import annotations

import zlib
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import Memo, blocks, read_documents, words
from sparkfold.session import cut_lineage, cut_lineage_observed

VOCABULARY = 50_000
# Context words are told apart up to this rank, and by their last two letters beyond it.
CONTEXT_WORDS, ENDINGS = 4000, 32
CONTEXT = (-2, -1, 1, 2)
HIDDEN = 32
# So many neighbouring branches near the top are computed at once for all words that pass them.
CROWN = 31
# Every text is used in one of the rounds.
ROUNDS = 3
# Rows of the weights that travel together.
ROWS = 1024
# A task learns from so many words in a round at least, unless that leaves cores idle. Each task sends
# all weights that it changed, so many small files must not become as many tasks.
TASK_WORDS = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``docs``; counted in each task before the shuffle."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts = batch["text"].tolist(), Counter()
            for part in blocks(texts):
                counts.update(words(texts[part])[0])
            yield pd.DataFrame({"word": list(counts), "times": list(counts.values())})

    return (docs.where(F.col("text").isNotNull()).select("text")
            .mapInPandas(counted, "word string, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def ending(word: str) -> int:
    return zlib.crc32(word[-2:].encode("utf-8", "surrogatepass")) % ENDINGS


@dataclass
class Vocabulary:
    """Ranks of known words, and the spelling of others."""

    rank: dict[str, int]
    spelling: dict[str, float]
    unseen: float

    def spell(self, found: list[str]) -> list[tuple[int, float]]:
        """Number and log-probability of the letters of words that have no rank."""
        return [(len(self.rank) + ending(word),
                 sum(self.spelling.get(pair, self.unseen) for pair in map("".join, zip(f"^{word}", f"{word}$"))))
                for word in found]

    def encode(self, texts: list[str], memo: Memo) -> tuple[list[bytes], list[float]]:
        """Each text as 32-bit word numbers, and the summed spelling of its unknown words."""
        numbers, spelled = [], []
        for part in blocks(texts):
            found, offsets = words(texts[part])
            number = np.fromiter(map(self.rank.get, found, repeat(-1)), np.int32, len(found))
            unknown = np.flatnonzero(number < 0)
            described = np.array(memo.lookup([found[i] for i in unknown])).reshape(-1, 2)
            number[unknown] = described[:, 0]
            sums = np.append(0, np.cumsum(described[:, 1]))[np.searchsorted(unknown, offsets)]
            numbers += [number[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            spelled += np.diff(sums).tolist()
        return numbers, spelled


@dataclass
class Tree:
    """Branches over leaves in a fixed order.

    For each branch: the first leaf on the right side, the branches on the left and right side
    (-1 for a leaf), and the log-odds of the right side in the corpus. The branches near the top
    form crowns of up to ``CROWN`` branches, numbered in a row: one at the root, and one below each
    of its ends. For each crown: its first and last leaf, its first and last branch (last ones
    exclusive), and where its sides begin. For each leaf: its side (1 right, -1 left, 0 elsewhere) at
    every branch of its crowns, and the first branch below those (or -1).
    """

    middle: np.ndarray
    below: np.ndarray
    odds: np.ndarray
    crowns: np.ndarray
    sides: np.ndarray
    lower: np.ndarray

    @classmethod
    def over(cls, times: np.ndarray) -> Tree:
        """Halve the occurrences at every branch as evenly as the order allows."""
        until, size = np.append(0.0, np.cumsum(times)), len(times) - 1
        tree = cls(np.zeros(size, np.int64), np.full((size, 2), -1), np.zeros(size, np.float32),
                   np.zeros((0, 5), np.int64), np.zeros((size + 1, 2 * CROWN), np.int8), np.full(size + 1, -1))
        made, crowns = 0, []

        def grow(parts: deque, most: int) -> Iterator[tuple[int, int, int]]:
            """Make up to ``most`` branches, level by level; ``parts`` keeps what lies below them."""
            nonlocal made
            last = made + most
            while parts and made < last:
                first, end, above, side = parts.popleft()
                if end - first < 2:
                    continue
                half = (until[first] + until[end]) / 2
                cut = int(np.searchsorted(until, half))
                cut -= int(half - until[cut - 1] < until[cut] - half)
                cut = min(max(cut, first + 1), end - 1)
                tree.middle[made] = cut
                tree.odds[made] = np.log((until[end] - until[cut]) / (until[cut] - until[first]))
                if above >= 0:
                    tree.below[above, side] = made
                yield first, cut, end
                parts += [(first, cut, made, 0), (cut, end, made, 1)]
                made += 1

        tops = [(0, len(times), -1, 0)]
        for column in (0, CROWN):
            ends: list[tuple[int, int, int, int]] = []
            for top in tops:
                parts, start = deque([top]), made
                for first, cut, end in grow(parts, CROWN):
                    tree.sides[first:cut, column + made - start], tree.sides[cut:end, column + made - start] = -1, 1
                crowns.append((*top[:2], start, made, column))
                ends += parts
            tops = ends
        for top in tops:
            tree.lower[top[0]:top[1]] = made if top[1] - top[0] > 1 else -1
            for _ in grow(deque([top]), size):
                pass
        tree.crowns = np.array([crown for crown in crowns if crown[2] < crown[3]], np.int64).reshape(-1, 5)
        return tree


@dataclass
class Network:
    """A row of weights for each context word at each place, then one for each branch.

    ``leaf`` and ``near`` are the leaf and the context word of every word number; the last
    entry of ``near`` stands for places beyond either end of a text.
    """

    tree: Tree
    leaf: np.ndarray
    near: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, known: list[str], times: np.ndarray, rest: int) -> Network:
        """A network that gives every word its frequency, whatever stands around it."""
        order = sorted(range(len(known)), key=lambda i: known[i][::-1])
        leaf = np.full(len(known) + ENDINGS, len(known))
        leaf[order] = np.arange(len(known))
        near = np.array([i if i < CONTEXT_WORDS else CONTEXT_WORDS + ending(word)
                         for i, word in enumerate(known)]
                        + [CONTEXT_WORDS + i for i in range(ENDINGS + 1)])
        # One more occurrence keeps a share for words never seen.
        tree = Tree.over(np.append(times[order], rest + 1))
        weights = np.zeros((len(CONTEXT) * (CONTEXT_WORDS + ENDINGS + 1) + len(known), HIDDEN), np.float32)
        around = weights[:len(weights) - len(known)]
        around[:] = np.random.default_rng(0).normal(0, 0.1, around.shape)
        return cls(tree, leaf, near, weights)

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaf of every word, rows of weights of the words around it, and where each text's
        words begin."""
        number = np.frombuffer(b"".join(texts), np.int32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // number.itemsize
        margin = max(CONTEXT)
        near = np.full(len(number) + (len(texts) + 1) * margin, self.near[-1])
        place = np.arange(len(number)) + margin * (1 + np.repeat(np.arange(len(texts)), lengths))
        near[place] = self.near[number]
        around = np.stack([near[place + step] + i * (CONTEXT_WORDS + ENDINGS + 1)
                           for i, step in enumerate(CONTEXT)])
        return self.leaf[number], around, np.append(0, np.cumsum(lengths))

    def layer(self, around: np.ndarray) -> np.ndarray:
        layer = np.tanh(sum(np.take(self.weights, rows, axis=0) for rows in around))
        # A constant, by which branches learn what holds in any context.
        layer[:, 0] = 1
        return layer

    def upper(self, leaf: np.ndarray, layer: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Crown by crown: the words that pass it, the rows of weights of its branches, each word's
        side there, and the log-odds of that side. ``leaf`` is in ascending order, so that the words
        of a crown are neighbours."""
        first, sides = len(self.weights) - len(self.tree.middle), np.take(self.tree.sides, leaf, axis=0)
        ranges = np.searchsorted(leaf, self.tree.crowns[:, :2])
        for (begin, end), (start, stop, column) in zip(ranges.tolist(), self.tree.crowns[:, 2:].tolist()):
            if begin < end:
                own, rows = slice(begin, end), slice(first + start, first + stop)
                side = sides[own, column:column + stop - start].astype(np.float32)
                yield own, rows, side, (layer[own] @ self.weights[rows].T + self.tree.odds[start:stop]) * side

    def lower(self, leaf: np.ndarray, layer: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Level by level below the crowns: the words that have a branch there, their part of
        ``layer``, the branch's row of weights and what it holds, the word's side, and its log-odds."""
        first = len(self.weights) - len(self.tree.middle)
        branch = self.tree.lower[leaf]
        left = np.flatnonzero(branch >= 0)
        branch = branch[left]
        while len(left):
            right = (leaf[left] >= self.tree.middle[branch]).astype(np.int64)
            side, part = (2 * right - 1).astype(np.float32), np.take(layer, left, axis=0)
            held = np.take(self.weights, first + branch, axis=0)
            odds = np.einsum("ij,ij->i", part, held) + self.tree.odds[branch]
            yield left, part, first + branch, held, side, odds * side
            branch = self.tree.below[branch, right]
            goes_on = np.flatnonzero(branch >= 0)
            left, branch = left[goes_on], branch[goes_on]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Summed log-probability of the leaves of each text's words."""
        def log_share(odds: np.ndarray) -> np.ndarray:
            return np.minimum(odds, 0) - np.log(1 + np.exp(-np.abs(odds)))

        totals = [np.zeros(0)]
        for part in blocks(texts, 40_000):
            leaf, around, offsets = self.windows(texts[part])
            order = np.argsort(leaf)
            leaf, layer = leaf[order], self.layer(around[:, order])
            found = np.zeros(len(leaf))
            for own, _, side, odds in self.upper(leaf, layer):
                found[own] += np.einsum("ij,ij->i", log_share(odds), np.abs(side))
            for own, _, _, _, _, odds in self.lower(leaf, layer):
                found[own] += log_share(odds)
            chosen = np.empty(len(leaf))
            chosen[order] = found
            totals.append(np.diff(np.append(0, np.cumsum(chosen))[offsets]))
        return np.concatenate(totals)


class Training:
    """Stochastic gradient descent (Adagrad) on a copy of a network, and how often each row
    of its weights was used."""

    def __init__(self, network: Network):
        self.network = replace(network, weights=network.weights.copy())
        self.squares = np.ones_like(network.weights)
        self.used = np.zeros(len(network.weights), np.float32)

    def learn(self, texts: list[bytes], passes: int, batch: int = 4096) -> None:
        rng = np.random.default_rng(0)
        for part in blocks(texts):
            leaf, around, _ = self.network.windows(texts[part])
            order = np.concatenate([rng.permutation(len(leaf)) for _ in range(passes)])
            for first in range(0, len(order), batch):
                chosen = order[first:first + batch]
                # In the order of the leaves, words at the same branch are neighbours.
                chosen = chosen[np.argsort(leaf[chosen])]
                self.step(leaf[chosen], around[:, chosen])

    def step(self, leaf: np.ndarray, around: np.ndarray) -> None:
        layer = self.network.layer(around)
        back = np.zeros_like(layer)
        for own, rows, side, odds in self.network.upper(leaf, layer):
            wrong = side / (1 + np.exp(np.minimum(odds, 80)))
            back[own] += wrong @ self.network.weights[rows]
            self.used[rows] += np.abs(side).sum(axis=0)
            slope, squares = wrong.T @ layer[own], self.squares[rows]
            squares += slope ** 2
            self.network.weights[rows] += 0.1 * slope / np.sqrt(squares)
        for own, part, rows, held, side, odds in self.network.lower(leaf, layer):
            wrong = (side / (1 + np.exp(np.minimum(odds, 80))))[:, None]
            back[own] = np.take(back, own, axis=0) + wrong * held
            self.gather(rows, wrong * part)
        back *= 1 - layer ** 2
        for rows in around:
            order = np.argsort(rows)
            self.gather(rows[order], np.take(back, order, axis=0))

    def gather(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of equal ``rows``, which are neighbours, and move the weights."""
        starts = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
        # Two neighbouring columns are added at once, as one complex number.
        slope = np.add.reduceat(slopes.view(np.complex64), starts, axis=0).view(np.float32)
        rows, times = rows[starts], np.diff(np.append(starts, len(rows)))
        self.used[rows] += times
        squares = np.take(self.squares, rows, axis=0)
        squares += slope ** 2
        self.squares[rows] = squares
        slope *= 0.1
        slope /= np.sqrt(squares, out=squares)
        slope += np.take(self.network.weights, rows, axis=0)
        self.network.weights[rows] = slope


def trained_round(encoded: DataFrame, network: Network, passes: int) -> Network:
    """The network after every task went on with its part of ``encoded``. Changes are averaged
    for each row of the weights, by how often the tasks used it."""
    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        training = Training(network)
        for batch in batches:
            training.learn(batch["words"].tolist(), passes)
        # Only rows that the task used travel.
        moved = np.flatnonzero(training.used)
        used = training.used[moved, None]
        change = np.hstack([(training.network.weights[moved] - network.weights[moved]) * used, used])
        bounds = np.searchsorted(moved, np.arange(0, len(weights) + ROWS, ROWS))
        for block, (begin, end) in enumerate(zip(bounds, bounds[1:])):
            if begin < end:
                place = (moved[begin:end] - block * ROWS).astype(np.uint16)
                yield pd.DataFrame({"block": [block], "place": [place.tobytes()], "change": [change[begin:end].tobytes()]})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, place, change in zip(batch["block"], batch["place"], batch["change"]):
                own = total.setdefault(block, np.zeros((ROWS, HIDDEN + 1)))
                own[np.frombuffer(place, np.uint16)] += np.frombuffer(change, np.float32).reshape(-1, HIDDEN + 1)
        yield pd.DataFrame({"block": list(total), "change": [one.tobytes() for one in total.values()]})

    weights = network.weights.copy()
    for row in (encoded.select("words").mapInPandas(changes, "block long, place binary, change binary")
                .repartition("block").mapInPandas(summed, "block long, change binary").collect()):
        own = weights[row["block"] * ROWS:(row["block"] + 1) * ROWS]
        change = np.frombuffer(row["change"]).reshape(-1, HIDDEN + 1)[:len(own)]
        own += change[:, :-1] / np.maximum(change[:, -1:], 1)
    return replace(network, weights=weights)


def count_vocabulary(docs: DataFrame) -> tuple[Vocabulary, Network]:
    """The vocabulary of all of ``docs``, and a network that knows how frequent its words are."""
    counts = cut_lineage(word_counts(docs))
    known = counts.orderBy(F.desc("times"), "word").limit(VOCABULARY).toPandas()
    total = counts.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    times = known["times"].to_numpy(np.float64)
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    least = times.min() if len(times) == VOCABULARY else 0
    pairs = (counts.where((F.col("times") <= least) | F.lit(len(times) < VOCABULARY))
             .select("times", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1),
                                                    lambda i: F.substr(marked, i, F.lit(2)))).alias("pair"))
             .groupBy("pair").agg(F.sum("times").alias("times")).toPandas())
    follows = pairs.groupby(pairs["pair"].str[0])["times"].transform("sum") if len(pairs) else []
    spelling = dict(zip(pairs["pair"], np.log(pairs["times"] / (follows + 1.0)))) if len(pairs) else {}
    vocabulary = Vocabulary(dict(zip(known["word"], range(len(known)))), spelling, float(np.log(1e-4)))
    return vocabulary, Network.untrained(known["word"].tolist(), times, total - int(times.sum()))


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, ``words`` as 32-bit numbers, and ``spelled``, the summed log-probability of the
    letters of unknown words."""
    @F.pandas_udf("words binary, spelled double")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = Memo(vocabulary.spell, 20_000_000)
        for texts in batches:
            numbers, spelled = vocabulary.encode(texts.tolist(), memo)
            yield pd.DataFrame({"words": numbers, "spelled": spelled})

    return docs.select("doc_id", encoded(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def train_on(encoded: DataFrame, network: Network, passes: int, n_words: int) -> Network:
    """Fit the network on all texts, ``n_words`` long in all, each ``passes`` times in one of the rounds."""
    tasks = max(encoded.sparkSession.sparkContext.defaultParallelism, n_words // (TASK_WORDS * ROUNDS))
    encoded = encoded.coalesce(tasks)
    own_round = F.pmod(F.xxhash64("doc_id", "words"), F.lit(ROUNDS))
    for i in range(ROUNDS):
        network = trained_round(encoded.where(own_round == i), network, passes)
    return network


def scored_documents(docs: DataFrame, passes: int = 1) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole table, which goes over its
    texts ``passes`` times; a corpus of few words needs more passes to teach their order.

    Returns doc_id, n_words, log_likelihood (sum over all words) and score (mean for each
    word), one row per row. Texts that are null or have no word have 0 words, a sum of 0 and
    a null score. Columns other than ``doc_id`` and ``text`` are not read.
    """
    vocabulary, network = count_vocabulary(docs)
    encoded, seen = cut_lineage_observed(encoded_documents(docs, vocabulary), bytes=F.sum(F.length("words")))
    network = train_on(encoded, network, passes, (seen["bytes"] or 0) // 4)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.score(texts.tolist()), dtype="float64")

    return (encoded.select("doc_id", F.expr("length(words) div 4").alias("n_words"),
                           (scored("words") + F.col("spelled")).alias("log_likelihood"))
            .withColumn("score", F.try_divide("log_likelihood", "n_words")))


def lm_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by the masked pseudo-likelihood of its words."""
    return scored_documents(read_documents(spark, folder))
