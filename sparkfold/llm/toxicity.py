"""Toxicity scores from a small convolutional network trained in numpy.

A word's vector is the mean of hashed vectors of the word and of its beginnings, so unseen
forms of a known stem are recognised. Filters over one, two and three neighbouring words slide
over the whole text; the strongest response of each filter decides. The threshold is chosen
for each language on texts set aside in training, and scores are stretched so that it always
lies at the same value. The language is predicted from the text.

All labelled texts take part, whole: three quarters teach the network, and a quarter sets the
thresholds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import language_id
from sparkfold.llm.rounds import Weights, parts_for, train_in_rounds
from sparkfold.llm.text import Memo, blocks, read_documents, text_blocks, text_print, words
from sparkfold.session import cut_lineage_observed, cut_lineage_of_keys

BUCKETS = 1 << 15
SIZE = 16
FILTERS = 16
WIDTHS = (1, 2, 3)
STEMS = range(3, 9)
# One in so many labelled texts is set aside for the thresholds, unless there are fewer than this.
ASIDE, ASIDE_FROM = 4, 40
# A language gets a threshold of its own with at least this many texts of each label.
FEWEST = 5
# Scores are stretched so that the threshold of every language lies here.
THRESHOLD = 0.7


def buckets(word: str) -> list[int]:
    """Hash buckets of a word: one for the whole, one for each beginning."""
    parts = [f"{word}>", *(word[:end] for end in STEMS if end <= len(word))]
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in parts]


def flat_buckets(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words in one array, and where each word's begin."""
    parts = [buckets(word) for word in found]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return (np.fromiter((one for part in parts for one in part), np.int64, sizes.sum()),
            np.cumsum(sizes) - sizes)


@dataclass
class ToxicityModel:
    """Weights of the network, and what calibrates its output for each language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    output: np.ndarray
    bias: float
    languages: language_id.LanguageModel | None = None
    thresholds: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))
    memo: Memo | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": None}

    @classmethod
    def untrained(cls, languages: list[str]) -> ToxicityModel:
        rng, channels = np.random.default_rng(0), FILTERS * len(WIDTHS)
        return cls(
            # Small at first, so that words never seen in training hardly move any filter.
            rng.normal(0, 0.03, (BUCKETS, SIZE)).astype(np.float32),
            [rng.normal(0, 0.3, (width * SIZE, FILTERS)).astype(np.float32) for width in WIDTHS],
            np.zeros(channels, np.float32), rng.normal(0, 0.1, channels).astype(np.float32), 0.0,
            language_id.untrained(languages) if languages else None)

    def weights(self) -> Weights:
        """All that training changes."""
        own = [self.vectors, *self.filters, self.offsets, self.output, np.array([self.bias])]
        return own + ([self.languages.weights, self.languages.offsets, self.languages.reliability]
                      if self.languages else [])

    def with_weights(self, weights: Weights) -> ToxicityModel:
        vectors, *filters = weights[:1 + len(WIDTHS)]
        offsets, output, bias, *rest = weights[1 + len(WIDTHS):]
        languages = replace(self.languages, weights=rest[0], offsets=rest[1], reliability=rest[2]) if rest else None
        return replace(self, vectors=vectors, filters=filters, offsets=offsets, output=output,
                       bias=float(bias[0]), languages=languages)

    def word_vectors(self, found: list[str]) -> np.ndarray:
        parts, starts = flat_buckets(found)
        sizes = np.diff(np.append(starts, len(parts)))
        return np.add.reduceat(self.vectors[parts], starts, axis=0) / sizes[:, None]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of every filter at every position; ``rows`` ends in blank rows."""
        length = len(rows) - max(WIDTHS) + 1
        return np.concatenate([
            sum(rows[i:i + length] @ part for i, part in enumerate(np.split(weights, width)))
            for width, weights in zip(WIDTHS, self.filters)], axis=1) + self.offsets

    def raw_scores(self, texts: list[str]) -> np.ndarray:
        """Output of the network for each text, before calibration."""
        if self.memo is None:
            self.memo = Memo(self._remember, 16_000_000)
            # One row more than words: the blank between texts.
            self.table = np.zeros((1, SIZE), np.float32)
        scores = [np.zeros(0)]
        for part in blocks(texts):
            found, offsets = words(texts[part])
            self.memo.learn(found)
            lengths = np.diff(offsets)
            gap = max(WIDTHS) - 1
            begins = offsets[:-1] + np.arange(len(lengths)) * (gap + 1)
            index = np.zeros(len(found) + len(lengths) * (gap + 1), np.int64)
            place = np.arange(len(found)) + np.repeat(np.arange(len(lengths)) * (gap + 1), lengths)
            index[place] = np.fromiter(map(self.memo.__getitem__, found), np.int64, len(found))
            rows = np.concatenate([self.table[index], np.zeros((gap, SIZE), np.float32)])
            strongest = np.maximum.reduceat(self.responses(rows), begins, axis=0)
            scores.append(self.decide(strongest))
        return np.concatenate(scores)

    def _remember(self, missing: list[str]) -> range:
        """Give new words rows of the table, after those of the words already known."""
        first = len(self.memo) + 1
        self.table = np.concatenate([self.table[:first], self.word_vectors(missing)]).astype(np.float32)
        return range(first, first + len(missing))

    def decide(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ self.output + self.bias)))

    def language_numbers(self, texts: list[str]) -> np.ndarray:
        return self.languages.predict(texts)[0] if self.languages else np.zeros(len(texts), np.int64)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Calibrated scores: ``THRESHOLD`` is where a text's language draws the line."""
        raw, line = self.raw_scores(texts), self.thresholds[self.language_numbers(texts)]
        return np.where(raw < line, THRESHOLD * raw / line,
                        THRESHOLD + (1 - THRESHOLD) * (raw - line) / (1 - line))


@dataclass
class Vocabulary:
    """Distinct words of the training texts with their hash buckets, and each text as word
    numbers followed by blanks (the number after the last word)."""

    parts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    texts: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str]) -> Vocabulary:
        number: dict[str, int] = {}
        # The words of one text at a time: as strings they take many times the memory of the texts.
        index = [np.array([number.setdefault(word, len(number)) for word in words([text])[0]], np.int64)
                 for text in texts]
        parts, starts = flat_buckets(list(number))
        blanks = np.full(max(WIDTHS), len(number))
        return cls(parts, starts, np.diff(np.append(starts, len(parts))),
                   [np.concatenate([one, blanks]) for one in index])

    def buckets(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the ``chosen`` words in one array, and where each word's begin."""
        sizes = self.sizes[chosen]
        starts = np.cumsum(sizes) - sizes
        return self.parts[np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - starts, sizes)], starts


def fit(model: ToxicityModel, texts: list[str], toxic: np.ndarray, share: float, epochs: int, speed: float,
        batch: int = 32) -> None:
    """Train the network by stochastic gradient descent (Adam) on labelled texts, going on from
    what it knows. ``share`` of all labelled texts are toxic."""
    rng = np.random.default_rng(0)
    channels, gap = FILTERS * len(WIDTHS), max(WIDTHS)
    importance = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))
    vocabulary = Vocabulary.of(texts)
    blank = len(vocabulary.sizes)
    parameters = [model.vectors, *model.filters, model.offsets, model.output]
    means = [np.zeros_like(p) for p in parameters]
    squares = [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation([i for i, text in enumerate(vocabulary.texts) if len(text) > gap])
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            slopes = [np.zeros_like(p) for p in parameters]
            distinct, index = np.unique(np.concatenate([vocabulary.texts[i] for i in chosen]),
                                        return_inverse=True)
            parts, starts = vocabulary.buckets(distinct[distinct < blank])
            table = np.zeros((len(distinct), SIZE), np.float32)
            table[:-1] = (np.add.reduceat(model.vectors[parts], starts, axis=0)
                          / vocabulary.sizes[distinct[:-1], None])
            word_slope = np.zeros_like(table)
            begin = 0
            for i in chosen:
                own_index = index[begin:begin + len(vocabulary.texts[i])]
                begin += len(own_index)
                rows = table[own_index]
                response = model.responses(rows)
                at = response.argmax(axis=0)
                strongest = response[at, np.arange(channels)]
                wrong = (model.decide(strongest) - toxic[i]) * importance[i] / len(chosen)
                model.bias -= 5 * speed * wrong
                slopes[-1] += wrong * np.maximum(strongest, 0)
                pull = np.where(strongest > 0, wrong * model.output, 0)
                slopes[-2] += pull
                for k, width in enumerate(WIDTHS):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    window = at[own, None] + np.arange(width)
                    slopes[1 + k] += rows[window].reshape(FILTERS, -1).T * pull[own]
                    np.add.at(word_slope, own_index[window].ravel(),
                              (model.filters[k].T * pull[own, None]).reshape(-1, SIZE))
            moved = np.flatnonzero(word_slope[:-1].any(axis=1))
            if len(moved):
                sizes = vocabulary.sizes[distinct[moved]]
                np.add.at(slopes[0], vocabulary.buckets(distinct[moved])[0],
                          np.repeat(word_slope[moved] / sizes[:, None], sizes, axis=0))
            step += 1
            for p, slope, mean, square in zip(parameters, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                p -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The line that balances misses and false alarms best (highest F1), in the middle of the
    gap where it may lie. ``toxic`` and ``clean`` count the texts of each score."""
    order = np.argsort(-scores, kind="stable")
    hits, alarms = np.cumsum(toxic[order]), np.cumsum(clean[order])
    last = int((2 * hits / (hits + alarms + toxic.sum())).argmax())
    following = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float(np.clip((scores[order[last]] + following) / 2, 0.05, 0.95))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """toxic, text_print, text and lang of every text that has a label and a character. Copies
    count once for each label."""
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    texts = docs.where(F.length("text") > 0)
    # One document stands for all copies of a text; only its text is fetched.
    chosen = cut_lineage_of_keys(
        texts.select("doc_id", "lang", text_print()).join(marked, "doc_id").groupBy("toxic", "text_print")
        .agg(F.min("doc_id").alias("doc_id"), F.min("lang").alias("lang")))
    return (texts.select("doc_id", "text", text_print()).join(chosen, ["doc_id", "text_print"])
            .groupBy("toxic", "text_print").agg(F.first("text").alias("text"), F.first("lang").alias("lang")))


def thresholds(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """The best threshold for each language of the model, from the scores of all ``texts``."""
    @F.arrow_udf("language long, score double")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for found in text_blocks(batch):
                yield pa.StructArray.from_arrays(
                    [pa.array(model.language_numbers(found), pa.int64()),
                     pa.array(model.raw_scores(found).round(4), pa.float64())], ["language", "score"])
        model.memo = model.table = None

    counts = (texts.select("toxic", raw("text").alias("raw")).groupBy("raw.language", "raw.score")
              .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
              .orderBy("language", "score").toPandas())

    def line(own: pd.DataFrame, otherwise: float) -> float:
        enough = min(own["toxic"].sum(), own["clean"].sum()) >= FEWEST
        return best_threshold(*own[["score", "toxic", "clean"]].to_numpy(np.float64).T) if enough else otherwise

    common = best_threshold(*counts[["score", "toxic", "clean"]].to_numpy(np.float64).T) if counts["toxic"].any() else 0.5
    return np.array([line(counts[counts["language"] == i], common)
                     for i in range(len(model.languages.languages) if model.languages else 1)])


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on all texts with a ``toxic`` label; one in ``ASIDE`` sets the thresholds instead.
    None without texts of both labels.

    ``lang`` of the same rows teaches the language model that picks a text's threshold.
    """
    texts, seen = cut_lineage_observed(
        labelled_texts(docs, labels), texts=F.count(F.lit(1)), toxic=F.count_if(F.col("toxic") == 1),
        chars=F.sum(F.length("text")), languages=F.collect_set("lang"))
    if seen["toxic"] in (0, seen["texts"]):
        return None
    aside = (F.pmod("text_print", F.lit(ASIDE)) == 0) & F.lit(seen["texts"] >= ASIDE_FROM)
    share, parts = seen["toxic"] / seen["texts"], parts_for(seen["texts"], seen["chars"])
    start = ToxicityModel.untrained(sorted(seen["languages"]))

    def learn(part: pd.DataFrame, weights: Weights, untrained: bool) -> Weights:
        model, part = start.with_weights(weights), part.sort_values(["text_print", "toxic"])
        fit(model, part["text"].tolist(), part["toxic"].to_numpy(np.float64), share,
            *((6, 0.01) if untrained else (1, 0.002)))
        known = part[part["lang"].notna()]
        if len(known):
            model.languages = language_id.train(known["text"].tolist(), known["lang"].tolist(),
                                                300 if untrained else len(known) // 128 + 1, model.languages, 128)
        return model.weights()

    own_part = F.pmod(F.hash("text_print"), F.lit(parts)).alias("part")
    model = start.with_weights(train_in_rounds(texts.where(~aside).select("*", own_part), parts, start.weights(), learn))
    model.thresholds = thresholds(texts.where(aside), model)
    return model


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Toxicity of a text from 0 to 1; null and empty text is scored as text without words.
    Without a model every text scores 0."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_blocks(batch):
                yield pa.array(model.scores(texts), pa.float64())
        # The memo refers to the model, so it would stay in a worker that goes on with other tasks.
        model.memo = model.table = None

    return F.lit(0.0) if model is None else scored(F.coalesce(text, F.lit("")))


def scored_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7), one row
    per row. Null labels teach nothing; rows without an id are held out. Columns other than
    ``doc_id``, ``text``, ``lang`` and the label ``toxic`` are not read.
    """
    apart = F.coalesce(held_out, F.lit(True))
    model = train_on(docs.where(~apart), labels)
    return (docs.select("doc_id", apart.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return scored_documents(read_documents(spark, folder),
                            spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"), held_out)
