"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier over character n-grams predicts
each bit, and a text gets the language whose codeword its bits are closest to. Losses are
weighted by how reliable each bit was for each language in training, so a few wrong bits are
outvoted. Texts that are about as close to a second codeword are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import LETTER, blocks, code_point_classes, different_texts, read_documents, text_print

UNKNOWN = "und"
BUCKETS = 1 << 13
ORDERS = (1, 2, 3)
BITS = 15
# Training takes at most this many texts of each language, none longer than this.
TEXTS_PER_LANGUAGE = 300
TRAINING_CHARS = 20_000


def features(texts: list[str]) -> np.ndarray:
    """Square-rooted shares of hashed character n-grams, one row per text. Everything but
    letters counts as a blank."""
    blank = " " * max(ORDERS)
    lowered = [text.lower() + blank for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(code_point_classes()[codes] == LETTER, codes, 32).astype(np.uint32)
    lengths = np.fromiter(map(len, lowered), np.int64, len(texts))
    row = np.repeat(np.arange(len(texts), dtype=np.uint32) * np.uint32(BUCKETS), lengths)
    counts = np.zeros(len(texts) * BUCKETS)
    gram = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        gram = gram[:len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
        inside = codes[order - 1:] != 32
        bucket = (gram[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
        counts += np.bincount(row[:len(gram)][inside] + bucket, minlength=len(counts))
    counts = counts.reshape(len(texts), BUCKETS)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts).astype(np.float32)


def codewords(languages: int, bits: int = BITS) -> np.ndarray:
    """Rows of +1 and -1, chosen among random ones to lie as far apart as possible."""
    rng, best, apart = np.random.default_rng(0), None, -1.0
    for _ in range(500):
        code = rng.choice([-1, 1], (languages, bits)).astype(np.float32)
        if languages > 1:
            # A bit that is the same for all languages tells nothing.
            code[0, np.abs(code.sum(axis=0)) == languages] *= -1
        different = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if different.min() > apart:
            best, apart = code, different.min()
    return best


@dataclass
class LanguageModel:
    """Weights and offsets of the bit classifiers, codewords, and reliability of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    reliability: np.ndarray

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every text against every codeword."""
        margins = (rows @ self.weights + self.offsets)[:, None, :] * self.code[None, :, :]
        return (np.logaddexp(0, -margins) * self.reliability).sum(axis=2)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the closest language of each text, and the confidence in it."""
        best, confidence = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in blocks(texts, 200_000):
            for first in range(part.start, part.stop, 128):
                distance = self.distances(features(texts[first:min(first + 128, part.stop)]))
                share = np.exp(distance.min(axis=1, keepdims=True) - distance)
                best.append(distance.argmin(axis=1))
                confidence.append(1 / share.sum(axis=1))
        return np.concatenate(best), np.concatenate(confidence)


def untrained(languages: list[str]) -> LanguageModel:
    """A model of the sorted ``languages`` that cannot tell them apart yet."""
    return LanguageModel(languages, codewords(len(languages)), np.zeros((BUCKETS, BITS), np.float32),
                         np.zeros(BITS, np.float32), np.ones((len(languages), BITS)))


def train(texts: list[str], labels: list[str], steps: int = 300, start: LanguageModel | None = None,
          batch: int | None = None) -> LanguageModel:
    """Fit one logistic classifier per bit on labelled texts, going on from ``start`` if given.
    Each step looks at the next ``batch`` texts in turn, or at all."""
    start = start or untrained(sorted(set(labels)))
    languages, code = start.languages, start.code
    target = np.searchsorted(languages, labels)
    rows = np.empty((len(texts), BUCKETS), np.float32)
    for i in range(0, len(texts), 128):
        rows[i:i + 128] = features(texts[i:i + 128])
    bits = code[target]
    # Each language weighs the same however many texts it has.
    held = np.bincount(target, minlength=len(languages))
    importance = (1 / np.maximum(held, 1))[target, None] / np.count_nonzero(held)
    weights, offsets = start.weights.copy(), start.offsets.copy()
    speed = np.zeros_like(weights)
    parts = [slice(i, i + (batch or len(rows))) for i in range(0, len(rows), batch or len(rows))]
    for step in range(steps):
        own = parts[step % len(parts)]
        pull = (bits[own] * importance[own] * len(parts)
                / (1 + np.exp(bits[own] * (rows[own] @ weights + offsets)))).astype(np.float32)
        speed = 0.9 * speed + rows[own].T @ pull - 1e-5 * weights
        weights += 20 * speed
        offsets += pull.sum(axis=0)
    right = (rows @ weights + offsets) * bits > 0
    reliability = np.stack([right[target == i].mean(axis=0) if held[i] else start.reliability[i]
                            for i in range(len(languages))])
    reliability = np.maximum(reliability, 1e-3)
    return LanguageModel(languages, code, weights, offsets,
                         reliability / reliability.sum(axis=1, keepdims=True) * BITS)


def train_on(docs: DataFrame, marked: DataFrame | None = None) -> LanguageModel | None:
    """Fit on up to ``TEXTS_PER_LANGUAGE`` different texts of each ``lang``, chosen by a hash of the
    text; None if no row has both a language and a text. ``marked`` (``lang`` and hash of a text)
    narrows the choice."""
    usable = docs.where(F.length("text").between(1, TRAINING_CHARS))
    if marked is None:
        marked = usable.select("lang", text_print())
    sample = different_texts(usable, TEXTS_PER_LANGUAGE, "lang", marked=marked.where(F.col("lang").isNotNull())
                             ).orderBy("lang", "rank").toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def language(text: Column, model: LanguageModel | None, certain: float = 0.6) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score below ``certain``) of a text.

    Text that is null or has no letter is ``und`` with score 0, as is all text without a model.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": np.array(model.languages, object)[best],
                                "score": score, "ambiguous": score < certain})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"),
                  predicted(F.coalesce(text, F.lit("")))).otherwise(unknown)


def identified_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of every document, learnt from the ``lang`` of those not held out.

    Returns doc_id, held_out, lang_pred, score and ambiguous, one row per row. Rows without
    an id are held out. Columns other than ``doc_id``, ``text`` and ``lang`` are not read.
    """
    apart = F.coalesce(held_out, F.lit(True))
    model = train_on(docs.where(~apart).select("text", "lang"))
    return (docs.select("doc_id", apart.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identified_documents(read_documents(spark, folder), held_out)
