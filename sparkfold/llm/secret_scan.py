"""Secrets in text: fixed patterns, and strings that look random.

Two character-level Markov models, one of random strings and one of ordinary words and
identifiers, are trained on labelled samples. A long unbroken string is reported when the
model of random strings explains it better by a clear margin for each character.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import blocks, read_documents, text_parts

# Patterns of known kinds of secrets, in the order in which equal positions are listed.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]
LEAST_VALUE = 8

SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z_-]{4,}")
# Log-likelihood that each character has to gain, on average.
MARGIN = 0.7
# Counts are scaled to so many transitions, so that rare ones weigh alike in corpora of any size.
TRANSITIONS = 3e6


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every match of the fixed patterns."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(count: int = 3000) -> list[str]:
    """Samples labelled as random: strings drawn evenly from the alphabets of common keys."""
    rng = np.random.default_rng(0)
    alphabets = ["0123456789abcdef", string.ascii_letters + string.digits, SYMBOLS,
                 string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits]
    return ["".join(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(20, 65)))
            for i in range(count)]


def transitions(samples: Mapping[str, int]) -> np.ndarray:
    """How often each symbol follows each other one in ``samples``, which have the given numbers
    of occurrences; row 0 is the beginning."""
    joined = "\n".join(samples) + "\n"
    number = np.zeros(128, np.int64)
    number[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS)) + 1
    symbols = number[np.frombuffer(joined.encode("ascii"), np.uint8)]
    lengths = np.fromiter(map(len, samples), np.int64, len(samples)) + 1
    times = np.repeat(np.fromiter(samples.values(), np.float64, len(samples)), lengths)
    # The line feed between samples has number 0, which also stands for the beginning.
    pair = np.append(0, symbols[:-1]) * (len(SYMBOLS) + 1) + symbols
    counts = np.bincount(pair, times, (len(SYMBOLS) + 1) ** 2).reshape(len(SYMBOLS) + 1, -1)
    return counts[:, 1:]


def chances(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each symbol after each other one. Rare predecessors fall back on how
    common the symbols are."""
    counts = counts * (TRANSITIONS / max(counts.sum(), 1))
    common = counts.sum(axis=0) + 0.1
    counts += 5 * common / common.sum()
    return np.log(counts / counts.sum(axis=1, keepdims=True))


@dataclass
class SecretModel:
    """What a symbol after another gains under the model of random strings."""

    gain: np.ndarray

    def is_random(self, text: str) -> bool:
        symbols = [SYMBOLS.index(c) for c in text]
        return self.gain[[0] + [s + 1 for s in symbols[:-1]], symbols].mean() >= MARGIN

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Start, kind and end of all secrets; strings that look random are added where no
        fixed pattern matched."""
        found = base_spans(text)
        extra = [(m.start(), 3, m.end()) for m in UNBROKEN.finditer(text)
                 if not any(start < m.end() and m.start() < end for start, _, end in found)
                 and self.is_random(m[0])]
        return sorted(found + extra) if extra else found


def train_on(docs: DataFrame) -> SecretModel:
    """Ordinary samples are the words of all texts, leaving out what the fixed patterns match.

    Every task counts its transitions between symbols; only their sums, one for each pair of
    symbols, leave Spark."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(SYMBOLS) + 1, len(SYMBOLS)))
        for batch in batches:
            for part in blocks(batch["text"]):
                ordinary: Counter[str] = Counter()
                for text in batch["text"].iloc[part]:
                    ordinary.update(WORD.findall(cut(text, base_spans(text), " ")))
                if ordinary:
                    total += transitions(ordinary)
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "times": total.ravel()[pair].astype(np.int64)})

    ordinary = np.zeros((len(SYMBOLS) + 1, len(SYMBOLS)))
    for row in (docs.where(F.length("text") > 0).select("text").mapInPandas(counted, "pair long, times long")
                .groupBy("pair").agg(F.sum("times").alias("times")).collect()):
        ordinary.flat[row["pair"]] = row["times"]
    return SecretModel(chances(transitions(Counter(random_strings()))) - chances(ordinary))


def secrets(text: Column, model: SecretModel) -> Column:
    """Secrets in a text as an array of (kind, start, end), by start and then in the order of
    ``KINDS``; positions count code points, the end is exclusive. Null text has none."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[kind], "start": start, "end": end}
                              for start, kind, end in model.spans(text)] for text in texts],
                            dtype=object)

    return found(F.coalesce(text, F.lit("")))


def redacted(text: Column, model: SecretModel, mark: str = "<secret>") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark. Texts are
    taken from and handed to Spark in small parts, so that a worker never holds those of a whole batch."""
    @F.arrow_udf("string")
    def without(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_parts(batch):
                yield pa.array([one and cut(one, model.spans(one), mark) for one in texts], pa.string())

    return without(text)


def cut(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with ``mark`` in place of the spans."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scanned_documents(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets`` of every document, one row per row; documents without secrets
    have an empty array. Columns other than ``doc_id`` and ``text`` are not read."""
    return docs.select("doc_id", secrets(F.col("text"), train_on(docs)).alias("secrets"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed kinds, and all positions."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda one: F.concat_ws(
            ":", one["kind"], one["start"], one["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda one: one["kind"] != "random")
    return scanned_documents(read_documents(spark, folder)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
