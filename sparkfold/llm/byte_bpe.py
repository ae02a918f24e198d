"""Byte-level BPE encoding and decoding in linear time.

An Aho-Corasick automaton (over bytes mapped to Latin-1 characters) finds all vocabulary
tokens in a pre-token. The encoder takes the longest token at each position and steps back
to a shorter one when two neighbours could not stand side by side in a BPE result. Whether
two tokens can is found once by merging their joined bytes, and remembered. A sequence whose
neighbours are all compatible is the one that the merges produce.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import Memo, blocks, pretokens, read_documents, text_parts

PAIR_LIMIT = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.lengths = list(map(len, self.tokens))
        self.shorter = {rank: self._longest_prefix(token) for token, rank in ranks.items()}
        self.compatible: dict[int, bool] = {}
        self.memo = Memo(lambda pieces: [
            np.array(self.encode_piece(piece.encode()), "<u4").tobytes() for piece in pieces],
            limit=20_000_000)

    def _longest_prefix(self, token: bytes) -> int | None:
        """The longest other token that ``token`` begins with."""
        return next((self.ranks[token[:end]] for end in range(len(token) - 1, 0, -1)
                     if token[:end] in self.ranks), None)

    def merge(self, data: bytes) -> list[int]:
        """Ranks after merging adjacent parts, lowest rank first, until none can merge."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            best = min(((self.ranks.get(a + b, len(self.ranks)), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=None)
            if best is None or best[0] == len(self.ranks):
                return [self.ranks[part] for part in parts]
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are side by side."""
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= PAIR_LIMIT:
                self.compatible.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.compatible[pair] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one pre-token."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, lengths = data.decode("latin-1"), self.lengths
        # A position from which no choice of tokens leads to the end is closed for good.
        closed = bytearray(len(data) + 1)
        chosen: list[int] = []
        position = 0
        while position < len(data):
            token = next(self.automaton.iter_long(text, position))[1]
            while closed[position + lengths[token]] or (
                    chosen and not self.fits(chosen[-1], token)):
                token = self.shorter[token]
                while token is None:
                    closed[position] = True
                    token = chosen.pop()
                    position -= lengths[token]
                    token = self.shorter[token]
            chosen.append(token)
            position += lengths[token]
        return chosen

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for part in blocks(texts):
            pieces, offsets = pretokens(texts[part])
            encoded = self.memo.lookup(pieces)
            for begin, end in zip(offsets, offsets[1:]):
                yield b"".join(encoded[begin:end])


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token by rank, read once per process."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def joined(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def load(path: str) -> ByteBPE:
    """The encoder of a rank file, built once per process."""
    return ByteBPE(read_ranks(path))


def encode(text: Column, path: str) -> Column:
    """Token ids of ``text`` under the ranks at ``path``: binary, four bytes an id, least
    significant first. Null and empty text have no ids; strings that look like special
    tokens are ordinary text."""
    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = load(path)
        for batch in batches:
            yield pd.Series(list(coder.encode(batch.tolist())), dtype=object)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The UTF-8 bytes that the ids of :func:`encode` stand for."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_bytes(path)
        for batch in batches:
            yield pd.Series([joined(one, tokens) for one in batch], dtype=object)

    return decoded(ids)


def encoded_documents(docs: DataFrame, path: str, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep``, the ``ids`` of every text and the bytes ``decoded`` from them.

    Repeated rows and null ids are kept; other columns are not read. One Python worker does both,
    and hands its results over in small parts, so that it never holds those of a whole batch.
    """
    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder, tokens = load(path), token_bytes(path)
        for batch in batches:
            for texts in text_parts(batch):
                ids = list(coder.encode(texts))
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(
                    [joined(one, tokens) for one in ids], pa.binary())], ["ids", "decoded"])

    return (docs.select("doc_id", *keep, both(F.coalesce("text", F.lit(""))).alias("found"))
            .select("doc_id", *keep, "found.*"))


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and SHA-256 of ids and of the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoded_documents(read_documents(spark, folder), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
