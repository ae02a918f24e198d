"""Shared text handling: reading documents, word hashes as columns, and splitting blocks of
texts into words or pre-tokens with numpy.

The numpy splitters look at a whole block of texts at once: every code point gets a class
from a table, and boundaries fall where the class changes. That costs a few array passes
instead of one regular-expression match per word.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The pre-token pattern whose matches the splitter below reproduces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Code points with the Unicode property White_Space, as (first, last) ranges.
WHITE_SPACE = [(0x9, 0xD), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
               (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
               (0x3000, 0x3000)]

SPACE, LETTER, NUMBER, OTHER = range(4)
BLOCK_CHARS = 400_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_print() -> Column:
    """The hash by which texts are told apart before they are fetched."""
    return F.xxhash64("text").alias("text_print")


def different_texts(rows: DataFrame, most: int, *labels: str, marked: DataFrame | None = None) -> DataFrame:
    """``labels``, ``text`` and ``rank`` of up to ``most`` different texts for each value of the
    labels, chosen by a hash of the text. Copies count once, so they cannot fill the sample.

    ``marked`` holds the labels and :func:`text_print` of every row where ``rows`` lacks the labels.
    The choice is made among hashes; only the chosen texts are read and moved.
    """
    if marked is None:
        marked = rows.select(*labels, text_print())
    order = Window.partitionBy(*labels).orderBy("text_print")
    chosen = (marked.select(*labels, "text_print").distinct()
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    return (rows.select("text", text_print()).join(F.broadcast(chosen), "text_print")
            .groupBy(*labels, "rank").agg(F.first("text").alias("text")))


def word_array(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty array for null or wordless text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word of :func:`word_array`, in order."""
    return F.transform(word_array(text), lambda word: F.xxhash64(word))


@functools.cache
def code_point_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(len(table)):
        category = unicodedata.category(chr(code))[0]
        if category == "L":
            table[code] = LETTER
        elif category == "N":
            table[code] = NUMBER
    for first, last in WHITE_SPACE:
        table[first:last + 1] = SPACE
    return table


def blocks(texts: Sequence[str], chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``chars`` characters each, so that working arrays
    stay small whatever the batch size; a longer text makes a block of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > chars:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def text_parts(batch: pa.Array, rows: int = 200) -> Iterator[list[str | None]]:
    """The texts of an Arrow array as lists of about ``BLOCK_CHARS`` characters and at most ``rows``
    texts. Only those of one part are Python strings at a time."""
    for first in range(0, len(batch), rows):
        texts = batch.slice(first, rows).to_pylist()
        for part in blocks([text or "" for text in texts]):
            yield texts[part]


def text_blocks(batch: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array without nulls in the same :func:`blocks` as a list of them. Only
    those of one block are Python strings at a time."""
    # A range stands for a text of its length.
    for part in blocks([range(length) for length in pc.utf8_length(batch).to_pylist()]):
        yield batch.slice(part.start, part.stop - part.start).to_pylist()


def _codes(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined texts, their code points, and the offset of every text plus the end."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=offsets[1:])
    return joined, codes, offsets


def _pretoken_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a pre-token begins at each code point; ``first`` marks beginnings of texts."""
    kind = code_point_classes()[codes]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # White space before other text: its last character stands alone, or joins the text
    # if it is a blank.
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:]) + 1
    start[after - 1] = True
    start[after[codes[after - 1] == ord(" ")]] = False
    # An apostrophe that begins a pre-token takes the ending of a contraction with it.
    quote = np.flatnonzero(start[:-1] & (codes[:-1] == ord("'"))
                           & (kind[1:] == LETTER) & ~first[1:])
    if len(quote):
        one = quote[np.isin(codes[quote + 1], [ord(c) for c in "stmd"])]
        two = quote[quote + 2 < len(codes)]
        pair = codes[two + 1].astype(np.int64) << 32 | codes[two + 2]
        wanted = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        two = two[np.isin(pair, wanted) & ~first[two + 2]]
        for ends, length in ((one, 2), (two, 3)):
            start[ends + 1] = False
            following = ends + length
            start[following[following < len(codes)]] = True
    return start


def pretokens(texts: Sequence[str]) -> tuple[list[str], list[int]]:
    """Matches of ``SPLIT_PATTERN`` in every text, as one list, and where each text's
    matches begin in it (one more entry than texts)."""
    _, codes, offsets = _codes(texts)
    if not len(codes):
        return [], [0] * (len(texts) + 1)
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    bounds = np.flatnonzero(_pretoken_starts(codes, first[:-1]))
    # Cutting at a character that no text holds is faster than taking slices one by one.
    mark = next(code for code in range(len(codes) + 1) if not (codes == code).any())
    spaced = np.full(len(codes) + len(bounds) - 1, mark, np.uint32)
    text = np.ones(len(spaced), bool)
    text[bounds[1:] + np.arange(len(bounds) - 1)] = False
    spaced[text] = codes
    pieces = spaced.tobytes().decode("utf-32-le", "surrogatepass").split(chr(mark))
    return pieces, np.searchsorted(bounds, offsets).tolist()


def words(texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """Lower-cased runs of letters in every text, as one list, and where each text's words
    begin in it (one more entry than texts)."""
    joined, codes, offsets = _codes([text.lower() for text in texts])
    if not len(codes):
        return [], np.zeros(len(texts) + 1, np.int64)
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    letter = code_point_classes()[codes] == LETTER
    before = np.append(False, letter[:-1]) & ~first[:-1]
    starts = np.flatnonzero(letter & ~before)
    goes_on = np.append(letter[1:], False) & ~first[1:]
    ends = np.flatnonzero(letter & ~goes_on) + 1
    found = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    return found, np.searchsorted(starts, offsets)


class Memo(dict):
    """Results of ``compute`` (a list of strings to a list of results) by string.

    Text repeats its words, so most lookups are answered from here. The memo is emptied when its
    strings would have more than ``limit`` characters, each string counting ``RECORD`` more for
    its record. This bounds a worker's memory, even where words are very long.
    """

    RECORD = 100

    def __init__(self, compute: Callable[[list[str]], list], limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.held = 0

    def learn(self, strings: Sequence[str]) -> None:
        """Make sure that every one of ``strings`` can be looked up."""
        distinct = set(strings)
        missing = [string for string in distinct if string not in self]
        if missing and self.held + self.size(missing) > self.limit:
            self.clear()
            self.held, missing = 0, list(distinct)
        if missing:
            self.held += self.size(missing)
            self.update(zip(missing, self.compute(missing)))

    def size(self, strings: Sequence[str]) -> int:
        return sum(map(len, strings)) + self.RECORD * len(strings)

    def lookup(self, strings: Sequence[str]) -> list:
        """Results for ``strings``, in order."""
        results = list(map(self.get, strings))
        missing = [i for i, result in enumerate(results) if result is None]
        if missing:
            self.learn([strings[i] for i in missing])
            for i in missing:
                results[i] = self[strings[i]]
        return results
