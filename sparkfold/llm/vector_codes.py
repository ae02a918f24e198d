"""Vectors compressed to a few bytes by product quantisation in exact integer arithmetic.

Vectors are cut into parts, and each position has a codebook of up to 256 entries, improved by
Lloyd's rounds. A part resides with the other members of its entry: rows are partitioned by
position, entry and salt, where entries with many members get many salts. Owners sum up their
resident members, so a round shuffles a few sums instead of parts, and only the parts whose
nearest entry changed migrate to another owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Components become integers: so many steps for each unit.
STEPS = 1024
# Members of an entry that share a salt, about; more are spread over several owners.
RESIDENTS = 100_000
BLOCK = 4096
# Larger components than this would overflow squared distances; they count as damage.
LARGEST = 2.0 ** 17


def exact(values: np.ndarray) -> np.ndarray:
    """``values`` in the fastest type in which their squared distances are exact."""
    fits = values.shape[1] * (2.0 * np.abs(values).max(initial=0)) ** 2 < 2 ** 53
    return values.astype(np.float64 if fits else np.int64)


@dataclass
class Codebook:
    """Entries of every position: an array of positions x entries x components."""

    entries: np.ndarray

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each part, the lower one of two, and the squared distance."""
        own = self.entries[position]
        both = exact(np.concatenate([own, parts]))
        own, parts = both[:len(own)], both[len(own):]
        far = (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ own.T) + (own * own).sum(axis=1)
        index = far.argmin(axis=1)
        return index, far[np.arange(len(parts)), index]

    def assigned(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every member in ``batch``."""
        position = np.asarray(batch["position"])
        parts = np.asarray(batch["part"].flatten()).reshape(len(position), -1)
        index, error = np.zeros(len(position), np.int32), np.zeros(len(position), np.int64)
        for one in np.unique(position):
            own = np.flatnonzero(position == one)
            for first in range(0, len(own), BLOCK):
                some = own[first:first + BLOCK]
                index[some], error[some] = self.nearest(one, parts[some])
        return index, error

    def text(self) -> str:
        """All components in decimal, by position, entry and place, with commas between."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def whole_vectors(vectors: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Rows whose ``embedding`` is usable, with a ``row`` number and integer ``components``, as
    many for every row: zeros fill the last part up."""
    usable = vectors.where((F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.pmod(-F.size("embedding"), F.lit(PARTS))))
    return cut_lineage(usable.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", *keep,
        F.transform(filled, lambda x: F.floor(x.cast("double") * STEPS)).alias("components")))


def assigned(members: DataFrame, codebook: Codebook) -> DataFrame:
    """``members`` with their nearest entry, and whether it is another one than before."""
    def renewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entry = codebook.assigned(batch)[0]
                moved = entry != np.asarray(batch["entry"])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["position"], pa.array(entry), pa.array(moved), batch["part"]],
                    ["row", "position", "entry", "moved", "part"])

    return members.mapInArrow(renewed, "row long, position int, entry int, moved boolean, part array<long>")


def summed(members: DataFrame) -> DataFrame:
    """Number of members of every entry, and their sum in every place (at most one row for each
    component of the codebook). Owners hold few entries, so little is shuffled."""
    def resident(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner, own = np.unique(np.stack([batch["position"], batch["entry"]]), axis=1, return_inverse=True)
                parts = np.asarray(batch["part"].flatten()).reshape(len(own), -1)
                order = np.argsort(own, kind="stable")
                begins = np.searchsorted(own[order], np.arange(owner.shape[1]))
                total, width = np.add.reduceat(parts[order], begins), parts.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [np.repeat(owner[0], width), np.repeat(owner[1], width),
                     np.tile(np.arange(width, dtype=np.int32), len(total)), total.ravel(),
                     np.repeat(np.bincount(own), width)], ["position", "entry", "place", "total", "members"])

    return (members.select("position", "entry", "part")
            .mapInArrow(resident, "position int, entry int, place int, total long, members long")
            .groupBy("position", "entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))


def migrated(members: DataFrame, residents: np.ndarray) -> DataFrame:
    """``members`` after those whose entry changed went to its owners; the others stay."""
    salts = -(-residents // RESIDENTS)
    owners = members.sparkSession.createDataFrame(
        [(position, entry, int(salts[position, entry])) for position, entry in np.argwhere(salts).tolist()],
        "position int, entry int, salts int")
    salt = F.pmod(F.hash("row"), "salts")
    moving = (members.where("moved").join(F.broadcast(owners), ["position", "entry"])
              .repartition("position", "entry", salt).select(members.columns))
    return members.where("not moved").union(moving)


def compressed(vectors: DataFrame, keep: tuple[str, ...] = (), rounds: int = ROUNDS) -> tuple[DataFrame, Codebook]:
    """Codes of all vectors, and the codebook they refer to.

    Components become ``floor(1024 * x)``, vectors are cut into 4 equal parts. The codebook of a
    position starts as that part of the 256 vectors of smallest ``vec_id``. Each round assigns
    every part to its nearest entry, then moves each entry to the rounded-down mean of its parts;
    an entry without parts stays.

    Returns vec_id, the columns ``keep``, ``entries`` (an index for each part) and ``error`` (the
    sum of squared distances), one row per usable row, repeated ones too. Vectors that are null,
    empty, hold null or non-finite components, or components of 2^17 or more, are left out. All
    others must have the same length. Other columns are not read.
    """
    whole = whole_vectors(vectors, keep)
    first = [row["components"] for row in whole.orderBy("vec_id", "components").limit(ENTRIES)
             .select("components").collect()]
    book = Codebook(np.array(first, np.int64).reshape(len(first), PARTS, -1 if first else 1).transpose(1, 0, 2))
    width = book.entries.shape[2]
    members = whole.select("row", F.posexplode(F.array(*[
        F.slice("components", i * width + 1, width) for i in range(PARTS)])).alias("position", "part"))
    members = members.select("row", "position", F.lit(-1).alias("entry"), "part")
    for _ in range(rounds):
        staged = cut_lineage(assigned(members, book))
        entries, residents = book.entries.copy(), np.zeros(book.entries.shape[:2], np.int64)
        for row in summed(staged).collect():
            entries[row["position"], row["entry"], row["place"]] = row["total"] // row["members"]
            residents[row["position"], row["entry"]] = row["members"]
        book, members = Codebook(entries), migrated(staged, residents)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["position"], *map(pa.array, book.assigned(batch))],
                    ["row", "position", "entry", "error"])

    codes = (members.select("row", "position", "part")
             .mapInArrow(coded, "row long, position int, entry int, error long").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("position", "entry")))["entry"].alias("entries"),
                  F.sum("error").alias("error")))
    return whole.select("row", "vec_id", *keep).join(codes, "row").drop("row"), book


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebook."""
    codes, book = compressed(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), ("label",))
    codes = cut_lineage(codes)
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("own")))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                    F.sha2(F.lit(book.text()), 256).alias("codebooks_sha256")))
