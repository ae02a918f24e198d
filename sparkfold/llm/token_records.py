"""Token ids as length-delimited binary records, with an offset index.

A record is the payload's length (8 bytes) and its masked checksum (4), then the payload and
its masked checksum (4), all least significant byte first. The payload holds a document's ids
in 2 bytes each if the vocabulary allows, else in 4. Checksums are CRC-32, masked by a
rotation and a constant so that a checksum stored inside other checked data does not cancel.
The index names file and offset of every record, so a reader can visit records in any order.

Every attempt of a task writes a file of its own and the index names the files of the attempts
that succeeded, so retries and lost executors leave nothing wrong behind.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.text import read_documents
from sparkfold.llm.tokenizer_file import PieceTokenizer
from sparkfold.session import run_location

HEADER = struct.Struct("<QI")
FOOTER = struct.Struct("<I")
MASK_DELTA = 0xA282EAD8
ROWS_AT_ONCE = 256


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The record that holds ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, FOOTER.pack(masked_checksum(length)), payload,
                     FOOTER.pack(masked_checksum(payload))))


def read_frame(source) -> bytes:
    """The payload of the record at the position of ``source``; fails on damaged data."""
    header = source.read(HEADER.size)
    if len(header) < HEADER.size or masked_checksum(header[:8]) != HEADER.unpack(header)[1]:
        raise ValueError("damaged record length")
    payload = source.read(HEADER.unpack(header)[0])
    footer = source.read(FOOTER.size)
    if len(footer) < FOOTER.size or masked_checksum(payload) != FOOTER.unpack(footer)[0]:
        raise ValueError("damaged record")
    return payload


def id_type(vocabulary: int) -> str:
    """numpy type of stored ids."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@functools.cache
def load(path: str) -> tuple[PieceTokenizer, str]:
    """The tokenizer file at ``path`` with each pre-token's stored ids, and their type."""
    tokenizer = PieceTokenizer(path, lambda ids: struct.pack(f"<{len(ids)}{letter}", *ids))
    kind = id_type(tokenizer.tokenizer.get_vocab_size())
    letter = "H" if kind == "<u2" else "I"
    return tokenizer, kind


def write_records(docs: DataFrame, tokenizer_path: str, location: str, end_id: int) -> DataFrame:
    """Encode ``text`` of every document, append ``end_id``, and write records under
    ``location`` in ascending order of ``doc_id``, within and across files.

    Null text counts as empty; null ids come first; repeated rows get a record each. Returns
    the index, itself stored under ``location``: doc_id, part (order of the file), file,
    offset, before (ids earlier in the file), n_tokens.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, kind = load(tokenizer_path)
        end = np.array([end_id], kind).tobytes()
        part = TaskContext.get().partitionId()
        file = f"{location}/part-{part:05d}-{uuid.uuid4().hex}.records"
        system, path = pa.fs.FileSystem.from_uri(file)
        system.create_dir(os.path.dirname(path), recursive=True)
        offset = before = 0
        with system.open_output_stream(path, buffer_size=1 << 20) as out:
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(first, ROWS_AT_ONCE)
                    index = []
                    for _, ids in tokenizer.pieces(rows["text"].to_pylist()):
                        payload = b"".join(ids) + end
                        record, count = frame(payload), len(payload) // len(end)
                        out.write(record)
                        index.append((part, file, offset, before, count))
                        offset, before = offset + len(record), before + count
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"], *map(pa.array, zip(*index))],
                        ["doc_id", "part", "file", "offset", "before", "n_tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    index = ordered.mapInArrow(write, "doc_id long, part long, file string, offset long, "
                                      "before long, n_tokens long")
    index.write.parquet(f"{location}/index")
    return docs.sparkSession.read.parquet(f"{location}/index")


def read_records(index: DataFrame, vocabulary: int) -> DataFrame:
    """Read back the records that ``index`` names: its columns and ``ids`` (binary, four
    bytes an id, least significant first)."""
    kind = id_type(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                found = []
                for file, offset in zip(rows["file"].to_pylist(), rows["offset"].to_pylist()):
                    if file != name:
                        system, path = pa.fs.FileSystem.from_uri(file)
                        name, source = file, system.open_input_file(path)
                    source.seek(offset)
                    found.append(np.frombuffer(read_frame(source), kind).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())],
                                                 [*rows.schema.names, "ids"])

    fields = ", ".join(f"{name} {kind_}" for name, kind_ in index.dtypes)
    return index.mapInArrow(read, f"{fields}, ids binary")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each one. Only one total per file is
    ordered as a whole."""
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(order), F.lit(0)).alias("earlier"))
    return index.join(files, "part").withColumn("start", F.col("earlier") + F.col("before"))


def token_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as records, read them back, and report position, length
    and checksum of each."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_records(read_documents(spark, folder), path,
                          run_location(spark, "token-records"), end_id=0)
    vocabulary = load(path)[0].tokenizer.get_vocab_size()
    return read_records(with_starts(index), vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
