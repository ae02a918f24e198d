"""Lines that repeat across documents, found with levelled sorted runs of line hashes.

Documents arrive in batches. What a batch tells about its lines (how many documents hold a line,
and the largest ``doc_id`` among them) is stored as a run: a Parquet table sorted by line hash.
A new batch is merge-joined with the runs first and leaves out every line about which nothing is
left to learn, so a line that fills the whole corpus costs one entry, not one for each batch.
When a level holds ``FANOUT`` runs, they are merged into one of the next level.

Lines are known by 96 bits of hashes. Texts meet only the positions of their own dropped lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import read_documents
from sparkfold.session import cut_lineage, cut_lineage_observed

BLANKS = " \t\n\v\f\r"
LEAST_CHARS, LEAST_DOCUMENTS = 20, 3
BATCHES, FANOUT = 4, 3
# A line is common if it makes up more than this share of all lines. At most 1 / COMMON lines
# can be, so they fit in memory whatever the size of the corpus.
COMMON = 1e-4
HASH = ["print", "check"]


def line_key(line: Column) -> Column:
    """What lines are compared by: white space at both ends removed, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, least_documents: int = LEAST_DOCUMENTS):
        self.least = least_documents
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``doc_id`` and the hashes ``print`` and ``check`` of each different line
        of each document. Batches may come in any order."""
        found = lines.groupBy(HASH).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        for run in (run for level in self.levels for run in level):
            # Lines already in enough documents, with a keeper that this batch does not outdo.
            settled = (run.where(F.col("documents") >= self.least)
                       .select(*HASH, F.col("keeper").alias("known")).hint("merge"))
            found = (found.alias("found").join(settled.alias("run"), [
                *(F.col(f"found.{name}") == F.col(f"run.{name}") for name in HASH),
                F.col("keeper") <= F.col("known")], "left_anti"))
        self._store(found, 0)

    def _store(self, found: DataFrame, level: int) -> None:
        """Write a run, and merge its level into the next one when it is full."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(found.sortWithinPartitions(HASH)))
        if len(self.levels[level]) == FANOUT:
            merged = self.merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        """One run that says what all of ``runs`` say."""
        together = runs[0]
        for run in runs[1:]:
            together = together.union(run)
        return together.groupBy(HASH).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def repeated(self) -> DataFrame:
        """Hashes, ``documents`` (a lower bound) and ``keeper`` of lines in enough documents."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).where(F.col("documents") >= self.least)


def hashed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """doc_id, a hash of the text, and ``keys``: position and hashes of each line that is long
    enough to count."""
    keys = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), line_key)
    hashed = F.transform(keys, lambda key, at: F.when(F.length(key) >= least_chars, F.struct(
        at.alias("position"), F.xxhash64(key).alias("print"), F.hash(key).alias("check"))))
    return docs.select("doc_id", F.xxhash64("text").alias("text_print"), F.array_compact(hashed).alias("keys"))


def dropped_positions(lines: DataFrame, repeated: DataFrame, total: int) -> DataFrame:
    """Positions of the lines that each text loses (doc_id, text_print, ``dropped``).

    ``lines`` has one row for each line, ``total`` of them. Common lines are looked up where they
    lie and only the others are shuffled by hash, so no task gets all copies of a line.
    """
    common = F.col("documents") > COMMON * total
    held = F.broadcast(repeated.where(common).select(*HASH, "keeper"))
    rare = repeated.where(~common).select(*HASH, "keeper").hint("merge")
    found = lines.join(held, HASH).unionByName(lines.join(held, HASH, "left_anti").join(rare, HASH))
    return (found.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_print").agg(F.collect_set("position").alias("dropped")))


def without_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS,
                           least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that other documents hold too.

    Lines end at a line feed; white space at their ends and the case of A-Z do not count. A line
    of at least ``least_chars`` characters found in at least ``least_documents`` documents stays
    only in the one with the largest ``doc_id``, there as often as it occurs.

    Returns doc_id, text (kept lines), n_lines (before) and n_dropped, one row per row. Null and
    empty texts have one empty line. Rows that repeat a ``doc_id`` count as documents of their
    own and keep or lose a line together; rows without one come after all others. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    hashed, seen = cut_lineage_observed(
        hashed_lines(docs, least_chars), first=F.min("doc_id"), last=F.max("doc_id"),
        lines=F.coalesce(F.sum(F.size("keys")), F.lit(0)))
    # The latest documents come first: they keep the lines, so later batches add less.
    first, last = seen["first"] or 0, seen["last"] or 0
    age = F.coalesce(F.floor((last - F.col("doc_id")) * batches / (last - first + 1)), F.lit(batches - 1))
    runs = LineRuns(least_documents)
    different = F.array_distinct(F.transform("keys", lambda key: F.struct(key["print"], key["check"])))
    for batch in range(batches):
        runs.add(hashed.where(age == batch).select("doc_id", F.inline(different).alias(*HASH)))
    dropped = dropped_positions(hashed.select("doc_id", "text_print", F.inline("keys")),
                                cut_lineage(runs.repeated()), seen["lines"])
    # What texts lose grows with the corpus, so it is merged with them, not broadcast.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_print"),
                        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")).alias("texts")
    same = [F.col(f"texts.{name}").eqNullSafe(F.col(f"dropped.{name}")) for name in ("doc_id", "text_print")]
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1),
                          F.coalesce("dropped", F.array().cast("array<int>")))
    return (texts.join(dropped.alias("dropped").hint("merge"), same, "left")
            .select("texts.doc_id", "lines", kept.alias("kept"))
            .select("doc_id",
                    F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document has and loses, and the SHA-256 of what is left of its text."""
    return without_repeated_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
