"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over neighbouring words: the hash of the words it selects ignores those
in between, so a passage with some words replaced still shares hashes with the original. Shared
hashes point to an alignment of benchmark item and document, which is then verified word by
word around the hit. Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import read_documents, word_hashes
from sparkfold.session import cut_lineage, cut_lineage_observed

# Word offsets that each seed compares.
MASKS = [(0, 1, 3, 6, 7), (0, 2, 3, 4, 8), (0, 1, 2, 5, 7)]
WINDOW = 20
SHARE = 0.8
# Items shorter than a window have fewer places for seeds. With a fifth of their words replaced,
# three neighbours are still left in any of them, which this seed compares.
SHORT_MASK = (0, 1, 2)
# Shorter items are everyday phrases with one word replaced, so they must occur whole.
TOLERANT_FROM = 8
# Benchmark seeds that are sent to every executor (16 to 32 bytes each); more are shuffled.
BROADCAST_SEEDS = 1_000_000


def seeds(words: Column, position: Column, short: Column) -> Column:
    """Hash of every mask placed at a word of an array of word hashes, null where the mask reaches
    beyond the last word; the mask for short items only where ``short``."""
    def placed(mask: tuple[int, ...]) -> Column:
        return F.when(position + mask[-1] < F.size(words), F.xxhash64(
            *[F.get(words, position + i) for i in mask], F.lit(mask[-1])))
    return F.array(*map(placed, MASKS), F.when(short, placed(SHORT_MASK)))


def placed_seeds(rows: DataFrame, key: str, words: str, short: Column) -> DataFrame:
    """``key``, position and hash of all :func:`seeds` of the rows.

    Positions become rows before they are hashed, since Spark compiles expressions on rows but
    interprets functions that are applied to the elements of an array.
    """
    # Where the shortest mask still fits. Exploding the words themselves would compute them twice,
    # as Spark first looks for empty arrays.
    last = F.size(words) - 1 - SHORT_MASK[-1]
    places = F.when(last >= 0, F.sequence(F.lit(0), last))
    return (rows.select(key, words, F.explode(places).alias("position"))
            .select(key, "position", F.explode(seeds(F.col(words), F.col("position"), short)).alias("seed"))
            .where(F.col("seed").isNotNull()))


def equal_words(item: Column, words: Column, shift: Column) -> Column:
    """1 for each word of ``item`` that the document has at the same place, else 0, with the
    item laid over the document at word ``shift``."""
    before = F.array_repeat(F.lit(None).cast("long"), F.greatest(-shift, F.lit(0)))
    under = F.slice(words, F.greatest(shift, F.lit(0)) + 1, F.size(item))
    return F.slice(F.zip_with(item, F.concat(before, under), lambda one, other: F.when(
        one == other, 1).otherwise(0)), F.lit(1), F.size(item))


def best_window(equal: Column) -> Column:
    """The largest share of ones in a window of neighbours; fewer entries than the window
    count as a whole."""
    width = F.least(F.size(equal), F.lit(WINDOW))
    sums = F.transform(F.sequence(F.lit(1), F.size(equal) - width + 1), lambda first: F.aggregate(
        F.slice(equal, first, width), F.lit(0), lambda total, one: total + one))
    return F.array_max(sums) / width


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per pair found: doc_id, item_id, position (word at which the item would
    begin) and overlap (largest share of equal words in 20 neighbouring ones, at least
    ``share``). Words are runs of letters and digits in lower case. Items of three to seven words
    must occur whole; shorter ones match nothing, as do null and empty texts. Rows that repeat an
    id count as one document or item, which holds what any of them holds; rows without an id are
    skipped. Columns other than ids and ``text`` are not read.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(
        F.col("item_id").isNotNull())
    item_seeds, seen = cut_lineage_observed(
        placed_seeds(items, "item_id", "item", F.size("item") < WINDOW)
        .withColumnRenamed("position", "item_position"), rows=F.count(F.lit(1)))
    if seen["rows"] <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    doc_seeds = placed_seeds(texts.select("doc_id", word_hashes(F.col("text")).alias("words")),
                             "doc_id", "words", F.lit(True))
    hits = cut_lineage(doc_seeds.join(item_seeds, "seed").select(
        "doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift")).distinct())
    laid = cut_lineage(
        hits.join(texts, "doc_id").join(items, "item_id")
        .select("doc_id", "item_id", "shift",
                equal_words(F.col("item"), word_hashes(F.col("text")), F.col("shift")).alias("equal")))
    found = (laid.withColumn("overlap", best_window(F.col("equal")))
             .where(F.col("overlap") >= F.when(F.size("equal") < TOLERANT_FROM, 1.0).otherwise(share)))
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by("shift", F.struct("overlap", -F.col("shift"))).alias("position"),
        F.max("overlap").alias("overlap"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it holds."""
    return contaminated(read_documents(spark, folder),
                        spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
