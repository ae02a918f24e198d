"""Streaming load of blog comments with a quarantine for rows that break the rules.

A comment is loaded once its required columns are present, its author and post exist in
the reference tables, and its reply target (if any) is a comment seen in the stream. The
stream checks what a row can tell by itself and stores it with the reason if it fails. A
reply can arrive before the comment it answers, so reply targets are looked up when the
comments are read: such a reply appears as soon as its target has arrived. Late rows are
accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.session import run_location
from sparkfold.sources.schemas import schema_of
from sparkfold.sources.tables import read_table
from sparkfold.streaming.common import append_stream, known_keys, read_stream

COMMENT_SCHEMA = schema_of("comments")
CHECKED_SCHEMA = T.StructType(COMMENT_SCHEMA.fields + [T.StructField("reason", T.StringType())])
REQUIRED = ("body", "commented_at", "member_id", "post_id")
UNRESOLVED_REPLY = "reply_to_id matches no comment"


def load_comments(spark: SparkSession, source: str, members: DataFrame, posts: DataFrame,
                  stored: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Check every comment that has arrived at ``source``, add it to the folder ``stored``, and stop.

    Restarting with the same ``checkpoint`` continues with the files not yet processed.
    """
    comments = (read_stream(spark, source, "comments", max_files_per_trigger)
                .join(known_keys(members, "member_id", "_member"), "member_id", "left")
                .join(known_keys(posts, "post_id", "_post"), "post_id", "left"))
    reason = F.coalesce(
        *[F.when(F.col(column).isNull(), F.lit(f"null {column}")) for column in REQUIRED],
        F.when(F.col("_member").isNull(), F.lit("unknown member_id")),
        F.when(F.col("_post").isNull(), F.lit("unknown post_id")))
    append_stream(comments.select(*COMMENT_SCHEMA.names, reason.alias("reason")), stored, checkpoint)


def _checked(spark: SparkSession, stored: str) -> DataFrame:
    return spark.read.schema(CHECKED_SCHEMA).parquet(stored)


def loaded_comments(spark: SparkSession, stored: str) -> DataFrame:
    """Comments that break no rule, once per comment_id."""
    checked = _checked(spark, stored)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    replies = valid.where(F.col("reply_to_id").isNotNull()).join(
        checked.select(F.col("comment_id").alias("reply_to_id")), "reply_to_id", "left_semi")
    return (valid.where(F.col("reply_to_id").isNull()).unionByName(replies)
            .dropDuplicates(["comment_id"]))


def quarantined_comments(spark: SparkSession, stored: str) -> DataFrame:
    """Comments that break a rule, with the ``reason``; among them replies whose target has not arrived."""
    checked = _checked(spark, stored)
    waiting = (checked.where(F.col("reason").isNull() & F.col("reply_to_id").isNotNull())
               .join(checked.select(F.col("comment_id").alias("reply_to_id")), "reply_to_id", "left_anti")
               .withColumn("reason", F.lit(UNRESOLVED_REPLY)))
    return checked.where(F.col("reason").isNotNull()).unionByName(waiting)


def comments_stream_load_job(spark: SparkSession, folder: str) -> DataFrame:
    run = run_location(spark, "comments_stream")
    load_comments(spark, f"{folder}/comments.parquet", read_table(spark, folder, "members"),
                  read_table(spark, folder, "posts"), f"{run}/comments", f"{run}/checkpoint")
    return loaded_comments(spark, f"{run}/comments")
