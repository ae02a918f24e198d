"""Streaming loaders: final state against DuckDB, and restarts from the checkpoint with
files arriving in several steps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkfold.plans import pricing as P
from sparkfold.sources.tables import read_table
from sparkfold.streaming import comments as SC
from sparkfold.streaming import order_lines as SO
from sparkfold.streaming import streams_sql as Q
from tests.oracle import assert_same_rows

CASES = [
    (SO.order_lines_stream_ingest_job, Q.ORDER_LINES_STREAM_INGEST_SQL),
    (SC.comments_stream_load_job, Q.COMMENTS_STREAM_LOAD_SQL),
    (SO.category_year_average_stream_job, Q.CATEGORY_YEAR_AVERAGE_STREAM_SQL),
    (SO.price_rise_alerts_stream_job, Q.PRICE_RISE_ALERTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def _arrivals(spark, folder, table, target, parts, key):
    """Write ``table`` as ``parts`` files arriving one after another (by key hash)."""
    df = read_table(spark, folder, table)
    bucket = F.abs(F.xxhash64(key)) % parts
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}")
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(src: str, incoming: str):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(incoming, os.path.basename(src) + name))


def test_ingest_restarts_without_loss_or_repeats(spark, sf001, scratch):
    root = os.path.join(scratch, "ingest-restart")
    staged = _arrivals(spark, sf001, "order_lines", os.path.join(root, "staged"), 3, "modified_at")
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    headers = read_table(spark, sf001, "order_headers")
    products = read_table(spark, sf001, "products")
    args = (headers, products, f"{root}/lines", f"{root}/checkpoint")
    for path in staged:
        _publish(path, incoming)
        SO.ingest_order_lines(spark, incoming, *args)
    clean = SO.clean_lines(spark, f"{root}/lines")
    quarantine = SO.quarantined_lines(spark, f"{root}/lines")
    lines = read_table(spark, sf001, "order_lines")
    assert clean.count() == clean.select("line_id").distinct().count()
    assert clean.count() + quarantine.count() == lines.select("line_id").distinct().count()
    assert_same_rows(clean, sf001, Q.ORDER_LINES_STREAM_INGEST_SQL)

    # Forget the last batch's commit, as if the application died after writing both
    # tables: the replay finds the batch stored and writes nothing twice.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    SO.ingest_order_lines(spark, incoming, *args)
    assert os.path.exists(os.path.join(commits, str(last)))
    assert SO.clean_lines(spark, f"{root}/lines").count() == clean.count()
    assert SO.quarantined_lines(spark, f"{root}/lines").count() == quarantine.count()


def test_averages_and_alerts_survive_restarts(spark, sf001, scratch):
    root = os.path.join(scratch, "alerts-restart")
    staged = _arrivals(spark, sf001, "order_lines", os.path.join(root, "staged"), 3, "line_id")
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    tables = P.SalesTables.read(spark, sf001)
    for path in staged:
        _publish(path, incoming)
        SO.maintain_category_tables(spark, incoming, tables, "restarted_averages",
                                    f"{root}/checkpoint", alerts="restarted_alerts")
    assert_same_rows(spark.table("restarted_alerts"), sf001, Q.PRICE_RISE_ALERTS_STREAM_SQL)
    assert_same_rows(spark.table("restarted_averages"), sf001,
                     Q.CATEGORY_YEAR_AVERAGE_STREAM_SQL)

    # Forget the last batch's commit, as if the application died after writing its
    # snapshots: the replayed batch must not add its lines a second time.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    SO.maintain_category_tables(spark, incoming, tables, "restarted_averages",
                                f"{root}/checkpoint", alerts="restarted_alerts")
    assert os.path.exists(os.path.join(commits, str(last)))
    assert_same_rows(spark.table("restarted_averages"), sf001,
                     Q.CATEGORY_YEAR_AVERAGE_STREAM_SQL)
    assert_same_rows(spark.table("restarted_alerts"), sf001, Q.PRICE_RISE_ALERTS_STREAM_SQL)


def test_replies_wait_for_a_later_parent(spark, sf001, scratch):
    root = os.path.join(scratch, "comments-restart")
    staged = _arrivals(spark, sf001, "comments", os.path.join(root, "staged"), 3, "comment_id")
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    stored = f"{root}/comments"
    members = read_table(spark, sf001, "members")
    posts = read_table(spark, sf001, "posts")
    for path in staged:
        _publish(path, incoming)
        SC.load_comments(spark, incoming, members, posts, stored, f"{root}/checkpoint")
    assert_same_rows(SC.loaded_comments(spark, stored), sf001, Q.COMMENTS_STREAM_LOAD_SQL)
    comments = read_table(spark, sf001, "comments")
    assert SC.loaded_comments(spark, stored).count() + SC.quarantined_comments(spark, stored).count() == comments.count()

    # Forget the last batch's commit, as if the application died after writing its
    # output: the restart replays that batch, which must leave every table as it was.
    before = (SC.loaded_comments(spark, stored), SC.quarantined_comments(spark, stored))
    before = tuple(df.toPandas() for df in before)
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    SC.load_comments(spark, incoming, members, posts, stored, f"{root}/checkpoint")
    assert os.path.exists(os.path.join(commits, str(last)))
    assert_same_rows(SC.loaded_comments(spark, stored), sf001, Q.COMMENTS_STREAM_LOAD_SQL)
    assert len(SC.loaded_comments(spark, stored).toPandas()) == len(before[0])
    assert len(SC.quarantined_comments(spark, stored).toPandas()) == len(before[1])
