"""Sales profiles and audits against independent DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfold.plans import sales_audit as A
from sparkfold.plans import sales_audit_sql as Q
from sparkfold.sources.tables import read_table
from tests.oracle import assert_frames_equal, assert_same_rows

CASES = [
    (A.order_status_counts_job, Q.ORDER_STATUS_COUNTS_SQL),
    (A.currency_pair_counts_job, Q.CURRENCY_PAIR_COUNTS_SQL),
    (A.discount_value_counts_job, Q.DISCOUNT_VALUE_COUNTS_SQL),
    (A.missing_rate_days_job, Q.MISSING_RATE_DAYS_SQL),
    (A.sales_reference_audit_job, Q.SALES_REFERENCE_AUDIT_SQL),
    (A.sales_key_audit_job, Q.SALES_KEY_AUDIT_SQL),
    (A.sales_null_audit_job, Q.SALES_NULL_AUDIT_SQL),
    (A.sale_territory_mismatch_job, Q.SALE_TERRITORY_MISMATCH_SQL),
    (A.category_namesakes_job, Q.CATEGORY_NAMESAKES_SQL),
    (A.order_header_upsert_job, Q.ORDER_HEADER_UPSERT_SQL),
    (A.order_revision_status_changes_job, Q.ORDER_REVISION_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_profile_counts_sum_to_table_rows(spark, sf001):
    headers = read_table(spark, sf001, "order_headers")
    total = A.order_status_counts(headers).agg(F.sum("n")).first()[0]
    assert total == headers.count()


def _batches(df, parts):
    bucket = F.abs(F.xxhash64("order_id", "revision")) % 3
    return [df.where(bucket == i) for i in range(parts)]


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    headers = read_table(spark, sf001, "order_headers")
    once = A.upsert_order_headers("upsert_once", headers)
    table = "upsert_batches"
    for batch in reversed(_batches(headers, 3)):
        A.upsert_order_headers(table, batch)
    again = A.upsert_order_headers(table, headers)
    assert_frames_equal(once, again)
    assert once.count() == headers.select("order_id").distinct().count()


def test_status_changes_compare_first_and_current_revision(spark):
    from sparkfold.sources.schemas import schema_of
    fields = schema_of("order_headers").fieldNames()

    def header(order_id, revision, status):
        row = dict.fromkeys(fields)
        row.update(order_id=order_id, revision=revision, status=status)
        return tuple(row[f] for f in fields)

    # Made-up revisions: order 1 goes 1 -> 5 through 3, order 2 returns to its first
    # status, order 3 has a re-sent copy and one revision, order 4 lacks a revision
    # number on its later row, and a row without an order is ignored.
    rows = [header(1, 1, 1), header(1, 2, 3), header(1, 3, 5),
            header(2, 1, 1), header(2, 2, 6), header(2, 3, 1),
            header(3, 1, 2), header(3, 1, 2),
            header(4, 1, 1), header(4, None, 6),
            header(None, 1, 4), header(5, 7, 2), header(5, 2, 6)]
    headers = spark.createDataFrame(rows, schema_of("order_headers"))
    got = sorted(tuple(r) for r in A.revision_status_changes(headers).collect())
    assert got == [(1, 5, 1), (6, 2, 1)]


def _header_rows(spark, rows):
    from sparkfold.sources.schemas import schema_of
    fields = schema_of("order_headers").fieldNames()
    out = []
    for order_id, revision, status in rows:
        row = dict.fromkeys(fields)
        row.update(order_id=order_id, revision=revision, status=status)
        out.append(tuple(row[f] for f in fields))
    return spark.createDataFrame(out, schema_of("order_headers"))


def test_merge_replaces_only_on_a_higher_revision(spark):
    # Made-up revisions. Stored: order 1 at revision 2, order 2 at 3, order 3 without a
    # revision. Incoming: a lower and an equal revision of order 1 (ignored), a higher
    # one of order 2 next to a lower copy, a numbered revision of order 3, a revision-less
    # row of order 2 (ignored), a new order 4 and a row without an order.
    table = "merge_rules"
    A.upsert_order_headers(table, _header_rows(spark, [(1, 2, 10), (2, 3, 20), (3, None, 30)]))
    merged = A.upsert_order_headers(table, _header_rows(spark, [
        (1, 1, 11), (1, 2, 10), (2, 5, 21), (2, 4, 22), (2, None, 23), (3, 1, 31),
        (4, 1, 40), (None, 9, 99)]))
    got = sorted((r.order_id, r.revision, r.status) for r in merged.collect())
    assert got == [(1, 2, 10), (2, 5, 21), (3, 1, 31), (4, 1, 40)]


def test_small_merge_does_not_shuffle_the_stored_table(spark, sf001):
    stored = read_table(spark, sf001, "order_headers")
    batch = _header_rows(spark, [(1, 99, 5), (2, 1, 5), (10 ** 12, 1, 1)])
    plan = A.merge_latest_revision(stored, batch)._jdf.queryExecution().executedPlan() \
        .toString()
    # The batch is staged, so Spark sees its size: the stored table streams past the
    # broadcast batch keys and is written without being repartitioned.
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
