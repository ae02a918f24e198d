"""Reports that compare, audit and export whole tables, against their DuckDB statements and
against small tables made up for the tests."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.text import LATIN_1, WINDOWS_1252, lost_characters, narrow_text
from sparkfold.operators.join_audit import Join, audit_joins
from sparkfold.operators.neighbours import SearchSpec, search_effort
from sparkfold.plans import (blog, blog_sql, classify, classify_sql, pricing, pricing_sql, sales_audit,
                             sales_audit_sql)
from sparkfold.sources.tables import read_table
from tests.oracle import assert_same_rows
from tests.test_pricing_cases import tables

REPORTS = [
    (pricing.price_report_reconciliation_job, pricing_sql.PRICE_REPORT_RECONCILIATION_SQL),
    (sales_audit.warehouse_join_audit_job, sales_audit_sql.WAREHOUSE_JOIN_AUDIT_SQL),
    (blog.narrow_text_export_job, blog_sql.NARROW_TEXT_EXPORT_SQL),
    (classify.flower_label_review_job, classify_sql.FLOWER_LABEL_REVIEW_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_reports_equal_their_statements(spark, sf001, odd_dir, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_reconciled_values_give_the_warehouse_averages(spark, sf001):
    t = pricing.SalesTables.read(spark, sf001)
    sides = pricing.price_report_reconciliation(t).where("presence <> 'orders'")
    averages = {(r.category_name, r.year): r.a for r in sides.groupBy("category_name", "year").agg(
        F.expr("try_divide(sum(warehouse_value), sum(quantity))").alias("a")).collect()}
    want = {(r.category_name, r.year): r.avg_price for r in pricing.warehouse_averages(t).collect()}
    assert averages.keys() == want.keys() and len(want) > 5
    assert all(averages[key] == pytest.approx(want[key]) for key in want)


def test_the_highest_rate_id_of_a_day_counts(spark, tables):
    second = tables.currency_rates.where("currency_rate_id = 100").withColumns(
        {"currency_rate_id": F.lit(900).cast("long"), "average_rate": F.lit(4.0)})
    older = second.withColumns({"currency_rate_id": F.lit(1).cast("long"), "average_rate": F.lit(9.0)})
    twice = pricing.SalesTables(**{**tables.__dict__, "currency_rates": tables.currency_rates.union(second).union(older)})
    averages = {(r.category_name, r.year): r.avg_price for r in pricing.warehouse_averages(twice).collect()}
    assert averages["A", 2010] == pytest.approx(55.0) and averages["A", 2011] == pytest.approx(120.0)
    assert pricing.warehouse_lines(twice, pricing.warehouse_sales_facts(twice)).count() == 4


def test_drivers_survive_a_year_without_quantity(tables):
    empty = tables.order_lines.withColumn("order_qty", F.when(F.col("order_id") == 3, 0).otherwise(F.col("order_qty")))
    t = pricing.SalesTables(**{**tables.__dict__, "order_lines": empty})
    assert pricing.price_rise_drivers(t).count() == pricing.price_rise_orders(t).count() == 0


def test_any_list_of_joins_is_audited(spark):
    start = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (None, 5), (3, None)], "a int, b int")
    first = spark.createDataFrame([(1, 7), (1, 8), (1, 8), (3, 9), (None, 1)], "a int, c int")
    second = spark.createDataFrame([(5, 8), (5, 8), (6, 7)], "b int, c int")
    got = audit_joins("start", start, [Join("first", first, {"a": "a"}),
                                       Join("second", second, {"b": "b", "c": "c"})])
    assert [tuple(row) for row in got.collect()] == [
        (1, "start", 5, 0, 0), (2, "first", 7, 2, 4), (3, "second", 5, 4, 2)]
    assert [row.n for row in audit_joins("start", start.limit(0), [Join("first", first, {"a": "a"})]).collect()] == [0, 0]


def test_character_sets(spark):
    text = spark.createDataFrame([("a€ž\x80ł😀é",)], "t string")
    assert text.select(narrow_text("t", WINDOWS_1252)).first()[0] == "a€ž???é"
    assert text.select(narrow_text("t", LATIN_1)).first()[0] == "a??\x80??é"


@pytest.mark.parametrize("characters", [LATIN_1, WINDOWS_1252, WINDOWS_1252[::-1]])
def test_each_code_point_is_kept_or_lost(spark, characters):
    # Every code point of the first three planes but surrogates, which no text holds.
    every = "".join(chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xE000)
    stored = {chr(code) for first, last in characters for code in range(first, last + 1)}
    texts = spark.createDataFrame([(every,), ("",), (None,)], "t string").coalesce(1)
    rows = texts.select(narrow_text("t", characters), lost_characters("t", characters)).collect()
    assert rows[0][0] == "".join(one if one in stored else "?" for one in every)
    assert rows[0][1] == [one for one in every if one not in stored]
    assert [tuple(row) for row in rows[1:]] == [("", []), (None, None)]


def test_frequent_characters_are_tested_before_the_others(spark):
    plan = spark.createDataFrame([("a",)], "t string").select(
        narrow_text("t", WINDOWS_1252))._jdf.queryExecution().analyzed().toString()
    assert r"[^\x{0}-\x{7F}]&&[^\x{A0}-\x{FF}" in plan


def test_prediction_function_in_sql(spark, sf0001):
    samples = read_table(spark, sf0001, "flower_samples")
    classify.register_prediction_function(samples, "guess")
    known = {r.sample_id: (r.prediction, r.votes) for r in classify.knn_batch(samples).collect()}
    one = next(iter(known))
    assert [tuple(r) for r in spark.sql(f"SELECT * FROM guess({one})").collect()] == [known[one]]
    assert spark.sql("SELECT * FROM guess(-1)").count() == spark.sql("SELECT * FROM guess(NULL)").count() == 0


def test_effort_equals_a_recount(spark):
    spec = SearchSpec(("x", "y"), k=2)
    points = [(i, "l", float(x), float(y)) for i, (x, y) in enumerate(itertools.product(range(8), range(8)))]
    train = spark.createDataFrame([*points, (99, "l", 500.0, 3.0)], "train_id long, label string, x double, y double")
    probes = spark.createDataFrame([(1, 2.5, 2.5), (2, 2.5, 2.5), (3, 90.0, 1.0), (4, None, 1.0)],
                                   "probe_id long, x double, y double")
    effort = {r.probe_id: (r.rounds, r.candidates) for r in search_effort(train, probes, spec).collect()}
    assert effort.keys() == {1, 2, 3} and effort[1] == effort[2] and effort[3][0] <= 3
    assert 2 <= effort[1][1] < 65 and effort[3][1] >= 2
    assert search_effort(train.limit(0), probes, spec).agg(F.sum("candidates")).first()[0] == 0
