"""Price-trend jobs against independent DuckDB statements, plus the laws that tie the
variants together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfold.plans import pricing as P
from sparkfold.plans import pricing_sql as Q
from tests.oracle import assert_frames_equal, assert_same_rows, assert_subset

CASES = [
    (P.price_rise_orders_job, Q.PRICE_RISE_ORDERS_SQL),
    (P.price_rise_calendar_job, Q.PRICE_RISE_CALENDAR_SQL),
    (P.category_price_changes_job, Q.CATEGORY_PRICE_CHANGES_SQL),
    (P.category_year_averages_job, Q.CATEGORY_YEAR_AVERAGES_SQL),
    (P.order_line_perimeter_job, Q.ORDER_LINE_PERIMETER_SQL),
    (P.warehouse_sales_facts_job, Q.WAREHOUSE_SALES_FACTS_SQL),
    (P.price_rise_warehouse_job, Q.PRICE_RISE_WAREHOUSE_SQL),
    (P.price_rise_territory_job, Q.PRICE_RISE_TERRITORY_CANADA_SQL),
    (P.price_rise_row_count_job, Q.PRICE_RISE_ROW_COUNT_CANADA_SQL),
    (P.price_rise_all_territories_job, Q.PRICE_RISE_ALL_TERRITORIES_SQL),
    (P.category_year_grid_job, Q.CATEGORY_YEAR_GRID_SQL),
    (P.category_year_pivot_job, Q.CATEGORY_YEAR_PIVOT_SQL),
    (P.validate_territory_job, Q.VALIDATE_TERRITORY_SQL),
    (P.join_count_audit_job, Q.JOIN_COUNT_AUDIT_SQL),
    (P.category_share_of_revenue_job, Q.CATEGORY_SHARE_OF_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[6:8], ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_flagship_is_not_empty(spark, sf001):
    assert P.price_rise_orders_job(spark, sf001).count() > 0


def test_calendar_rows_are_order_rows(spark, sf001):
    calendar = P.price_rise_calendar_job(spark, sf001)
    orders = P.price_rise_orders_job(spark, sf001)
    assert_subset(calendar, orders)


def test_threshold_filter_of_changes_gives_rises(spark, sf001):
    changes = P.category_price_changes_job(spark, sf001).where(F.col("change") > 0.2)
    rises = P.price_rise_orders_job(spark, sf001)
    assert_frames_equal(changes, rises)


def test_territory_case_and_trailing_spaces_do_not_matter(spark, sf001):
    a = P.price_rise_territory_job(spark, sf001, "canada")
    b = P.price_rise_territory_job(spark, sf001, "CANADA  ")
    assert_frames_equal(a, b)


def test_unknown_territory_fails_before_computing(spark, sf001):
    with pytest.raises(ValueError):
        P.price_rise_territory_job(spark, sf001, "Atlantis")


def test_territory_report_counts_its_rows(spark, sf001):
    report = P.price_rise_territory(P.SalesTables.read(spark, sf001), "Canada")
    n = report.rows.count()
    assert report.row_count == n


def test_all_territories_slice_equals_single_territory(spark, sf001):
    everything = P.price_rise_all_territories_job(spark, sf001)
    canada = everything.where(F.col("country") == "canada").drop("country")
    single = P.price_rise_territory_job(spark, sf001, "Canada")
    assert_frames_equal(canada, single)


def test_channels_are_disjoint_and_complete(spark, sf001):
    facts = P.warehouse_sales_facts_job(spark, sf001)
    assert facts.select("line_id").distinct().count() == facts.count()
    assert set(r[0] for r in facts.select("channel").distinct().collect()) <= {"internet", "reseller"}


def test_revenue_shares_of_a_year_add_up_to_one(spark, sf001):
    shares = P.category_share_of_revenue_job(spark, sf001)
    sums = shares.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.sum("share").alias("total")).collect()
    assert sums and all(abs(r.total - 1.0) < 1e-9 for r in sums)


def test_revenue_shares_on_odd_rows(spark, odd_dir):
    assert_same_rows(P.category_share_of_revenue_job(spark, odd_dir), odd_dir,
                     Q.CATEGORY_SHARE_OF_REVENUE_SQL)
