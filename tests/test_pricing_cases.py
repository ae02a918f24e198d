"""Small hand-built sales tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.expressions import weighted_mean
from sparkfold.operators.relational import densify_grid
from sparkfold.plans import pricing as P
from sparkfold.sources.schemas import schema_of


def test_weighted_mean_edges(spark):
    df = spark.createDataFrame(
        [("a", 30.0, 18), ("a", 28.0, 9), ("b", 10.0, 1), ("b", None, 3), ("c", 5.0, 0)],
        "g string, v double, w int")
    got = {r.g: r.m for r in df.groupBy("g").agg(weighted_mean("v", "w").alias("m")).collect()}
    assert got["a"] == pytest.approx(29.333333, rel=1e-6)
    assert got["b"] == pytest.approx(2.5)
    assert got["c"] is None


def _day(y, m=3, d=1):
    return dt.datetime(y, m, d)


def _row(schema_name, **values):
    return tuple(values.get(f.name) for f in schema_of(schema_name).fields)


@pytest.fixture()
def tables(spark):
    # Made-up sales: category A sells in 2010, 2011 and 2013; B only in 2012. The first
    # 2010 line has no rate (none that day), the second is priced in EUR at rate 2.
    def df(name, rows):
        return spark.createDataFrame([_row(name, **r) for r in rows], schema_of(name))

    territories = df("territories", [dict(territory_id=1, territory_name="t",
                                          country_region_code="us ",
                                          country_name="United States")])
    customers = df("customer_accounts", [dict(customer_id=1, account_number="a",
                                              customer_type="store", display_name="c",
                                              territory_id=1, created_at=_day(2009))])
    products = df("products", [dict(product_id=1, subcategory_id=10, product_name="p1"),
                               dict(product_id=2, subcategory_id=20, product_name="p2")])
    subcategories = df("product_subcategories", [
        dict(subcategory_id=10, subcategory_name="s", category_id=1, category_name="A"),
        dict(subcategory_id=20, subcategory_name="s", category_id=2, category_name="B")])
    rates = df("currency_rates", [
        dict(currency_rate_id=100 + i, rate_date=day, from_currency_code="USD",
             to_currency_code="EUR", average_rate=rate, end_of_day_rate=rate)
        for i, (day, rate) in enumerate([(_day(2010), 2.0), (_day(2011), 1.0),
                                         (_day(2013), 1.0), (_day(2012), 1.0)])])
    orders = [(1, _day(2010, 2), None), (2, _day(2010), 100), (3, _day(2011), 101),
              (4, _day(2013), 102), (5, _day(2012), 103)]
    headers = df("order_headers", [
        dict(order_id=o, revision=1, order_date=day, status=5, online_order=o % 2 == 0,
             customer_id=1, territory_id=1, currency_code="EUR", currency_rate_id=rate)
        for o, day, rate in orders])
    lines = df("order_lines", [
        dict(line_id=11, order_id=1, line_number=1, product_id=1, order_qty=1,
             unit_price=70.0, unit_price_discount=0.0),
        dict(line_id=21, order_id=2, line_number=1, product_id=1, order_qty=3,
             unit_price=440.0, unit_price_discount=0.5),
        dict(line_id=21, order_id=2, line_number=1, product_id=1, order_qty=3,
             unit_price=440.0, unit_price_discount=0.5),
        dict(line_id=31, order_id=3, line_number=1, product_id=1, order_qty=2,
             unit_price=120.0, unit_price_discount=0.0),
        dict(line_id=41, order_id=4, line_number=1, product_id=1, order_qty=1,
             unit_price=180.0, unit_price_discount=0.0),
        dict(line_id=51, order_id=5, line_number=1, product_id=2, order_qty=1,
             unit_price=50.0, unit_price_discount=0.0)])
    return P.SalesTables(lines, headers, products, subcategories, customers, territories, rates)


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_order_layout_rise_is_strict(tables):
    assert _rows(P.price_rise_orders(tables)) == [(1, "A", 2013, 180.0, 120.0, 0.5)]
    averages = P.category_year_averages(P.order_line_perimeter(tables))
    assert _rows(averages.select("category_name", "year", "avg_price")) == [
        ("A", 2010, 100.0), ("A", 2011, 120.0), ("A", 2013, 180.0), ("B", 2012, 50.0)]


def test_calendar_rule_needs_the_year_before(tables):
    assert P.price_rise_orders(tables, calendar=True).count() == 0


def test_warehouse_drops_lines_without_a_daily_rate(tables):
    averages = P.warehouse_averages(tables)
    assert _rows(averages) == [("A", 2010, 110.0), ("A", 2011, 120.0), ("A", 2013, 180.0),
                               ("B", 2012, 50.0)]


def test_grid_and_pivot(tables):
    grid = P.category_year_grid(tables)
    rows = _rows(grid.select("category_name", "year", F.col("avg_price").isNull()))
    assert len(rows) == 8 and sum(1 for r in rows if r[2]) == 4
    pivot = P.category_year_pivot(grid, (2010, 2011, 2012))
    assert _rows(pivot) == [("A", 110.0, 120.0, None), ("B", None, None, 50.0)]


def test_densify_keeps_missing_years_missing(spark):
    df = spark.createDataFrame([("x", 2019, 1.0), ("y", 2021, 2.0)], "k string, year int, v double")
    got = _rows(densify_grid(df, "k", "year", "v"))
    assert got == [("x", 2019, 1.0), ("x", 2021, None), ("y", 2019, None), ("y", 2021, 2.0)]


def _prefix_join_counts(t: P.SalesTables) -> list[int]:
    """Brute force: join each prefix of the chain with plain joins and count its rows."""
    steps = [
        (t.order_headers.select("order_id", "customer_id", "currency_rate_id"), "order_id",
         "inner"),
        (t.products.select("product_id", "subcategory_id"), "product_id", "inner"),
        (t.product_subcategories.select("subcategory_id"), "subcategory_id", "inner"),
        (t.customer_accounts.select("customer_id", "territory_id"), "customer_id", "inner"),
        (t.territories.select("territory_id"), "territory_id", "inner"),
        (t.currency_rates.select("currency_rate_id"), "currency_rate_id", "left"),
    ]
    current = t.order_lines.select("order_id", "product_id")
    counts = [current.count()]
    for table, key, how in steps:
        current = current.join(table, key, how)
        counts.append(current.count())
    return counts


def test_join_count_audit_counts_fan_out_once(spark):
    # Made-up sales where every table of the chain repeats keys with different values:
    # order 1 has two revisions with different customers (and a copied revision), product
    # 7 sits in two subcategories, customer 2 in two territories, rate 100 is stored three
    # times; order 2 has no header, order 3's header has no customer and product 9 no
    # subcategory.
    def df(name, rows):
        return spark.createDataFrame([_row(name, **r) for r in rows], schema_of(name))

    lines = df("order_lines", [dict(line_id=i, order_id=o, product_id=p)
                               for i, (o, p) in enumerate(
                                   [(1, 7), (1, 8), (1, 9), (2, 7), (3, 8), (4, 7), (4, 7)])])
    headers = df("order_headers", [
        dict(order_id=1, revision=1, customer_id=1, currency_rate_id=100),
        dict(order_id=1, revision=2, customer_id=2, currency_rate_id=None),
        dict(order_id=1, revision=2, customer_id=2, currency_rate_id=None),
        dict(order_id=3, revision=1, customer_id=None, currency_rate_id=100),
        dict(order_id=4, revision=1, customer_id=2, currency_rate_id=101),
        dict(order_id=4, revision=2, customer_id=2, currency_rate_id=100)])
    products = df("products", [dict(product_id=7, subcategory_id=10),
                               dict(product_id=7, subcategory_id=20),
                               dict(product_id=8, subcategory_id=10),
                               dict(product_id=9, subcategory_id=None)])
    subcategories = df("product_subcategories", [dict(subcategory_id=10, category_id=1),
                                                 dict(subcategory_id=20, category_id=1)])
    customers = df("customer_accounts", [dict(customer_id=1, territory_id=5),
                                         dict(customer_id=2, territory_id=5),
                                         dict(customer_id=2, territory_id=6)])
    territories = df("territories", [dict(territory_id=5), dict(territory_id=6)])
    rates = df("currency_rates", [dict(currency_rate_id=100), dict(currency_rate_id=100),
                                  dict(currency_rate_id=100)])
    t = P.SalesTables(lines, headers, products, subcategories, customers, territories, rates)

    got = P.join_count_audit(t).orderBy("step_no").collect()
    want = _prefix_join_counts(t)
    assert [r.n for r in got] == want
    assert [r.delta for r in got] == [0] + [b - a for a, b in zip(want, want[1:])]
    assert [r.step for r in got] == list(P.JOIN_AUDIT_STEPS)
    assert want[1] > want[0] and want[-1] > want[-2]


def test_contributions_of_products_add_up_to_the_rise(tables):
    rises = {(r.category_id, r.year): r for r in P.price_rise_orders(tables, ["US"], -1.0).collect()}
    drivers = P.price_rise_drivers(tables, ["US"], -1.0).collect()
    assert rises and {(r.category_id, r.year) for r in drivers} == set(rises)
    for key, rise in rises.items():
        own = [r for r in drivers if (r.category_id, r.year) == key]
        assert sum(r.part for r in own) == pytest.approx(rise.avg_price)
        assert sum(r.previous_part for r in own) == pytest.approx(rise.previous_avg_price)
        assert len({r.product_id for r in own}) == len(own)
