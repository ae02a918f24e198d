"""Category price trends over the sales tables.

Two layouts answer one question -- which product categories saw their quantity-weighted,
discount- and currency-adjusted average unit price rise by more than a threshold over
the previous year:

* the **order layout** enriches each order line through its header, product, subcategory,
  customer, customer territory and an optional currency rate (missing rate = already in
  the base currency);
* the **warehouse layout** stacks the internet and reseller sales facts, takes the sale's
  own territory and a daily rate per currency (lines without a rate are dropped), and
  groups categories by name.

Plan shape (both layouts): the small dimension tables are filtered first (territories by
country, products joined to subcategories) and are broadcast by Spark's size check; order
headers are reduced to their latest revision and semi-joined to the kept customers; the
large shuffles are order lines by ``line_id`` (re-sent copies are dropped, evenly spread
even when one order is huge) and, when the headers are too large to broadcast, by
``order_id`` for the header join, where adaptive execution splits a skewed order. The category-year
aggregate combines map-side, so everything after it is tiny.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.expressions import (
    adjusted_price,
    ci_in,
    ci_key,
    date_key,
    relative_change,
    weighted_mean,
    year_of,
)
from sparkfold.operators.relational import densify_grid, pivot_columns
from sparkfold.session import cut_lineage, cut_lineage_observed
from sparkfold.sources.tables import latest_per_key, read_table, write_table

# Country filters of the standard reports: ISO codes on the order layout, country names
# on the warehouse layout.
ORDER_COUNTRY_CODES = ("US", "CA")
WAREHOUSE_COUNTRY_NAMES = ("United States", "Canada")
RISE_THRESHOLD = 0.2
PIVOT_YEARS = (2019, 2020, 2021)
BASE_CURRENCY = "USD"

SALES_TABLES = ("order_lines", "order_headers", "products", "product_subcategories",
                "customer_accounts", "territories", "currency_rates")


@dataclass(frozen=True)
class SalesTables:
    order_lines: DataFrame
    order_headers: DataFrame
    products: DataFrame
    product_subcategories: DataFrame
    customer_accounts: DataFrame
    territories: DataFrame
    currency_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SalesTables":
        return cls(*(read_table(spark, folder, name) for name in SALES_TABLES))


# ---------------------------------------------------------------------------------------
# Shared cleaning steps


def current_headers(headers: DataFrame) -> DataFrame:
    """One header per order: the row of highest revision."""
    return latest_per_key(headers.where(F.col("order_id").isNotNull()), ["order_id"],
                          [F.col("revision").desc_nulls_last()])


def with_categories(lines: DataFrame, products: DataFrame,
                    subcategories: DataFrame) -> DataFrame:
    """Add ``category_id`` and ``category_name`` to rows keyed by ``product_id``; rows whose
    product has no subcategory drop.

    The lines meet each dimension on its own, products first, so Spark's size check sees
    two plain table scans and broadcasts each when it is small. Joining the dimensions to
    each other first would give a join whose estimated size is the product of both,
    which makes Spark shuffle the lines by product instead.
    """
    return (lines.join(products.select("product_id", "subcategory_id"), "product_id")
            .join(subcategories.select("subcategory_id", "category_id", "category_name"),
                  "subcategory_id")
            .drop("subcategory_id"))


LINE_COLUMNS = ("line_id", "order_id", "product_id", "order_qty", "unit_price",
                "unit_price_discount")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id (re-sent copies are identical).

    The de-duplication is keyed by line_id alone, so an order holding a large share of
    the lines is still spread over every task; keeping only fixed-width columns keeps it
    a hash aggregate.
    """
    return lines.select(*LINE_COLUMNS).dropDuplicates(["line_id"])


# ---------------------------------------------------------------------------------------
# Order layout


def priced_orders(t: SalesTables,
                  countries: Sequence[str] = ORDER_COUNTRY_CODES) -> DataFrame:
    """Orders of customers whose territory code is in ``countries``, by their highest revision:
    (order_id, order_year, currency_rate)."""
    kept_territories = (t.territories.where(ci_in("country_region_code", countries))
                        .select("territory_id"))
    kept_customers = t.customer_accounts.select("customer_id", "territory_id").join(
        kept_territories, "territory_id", "left_semi")
    rates = (t.currency_rates.select("currency_rate_id", "average_rate")
             .dropDuplicates(["currency_rate_id"]))
    return (current_headers(t.order_headers)
            .select("order_id", "customer_id", "order_date", "currency_rate_id")
            .join(kept_customers, "customer_id", "left_semi")
            .join(rates, "currency_rate_id", "left")
            .select("order_id", year_of("order_date").alias("order_year"),
                    F.col("average_rate").alias("currency_rate")))


def price_lines(lines: DataFrame, orders: DataFrame, t: SalesTables) -> DataFrame:
    """Distinct ``lines`` of :func:`priced_orders` with their category and adjusted price.

    Columns: line_id, product_id, order_qty, unit_price, unit_price_discount, unit_price_adjusted,
    order_year, category_id, category_name, currency_rate. The lines may be a stream.
    """
    joined = with_categories(lines.join(orders, "order_id"), t.products, t.product_subcategories)
    return joined.select(
        "line_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
        adjusted_price("unit_price", "unit_price_discount",
                       F.coalesce(F.col("currency_rate"), F.lit(1.0)))
        .alias("unit_price_adjusted"),
        "order_year", "category_id", "category_name", "currency_rate")


def enriched_lines(t: SalesTables,
                   countries: Sequence[str] = ORDER_COUNTRY_CODES) -> DataFrame:
    """All order lines of customers in ``countries``, as :func:`price_lines` returns them."""
    return price_lines(distinct_lines(t.order_lines), priced_orders(t, countries), t)


def order_line_perimeter(t: SalesTables,
                         countries: Sequence[str] = ORDER_COUNTRY_CODES) -> DataFrame:
    """The lines of :func:`enriched_lines` without their product, as the reports use them."""
    return enriched_lines(t, countries).drop("product_id")


def category_year_averages(perimeter: DataFrame,
                           keys: Sequence[str] = ("category_id", "category_name")) -> DataFrame:
    """Quantity-weighted average adjusted price and total quantity per category-year."""
    return (perimeter.groupBy(*keys, F.col("order_year").alias("year"))
            .agg(weighted_mean("unit_price_adjusted", "order_qty").alias("avg_price"),
                 F.sum("order_qty").cast("bigint").alias("quantity")))


def price_changes(averages: DataFrame, keys: Sequence[str], calendar: bool = False,
                  series: Sequence[str] | None = None) -> DataFrame:
    """Add the previous year's average and the relative change to yearly averages.

    By default the previous value is that of the latest earlier year that has a group
    (years without sales are skipped). With ``calendar=True`` it is the average of
    ``year - 1`` exactly, null when that year has no group. ``series`` names the columns
    that identify one yearly series (default: ``keys``).
    """
    window = Window.partitionBy(*(series or keys)).orderBy("year")
    previous = F.lag("avg_price").over(window)
    if calendar:
        previous = F.when(F.lag("year").over(window) == F.col("year") - 1, previous)
    return (averages.select(*keys, "year", "avg_price")
            .withColumn("previous_avg_price", previous)
            .withColumn("change", relative_change("avg_price", "previous_avg_price")))


def rises_above(changes: DataFrame, threshold: float = RISE_THRESHOLD) -> DataFrame:
    """Rows whose change is strictly above ``threshold``; a null change never passes."""
    return changes.where(F.col("change") > F.lit(float(threshold)))


def price_rise_orders(t: SalesTables, countries: Sequence[str] = ORDER_COUNTRY_CODES,
                      threshold: float = RISE_THRESHOLD, calendar: bool = False) -> DataFrame:
    """Category-years whose average price rose more than ``threshold`` (order layout)."""
    averages = category_year_averages(order_line_perimeter(t, countries))
    changes = price_changes(averages, ["category_id", "category_name"], calendar,
                            series=["category_id"])
    return rises_above(changes, threshold)


def price_rise_drivers(t: SalesTables, countries: Sequence[str] = ORDER_COUNTRY_CODES,
                       threshold: float = RISE_THRESHOLD) -> DataFrame:
    """How much each product moved the average price of a category that rose.

    One row per product sold in either of the two years compared. ``part`` is the product's
    adjusted revenue over the quantity of its whole category in ``year``, ``previous_part``
    the same in ``previous_year``; both are 0 without sales. The parts of a category-year add
    up to its average price, the contributions to its rise.

    The lines are summed once per product and year; everything after works on those sums.
    """
    sold = cut_lineage(
        enriched_lines(t, countries).groupBy("category_id", "product_id", "order_year").agg(
            F.sum(F.col("unit_price_adjusted") * F.col("order_qty")).alias("value"),
            F.sum("order_qty").alias("quantity")))
    years = Window.partitionBy("category_id").orderBy("order_year")
    totals = (sold.groupBy("category_id", "order_year")
              .agg(F.try_divide(F.sum("value"), F.sum("quantity")).alias("avg_price"),
                   F.sum("quantity").alias("total"))
              .withColumn("previous_year", F.lag("order_year").over(years))
              .withColumn("previous_total", F.lag("total").over(years))
              .withColumn("change", relative_change("avg_price", F.lag("avg_price").over(years))))
    compared = rises_above(totals, threshold).select(
        "category_id", F.col("order_year").alias("year"), "previous_year", F.inline(F.array(
            F.struct("order_year", "total", F.lit(True).alias("now")),
            F.struct(F.col("previous_year").alias("order_year"),
                     F.col("previous_total").alias("total"), F.lit(False).alias("now")))))

    def part(now: Column) -> Column:
        return F.coalesce(F.sum(F.when(now, F.try_divide("value", "total"))), F.lit(0.0))

    return (sold.join(compared, ["category_id", "order_year"])
            .groupBy("category_id", "year", "previous_year", "product_id")
            .agg(part(F.col("now")).alias("part"), part(~F.col("now")).alias("previous_part"))
            .withColumn("contribution", F.col("part") - F.col("previous_part")))


def category_price_changes(t: SalesTables,
                           countries: Sequence[str] = ORDER_COUNTRY_CODES) -> DataFrame:
    """Every category-year with its previous average and change, before any threshold."""
    averages = category_year_averages(order_line_perimeter(t, countries))
    return price_changes(averages, ["category_id", "category_name"], series=["category_id"])


def category_revenue_shares(perimeter: DataFrame) -> DataFrame:
    """Adjusted revenue per category-year and its share of that year's revenue.

    revenue = sum(unit_price_adjusted * order_qty) over the category's lines of the year;
    share = revenue / the year's revenue over all categories (null when that is zero, and
    for lines without a year).
    Both aggregates combine map-side; the per-year totals are a few rows joined back.
    Columns: category_id, category_name, year, revenue, year_revenue, share.
    """
    revenue = (perimeter.groupBy("category_id", "category_name",
                                 F.col("order_year").alias("year"))
               .agg(F.sum(F.col("unit_price_adjusted") * F.col("order_qty")).alias("revenue")))
    totals = revenue.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.sum("revenue").alias("year_revenue"))
    return revenue.join(totals, "year", "left").select(
        "category_id", "category_name", "year", "revenue", "year_revenue",
        F.when(F.col("year_revenue") != 0, F.col("revenue") / F.col("year_revenue"))
        .alias("share"))


def category_share_of_revenue(t: SalesTables,
                              countries: Sequence[str] = ORDER_COUNTRY_CODES) -> DataFrame:
    """Each category's share of adjusted revenue per year (order layout), the volume
    view that goes with the average-price rises."""
    return category_revenue_shares(order_line_perimeter(t, countries))


# ---------------------------------------------------------------------------------------
# Warehouse layout


def named_territories(t: SalesTables, country_names: Sequence[str] | None) -> DataFrame:
    """Ids and country keys of the territories of ``country_names`` (None: all)."""
    territories = t.territories.select("territory_id", ci_key("country_name").alias("country"))
    if country_names is None:
        return territories
    return territories.where(F.col("country").isin(
        sorted({c.lower().rstrip(" ") for c in country_names})))


def warehouse_sales_facts(t: SalesTables,
                          country_names: Sequence[str] | None = None) -> DataFrame:
    """Sales facts on the warehouse's shared columns, one row per distinct line.

    With ``country_names`` only sales in their territories are kept; the headers are cut
    down to them before the lines are joined.

    ``channel`` is 'internet' for online orders and 'reseller' otherwise; the date key is
    ``yyyymmdd`` of the order date. The two channels are disjoint.
    """
    headers = current_headers(t.order_headers).select(
        "order_id", "online_order", "order_date", "currency_code", "territory_id")
    if country_names is not None:
        headers = headers.join(named_territories(t, country_names), "territory_id", "left_semi")
    joined = distinct_lines(t.order_lines).join(headers, "order_id")
    return joined.select(
        "line_id",
        F.when(F.col("online_order"), F.lit("internet")).otherwise(F.lit("reseller"))
        .alias("channel"),
        "product_id", date_key("order_date").alias("order_date_key"), "currency_code",
        "territory_id", "order_qty", "unit_price", "unit_price_discount")


def daily_rates(rates: DataFrame) -> DataFrame:
    """Rate fact keyed by ``(currency_code, date_key)``; of several rates for one day, that of
    the highest ``currency_rate_id`` counts."""
    daily = rates.where(F.col("to_currency_code") != BASE_CURRENCY).select(
        F.col("to_currency_code").alias("currency_code"), date_key("rate_date").alias("order_date_key"),
        "average_rate", "currency_rate_id", F.lit(True).alias("_has_rate"))
    return (latest_per_key(daily, ["currency_code", "order_date_key"], [F.desc("currency_rate_id")])
            .drop("currency_rate_id"))


def warehouse_lines(t: SalesTables, facts: DataFrame,
                    country_names: Sequence[str] | None = WAREHOUSE_COUNTRY_NAMES) -> DataFrame:
    """Facts priced in the base currency with their category name, year and country.

    Lines of a foreign currency without a rate on their day are dropped; the base
    currency has rate 1. ``country_names=None`` keeps every territory.
    """
    is_base = F.col("currency_code") == BASE_CURRENCY
    priced = (facts.select("line_id", "product_id", "order_date_key", "currency_code", "territory_id",
                           "order_qty", "unit_price", "unit_price_discount")
              .join(named_territories(t, country_names), "territory_id")
              .join(daily_rates(t.currency_rates), ["currency_code", "order_date_key"], "left")
              .where(is_base | F.col("_has_rate")))
    return (with_categories(priced, t.products, t.product_subcategories)
            .select("line_id", "country", "category_name",
                    (F.col("order_date_key") / 10000).cast("int").alias("order_year"),
                    "order_qty",
                    adjusted_price("unit_price", "unit_price_discount",
                                   F.when(is_base, F.lit(1.0)).otherwise(F.col("average_rate")))
                    .alias("unit_price_adjusted")))


def warehouse_averages(t: SalesTables,
                       country_names: Sequence[str] | None = WAREHOUSE_COUNTRY_NAMES,
                       by_country: bool = False) -> DataFrame:
    """Yearly weighted average price per category name (and country if ``by_country``)."""
    keys = ["country", "category_name"] if by_country else ["category_name"]
    lines = warehouse_lines(t, warehouse_sales_facts(t, country_names), country_names)
    return category_year_averages(lines, keys).drop("quantity")


def price_rise_warehouse(t: SalesTables,
                         country_names: Sequence[str] = WAREHOUSE_COUNTRY_NAMES,
                         threshold: float = RISE_THRESHOLD) -> DataFrame:
    """Category names whose yearly average rose more than ``threshold`` (warehouse layout)."""
    changes = price_changes(warehouse_averages(t, country_names), ["category_name"])
    return rises_above(changes, threshold)


def price_rise_all_territories(t: SalesTables,
                               threshold: float = RISE_THRESHOLD) -> DataFrame:
    """Price rises per country (lower-cased, trailing spaces removed) in one job."""
    averages = warehouse_averages(t, None, by_country=True)
    return rises_above(price_changes(averages, ["country", "category_name"]), threshold)


def unknown_territories(territories: DataFrame, requested: DataFrame,
                        column: str = "requested_name") -> DataFrame:
    """Requested country names that match no territory, ignoring case and trailing spaces.

    ``requested`` is a one-column frame of names; nulls are ignored and repeats give one row.
    """
    known = territories.select(ci_key("country_name").alias("_key")).distinct()
    names = requested.where(F.col(column).isNotNull()).distinct()
    return (names.withColumn("_key", ci_key(column))
            .join(known, "_key", "left_anti").select(column))


def requested_names(spark: SparkSession, names: Sequence[str],
                    column: str = "requested_name") -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


@dataclass(frozen=True)
class TerritoryReport:
    """A single-territory report: its rows, already computed, and how many there are."""
    rows: DataFrame
    row_count: int


def price_rise_territory(t: SalesTables, country_name: str,
                         threshold: float = RISE_THRESHOLD) -> TerritoryReport:
    """Warehouse price rises for exactly one country; unknown countries raise first."""
    spark = t.territories.sparkSession
    unknown = unknown_territories(t.territories, requested_names(spark, [country_name]))
    if unknown.limit(1).count() > 0:
        raise ValueError(f"unknown territory country: {country_name!r}")
    rows, seen = cut_lineage_observed(price_rise_warehouse(t, [country_name], threshold),
                                      rows=F.count(F.lit(1)))
    return TerritoryReport(rows, seen["rows"])


def row_count(rows: DataFrame) -> DataFrame:
    """One row ``n`` with the number of rows of ``rows`` (0 when empty)."""
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def category_year_grid(t: SalesTables,
                       country_names: Sequence[str] = WAREHOUSE_COUNTRY_NAMES) -> DataFrame:
    """Every observed category name by every observed year, null where nothing sold.

    The yearly averages are written once to the shared stage folder, so discovering the
    observed years and filling the grid both read that small table instead of recomputing
    the sales pipeline.
    """
    averages = cut_lineage(warehouse_averages(t, country_names))
    return densify_grid(averages, "category_name", "year", "avg_price")


def category_year_pivot(grid: DataFrame, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """One row per category name with ``average_<year>`` columns for the listed years."""
    return pivot_columns(grid, "category_name", "year", "avg_price", years, "average_")


def price_report_reconciliation(t: SalesTables, codes: Sequence[str] = ORDER_COUNTRY_CODES,
                                country_names: Sequence[str] = WAREHOUSE_COUNTRY_NAMES) -> DataFrame:
    """Which sales the order and the warehouse report count, and what each values them at.

    One row per category name, year and presence: 'both', or the only report that keeps the lines
    ('orders' or 'warehouse'). ``lines`` and ``quantity`` count the sales, ``orders_value`` and
    ``warehouse_value`` add up adjusted price times quantity by each report's own rate rule; the
    value of a report that does not keep the lines is null. Warehouse values over the quantity of
    'both' and 'warehouse' give the averages of the warehouse report.

    Both reports' lines carry what the result needs, so they meet in one grouping by line instead
    of a join, and everything after it is summed before it is shuffled again.
    """
    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.select("line_id", "category_name", "order_year", "order_qty", F.lit(name).alias("side"),
                            (F.col("unit_price_adjusted") * F.col("order_qty")).alias("value"))

    def kept(name: str) -> Column:
        return F.bool_or(F.col("side") == name)

    def value(name: str) -> Column:
        return F.sum(F.when(F.col("side") == name, F.col("value")))

    warehouse = warehouse_lines(t, warehouse_sales_facts(t, country_names), country_names)
    lines = (side(enriched_lines(t, codes), "orders").union(side(warehouse, "warehouse"))
             .groupBy("line_id", "category_name", "order_year")
             .agg(F.max("order_qty").alias("order_qty"), value("orders").alias("orders"),
                  value("warehouse").alias("warehouse"),
                  F.when(kept("orders") & kept("warehouse"), "both").when(kept("orders"), "orders")
                  .otherwise("warehouse").alias("presence")))

    def total(name: str) -> Column:
        return F.when(F.col("presence").isin("both", name), F.coalesce(F.sum(name), F.lit(0.0)))

    return (lines.groupBy("category_name", F.col("order_year").alias("year"), "presence")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("order_qty").cast("bigint").alias("quantity"),
                 total("orders").alias("orders_value"), total("warehouse").alias("warehouse_value")))


# ---------------------------------------------------------------------------------------
# Join audit


def _match_counts(table: DataFrame, key: str, carried: Sequence[str], step: int) -> DataFrame:
    """Rows of ``table`` per non-null ``key`` and the ``carried`` columns later joins use:
    (key, *carried, _w<step>, _f<step>).

    ``_f<step>`` marks one group per key (the first by the carried columns), so a row that
    the groups of one key fan out can be counted once for the steps before this one. The
    counts combine map-side before the shuffle, so a key held by many rows is no burden.
    """
    groups = (table.where(F.col(key).isNotNull()).groupBy(key, *carried)
              .agg(F.count(F.lit(1)).alias(f"_w{step}")))
    if not carried:
        return groups.withColumn(f"_f{step}", F.lit(True))
    first = F.row_number().over(Window.partitionBy(key).orderBy(*carried)) == 1
    return groups.withColumn(f"_f{step}", first)


JOIN_AUDIT_STEPS = ("order_lines", "order_headers", "products", "product_subcategories",
                    "customer_accounts", "territories", "currency_rates")


def join_count_audit(t: SalesTables) -> DataFrame:
    """Row count after each join of the order-layout query, on the stored rows as they are.

    The lines are read once. Every table they are joined to is first reduced to its row
    count per join key (keeping only the columns later joins need), and the lines are
    left-joined through the whole chain. A row matched by ``m`` rows of a table would
    become ``m`` rows after an inner join (none when ``m`` is 0), so the rows after step
    ``i`` are the sum of the products of the match counts up to ``i``; the final left
    join keeps an unmatched row once. Where a key's rows differ in a carried column the
    chain holds one row per group, and step ``i`` is counted only on the rows whose later
    steps sit on their key's first group (or matched nothing), so nothing is counted
    twice. All seven counts come out of one aggregate: no prefix of the chain is joined
    twice and the lines are never copied per step.
    """
    chain = (t.order_lines.select("order_id", "product_id")
             .join(_match_counts(t.order_headers, "order_id",
                                 ["customer_id", "currency_rate_id"], 2), "order_id", "left")
             .join(_match_counts(t.products, "product_id", ["subcategory_id"], 3),
                   "product_id", "left")
             .join(_match_counts(t.product_subcategories, "subcategory_id", [], 4),
                   "subcategory_id", "left")
             .join(_match_counts(t.customer_accounts, "customer_id", ["territory_id"], 5),
                   "customer_id", "left")
             .join(_match_counts(t.territories, "territory_id", [], 6),
                   "territory_id", "left")
             .join(_match_counts(t.currency_rates, "currency_rate_id", [], 7),
                   "currency_rate_id", "left"))
    rows_after = [F.lit(1).cast("bigint")]
    for step in range(2, 8):
        matched = F.coalesce(F.col(f"_w{step}"), F.lit(1 if step == 7 else 0))
        rows_after.append(rows_after[-1] * matched)
    totals = []
    for i, rows in enumerate(rows_after, start=1):
        once = F.lit(True)
        for later in range(i + 1, 8):
            once = once & F.coalesce(F.col(f"_f{later}"), F.lit(True))
        totals.append(F.coalesce(F.sum(F.when(once, rows)), F.lit(0)).cast("bigint")
                      .alias(f"n{i}"))
    steps = F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"),
                 F.col(f"n{i}").alias("n"),
                 (F.col(f"n{i}") - F.col(f"n{i - 1}") if i > 1 else F.lit(0).cast("bigint"))
                 .alias("delta"))
        for i, name in enumerate(JOIN_AUDIT_STEPS, start=1)])
    return chain.agg(*totals).select(F.inline(steps)).select(
        F.col("step_no").cast("int"), "step", F.col("n").cast("bigint"),
        F.col("delta").cast("bigint"))


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables


def price_rise_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_rise_orders(SalesTables.read(spark, folder))


def price_rise_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_rise_drivers(SalesTables.read(spark, folder))


def price_rise_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_rise_orders(SalesTables.read(spark, folder), calendar=True)


def category_share_of_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_share_of_revenue(SalesTables.read(spark, folder))


def category_price_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_price_changes(SalesTables.read(spark, folder))


def category_year_averages_job(spark: SparkSession, folder: str,
                               table: str = "category_year_averages") -> DataFrame:
    """Write the yearly category averages as a named table and return it."""
    t = SalesTables.read(spark, folder)
    averages = category_year_averages(order_line_perimeter(t))
    return write_table(averages, table)


def order_line_perimeter_job(spark: SparkSession, folder: str,
                             table: str = "order_line_perimeter") -> DataFrame:
    """Write the enriched order lines as a named table and return it."""
    perimeter = order_line_perimeter(SalesTables.read(spark, folder))
    return write_table(perimeter, table)


def warehouse_sales_facts_job(spark: SparkSession, folder: str,
                              table: str = "warehouse_sales_facts") -> DataFrame:
    """Write the stacked sales facts as a table and return it."""
    facts = warehouse_sales_facts(SalesTables.read(spark, folder))
    return write_table(facts, table)


def price_rise_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_rise_warehouse(SalesTables.read(spark, folder))


def price_rise_territory_job(spark: SparkSession, folder: str,
                             country_name: str = "canada") -> DataFrame:
    """Price rises of one country; the number of rows is logged with them."""
    report = price_rise_territory(SalesTables.read(spark, folder), country_name)
    logging.getLogger(__name__).info("%s: %d rows", country_name, report.row_count)
    return report.rows


def price_rise_row_count_job(spark: SparkSession, folder: str,
                             country_name: str = "canada") -> DataFrame:
    report = price_rise_territory(SalesTables.read(spark, folder), country_name)
    return row_count(report.rows)


def price_report_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_report_reconciliation(SalesTables.read(spark, folder))


def validate_territory_job(spark: SparkSession, folder: str,
                           names: Sequence[str] = ("United States", "caNADa", "Atlantis ",
                                                   "Mexico")) -> DataFrame:
    territories = read_table(spark, folder, "territories")
    return unknown_territories(territories, requested_names(spark, names))


def price_rise_all_territories_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_rise_all_territories(SalesTables.read(spark, folder))


def category_year_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_year_grid(SalesTables.read(spark, folder))


def category_year_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_year_pivot(category_year_grid(SalesTables.read(spark, folder)))


def join_count_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return join_count_audit(SalesTables.read(spark, folder))
