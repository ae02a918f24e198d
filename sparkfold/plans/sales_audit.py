"""Profiles and audits of the sales tables, run before trusting them in the price
reports, and the merge of order header revisions into a current-state orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.expressions import date_key
from sparkfold.operators.join_audit import Join, audit_joins
from sparkfold.operators.quality import key_profile, null_counts, orphan_count
from sparkfold.operators.relational import value_counts
from sparkfold.plans.pricing import BASE_CURRENCY, SalesTables, current_headers, warehouse_sales_facts
from sparkfold.session import cut_lineage
from sparkfold.sources.schemas import schema_of
from sparkfold.sources.tables import (
    latest_per_key,
    read_table,
    union_all,
    write_table,
)


def order_status_counts(headers: DataFrame) -> DataFrame:
    """Stored header rows per status value (null is a group)."""
    return value_counts(headers.select(F.col("status").cast("int")), "status")


def currency_pair_counts(headers: DataFrame, rates: DataFrame) -> DataFrame:
    """Header rows per matched (from, to) currency pair; unmatched rates form the null pair."""
    pairs = (rates.select("currency_rate_id", "from_currency_code", "to_currency_code")
             .dropDuplicates(["currency_rate_id"]))
    matched = headers.select("currency_rate_id").join(pairs, "currency_rate_id", "left")
    return value_counts(matched, ["from_currency_code", "to_currency_code"])


def discount_value_counts(lines: DataFrame) -> DataFrame:
    """Stored order lines per distinct discount value."""
    return value_counts(lines.select(F.col("unit_price_discount").cast("double")),
                        "unit_price_discount")


def missing_rate_days(headers: DataFrame, rates: DataFrame) -> DataFrame:
    """Per foreign currency: days with orders, and those of them without a rate row."""
    order_days = (current_headers(headers)
                  .where(F.col("currency_code") != BASE_CURRENCY)
                  .select("currency_code", F.to_date("order_date").alias("day"))
                  .where(F.col("day").isNotNull())
                  .distinct())
    rate_days = (rates.select(F.col("to_currency_code").alias("currency_code"),
                              F.to_date("rate_date").alias("day"))
                 .distinct().withColumn("_rated", F.lit(True)))
    return (order_days.join(rate_days, ["currency_code", "day"], "left")
            .groupBy("currency_code")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_days"),
                 F.count_if(F.col("_rated").isNull()).cast("bigint").alias("days_without_rate")))


# Reference rules of the sales tables: (child table, column, parent table, parent key).
SALES_REFERENCES = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customer_accounts", "customer_id"),
    ("order_headers", "territory_id", "territories", "territory_id"),
    ("order_headers", "currency_rate_id", "currency_rates", "currency_rate_id"),
    ("customer_accounts", "territory_id", "territories", "territory_id"),
    ("products", "subcategory_id", "product_subcategories", "subcategory_id"),
)


def sales_reference_audit(t: SalesTables) -> DataFrame:
    """Orphan rows per reference rule, zeros included: (rule, violations)."""
    parts = []
    for child, column, parent, key in SALES_REFERENCES:
        rule = f"{child}.{column}->{parent}"
        counts = orphan_count(getattr(t, child), column, getattr(t, parent), key)
        parts.append(counts.select(F.lit(rule).alias("rule"), "violations"))
    return union_all(parts)


# Declared keys of the sales tables: (table, key columns).
SALES_KEYS = (
    ("order_lines", ("line_id",)),
    ("order_lines", ("order_id", "line_number")),
    ("order_headers", ("order_id",)),
    ("order_headers", ("order_id", "revision")),
    ("products", ("product_id",)),
    ("customer_accounts", ("customer_id",)),
    ("currency_rates", ("currency_rate_id",)),
)


def sales_key_audit(t: SalesTables) -> DataFrame:
    """Repeated key values, surplus rows and null keys per declared key."""
    return union_all(key_profile(getattr(t, table), f"{table}({','.join(cols)})", cols)
                     for table, cols in SALES_KEYS)


# Columns the price analysis depends on: (table, column).
SALES_NULL_COLUMNS = (
    ("order_lines", ("unit_price", "unit_price_discount", "order_qty")),
    ("order_headers", ("customer_id", "order_date", "currency_rate_id")),
    ("customer_accounts", ("territory_id",)),
    ("products", ("subcategory_id",)),
    ("currency_rates", ("average_rate",)),
)


def sales_null_audit(t: SalesTables) -> DataFrame:
    """Nulls and total rows per column the price analysis depends on."""
    return union_all(null_counts(getattr(t, table), table, cols, name="nulls", with_total=True)
                     for table, cols in SALES_NULL_COLUMNS)


def sale_territory_mismatch(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose sale territory differs from their customer's (null-safe comparison)."""
    current = current_headers(headers).select(
        "order_id", "customer_id", F.col("territory_id").alias("sale_territory_id"))
    accounts = customers.select("customer_id",
                                F.col("territory_id").alias("customer_territory_id"))
    return (current.join(accounts, "customer_id")
            .where(~F.col("sale_territory_id").eqNullSafe(F.col("customer_territory_id")))
            .select("order_id", "customer_id", "sale_territory_id", "customer_territory_id"))


def category_namesakes(subcategories: DataFrame) -> DataFrame:
    """Category names carried by two or more distinct category ids."""
    pairs = (subcategories.select("category_id", "category_name")
             .where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
             .distinct())
    return (pairs.groupBy("category_name").agg(F.count(F.lit(1)).cast("bigint").alias("ids"))
            .where(F.col("ids") >= 2))


def revision_status_changes(headers: DataFrame) -> DataFrame:
    """Orders whose current (highest) revision carries another status than their first
    (lowest) revision, counted per (first_status, current_status) pair.

    Each order's first and last status come from one grouping by order_id with
    min/max over (revision, status) structs, which combine map-side, so an order with a
    very large number of stored revisions costs one row per partition. Rows without an
    order_id or a revision cannot be placed in an order's history and are left out.
    """
    history = headers.where(F.col("order_id").isNotNull() & F.col("revision").isNotNull())
    ends = history.groupBy("order_id").agg(
        F.min(F.struct("revision", "status")).getField("status").alias("first_status"),
        F.max(F.struct("revision", "status")).getField("status").alias("current_status"))
    changed = ends.where(~F.col("first_status").eqNullSafe(F.col("current_status")))
    return value_counts(changed, ["first_status", "current_status"], "orders")


def merge_latest_revision(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Current-state orders: per order_id the row of highest revision among both inputs.

    Incoming rows are reduced to their latest revision per order and written to the
    shared stage folder once, so every later step reads the same rows and Spark's size
    check sees how small the batch is; only those orders' revisions are looked up in the
    current table (a semi-join on the batch's keys, broadcast when small). An
    incoming row replaces the current one only on a higher revision (a missing revision
    counts lowest, so equal or lower ones are ignored); the rest of the current table is
    copied as it is, so a batch that touches few orders never shuffles the whole table.
    Rows equal in (order_id, revision) are identical, so a rerun or any split of the
    input into batches gives the same table. Rows without an order_id are not loaded.
    """
    columns = current.columns
    latest = cut_lineage(latest_per_key(
        incoming.select(*columns).where(F.col("order_id").isNotNull()), ["order_id"],
        [F.col("revision").desc_nulls_last()]))
    stored = (current.select("order_id", "revision")
              .join(latest.select("order_id"), "order_id", "left_semi")
              .select(F.col("order_id").alias("_stored_order"),
                      F.col("revision").alias("_stored_revision")))
    # An incoming row loses to a stored row of its order at an equal or higher revision.
    # Written as anti-joins, the winners keep the batch's size estimate, so the copy of
    # the current table can broadcast their keys instead of shuffling itself.
    loses = (F.col("order_id") == F.col("_stored_order")) & (
        F.col("revision").isNull()
        | (F.col("_stored_revision").isNotNull()
           & (F.col("revision") <= F.col("_stored_revision"))))
    winners = latest.join(stored, loses, "left_anti")
    kept = current.join(winners.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(winners)


def upsert_order_headers(table: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` header rows into the named table, created by the first merge."""
    spark = incoming.sparkSession
    current = (spark.table(table) if spark.catalog.tableExists(table)
               else spark.createDataFrame([], schema_of("order_headers")))
    return write_table(merge_latest_revision(current, incoming), table)


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables


def order_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_counts(read_table(spark, folder, "order_headers"))


def currency_pair_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return currency_pair_counts(read_table(spark, folder, "order_headers"),
                                read_table(spark, folder, "currency_rates"))


def discount_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return discount_value_counts(read_table(spark, folder, "order_lines"))


def missing_rate_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_rate_days(read_table(spark, folder, "order_headers"),
                             read_table(spark, folder, "currency_rates"))


def sales_reference_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reference_audit(SalesTables.read(spark, folder))


def sales_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_key_audit(SalesTables.read(spark, folder))


def sales_null_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_null_audit(SalesTables.read(spark, folder))


def warehouse_join_audit(t: SalesTables) -> DataFrame:
    """Rows that the joins of the warehouse price reports lose and multiply."""
    sales = warehouse_sales_facts(t)
    days = sales.select(F.lit(BASE_CURRENCY).alias("to_currency_code"), F.col("order_date_key").alias("day")).distinct()
    rates = t.currency_rates.select("to_currency_code", date_key("rate_date").alias("day")).union(days)
    return audit_joins("sales", sales, [
        Join("territories", t.territories, {"territory_id": "territory_id"}),
        Join("products", t.products, {"product_id": "product_id"}),
        Join("product_subcategories", t.product_subcategories, {"subcategory_id": "subcategory_id"}),
        Join("currency_rates", rates, {"to_currency_code": "currency_code", "day": "order_date_key"})])


def warehouse_join_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_join_audit(SalesTables.read(spark, folder))


def sale_territory_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return sale_territory_mismatch(read_table(spark, folder, "order_headers"),
                                   read_table(spark, folder, "customer_accounts"))


def category_namesakes_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_namesakes(read_table(spark, folder, "product_subcategories"))


def order_revision_status_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return revision_status_changes(read_table(spark, folder, "order_headers"))


def order_header_upsert_job(spark: SparkSession, folder: str,
                            table: str = "current_order_headers") -> DataFrame:
    """Merge all stored header rows into a current-state table that starts empty."""
    write_table(spark.createDataFrame([], schema_of("order_headers")), table)
    return upsert_order_headers(table, read_table(spark, folder, "order_headers"))
