"""Declared schemas of the raw tables.

Reads and streams use these fixed schemas instead of inference, so a file with a drifted
schema fails loudly rather than changing a job's output types. Timestamps carry no time
zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_B, _TS = T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _struct(
        ("line_id", _L), ("order_id", _L), ("line_number", _I), ("product_id", _L),
        ("order_qty", _I), ("unit_price", _D), ("unit_price_discount", _D),
        ("carrier_tracking_number", _S), ("modified_at", _TS)),
    "order_headers": _struct(
        ("order_id", _L), ("revision", _I), ("order_number", _S), ("order_date", _TS),
        ("due_date", _TS), ("ship_date", _TS), ("status", _I), ("online_order", _B),
        ("customer_id", _L), ("territory_id", _I), ("currency_code", _S),
        ("currency_rate_id", _L), ("purchase_order_number", _S), ("comment", _S),
        ("modified_at", _TS)),
    "customer_accounts": _struct(
        ("customer_id", _L), ("account_number", _S), ("customer_type", _S),
        ("display_name", _S), ("territory_id", _I), ("email", _S), ("created_at", _TS)),
    "products": _struct(
        ("product_id", _L), ("product_number", _S), ("product_name", _S),
        ("subcategory_id", _I), ("color", _S), ("list_price", _D), ("standard_cost", _D),
        ("sell_start_date", _TS), ("sell_end_date", _TS)),
    "product_subcategories": _struct(
        ("subcategory_id", _I), ("subcategory_name", _S), ("category_id", _I),
        ("category_name", _S), ("modified_at", _TS)),
    "territories": _struct(
        ("territory_id", _I), ("territory_name", _S), ("country_region_code", _S),
        ("country_name", _S), ("territory_group", _S)),
    "currency_rates": _struct(
        ("currency_rate_id", _L), ("rate_date", _TS), ("from_currency_code", _S),
        ("to_currency_code", _S), ("average_rate", _D), ("end_of_day_rate", _D),
        ("modified_at", _TS)),
    "flower_samples": _struct(
        ("sample_id", _L), ("split", _S), ("sepal_length", _D), ("sepal_width", _D),
        ("petal_length", _D), ("petal_width", _D), ("species", _S), ("recorded_at", _TS)),
    "members": _struct(
        ("member_id", _L), ("username", _S), ("email", _S), ("registered_at", _TS)),
    "posts": _struct(
        ("post_id", _L), ("title", _S), ("body", _S), ("published_at", _TS),
        ("published_flag", _S), ("member_id", _L)),
    "follows": _struct(
        ("follow_id", _L), ("followed_at", _TS), ("follower_id", _L), ("following_id", _L)),
    "comments": _struct(
        ("comment_id", _L), ("body", _S), ("commented_at", _TS), ("member_id", _L),
        ("post_id", _L), ("reply_to_id", _L)),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError as exc:
        raise KeyError(f"no declared schema for table {name!r}") from exc
