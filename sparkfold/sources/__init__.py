"""Declared schemas, readers and writers for the sales, flower and blog tables."""

from sparkfold.sources.schemas import SCHEMAS, schema_of
from sparkfold.sources.tables import (
    append_rows,
    create_table,
    latest_per_key,
    read_table,
    write_table,
)

__all__ = [
    "SCHEMAS", "schema_of", "append_rows", "create_table", "latest_per_key",
    "read_table", "write_table",
]
