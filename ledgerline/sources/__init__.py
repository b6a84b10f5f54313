"""Table sources and sinks: declared raw schemas, Parquet tables, delimited files."""

from ledgerline.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES
from ledgerline.sources.tables import (
    Lake,
    lake_for,
    read_optional_table,
    read_table,
    write_table,
)

__all__ = [
    "FOREIGN_KEYS",
    "PRIMARY_KEYS",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "Lake",
    "lake_for",
    "read_optional_table",
    "read_table",
    "write_table",
]
