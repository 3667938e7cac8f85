"""Readers and writers for the loan-book tables."""

from loanlens.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    read_table,
    read_tables,
    read_csv_table,
    write_table,
)

__all__ = ["SCHEMAS", "TABLE_NAMES", "read_table", "read_tables", "read_csv_table", "write_table"]
