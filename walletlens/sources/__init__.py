"""Readers and writers for the raw inputs and the result tables."""

from walletlens.sources.tables import RawTables, read_raw_tables, read_table, SCHEMAS
from walletlens.sources.files import (
    write_table,
    write_csv_table,
    read_csv_table,
    write_json_record,
    table_path,
)

__all__ = [
    "RawTables",
    "read_raw_tables",
    "read_table",
    "SCHEMAS",
    "write_table",
    "write_csv_table",
    "read_csv_table",
    "write_json_record",
    "table_path",
]
