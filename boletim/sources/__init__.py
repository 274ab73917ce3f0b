"""Reading raw extracts, loading them into raw tables, publishing relations."""

from boletim.sources.raw import (
    RAW_TABLES,
    UnsupportedTypeError,
    MissingInputError,
    ingest,
    load_type,
    raw_schema_report,
    read_raw,
    read_raw_tables,
    widen_types,
)
from boletim.sources.warehouse import Warehouse, schema_name

__all__ = [
    "RAW_TABLES",
    "UnsupportedTypeError",
    "MissingInputError",
    "ingest",
    "load_type",
    "raw_schema_report",
    "read_raw",
    "read_raw_tables",
    "widen_types",
    "Warehouse",
    "schema_name",
]
