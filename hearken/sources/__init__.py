"""Readers and writers: declared source schemas, the Parquet warehouse, JDBC."""

from hearken.sources.catalog import (
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    SchemaMismatch,
    SourceTables,
    read_source,
)
from hearken.sources.warehouse import Warehouse

__all__ = [
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "SourceTables",
    "Warehouse",
    "read_source",
]
