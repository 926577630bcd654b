"""Source tables: declared schemas, loading and remote import."""

from .schemas import SCHEMAS, TABLE_NAMES
from .tables import SchemaMismatch, Source, Tables, conform, declared_table_counts, read_table

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "SchemaMismatch",
    "Source",
    "Tables",
    "conform",
    "declared_table_counts",
    "read_table",
]
