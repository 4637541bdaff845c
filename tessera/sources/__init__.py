"""Table readers, declared schemas and file sinks."""

from tessera.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
