"""Scans and sinks: declared tables, versioned stores, report exports and relational reads."""

from quarry.sources.tables import SCHEMAS, Tables, load_table, schema_of

__all__ = ["SCHEMAS", "Tables", "load_table", "schema_of"]
