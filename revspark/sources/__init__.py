"""Raw-table schemas, readers and sinks."""

from revspark.sources.tables import SCHEMAS, read_table, register_raw_tables

__all__ = ["SCHEMAS", "read_table", "register_raw_tables"]
