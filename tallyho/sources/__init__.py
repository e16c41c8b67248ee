"""Input schemas, raw table readers and stored derived tables."""

from tallyho.sources.schemas import SCHEMAS
from tallyho.sources.tables import current_path, read_current, read_table, store, store_and_read, table_path

__all__ = ["SCHEMAS", "current_path", "read_current", "read_table", "store", "store_and_read", "table_path"]
