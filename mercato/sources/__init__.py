"""Readers for raw exports and the warehouse tables."""

from mercato.sources.raw import RAW_SCHEMAS, read_raw, read_raw_tables
from mercato.sources.warehouse import WAREHOUSE_TABLES, read_warehouse, write_warehouse

__all__ = ["RAW_SCHEMAS", "read_raw", "read_raw_tables", "WAREHOUSE_TABLES", "read_warehouse", "write_warehouse"]
