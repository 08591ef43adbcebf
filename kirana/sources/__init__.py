"""Readers with fixed schemas and the table writers the jobs use."""

from kirana.sources.tables import (
    SCHEMAS,
    read_chat_exports,
    read_jdbc,
    read_table,
    read_tables,
)

__all__ = [
    "SCHEMAS", "read_table", "read_tables", "read_jdbc", "read_chat_exports",
    
    
]
