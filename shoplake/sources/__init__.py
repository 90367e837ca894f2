"""Reading and writing the shop tables."""

from shoplake.sources.tables import (
    ShopTables, SchemaMismatch, commit_tables, committed_tables, last_commit, publish, read_jdbc, read_table, write_jdbc, write_table,
)

__all__ = ["ShopTables", "SchemaMismatch", "commit_tables", "committed_tables", "last_commit", "publish", "read_jdbc",
           "read_table", "write_jdbc", "write_table"]
