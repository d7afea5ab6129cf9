"""Readers and writers: typed raw tables, snapshot tables and batch listings."""

from govtables.sources.tables import read_table, read_tables, table_path
from govtables.sources.snapshots import SnapshotStore

__all__ = ["read_table", "read_tables", "table_path", "SnapshotStore"]
