"""Readers of the raw tables (batch and stream) and batch-committed folder tables."""

from leadlake.sources.tables import read_stream, read_table, replace_table, table_path, version_paths

__all__ = ["read_stream", "read_table", "replace_table", "table_path", "version_paths"]
