"""Readers and writers: stored tables, the topic, the lake and the marts."""

from tickbook.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
