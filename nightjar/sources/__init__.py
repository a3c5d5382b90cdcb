"""Readers and writers: table scans, landed feed bodies and next-state outputs."""

from nightjar.sources.tables import Tables, read_jdbc_table, read_table
from nightjar.sources.sinks import new_output_folder, shared_folder, write_next_state, write_jdbc_table
from nightjar.sources.feed import read_landed_bodies
from nightjar.sources.layout import with_day, write_by_day

__all__ = [
    "Tables", "read_table", "read_jdbc_table", "new_output_folder", "shared_folder", "write_next_state",
    "write_jdbc_table", "read_landed_bodies", "with_day", "write_by_day",
]
