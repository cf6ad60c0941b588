"""Reading exports and writing results."""

from martlake.sources.raw import RawTables, read_exports, read_table

__all__ = ["RawTables", "read_exports", "read_table"]
