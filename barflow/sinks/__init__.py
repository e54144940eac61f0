"""Writers: catalog tables that change in one step, and relational tables."""

from barflow.sinks.tables import KeyedTable, LoadedTable, job_tables, point_table, replace_export

__all__ = ["KeyedTable", "LoadedTable", "job_tables", "point_table", "replace_export"]
