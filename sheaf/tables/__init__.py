"""Sinks and stored tables: CSV export, layouts, catalog tables, versioned publishing."""

from sheaf.sources.csv_files import write_csv
from sheaf.tables.catalog import (
    check_row_counts,
    create_tables,
    insert_by_name,
    load_table,
    point_tables_at,
    publish_overwrite,
    scan_tables,
    stage_csv_files,
)
from sheaf.tables.layout import write_bucketed, write_sorted
from sheaf.tables.warehouse import PublishConflict, Warehouse

__all__ = [
    "PublishConflict",
    "Warehouse",
    "check_row_counts",
    "create_tables",
    "insert_by_name",
    "load_table",
    "point_tables_at",
    "publish_overwrite",
    "scan_tables",
    "stage_csv_files",
    "write_bucketed",
    "write_csv",
    "write_sorted",
]
