"""Reading and writing stored tables: Parquet, JDBC and atomic snapshots."""

from forgemetrics.sources.snapshots import (
    committed_folders,
    latest_snapshot,
    materialize,
    publish_snapshot,
    read_snapshot_table,
    read_table,
    remove_scratch,
    replace_table,
)
from forgemetrics.sources.tables import (
    load_tables,
    read_pages,
    scan_jdbc,
    scan_table,
    write_jdbc,
)

__all__ = [
    "committed_folders",
    "latest_snapshot",
    "materialize",
    "load_tables",
    "publish_snapshot",
    "read_pages",
    "read_snapshot_table",
    "read_table",
    "remove_scratch",
    "replace_table",
    "scan_jdbc",
    "scan_table",
    "write_jdbc",
]
