"""Feed readers and the versioned Parquet table store."""

from lethe.sources.feeds import (
    bind_by_position,
    csv_header_scan,
    csv_typed_scan,
    read_feed,
    read_historical,
    write_csv_feed,
)
from lethe.sources.store import TableStore, new_run_root, shared_dir

__all__ = [
    "TableStore",
    "bind_by_position",
    "csv_header_scan",
    "csv_typed_scan",
    "new_run_root",
    "read_feed",
    "read_historical",
    "shared_dir",
    "write_csv_feed",
]
