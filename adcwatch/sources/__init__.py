"""Declared-schema readers and table writers."""

from adcwatch.sources.readers import (
    SchemaMismatch,
    read_anomalies,
    read_devices,
    read_raw_samples,
    read_table,
    read_window_metrics,
    table_path,
)
from adcwatch.sources.writers import (
    append_table,
    init_tables,
    overwrite_table,
    replace_table,
    sorted_for_write,
)

__all__ = [
    "SchemaMismatch",
    "append_table",
    "init_tables",
    "overwrite_table",
    "read_anomalies",
    "read_devices",
    "read_raw_samples",
    "read_table",
    "read_window_metrics",
    "replace_table",
    "sorted_for_write",
    "table_path",
]
