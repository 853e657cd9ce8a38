"""Feed readers, stream replay and sinks."""

from keyline.sources.feeds import (
    SchemaMismatch,
    check_schema,
    clean_feed,
    distinct_events,
    quarantine,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "clean_feed",
    "distinct_events",
    "quarantine",
    "read_table",
    "table_path",
]
