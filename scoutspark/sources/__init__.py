"""Table sources and sinks: declared-schema reads, ordered fallback between
sources, report export, and curated tables published as whole versions."""

from scoutspark.sources.tables import (
    load_first_available,
    read_table,
    table_path,
)
from scoutspark.sources.versioned import (
    current_version_path,
    publish,
    publish_many,
    read_current,
    read_current_part,
)
from scoutspark.sources.export import export_report

__all__ = [
    "load_first_available", "read_table", "table_path", "publish", "publish_many",
    "read_current", "read_current_part", "current_version_path", "export_report",
]
