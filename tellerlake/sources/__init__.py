"""Sources and sinks: raw extracts, CSV staging, the versioned table store, CSV and JDBC sinks."""

from tellerlake.sources.raw import RAW_TABLES, RawSource
from tellerlake.sources.store import TableStore

__all__ = ["RAW_TABLES", "RawSource", "TableStore"]
