"""Reading the raw sources and writing the tables the jobs publish."""

from ladenbuch.sources.readers import MISSING_TOKENS, file_state, is_folder, read_source, read_sources, source_state
from ladenbuch.sources.schemas import SOURCE_SCHEMAS
from ladenbuch.sources.sinks import TableStore, export_delimited

__all__ = [
    "MISSING_TOKENS",
    "SOURCE_SCHEMAS",
    "TableStore",
    "export_delimited",
    "file_state",
    "is_folder",
    "read_source",
    "read_sources",
    "source_state",
]
