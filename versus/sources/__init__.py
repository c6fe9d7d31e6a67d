"""Sources and sinks: stored tables, spreadsheet exports, JSON documents, models."""

from versus.sources.roster import MissingColumnError, conform_schema, read_entities_csv
from versus.sources.tables import (
    read_affinity,
    read_allow_docs,
    read_requests,
    read_roster,
    read_table,
    read_tag_docs,
)

__all__ = [
    "MissingColumnError",
    "conform_schema",
    "read_affinity",
    "read_allow_docs",
    "read_entities_csv",
    "read_requests",
    "read_roster",
    "read_table",
    "read_tag_docs",
]
