"""Readers: Parquet tables, nested event documents, scraped listing pages."""

from reservia.sources.event_graph import explode_graph, read_event_graph
from reservia.sources.listings import extract_listings
from reservia.sources.tables import (
    SCHEMAS,
    MissingColumnsError,
    read_table,
    require_columns,
)

__all__ = [
    "SCHEMAS",
    "MissingColumnsError",
    "explode_graph",
    "extract_listings",
    "read_event_graph",
    "read_table",
    "require_columns",
]
