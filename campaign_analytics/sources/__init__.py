"""Readers for the source tables, the snapshot loader and the SQL connector."""

from campaign_analytics.sources.schemas import SCHEMAS
from campaign_analytics.sources.tables import (
    check_as_of,
    default_as_of,
    latest_snapshot_date,
    read_query,
    read_snapshot,
    read_table,
    stream_table,
)

__all__ = [
    "SCHEMAS",
    "check_as_of",
    "default_as_of",
    "latest_snapshot_date",
    "read_query",
    "read_snapshot",
    "read_table",
    "stream_table",
]
