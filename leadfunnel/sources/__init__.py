"""Declared schemas and readers for the campaign's warehouse tables and snapshot histories."""

from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.sources.tables import read_table, table_path
from leadfunnel.sources.snapshots import (
    month_start_snapshots,
    snapshot_as_of,
    well_formed_day,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "snapshot_as_of",
    "month_start_snapshots",
    "well_formed_day",
]
