"""Readers: the keyed log (batch, stream and offset ranges), dimensions, operational
tables and delimited files."""

from ledgerlake.sources.log import (
    read_log,
    stream_log,
    offsets_for_time,
    select_offset_range,
    end_offsets,
)
from ledgerlake.sources.tables import read_table, read_users

__all__ = [
    "read_log",
    "stream_log",
    "offsets_for_time",
    "select_offset_range",
    "end_offsets",
    "read_table",
    "read_users",
]
