"""Readers for tables, file folders, sockets, brokers and shard streams."""

from streamlens.sources.tables import (
    SCHEMAS,
    declare_external_table,
    read_table,
    scan_collection,
    scan_csv,
    scan_text,
    stream_csv_files,
    stream_table,
    stream_text_files,
    with_arrival_time,
)

__all__ = [
    "SCHEMAS",
    "declare_external_table",
    "read_table",
    "scan_collection",
    "scan_csv",
    "scan_text",
    "stream_csv_files",
    "stream_table",
    "stream_text_files",
    "with_arrival_time",
]
