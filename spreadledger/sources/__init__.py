"""Readers: stored tables, landing zones, CSV exports and zipped CSV exports."""

from spreadledger.sources.files import (
    read_table,
    scan_csv,
    scan_landing,
    scan_order_books,
    scan_partitions,
    scan_zipped_csv,
    stream_table,
)

__all__ = [
    "read_table",
    "scan_csv",
    "scan_landing",
    "scan_order_books",
    "scan_partitions",
    "scan_zipped_csv",
    "stream_table",
]
