"""Writers: the NDJSON landing zone and partition-replacing table writes."""

from spreadledger.sinks.files import (
    land_ndjson_hourly,
    replace_partitions,
    write_daily_partitions,
    write_report_partitions,
    write_table,
)

__all__ = [
    "land_ndjson_hourly",
    "replace_partitions",
    "write_daily_partitions",
    "write_report_partitions",
    "write_table",
]
