"""Landing captured order-book replies as NDJSON by capture hour, and reading a
time window back."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spreadledger.functions import utc_time
from spreadledger.operators.order_books import filter_time_window, unwrap_responses
from spreadledger.sinks import land_ndjson_hourly
from spreadledger.sources import scan_landing

log = logging.getLogger(__name__)

# How long after its exchange time a snapshot may land.
LATENESS = dt.timedelta(hours=24)

# The books the ingestion polls by default.
DEFAULT_BOOKS = ("btc_mxn", "usd_mxn")


def land_order_book_responses(
    responses: DataFrame, landing_root: str, books: Sequence[str] | None = DEFAULT_BOOKS
) -> DataFrame:
    """Unwraps successful replies for ``books`` and appends each snapshot as one
    JSON line under the UTC hour it was requested; returns the landing zone as
    read back. Equal payloads of different replies all land."""
    records = unwrap_responses(responses, books, carry=("requested_at",))
    land_ndjson_hourly(records, landing_root, arrival="requested_at", keep_arrival=False)
    return scan_landing(responses.sparkSession, landing_root)


def read_landing_window(
    spark: SparkSession, root: str, start: dt.datetime | str, end: dt.datetime | str, lateness: dt.timedelta = LATENESS
) -> DataFrame:
    """Landed snapshots whose exchange time lies in ``[start, end]``, read only from
    the capture hours between ``start`` and ``end`` plus ``lateness``. A snapshot
    that landed later than that is missed; ``missed_by_lateness`` counts them."""
    start, end = utc_time(start), utc_time(end)
    return filter_time_window(scan_landing(spark, root, start, end + lateness), start, end)


def missed_by_lateness(
    spark: SparkSession, root: str, start: dt.datetime | str, end: dt.datetime | str, lateness: dt.timedelta = LATENESS
) -> int:
    """How many snapshots of the window a scan of the whole landing zone finds
    beyond those of ``read_landing_window``; 0 proves that both are equal."""
    whole = filter_time_window(scan_landing(spark, root), start, end).count()
    missed = whole - read_landing_window(spark, root, start, end, lateness).count()
    log.log(logging.WARNING if missed else logging.INFO, "landing window %s to %s: %d records landed after the bound of %s", start, end, missed, lateness)
    return missed
