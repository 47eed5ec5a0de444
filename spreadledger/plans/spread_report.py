"""Building or rebuilding a range of published spread-report slots."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spreadledger.functions import utc_time
from spreadledger.operators.order_books import (
    DEFAULT_THRESHOLD,
    SLOT_MINUTES,
    filter_time_window,
    spread_check_by_slot,
    spread_report_slots,
    spread_threshold_check,
)
from spreadledger.schemas import SLOT_CHECKS, SPREAD_REPORT_SLOTS
from spreadledger.sinks import write_report_partitions
from spreadledger.sinks.files import stored_partitions
from spreadledger.sources import scan_partitions

log = logging.getLogger(__name__)


@dataclass
class SpreadRefresh:
    """What a refresh stored and what the advisory check found."""

    report: DataFrame
    check: Row | None
    emptied_slots: list[tuple]


def check_slot_edges(start: dt.datetime, end: dt.datetime, minutes: int = SLOT_MINUTES) -> None:
    """Rejects bounds that are not on slot edges; a partial slot would replace
    a whole stored slot with part of one."""
    for name, value in (("start", start), ("end", end)):
        if value.second or value.microsecond or value.minute % minutes:
            raise ValueError(f"{name} {value.isoformat()} is not on a {minutes}-minute edge")
    if end <= start:
        raise ValueError("end must be after start")


def read_report(spark, report_root: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Stored report rows, optionally of ``[start, end)`` only; the day bounds
    prune ``report_date`` directories."""
    frame = scan_partitions(spark, report_root, SPREAD_REPORT_SLOTS, partition="report_date")
    if start is not None and end is not None:
        last_day = (end - dt.timedelta(microseconds=1)).date()
        frame = frame.where(F.col("report_date").between(F.lit(start.date()), F.lit(last_day)))
        ts = F.col("orderbook_timestamp")
        frame = frame.where((ts >= F.lit(start.isoformat() + "Z").cast("timestamp")) & (ts < F.lit(end.isoformat() + "Z").cast("timestamp")))
    return frame.select(*SPREAD_REPORT_SLOTS.fieldNames())


def _same_slots(spark, report_root: str, slot_checks_root: str) -> bool:
    """Whether every stored report slot has a stored check, from the listings alone."""
    cols = ["report_date", "slot"]
    report = stored_partitions(spark, report_root, cols, schema=SPREAD_REPORT_SLOTS)
    return report == stored_partitions(spark, slot_checks_root, cols, schema=SLOT_CHECKS)


def slot_checks_path(report_root: str) -> str:
    """Where a report root keeps the check of each stored slot. The leading
    underscore hides it from readers of the report."""
    return f"{report_root.rstrip('/')}/_slot_checks"


def stored_check(spark, report_root: str, threshold: float, use_slot_checks: bool = False) -> Row | None:
    """The threshold check over every stored report row. With
    ``use_slot_checks`` it sums the stored check of each slot (one row per
    slot) instead of rescanning the whole history; when a stored slot has no
    check, or one made with another threshold, it counts the report rows."""
    slot_checks_root = slot_checks_path(report_root)
    if use_slot_checks and _same_slots(spark, report_root, slot_checks_root):
        slots = scan_partitions(spark, slot_checks_root, SLOT_CHECKS, partition="report_date")
        summary = slots.agg(
            F.coalesce(F.sum("rows_over_limit"), F.lit(0)).cast("long").alias("rows_over_limit"),
            F.count_if(F.col("threshold") != F.lit(threshold)).alias("other_thresholds"),
        ).first()
        if summary["other_thresholds"] == 0:
            over = summary["rows_over_limit"]
            return Row(passed=over == 0, rows_over_limit=over)
    return spread_threshold_check(read_report(spark, report_root), threshold).first()


def refresh_spread_report(
    snapshots: DataFrame,
    report_root: str,
    start: dt.datetime | str,
    end: dt.datetime | str,
    threshold: float = DEFAULT_THRESHOLD,
    minutes: int = SLOT_MINUTES,
    keep_slot_checks: bool = False,
) -> SpreadRefresh:
    """Rebuilds the report slots of ``[start, end)`` (UTC, on slot edges) from the
    landed snapshots, replacing only those slots and clearing the ones that came
    out empty, then runs the threshold check over every stored report row.

    With ``keep_slot_checks`` each rebuilt slot's check is stored with the
    report (in the same slot partitions, emptied ones cleared alike), so the
    check over all history reads one row per slot rather than every report row;
    worth it once the history is much longer than a refresh, and to be used for
    every refresh of a report root or for none. The check is advisory: an
    error in it is logged and never fails the refresh.
    """
    start, end = utc_time(start), utc_time(end)
    check_slot_edges(start, end, minutes)
    in_range = filter_time_window(snapshots, start, end, closed="left")
    report = spread_report_slots(in_range)
    emptied = write_report_partitions(report, report_root, start, end, minutes)
    spark = snapshots.sparkSession
    if keep_slot_checks:
        per_slot = spread_check_by_slot(read_report(spark, report_root, start, end), threshold).select(
            *SLOT_CHECKS.fieldNames()[:-1], F.lit(threshold).alias("threshold")
        )
        write_report_partitions(per_slot, slot_checks_path(report_root), start, end, minutes)
    check = None
    try:
        check = stored_check(spark, report_root, threshold, keep_slot_checks)
        if check is not None and not check["passed"]:
            log.warning("spread check: %d report rows above %.4g%%", check["rows_over_limit"], threshold)
    except Exception:
        log.exception("spread check could not run; the refresh itself succeeded")
    return SpreadRefresh(read_report(spark, report_root, start, end), check, emptied)
