"""Rebuilding published report slots that missed snapshots which landed too late."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.functions import iso_instant
from spreadledger.operators.order_books import DEFAULT_THRESHOLD, assign_report_slot, spread_report_slots
from spreadledger.plans.spread_report import read_report, stored_check
from spreadledger.schemas import REPORT_PARTITIONS
from spreadledger.sinks import replace_partitions

log = logging.getLogger(__name__)


def landed_slots(snapshots: DataFrame) -> DataFrame:
    """Per slot, how many distinct snapshots have landed and between which arrival times.
    Reads times and sequences only, never the price levels."""
    rows = snapshots.select(iso_instant("updated_at").alias("orderbook_timestamp"), "sequence", "arrived_at").where("orderbook_timestamp IS NOT NULL")
    distinct = rows.groupBy("orderbook_timestamp", "sequence").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    return assign_report_slot(distinct).groupBy(*REPORT_PARTITIONS).agg(F.count("*").alias("landed"), F.min("first").alias("first"), F.max("last").alias("last"))


def _slot_counts(report: DataFrame, threshold: float, when: str) -> DataFrame:
    return report.groupBy(*REPORT_PARTITIONS).agg(F.count("*").alias(f"rows_{when}"), F.count_if(F.col("spread") > F.lit(threshold)).alias(f"over_limit_{when}"))


def repair_spread_report(snapshots: DataFrame, report_root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rebuilds every stored slot that lacks a landed snapshot, and returns one row per
    rebuilt slot with its rows and threshold breaches before and after.

    A snapshot keeps the values of the copy that landed first, so later copies change
    nothing, and a slot is out of date exactly when it has fewer rows than distinct
    snapshots have landed for it. Only snapshots that arrived in the time span of the
    stale slots' own snapshots are read in full. Other slots are not rewritten. The
    threshold check over the whole report follows; it is advisory and never fails the job.
    """
    spark = snapshots.sparkSession
    published = _slot_counts(read_report(spark, report_root), threshold, "before")
    stale = landed_slots(snapshots).join(published, REPORT_PARTITIONS, "left").fillna(0, ["rows_before", "over_limit_before"]).where("landed > rows_before")
    # One row per slot at most, and the report is about to change under this plan.
    found = stale.toArrow()
    before = spark.createDataFrame(found) if found.num_rows else spark.createDataFrame([], stale.schema)
    slots = before.select(*REPORT_PARTITIONS)
    if found.num_rows:
        span = before.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
        arrived = snapshots.where(F.col("arrived_at").between(F.lit(span["first"]), F.lit(span["last"])))
        timed = assign_report_slot(arrived.withColumn("orderbook_timestamp", iso_instant("updated_at")))
        of_stale_slots = timed.join(slots, REPORT_PARTITIONS, "left_semi").select(*snapshots.columns)
        replace_partitions(spread_report_slots(of_stale_slots), report_root, REPORT_PARTITIONS)
    try:
        check = stored_check(spark, report_root, threshold)
        log.log(logging.INFO if check["passed"] else logging.WARNING, "spread check after %d repaired slots: %d rows above %.4g%%", found.num_rows, check["rows_over_limit"], threshold)
    except Exception:
        log.exception("spread check could not run; the repair itself succeeded")
    after = _slot_counts(read_report(spark, report_root), threshold, "after")
    return before.join(after, REPORT_PARTITIONS).select(*REPORT_PARTITIONS, "rows_before", "rows_after", "over_limit_before", "over_limit_after")
