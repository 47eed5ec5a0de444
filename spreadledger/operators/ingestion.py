"""Ingestion health: reply errors, repeat polls, outages and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.functions import reply_payload, utc_hour_start, utc_slot_start
from spreadledger.operators.order_books import SLOT_MINUTES, assign_report_slot, distinct_priced_snapshots


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Per requested book (as sent) and HTTP status: replies and how many gave no
    usable snapshot (an error status, or a body without a payload object)."""
    usable = reply_payload("status", "body").isNotNull()
    return responses.groupBy("book", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~usable).alias("unusable"),
    )


def snapshot_duplicates_by_hour(snapshots: DataFrame) -> DataFrame:
    """Per UTC landing hour: records landed, distinct ``(updated_at, sequence)``
    snapshots among them (NULL equal to NULL), and the repeats."""
    per_key = snapshots.groupBy(
        utc_hour_start("arrived_at").alias("landing_hour"), "updated_at", "sequence"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_key.groupBy("landing_hour")
        .agg(F.sum("copies").alias("landed"), F.count(F.lit(1)).alias("distinct_snapshots"))
        .withColumn("repeats", F.col("landed") - F.col("distinct_snapshots"))
    )


def snapshot_gaps(report: DataFrame, limit_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Stretches longer than ``limit_seconds`` in which a book produced no snapshot.

    ``report`` needs only ``book`` and ``orderbook_timestamp``: the spread
    report, or :func:`~spreadledger.operators.order_books.snapshot_books`, which
    gives the same pairs without reading prices.

    Consecutive snapshot instants are compared inside ``(book, hour)`` buckets,
    and the last instant of each non-empty bucket with the first of the book's
    next one. No window ever holds a whole book's history: a bucket is bounded
    by the book's snapshot rate, and the bucket summary by the calendar.
    """
    ts = F.col("orderbook_timestamp")
    points = report.where(F.col("book").isNotNull() & ts.isNotNull()).select(
        "book",
        ts.alias("ts"),
        F.floor(F.unix_seconds(ts) / bucket_seconds).alias("bucket"),
    )
    limit_micros = F.lit(limit_seconds * 1_000_000)

    def gaps(start, end):
        micros = F.unix_micros(end) - F.unix_micros(start)
        return micros, (micros / 1_000_000).cast("long")

    inner_w = Window.partitionBy("book", "bucket").orderBy("ts")
    inner = points.withColumn("gap_start", F.lag("ts").over(inner_w))
    inner_micros, inner_secs = gaps(F.col("gap_start"), F.col("ts"))
    inner_gaps = inner.where(inner_micros > limit_micros).select(
        "book", "gap_start", F.col("ts").alias("gap_end"), inner_secs.alias("gap_seconds")
    )

    edges = points.groupBy("book", "bucket").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    edge_w = Window.partitionBy("book").orderBy("bucket")
    edges = edges.withColumn("gap_start", F.lag("last").over(edge_w))
    edge_micros, edge_secs = gaps(F.col("gap_start"), F.col("first"))
    edge_gaps = edges.where(edge_micros > limit_micros).select(
        "book", "gap_start", F.col("first").alias("gap_end"), edge_secs.alias("gap_seconds")
    )
    return inner_gaps.unionByName(edge_gaps)


def late_snapshots(snapshots: DataFrame, lateness_minutes: int = 10, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per report slot, the snapshots whose first arrival came after the slot's
    end plus the lateness allowance, when a streaming report had closed it."""
    firsts = (
        distinct_priced_snapshots(snapshots)
        .where(F.col("orderbook_timestamp").isNotNull())
        .select("orderbook_timestamp", "first_arrival")
    )
    firsts = assign_report_slot(firsts, minutes)
    closes = utc_slot_start("orderbook_timestamp", minutes) + F.expr(
        f"INTERVAL {minutes + lateness_minutes} MINUTES"
    )
    return (
        firsts.where(F.col("first_arrival") > closes)
        .groupBy("report_date", "slot")
        .agg(F.count(F.lit(1)).alias("late_snapshots"), F.max("first_arrival").alias("last_arrival"))
    )
