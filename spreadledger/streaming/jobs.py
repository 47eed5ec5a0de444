"""Streaming versions of the landing and report jobs.

Every query keeps its progress in a checkpoint folder and writes through an
exactly-once file sink (or an idempotent per-batch overwrite), so a stopped
query resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadledger.functions import (
    best_ask,
    best_bid,
    first_bid_book,
    iso_instant,
    spread_pct,
    utc_parts,
    utc_slot_start,
)
from spreadledger.operators.order_books import DEFAULT_THRESHOLD, SLOT_MINUTES, assign_report_slot, spread_threshold_check, unwrap_responses
from spreadledger.plans.landing import DEFAULT_BOOKS
from spreadledger.schemas import LANDING_PARTITIONS, REPORT_PARTITIONS, SPREAD_REPORT_SLOTS

# Lateness allowed on the snapshot instant before a slot is closed. The extra
# millisecond keeps a snapshot exactly at the limit, as Spark drops rows whose
# time equals the watermark.
LATENESS = "10 minutes 1 millisecond"

# Tasks that write one report slot of a micro-batch.
SLOT_TASKS = 4


def _start(spark, state_partitions: int | None, start):
    """Starts a query; ``state_partitions`` sets how many partitions its state
    gets. Spark copies the session configuration when a query starts and keeps
    the count in the checkpoint, so the session itself is left as it was."""
    if state_partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def _trigger(writer, seconds: float | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if seconds:
        return writer.trigger(processingTime=f"{seconds} seconds")
    return writer


def stream_land_order_books(
    responses: DataFrame,
    landing_root: str,
    checkpoint: str,
    books: Sequence[str] | None = DEFAULT_BOOKS,
    seconds: float = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Continuously unwraps captured replies for ``books`` and appends each
    snapshot as a JSON line under the UTC hour it was requested."""
    records = unwrap_responses(responses, books, carry=("requested_at",))
    parts = utc_parts("requested_at")
    landed = records.withColumns({name: parts[name] for name in LANDING_PARTITIONS}).drop("requested_at")
    writer = (
        landed.writeStream.format("json")
        .option("ignoreNullFields", False)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*LANDING_PARTITIONS)
        .outputMode("append")
    )
    return _trigger(writer, seconds, available_now).start(landing_root)


def streaming_spread_rows(snapshots: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Deduplicated report rows of a snapshot stream, in the published layout.

    The watermark on the snapshot instant bounds the deduplication state: a key
    is forgotten once the watermark passes it, and any later copy of it is
    dropped as late, so no snapshot is ever published twice. Rows with a NULL
    instant are left to the batch refresh. ``sequence`` is published too: with the
    instant it tells which snapshot a row comes from.
    """
    rows = snapshots.select(
        iso_instant("updated_at").alias("orderbook_timestamp"),
        "sequence",
        first_bid_book("bids").alias("book"),
        best_bid("bids").alias("bid"),
        best_ask("asks").alias("ask"),
    ).where(F.col("orderbook_timestamp").isNotNull())
    unique = rows.withWatermark("orderbook_timestamp", lateness).dropDuplicates(["orderbook_timestamp", "sequence"])
    report = unique.select("orderbook_timestamp", "book", "bid", "ask", spread_pct("bid", "ask").alias("spread"), "sequence")
    return assign_report_slot(report)


def stream_spread_report(
    snapshots: DataFrame,
    report_root: str,
    checkpoint: str,
    lateness: str = LATENESS,
    seconds: float | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publishes deduplicated spreads into ``report_date``/``slot`` directories as
    snapshots land. Use a root of its own: the stream's commit log would hide
    files a batch refresh writes into the same folder.

    Rows are grouped by slot before the sink, so each micro-batch writes a few
    files per slot it touches rather than one per task and slot. A live micro-batch
    covers one or two slots, so each is spread over ``SLOT_TASKS`` tasks.
    """
    writer = (
        streaming_spread_rows(snapshots, lateness)
        .repartition(*REPORT_PARTITIONS, F.pmod(F.xxhash64("orderbook_timestamp", "book"), F.lit(SLOT_TASKS)))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*REPORT_PARTITIONS)
        .outputMode("append")
    )
    trigger = _trigger(writer, seconds, available_now)
    return _start(snapshots.sparkSession, state_partitions, lambda: trigger.start(report_root))


def publishing_lag(published: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per report slot, how many seconds after its end the last snapshot landed: of those
    the stream published (``lag_seconds``, NULL without any) and of all
    (``full_lag_seconds``). A snapshot lands with its first copy.

    ``published`` is what :func:`stream_spread_report` wrote, ``sequence`` included.
    """
    landed = snapshots.select(iso_instant("updated_at").alias("orderbook_timestamp"), "sequence", "arrived_at", F.lit(False).alias("published"))
    sent = published.select("orderbook_timestamp", "sequence", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(True).alias("published"))
    first = landed.union(sent).where("orderbook_timestamp IS NOT NULL").groupBy("orderbook_timestamp", "sequence")
    first = first.agg(F.min("arrived_at").alias("arrived_at"), F.bool_or("published").alias("published"))
    slot_end = F.unix_seconds(utc_slot_start("orderbook_timestamp", SLOT_MINUTES)) + 60 * SLOT_MINUTES
    lag = F.unix_micros("arrived_at") / 1_000_000 - slot_end
    return assign_report_slot(first.withColumn("lag", lag)).groupBy(*REPORT_PARTITIONS).agg(
        F.max(F.when(F.col("published"), F.col("lag"))).alias("lag_seconds"), F.max("lag").alias("full_lag_seconds")
    )


def stream_latest_books(
    snapshots: DataFrame,
    board_root: str,
    checkpoint: str,
    seconds: float | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keeps a price board in ``board_root``: each book's newest snapshot and how many
    seconds it is behind the newest of all. The board is replaced after each trigger.

    The latest instant wins, then the greatest sequence number, then the first arrival, so
    late and repeated snapshots change nothing. State is one row per book.
    """
    number = F.when(F.col("sequence").rlike(r"^[+-]?[0-9]+\z"), F.col("sequence").try_cast("decimal(38,0)"))
    rows = snapshots.select(
        iso_instant("updated_at").alias("orderbook_timestamp"), "sequence", number.alias("number"), (-F.unix_micros("arrived_at")).alias("earliness"),
        first_bid_book("bids").alias("book"), best_bid("bids").alias("bid"), best_ask("asks").alias("ask"),
    ).where("orderbook_timestamp IS NOT NULL AND book IS NOT NULL")
    newest = F.max(F.struct("orderbook_timestamp", "number", "earliness", "sequence", "bid", "ask")).alias("newest")

    def publish(batch: DataFrame, _batch_id: int) -> None:
        board = batch.select("book", "newest.orderbook_timestamp", "newest.sequence", "newest.bid", "newest.ask")
        at = F.unix_micros("orderbook_timestamp")
        behind = (F.max(at).over(Window.partitionBy(F.lit(0))) - at) / 1_000_000  # one row a book
        board = board.select("book", "orderbook_timestamp", "sequence", "bid", "ask", spread_pct("bid", "ask").alias("spread"), behind.alias("behind_seconds"))
        board.coalesce(1).write.mode("overwrite").parquet(board_root)

    writer = rows.groupBy("book").agg(newest).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    trigger = _trigger(writer, seconds, available_now)
    return _start(snapshots.sparkSession, state_partitions, trigger.start)


def read_report_stream(spark, report_root: str) -> DataFrame:
    """The rows published under a report root, as a stream of new files."""
    return spark.readStream.schema(SPREAD_REPORT_SLOTS).parquet(report_root)


def stream_spread_check(
    report_rows: DataFrame,
    check_root: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    seconds: float | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keeps the threshold check over every report row seen so far current in
    ``check_root`` (one row, replaced after each trigger). It reads the
    published report and never writes to it, so it can neither fail nor stop
    the report stream."""

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(check_root)

    writer = (
        spread_threshold_check(report_rows, threshold)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    trigger = _trigger(writer, seconds, available_now)
    return _start(report_rows.sparkSession, state_partitions, trigger.start)


def stream_spread_alerts(
    report_rows: DataFrame,
    alerts_root: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    seconds: float | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Emits each newly published report row whose spread is strictly above the
    threshold, once, into ``alerts_root``."""
    writer = (
        report_rows.where(F.col("spread") > F.lit(threshold))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, seconds, available_now).start(alerts_root)
