"""Order-book operators: from captured replies to the published spread report.

The report's only required shuffle is the snapshot deduplication. Prices are
reduced to best bid and ask before it, so level arrays never cross the network.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.functions import (
    best_ask,
    best_bid,
    depth_near_best,
    first_bid_book,
    iso_instant,
    reply_payload,
    spread_pct,
    utc_date,
    utc_hour_start,
    utc_slot,
)
from spreadledger.schemas import PAYLOAD

DEFAULT_THRESHOLD = 1.0
SLOT_MINUTES = 10


def unwrap_responses(
    responses: DataFrame,
    books: Sequence[str] | None = None,
    carry: Sequence[str] = ("response_id",),
) -> DataFrame:
    """One row per successful reply that holds a payload object: the ``carry``
    columns of the reply, then the payload's ``asks``, ``bids``, ``updated_at``
    and ``sequence``.

    ``books`` keeps only replies for those books, compared exactly; ``None`` keeps all.
    """
    if books is not None:
        responses = responses.where(F.col("book").isin(list(books)))
    payload = reply_payload("status", "body")
    return (
        responses.select(*carry, payload.alias("payload"))
        .where(F.col("payload").isNotNull())
        .select(*carry, *[F.col("payload")[f.name].alias(f.name) for f in PAYLOAD.fields])
    )


def filter_time_window(
    snapshots: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    closed: str = "both",
) -> DataFrame:
    """Snapshots whose ``updated_at`` instant lies between ``start`` and ``end``.

    ``closed="both"`` includes both ends (adjacent windows then share their edge);
    ``closed="left"`` gives the half-open ``[start, end)`` used for slots.
    Rows with a NULL or unreadable time are dropped; nothing is deduplicated.
    """
    instant = iso_instant("updated_at")
    lo, hi = _instant_lit(start), _instant_lit(end)
    if closed == "both":
        cond = (instant >= lo) & (instant <= hi)
    elif closed == "left":
        cond = (instant >= lo) & (instant < hi)
    else:
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    return snapshots.where(cond)


def _instant_lit(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")


def top_of_book(snapshots: DataFrame) -> DataFrame:
    """Book name, best bid and best ask of every snapshot row, without deduplication."""
    return snapshots.select(
        "updated_at",
        "sequence",
        "arrived_at",
        first_bid_book("bids").alias("book"),
        best_bid("bids").alias("bid"),
        best_ask("asks").alias("ask"),
    )


def dedup_snapshots(
    snapshots: DataFrame, keys: Sequence[str] = ("updated_at", "sequence"), keys_first: bool = False
) -> DataFrame:
    """One row per distinct key (NULL equal to NULL), keeping the copy that
    arrived first; copies that arrived at the same instant are ordered by their
    content, so reruns always keep the same row.

    ``keys`` may include ``book`` (the first bid's book) so that books sharing a
    time and sequence stay apart. Columns keep the table's order unless
    ``keys_first`` puts the key columns in front.
    """
    keys = list(keys)
    frame = snapshots
    if "book" in keys and "book" not in snapshots.columns:
        frame = frame.withColumn("book", first_bid_book("bids"))
    rest = [c for c in snapshots.columns if c not in keys]
    order = [c for c in ("arrived_at",) if c in rest] + [c for c in rest if c != "arrived_at"]
    kept = F.min(F.struct(*order))
    out = frame.groupBy(*keys).agg(kept.alias("_kept"))
    kept_cols = {c: F.col("_kept")[c].alias(c) for c in rest}
    if keys_first:
        return out.select(*keys, *kept_cols.values())
    return out.select(*[kept_cols.get(c, F.col(c)) for c in snapshots.columns])


def _arrival(snapshots: DataFrame) -> Column:
    """The landing time; a landing zone read back without it (plain JSON lines)
    gives NULL, and copies are then chosen by content alone."""
    if "arrived_at" in snapshots.columns:
        return F.col("arrived_at")
    return F.lit(None).cast("timestamp")


def _priced_snapshots(snapshots: DataFrame, *more: Column) -> DataFrame:
    """The narrow per-row columns the report needs, prices already reduced, and
    the columns ``more``."""
    return snapshots.select(
        iso_instant("updated_at").alias("orderbook_timestamp"),
        "sequence",
        _arrival(snapshots).alias("arrived_at"),
        first_bid_book("bids").alias("book"),
        best_bid("bids").alias("bid"),
        best_ask("asks").alias("ask"),
        *more,
    )


def distinct_priced_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot (equal instant and sequence, NULLs equal) with the
    values of its first-arrived copy, plus ``first_arrival``. Copies that
    arrived at the same instant are ordered by their values, so reruns agree."""
    first = F.min(F.struct("arrived_at", "book", "bid", "ask"))
    return (
        _priced_snapshots(snapshots)
        .groupBy("orderbook_timestamp", "sequence")
        .agg(first.alias("_first"), F.min("arrived_at").alias("first_arrival"))
        .select(
            "orderbook_timestamp",
            "sequence",
            "first_arrival",
            F.col("_first.book").alias("book"),
            F.col("_first.bid").alias("bid"),
            F.col("_first.ask").alias("ask"),
        )
    )


def snapshot_books(snapshots: DataFrame) -> DataFrame:
    """``orderbook_timestamp`` and ``book`` of every distinct snapshot, the book
    being that of its first-arrived copy exactly as in the report (copies that
    arrived together are ordered by book first there too). Reads no prices."""
    rows = snapshots.select(
        iso_instant("updated_at").alias("orderbook_timestamp"),
        "sequence",
        _arrival(snapshots).alias("arrived_at"),
        first_bid_book("bids").alias("book"),
    )
    return (
        rows.groupBy("orderbook_timestamp", "sequence")
        .agg(F.min(F.struct("arrived_at", "book")).alias("_first"))
        .select("orderbook_timestamp", F.col("_first.book").alias("book"))
    )


def spread_report(snapshots: DataFrame) -> DataFrame:
    """The bid-ask spread report: one row per distinct snapshot with its instant,
    book, best bid, best ask and spread as a percentage of the ask."""
    return distinct_priced_snapshots(snapshots).select(
        "orderbook_timestamp", "book", "bid", "ask", spread_pct("bid", "ask").alias("spread")
    )


def assign_report_slot(report: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Adds the UTC ``report_date`` and the 'HHmm' ``slot`` of the half-open
    window holding ``orderbook_timestamp``; both NULL for a NULL instant."""
    ts = F.col("orderbook_timestamp")
    return report.withColumn("report_date", utc_date(ts)).withColumn("slot", utc_slot(ts, minutes))


def spread_report_slots(snapshots: DataFrame) -> DataFrame:
    """The spread report in its published layout."""
    return assign_report_slot(spread_report(snapshots))


def spread_threshold_check(report: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: ``rows_over_limit`` counts spreads strictly above ``threshold``
    (one-sided, NULLs never count) and ``passed`` is true when it is 0."""
    over = F.count_if(F.col("spread") > F.lit(threshold))
    return report.agg(over.alias("rows_over_limit")).select(
        (F.col("rows_over_limit") == 0).alias("passed"), "rows_over_limit"
    )


def spread_check_by_slot(report_slots: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The threshold check for each published slot holding report rows."""
    return (
        report_slots.where(F.col("slot").isNotNull())
        .groupBy("report_date", "slot")
        .agg(F.count_if(F.col("spread") > F.lit(threshold)).alias("rows_over_limit"))
        .withColumn("passed", F.col("rows_over_limit") == 0)
    )


def wide_spreads(report_slots: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Report rows whose spread is strictly above the threshold."""
    return report_slots.where(F.col("spread") > F.lit(threshold))


def crossed_books(report_slots: DataFrame) -> DataFrame:
    """Report rows whose best bid is strictly above the best ask."""
    return report_slots.where(F.col("bid") > F.col("ask"))


def spread_slot_stats(report_slots: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per book and slot: snapshots, priced snapshots, spread range and mean, and
    how many broke the threshold."""
    spread = F.col("spread")
    return report_slots.groupBy("book", "report_date", "slot").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(spread).alias("priced"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.avg(spread).alias("avg_spread"),
        F.count_if(spread > F.lit(threshold)).alias("over_limit"),
    )


def approx_spread_quantiles(report_slots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile spread per book and day.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a hot
    book is combined map-side; rank error is at most ``1/accuracy`` of the group.
    """
    priced = report_slots.where(
        F.col("spread").isNotNull() & F.col("book").isNotNull() & F.col("report_date").isNotNull()
    )
    qs = F.percentile_approx("spread", [0.5, 0.95], accuracy)
    return (
        priced.groupBy("book", "report_date")
        .agg(F.count(F.lit(1)).alias("priced"), qs.alias("_q"))
        .select(
            "book",
            "report_date",
            "priced",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
        )
    )


def daily_spread_summary(report_slots: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per book and UTC day: snapshots, priced snapshots, mean and widest spread,
    rows above the threshold and crossed books; the daily view of the report."""
    spread = F.col("spread")
    return report_slots.groupBy("book", "report_date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(spread).alias("priced"),
        F.avg(spread).alias("avg_spread"),
        F.max(spread).alias("max_spread"),
        F.count_if(spread > F.lit(threshold)).alias("over_limit"),
        F.count_if(F.col("bid") > F.col("ask")).alias("crossed"),
    )


def market_depth_by_slot(snapshots: DataFrame, within: float = 0.01) -> DataFrame:
    """Per book and slot: distinct snapshots and how much, on average, could be
    traded on each side at prices within a share ``within`` of the best one.

    Snapshots are deduplicated as in the report, and the same copy is kept. Both
    depths are computed before that, so level arrays are never shuffled.
    """
    rows = _priced_snapshots(snapshots, depth_near_best("bids", within).alias("bid_depth"), depth_near_best("asks", within, lowest=True).alias("ask_depth"))
    first = F.min(F.struct("arrived_at", "book", "bid", "ask", "bid_depth", "ask_depth"))
    kept = rows.groupBy("orderbook_timestamp", "sequence").agg(first.alias("first")).select("orderbook_timestamp", "first.*")
    return assign_report_slot(kept).groupBy("book", "report_date", "slot").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("bid_depth").alias("avg_bid_depth"),
        F.avg("ask_depth").alias("avg_ask_depth"),
    )


def wide_spread_episodes(report: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Unbroken runs of spreads above the threshold, per book in time order:
    start, the first time after the run (NULL if there is none yet), snapshots
    above the threshold and the widest spread.

    Runs are found within each book and hour, so no task sorts the history of a
    book. Only an hour's first and last run can go on in another hour; those are
    joined along the book, at most two rows an hour.
    """
    priced = report.where("book IS NOT NULL AND orderbook_timestamp IS NOT NULL AND spread IS NOT NULL")
    moments = priced.groupBy("book", "orderbook_timestamp").agg(
        F.max("spread").alias("peak_spread"), F.count_if(F.col("spread") > F.lit(threshold)).alias("snapshots")
    )
    in_hour = Window.partitionBy("book", "hour").orderBy("orderbook_timestamp")
    wide = F.col("snapshots") > 0
    before = F.lag(wide).over(in_hour)
    marked = moments.withColumn("hour", utc_hour_start("orderbook_timestamp")).select(
        "*",
        wide.alias("wide"),
        before.isNull().alias("opens_hour"),
        F.when(before == wide, 0).otherwise(1).alias("turn"),
        F.lead("orderbook_timestamp").over(in_hour).alias("next"),
    )
    runs = (
        marked.withColumn("run", F.sum("turn").over(in_hour))
        .groupBy("book", "hour", "run", "wide")
        .agg(
            F.min("orderbook_timestamp").alias("started_at"),
            F.max_by("next", "orderbook_timestamp").alias("ended_at"),
            F.sum("snapshots").alias("snapshots"),
            F.max("peak_spread").alias("peak_spread"),
            F.bool_or("opens_hour").alias("opens_hour"),
        )
    )
    columns = ["book", "started_at", "ended_at", "snapshots", "peak_spread"]
    at_edge = F.col("opens_hour") | F.col("ended_at").isNull()
    along = Window.partitionBy("book").orderBy("started_at")
    goes_on = F.col("opens_hour") & F.coalesce(F.lag("wide").over(along), F.lit(False))
    joined = (
        runs.where(at_edge)
        .select("*", F.when(goes_on, 0).otherwise(1).alias("begins"), F.coalesce("ended_at", F.lead("started_at").over(along)).alias("after"))
        .withColumn("episode", F.sum("begins").over(along))
        .where("wide")
        .groupBy("book", "episode")
        .agg(
            F.max_by("after", "started_at").alias("ended_at"),
            F.min("started_at").alias("started_at"),
            F.sum("snapshots").alias("snapshots"),
            F.max("peak_spread").alias("peak_spread"),
        )
    )
    return runs.where(F.col("wide") & ~at_edge).select(*columns).union(joined.select(*columns))


def time_weighted_spread(report: DataFrame, threshold: float = DEFAULT_THRESHOLD, hold_seconds: int = 300) -> DataFrame:
    """Per book and slot: seconds covered by a spread, the spread averaged over that
    time, and the seconds above the threshold.

    A spread holds until the book's next snapshot, for ``hold_seconds`` at most (up to
    one slot). The widest of several at one time counts. A snapshot without spread covers
    nothing.

    The next snapshot only matters within ``hold_seconds``. So each hour of a book is a
    group of its own, and also gets the first snapshots of the hour after it.
    """
    hold, slot, hour = (seconds * 1_000_000 for seconds in (hold_seconds, 60 * SLOT_MINUTES, 3600))
    moments = (
        report.where("book IS NOT NULL AND orderbook_timestamp IS NOT NULL")
        .groupBy("book", F.unix_micros("orderbook_timestamp").alias("at"))
        .agg(F.max("spread").alias("spread"))
    )
    into_hour = F.pmod("at", F.lit(hour))
    own = F.col("at") - into_hour
    seen = moments.withColumn("hour", F.explode(F.when(into_hour <= hold, F.array(own, own - hour)).otherwise(F.array(own))))
    following = F.lead("at").over(Window.partitionBy("book", "hour").orderBy("at"))
    held = seen.withColumn("until", F.least(following, F.col("at") + hold)).where((F.col("hour") == own) & F.col("spread").isNotNull())
    edge = F.col("at") - F.pmod("at", F.lit(slot)) + slot
    parts = F.array(F.struct("at", F.least("until", edge).alias("until")), F.struct(edge.alias("at"), "until"))
    covered = held.select("book", "spread", F.explode(parts).alias("part")).where("part.until > part.at")
    seconds = (F.col("part.until") - F.col("part.at")) / 1_000_000
    timed = covered.select("book", "spread", seconds.alias("seconds"), F.timestamp_micros("part.at").alias("orderbook_timestamp"))
    return assign_report_slot(timed).groupBy("book", "report_date", "slot").agg(
        F.sum("seconds").alias("covered_seconds"),
        (F.sum(F.col("spread") * F.col("seconds")) / F.sum("seconds")).alias("avg_spread"),
        F.sum(F.when(F.col("spread") > F.lit(threshold), F.col("seconds")).otherwise(0.0)).alias("wide_seconds"),
    )


def unit_prices(report_slots: DataFrame, day: dt.date | str, quote: str = "mxn") -> DataFrame:
    """What one unit of a currency was worth in ``quote`` on a day: the mean price of the
    book of both, midway between bid and ask. One row per currency, ``quote`` included."""
    suffix = f"_{quote}"
    traded = report_slots.where((F.col("report_date") == F.lit(dt.date.fromisoformat(str(day)))) & F.col("book").endswith(suffix))
    currency = F.expr(f"left(book, length(book) - {len(suffix)})")
    prices = traded.where("bid IS NOT NULL AND ask IS NOT NULL").groupBy(currency.alias("currency")).agg(F.avg((F.col("bid") + F.col("ask")) / 2).alias("price"))
    itself = report_slots.sparkSession.createDataFrame([(quote, 1.0)], "currency string, price double")
    return prices.where(F.col("currency") != quote).union(itself)
