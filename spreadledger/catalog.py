"""The registered queries: each takes a session and the folder holding the
input tables (``<root>/<table>.parquet``) and returns a DataFrame.

Parameters are keyword arguments whose defaults are the standard report
settings. Queries that store tables or run streams write into a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger import storage, workspace
from spreadledger.functions import placed_day
from spreadledger.operators import ingestion, order_books as ob, questions as q, warehouse as wh
from spreadledger.plans import landing, questions, running_totals, spread_report as sr, user_history, warehouse as wplan
from spreadledger.schemas import (
    BOOK_RESPONSES,
    BOOK_SNAPSHOTS,
    DIM_USERS,
    FCT_LOGINS_SUMMARY,
    FCT_TRANSACTIONS_SUMMARY,
    SPREAD_CHECK,
    SPREAD_REPORT_SLOTS,
)
from spreadledger.sinks import replace_partitions, write_daily_partitions, write_table
from spreadledger.sources import read_table, scan_landing, scan_partitions, stream_table
from spreadledger.streaming import jobs as streams
from spreadledger.versions import read_version

DAY = "2023-06-15"
MONTH_START, MONTH_END = "2023-06-01", "2023-06-30"
CURRENCY = "mxn"
REPLAY_HOURS = 8
WINDOW_START, WINDOW_END = "2024-06-01T00:00:00+00:00", "2024-06-01T00:10:00+00:00"
REFRESH_START, REFRESH_END = "2024-05-31T00:00:00", "2024-06-02T00:00:00"


# ---------------------------------------------------------------- inputs


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _tx_fact(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return wh.fct_transactions_summary(_t(spark, root, "deposits"), _t(spark, root, "withdrawals"), distinct)


def _login_fact(spark: SparkSession, root: str) -> DataFrame:
    return wh.fct_logins_summary(_t(spark, root, "app_events"))


def _dim(spark: SparkSession, root: str, logins_only: bool = False) -> DataFrame:
    t = {n: _t(spark, root, n) for n in ("user_ids", "deposits", "withdrawals", "app_events")}
    return wh.dim_users_from_exports(t["user_ids"], t["deposits"], t["withdrawals"], t["app_events"], logins_only)


def _placed_range(frames: list[DataFrame]) -> tuple[dt.date, dt.date] | None:
    """First and last placed day over the exports, from one global aggregate."""
    days = None
    for frame in frames:
        part = frame.select(placed_day("event_timestamp").alias("day"))
        days = part if days is None else days.unionByName(part)
    row = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def most_active_user(spark: SparkSession, root: str) -> str | None:
    """The user id with the most app events (ties: the smallest id)."""
    top = (
        _t(spark, root, "app_events")
        .groupBy("user_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("user_id").asc())
        .first()
    )
    return None if top is None else top["user_id"]


# ---------------------------------------------------------------- order books


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """Order-book payloads of every successful captured reply, for all books."""
    return ob.unwrap_responses(_t(spark, root, "book_responses"))


def response_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replies and unusable replies per requested book and HTTP status."""
    return ingestion.response_error_summary(_t(spark, root, "book_responses"))


def land_order_book_responses(spark: SparkSession, root: str, books=landing.DEFAULT_BOOKS) -> DataFrame:
    """Lands the default books' successful replies as NDJSON by capture hour and reads the landing zone back."""
    out = workspace.run_folder(spark, "landing")
    return landing.land_order_book_responses(_t(spark, root, "book_responses"), out, books)


def stream_land_order_books(spark: SparkSession, root: str, books=landing.DEFAULT_BOOKS) -> DataFrame:
    """The landing job as a stream with a 1-second trigger and a checkpoint; returns the landing zone read back."""
    work = workspace.run_folder(spark, "stream-landing")
    replies = stream_table(spark, root, "book_responses", BOOK_RESPONSES)
    query = streams.stream_land_order_books(replies, f"{work}/landing", f"{work}/checkpoint", books, seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return scan_landing(spark, f"{work}/landing")


def snapshots_in_window(spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Landed snapshots whose exchange time lies in a closed minute-precision window."""
    return ob.filter_time_window(_t(spark, root, "book_snapshots"), start, end, closed="both")


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    """Book, best bid and best ask of every landed snapshot row."""
    return ob.top_of_book(_t(spark, root, "book_snapshots"))


def dedup_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per (updated_at, sequence), keeping the first-arrived copy."""
    return ob.dedup_snapshots(_t(spark, root, "book_snapshots"))


def dedup_snapshots_by_book(spark: SparkSession, root: str) -> DataFrame:
    """One row per (book, updated_at, sequence), keeping the first-arrived copy."""
    return ob.dedup_snapshots(_t(spark, root, "book_snapshots"), keys=("book", "updated_at", "sequence"), keys_first=True)


def spread_report(spark: SparkSession, root: str) -> DataFrame:
    """The bid-ask spread report: one row per distinct snapshot."""
    return ob.spread_report(_t(spark, root, "book_snapshots"))


def spread_report_slots(spark: SparkSession, root: str) -> DataFrame:
    """The spread report with each row's UTC date and 10-minute slot."""
    return ob.spread_report_slots(_t(spark, root, "book_snapshots"))


def spread_threshold_check(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """The advisory check over the whole report: rows above the threshold and whether it passes."""
    return ob.spread_threshold_check(spread_report(spark, root), threshold)


def spread_check_by_slot(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """The threshold check for each 10-minute slot."""
    return ob.spread_check_by_slot(spread_report_slots(spark, root), threshold)


def spread_slot_stats(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Snapshot counts and spread range, mean and breaches per book and slot."""
    return ob.spread_slot_stats(spread_report_slots(spark, root), threshold)


def wide_spreads(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Report rows above the threshold, for follow-up."""
    return ob.wide_spreads(spread_report_slots(spark, root), threshold)


def crossed_books(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose best bid is above the best ask."""
    return ob.crossed_books(spread_report_slots(spark, root))


def daily_spread_summary(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Per book and day: snapshots, spread mean and maximum, breaches and crossed books."""
    return ob.daily_spread_summary(spread_report_slots(spark, root), threshold)


def market_depth_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Average tradable amount within one percent of the best prices, per book and slot."""
    return ob.market_depth_by_slot(_t(spark, root, "book_snapshots"))


def wide_spread_episodes(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Runs of consecutive spreads above the threshold, one row each, to notify once."""
    return ob.wide_spread_episodes(spread_report(spark, root), threshold)


def time_weighted_spread(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Spread averaged over time, and time above the threshold, per book and slot."""
    return ob.time_weighted_spread(spread_report(spark, root), threshold)


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile spread per book and day."""
    return ob.approx_spread_quantiles(spread_report_slots(spark, root))


def snapshot_duplicates_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct snapshots and repeats per landing hour."""
    return ingestion.snapshot_duplicates_by_hour(_t(spark, root, "book_snapshots"))


def snapshot_gaps(spark: SparkSession, root: str, limit_seconds: int = 300) -> DataFrame:
    """Stretches longer than the limit in which a book produced no snapshot."""
    return ingestion.snapshot_gaps(ob.snapshot_books(_t(spark, root, "book_snapshots")), limit_seconds)


def late_snapshots(spark: SparkSession, root: str, lateness_minutes: int = 10) -> DataFrame:
    """Slots that received snapshots after a streaming report would have closed them."""
    return ingestion.late_snapshots(_t(spark, root, "book_snapshots"), lateness_minutes)


def refresh_spread_report(spark: SparkSession, root: str, start: str = REFRESH_START, end: str = REFRESH_END) -> DataFrame:
    """Rebuilds and stores the report slots of a range, runs the check, returns the stored rows."""
    out = workspace.run_folder(spark, "spread-report")
    return sr.refresh_spread_report(_t(spark, root, "book_snapshots"), out, start, end).report


def _stream_report_into(spark: SparkSession, root: str, work: str, hours: int = REPLAY_HOURS) -> str:
    """Publishes the report of ``book_snapshots`` as a stream that sees them in the order
    of arrival, a few hours at a time, and stops and restarts in between.

    The table is written out once by period of arrival. Each period then appears in the
    stream's folder in one step and is taken whole before the next, so that no file of it
    can move the watermark past another. The report's state holds only the keys within its
    lateness allowance."""
    staged, arrivals, report_root = f"{work}/staged", f"{work}/arrivals", f"{work}/report"
    period = F.floor(F.unix_seconds("arrived_at") / (3600 * hours))
    snapshots = _t(spark, root, "book_snapshots").withColumn("period", period)
    snapshots.hint("rebalance", "period").write.partitionBy("period").parquet(staged)
    periods = [name for name in storage.names(spark, staged) if name.startswith("period=")]
    for name in sorted(periods, key=lambda name: int(name.split("=")[1])):
        storage.move(spark, f"{staged}/{name}", f"{arrivals}/{name}")
        landed = spark.readStream.schema(BOOK_SNAPSHOTS).parquet(arrivals).drop("period")
        streams.stream_spread_report(landed, report_root, f"{work}/report-checkpoint", available_now=True).awaitTermination()
    return report_root


def stream_spread_report(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the report as a stream (bounded dedup state) and returns the published rows."""
    work = workspace.run_folder(spark, "stream-report")
    report_root = _stream_report_into(spark, root, work)
    return spark.read.schema(SPREAD_REPORT_SLOTS).parquet(report_root).select(*SPREAD_REPORT_SLOTS.fieldNames())


def stream_spread_report_lag(spark: SparkSession, root: str) -> DataFrame:
    """Streams the report, then tells how long after each slot its last row was published."""
    report_root = _stream_report_into(spark, root, workspace.run_folder(spark, "stream-lag"))
    keys = spark.read.schema("orderbook_timestamp timestamp, sequence string").parquet(report_root)
    return streams.publishing_lag(keys, _t(spark, root, "book_snapshots"))


def stream_latest_books(spark: SparkSession, root: str) -> DataFrame:
    """Keeps a board of each book's newest prices over the snapshot stream; returns the final board."""
    work = workspace.run_folder(spark, "latest-books")
    snapshots = stream_table(spark, root, "book_snapshots", BOOK_SNAPSHOTS)
    streams.stream_latest_books(snapshots, f"{work}/board", f"{work}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{work}/board")


def stream_spread_alerts(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Streams the report, then alerts once on each published row above the threshold."""
    work = workspace.run_folder(spark, "stream-alerts")
    report_root = _stream_report_into(spark, root, work)
    alerts = streams.stream_spread_alerts(
        streams.read_report_stream(spark, report_root), f"{work}/alerts", f"{work}/alerts-checkpoint", threshold
    )
    try:
        alerts.processAllAvailable()
    finally:
        alerts.stop()
    return spark.read.schema(SPREAD_REPORT_SLOTS).parquet(f"{work}/alerts").select(*SPREAD_REPORT_SLOTS.fieldNames())


def stream_spread_check(spark: SparkSession, root: str, threshold: float = ob.DEFAULT_THRESHOLD) -> DataFrame:
    """Keeps the threshold check current over a stream of report rows; returns the final check."""
    work = workspace.run_folder(spark, "stream-check")
    report_root = f"{work}/report"
    write_table(spread_report_slots(spark, root), report_root)
    check = streams.stream_spread_check(
        streams.read_report_stream(spark, report_root), f"{work}/check", f"{work}/check-checkpoint", threshold
    )
    try:
        check.processAllAvailable()
    finally:
        check.stop()
    return spark.read.schema(SPREAD_CHECK).parquet(f"{work}/check")


# ---------------------------------------------------------------- warehouse


def raw_rows_for_days(spark: SparkSession, root: str, first: str = MONTH_START, last: str = MONTH_END) -> DataFrame:
    """Stores the deposit rows of a day range as daily slices and reads them back."""
    deposits = _t(spark, root, "deposits")
    out = workspace.run_folder(spark, "raw-deposits")
    write_daily_partitions(wh.with_day(deposits), out, first, last)
    schema = T.StructType(deposits.schema.fields + [T.StructField("date", T.DateType())])
    stored = scan_partitions(spark, out, schema, start=first, end=last)
    return stored.select(*deposits.columns, "date")


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows that cannot be placed on any day, for quarantine."""
    return wh.rejected_transactions(_t(spark, root, "deposits"), _t(spark, root, "withdrawals"))


def union_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily transaction rows of placed deposits and withdrawals."""
    return wh.union_transactions(_t(spark, root, "deposits"), _t(spark, root, "withdrawals"))


def union_transactions_all(spark: SparkSession, root: str) -> DataFrame:
    """Daily transaction rows of placed deposits and withdrawals, repeats kept."""
    return wh.union_transactions(_t(spark, root, "deposits"), _t(spark, root, "withdrawals"), distinct=False)


def _stored_fact(spark: SparkSession, fact: DataFrame, schema, name: str) -> DataFrame:
    """The fact stored by date in a new folder, where no old day can go stale."""
    out = workspace.run_folder(spark, name)
    replace_partitions(fact, out, ["date"])
    return scan_partitions(spark, out, schema).select(*schema.fieldNames())


def fct_transactions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Builds the daily transactions fact, stores it by date and reads it back."""
    return _stored_fact(spark, _tx_fact(spark, root), FCT_TRANSACTIONS_SUMMARY, "fct-transactions")


def fct_transactions_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """The daily transactions fact counted over every placed row."""
    return _tx_fact(spark, root, distinct=False)


def fct_logins_summary(spark: SparkSession, root: str) -> DataFrame:
    """Builds the daily logins fact, stores it by date and reads it back."""
    return _stored_fact(spark, _login_fact(spark, root), FCT_LOGINS_SUMMARY, "fct-logins")


def stored_fact_days(spark: SparkSession, root: str, first: str = MONTH_START, last: str = MONTH_END) -> DataFrame:
    """Reads a day range of the transactions fact stored by date."""
    out = workspace.run_folder(spark, "stored-fact")
    days = _placed_range([_t(spark, root, "deposits"), _t(spark, root, "withdrawals")])
    if days is not None:
        write_daily_partitions(_tx_fact(spark, root), out, *days)
    stored = scan_partitions(spark, out, FCT_TRANSACTIONS_SUMMARY, start=first, end=last)
    return stored.select(*FCT_TRANSACTIONS_SUMMARY.fieldNames())


def latest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the last completed deposit and withdrawal days."""
    return wh.latest_transactions_from_exports(_t(spark, root, "deposits"), _t(spark, root, "withdrawals"))


def latest_logins(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the last day with any app event."""
    return wh.latest_logins_from_exports(_t(spark, root, "app_events"))


def latest_true_logins(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the last day with a real login event."""
    return wh.latest_logins_from_exports(_t(spark, root, "app_events"), logins_only=True)


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Builds the user dimension, replaces the stored table whole and reads it back."""
    out = workspace.run_folder(spark, "dim-users")
    write_table(_dim(spark, root), out)
    return spark.read.parquet(out)


def dim_users_true_logins(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension with real-login days only."""
    return _dim(spark, root, logins_only=True)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Stores raw slices and both facts for every placed day and rebuilds the stored dimension."""
    exports = {name: _t(spark, root, name) for name in ("deposits", "withdrawals", "app_events", "user_ids")}
    days = _placed_range([exports["deposits"], exports["withdrawals"], exports["app_events"]])
    out = workspace.run_folder(spark, "warehouse")
    if days is None:
        return wh.empty_dim_users(exports["user_ids"])
    return wplan.refresh_warehouse(spark, exports, out, *days)


def upsert_dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Maintains the stored dimension by merging every placed day, one merge per day."""
    out = workspace.run_folder(spark, "dim-upsert")
    exports = {name: _t(spark, root, name) for name in ("deposits", "withdrawals", "app_events")}
    days = _placed_range(list(exports.values()))
    dim = wplan.start_dim_users(spark, _t(spark, root, "user_ids"), out)
    if days is None:
        return dim
    activity = wplan.store_daily_activity(spark, out, _tx_fact(spark, root), _login_fact(spark, root), *days)
    for row in activity.select("date").distinct().orderBy("date").toLocalIterator():
        dim = wplan.upsert_dim_users(spark, out, row["date"], activity)
    return dim


def publish_warehouse(spark: SparkSession, root: str, first_until: str = "2023-06-30") -> DataFrame:
    """Publishes the warehouse of the days up to ``first_until`` and then of all days, each as
    one version, and returns the dimension of both."""
    out = workspace.run_folder(spark, "published-warehouse")
    exports = {name: _t(spark, root, name) for name in ("deposits", "withdrawals", "app_events", "user_ids")}
    numbers = [wplan.publish_warehouse(spark, exports, out, last) for last in (first_until, None)]
    versions = [read_version(spark, out, "dim_users", DIM_USERS, n).select(F.lit(n).alias("version"), "*") for n in numbers]
    return versions[0].union(versions[1])


def extend_running_deposits(spark: SparkSession, root: str, late_first: str = "2023-03-01", late_last: str = "2023-03-31") -> DataFrame:
    """Keeps running deposit counts over three runs: the days before a late stretch, those
    after it, then the stretch itself, which corrects the days after it."""
    out, fact, day = workspace.run_folder(spark, "running-deposits"), _tx_fact(spark, root), F.col("date")
    for part in (day < late_first, day > late_last, day.between(late_first, late_last)):
        running_totals.extend_running_deposits(spark, out, fact.where(part))
    return running_totals.stored_running_deposits(spark, out)


def user_activity_history(spark: SparkSession, root: str) -> DataFrame:
    """Stores both facts as one history, bucketed by user, and reads it back."""
    out = workspace.run_folder(spark, "user-history")
    table = out.rsplit("/", 1)[1].replace("-", "_")
    return user_history.store_user_history(_tx_fact(spark, root), _login_fact(spark, root), table, out)


# ---------------------------------------------------------------- questions


def answer_business_questions(
    spark: SparkSession, root: str, day: str = DAY, currency: str = CURRENCY, first: str = MONTH_START, last: str = MONTH_END
) -> DataFrame:
    """Stores the warehouse, registers its tables by name and answers all eight questions in SQL."""
    out = workspace.run_folder(spark, "question-warehouse")
    layout = wplan.WarehouseLayout(out)
    replace_partitions(_tx_fact(spark, root), layout.fct_transactions_summary, ["date"])
    replace_partitions(_login_fact(spark, root), layout.fct_logins_summary, ["date"])
    wplan.rebuild_dim_users(spark, _t(spark, root, "user_ids"), out)
    questions.register_warehouse(spark, out)
    return questions.answer_questions(spark, most_active_user(spark, root), day, currency, first, last)


def active_users(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Distinct users with a transaction of any status on a day."""
    return q.active_users(_tx_fact(spark, root), day)


def users_without_deposit(spark: SparkSession, root: str) -> DataFrame:
    """Listed users who never made a completed deposit."""
    return q.users_without_deposit(_dim(spark, root))


def users_without_login(spark: SparkSession, root: str) -> DataFrame:
    """Listed users with no recorded app event."""
    return q.users_without_login(_dim(spark, root))


def running_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with the user's running count of completed deposits."""
    return q.running_deposits(_tx_fact(spark, root))


def frequent_depositors(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Users active on a day with more than five completed deposits up to it."""
    return q.frequent_depositors(_tx_fact(spark, root), day)


def frequent_depositors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """For every day, the active users with more than five completed deposits up to it."""
    return q.frequent_depositors_by_day(_tx_fact(spark, root))


def last_login(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """The stored latest login day of one user (by default the most active one)."""
    user_id = most_active_user(spark, root) if user_id is None else user_id
    return q.last_login(_dim(spark, root), user_id)


def logins_between(
    spark: SparkSession, root: str, user_id: str | None = None, first: str = MONTH_START, last: str = MONTH_END
) -> DataFrame:
    """One user's login events between two days (by default the most active user)."""
    user_id = most_active_user(spark, root) if user_id is None else user_id
    return q.logins_between(_login_fact(spark, root), user_id, first, last)


def currencies_deposited(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Currencies with a completed deposit on a day."""
    return q.currencies_deposited(_tx_fact(spark, root), day)


def currencies_withdrawn(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Currencies with a completed withdrawal on a day."""
    return q.currencies_withdrawn(_tx_fact(spark, root), day)


def total_deposited(spark: SparkSession, root: str, day: str = DAY, currency: str = CURRENCY) -> DataFrame:
    """Completed deposits in one currency on a day."""
    return q.total_deposited(_tx_fact(spark, root), day, currency)


def active_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with any transaction, per day."""
    return q.active_users_by_day(_tx_fact(spark, root))


def approx_active_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily active users, from one sketch per day."""
    return q.approx_active_users_by_day(_tx_fact(spark, root))


def approx_active_users_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Approximate unique active users per Monday-started week, from mergeable daily sketches."""
    return q.approx_active_users_by_week(_tx_fact(spark, root))


def deposit_totals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Completed deposit amount, count and depositors per day and currency."""
    return q.deposit_totals_by_day(_tx_fact(spark, root))


def withdrawal_totals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Completed withdrawal amount, count and withdrawers per day and currency."""
    return q.withdrawal_totals_by_day(_tx_fact(spark, root))


def net_flow_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Completed deposits, withdrawals and their net per day and currency."""
    return q.net_flow_by_day(_tx_fact(spark, root))


def flows_in_mxn_by_day(spark: SparkSession, root: str, price_day: str = "2024-06-01") -> DataFrame:
    """Completed deposits and withdrawals per day in pesos, at the prices of one day."""
    return q.valued_flows_by_day(_tx_fact(spark, root), ob.unit_prices(spread_report_slots(spark, root), price_day))


def currency_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct currencies deposited and withdrawn per day."""
    return q.currency_counts_by_day(_tx_fact(spark, root))


def login_totals_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: login events, login days, event days and first and last day."""
    return q.login_totals_by_user(_login_fact(spark, root))


def login_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: users with events, users who logged in and login events."""
    return q.login_users_by_day(_login_fact(spark, root))


def user_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime completed totals per user and currency."""
    return q.user_currency_totals(_tx_fact(spark, root))


def unlisted_users(spark: SparkSession, root: str) -> DataFrame:
    """Users acting in the exports but missing from the user list."""
    t = {n: _t(spark, root, n) for n in ("deposits", "withdrawals", "app_events", "user_ids")}
    return q.unlisted_users(t["deposits"], t["withdrawals"], t["app_events"], t["user_ids"])


def new_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Users acting for the first time, per day."""
    t = {n: _t(spark, root, n) for n in ("deposits", "withdrawals", "app_events")}
    return q.new_users_by_day(t["deposits"], t["withdrawals"], t["app_events"])


def user_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Users of each monthly cohort who were active again in later months."""
    return q.user_retention_by_month(_tx_fact(spark, root, distinct=False))


def duplicate_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """User ids listed more than once."""
    return q.duplicate_user_ids(_t(spark, root, "user_ids"))
