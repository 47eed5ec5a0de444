"""Warehouse operators: place raw export rows on days and build the star schema.

A row's day is the date written at the start of its ``event_timestamp`` text
(see :func:`spreadledger.functions.placed_day`); rows without one are unplaced
and quarantined instead of being guessed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.functions import placed_day

COMPLETE = "complete"
LOGIN_TEXT = "login"


def with_day(exports: DataFrame, column: str = "date") -> DataFrame:
    """The rows with their placed day added as ``column`` (NULL when unplaced)."""
    return exports.withColumn(column, placed_day("event_timestamp"))


def _day_lit(day: dt.date | str) -> Column:
    return F.lit(dt.date.fromisoformat(str(day)))


def filter_event_day(exports: DataFrame, start: dt.date | str, end: dt.date | str | None = None) -> DataFrame:
    """Raw rows placed on ``start`` (or between ``start`` and ``end`` inclusive),
    columns unchanged plus ``date``; repeated rows are kept."""
    end = start if end is None else end
    return with_day(exports).where(F.col("date").between(_day_lit(start), _day_lit(end)))


def rejected_transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Transaction rows that cannot be placed on any day, for quarantine."""

    def unplaced(frame: DataFrame, source: str, id_col: str) -> DataFrame:
        return frame.where(placed_day("event_timestamp").isNull()).select(
            F.lit(source).alias("source"),
            F.col(id_col).alias("transaction_id"),
            "event_timestamp",
        )

    return unplaced(deposits, "deposit", "deposit_id").unionByName(
        unplaced(withdrawals, "withdrawal", "withdrawal_id")
    )


def union_transactions(deposits: DataFrame, withdrawals: DataFrame, distinct: bool = True) -> DataFrame:
    """Placed deposits and withdrawals as daily transaction rows
    ``(date, user_id, transaction_type, interface, amount, currency, tx_status)``.

    With ``distinct`` the result is a set (NULL equal to NULL), so two equal
    transactions of one user on one day count once; ``distinct=False`` keeps
    every placed row.
    """

    def shape(frame: DataFrame, kind: str, interface: Column) -> DataFrame:
        return (
            frame.select(
                placed_day("event_timestamp").alias("date"),
                "user_id",
                F.lit(kind).alias("transaction_type"),
                interface.alias("interface"),
                "amount",
                "currency",
                "tx_status",
            )
            .where(F.col("date").isNotNull())
        )

    rows = shape(withdrawals, "withdrawal", F.col("interface")).unionByName(
        shape(deposits, "deposit", F.lit(None).cast("string"))
    )
    return rows.distinct() if distinct else rows


def fct_transactions_summary(deposits: DataFrame, withdrawals: DataFrame, distinct: bool = True) -> DataFrame:
    """The daily transactions fact over :func:`union_transactions`; with
    ``distinct=False`` equal transactions on one day all count."""
    return summarise_transactions(union_transactions(deposits, withdrawals, distinct=distinct))


def summarise_transactions(transactions: DataFrame) -> DataFrame:
    """Daily fact per ``(date, user_id, currency)``: completed deposit and
    withdrawal amounts and counts, and ``total_tx`` over every status.

    Amounts of other rows add 0, so an amount is NULL only when every row of the
    group is a completed transfer of that direction with a NULL amount. One
    hash aggregate computes all five measures, combined map-side first.
    """
    complete = F.col("tx_status") == F.lit(COMPLETE)
    deposit = (F.col("transaction_type") == "deposit") & complete
    withdrawal = (F.col("transaction_type") == "withdrawal") & complete
    zero = F.lit(0.0)
    return transactions.groupBy("date", "user_id", "currency").agg(
        F.sum(F.when(deposit, F.col("amount")).otherwise(zero)).alias("deposit_amt"),
        F.sum(F.when(withdrawal, F.col("amount")).otherwise(zero)).alias("withdrawal_amt"),
        F.count_if(deposit).alias("deposit_tx"),
        F.count_if(withdrawal).alias("withdrawal_tx"),
        F.count(F.lit(1)).alias("total_tx"),
    )


def fct_logins_summary(app_events: DataFrame) -> DataFrame:
    """Daily fact per ``(date, user_id)`` with any placed event: how many event
    names contain 'login', case-sensitively. Days with other events only give 0."""
    login = F.col("event_name").contains(LOGIN_TEXT)
    return (
        with_day(app_events)
        .where(F.col("date").isNotNull())
        .groupBy("date", "user_id")
        .agg(F.count_if(login).alias("login_events"))
    )


def latest_transactions(tx_fact: DataFrame) -> DataFrame:
    """Per user: the last day with a completed deposit and with a completed
    withdrawal; NULL when there was none."""
    return tx_fact.groupBy("user_id").agg(
        F.max(F.when(F.col("deposit_tx") > 0, F.col("date"))).alias("latest_deposit_ts"),
        F.max(F.when(F.col("withdrawal_tx") > 0, F.col("date"))).alias("latest_withdrawal_ts"),
    )


def latest_logins(login_fact: DataFrame, logins_only: bool = False) -> DataFrame:
    """Per user: the last day in the login fact. By default any event counts, as
    the warehouse records it; ``logins_only`` requires a real login that day."""
    day = F.col("date")
    if logins_only:
        day = F.when(F.col("login_events") > 0, day)
    return login_fact.groupBy("user_id").agg(F.max(day).alias("latest_login_ts"))


def latest_transactions_from_exports(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """:func:`latest_transactions` straight from the placed transaction rows: a
    user has ``deposit_tx > 0`` on a day exactly when a completed deposit is
    placed on it. One pre-aggregated group-by instead of the fact's distinct,
    its aggregation and a group-by per user."""
    rows = union_transactions(deposits, withdrawals, distinct=False)
    complete = F.col("tx_status") == F.lit(COMPLETE)
    kind = F.col("transaction_type")
    return rows.groupBy("user_id").agg(
        F.max(F.when((kind == "deposit") & complete, F.col("date"))).alias("latest_deposit_ts"),
        F.max(F.when((kind == "withdrawal") & complete, F.col("date"))).alias("latest_withdrawal_ts"),
    )


def latest_logins_from_exports(app_events: DataFrame, logins_only: bool = False) -> DataFrame:
    """:func:`latest_logins` straight from the placed app events, in one group-by."""
    placed = with_day(app_events).where(F.col("date").isNotNull())
    day = F.when(F.col("event_name").contains(LOGIN_TEXT), F.col("date")) if logins_only else F.col("date")
    return placed.groupBy("user_id").agg(F.max(day).alias("latest_login_ts"))


def _latest_by_user(tx_fact: DataFrame, login_fact: DataFrame, logins_only: bool) -> DataFrame:
    """The three latest days of every user in one aggregation (one shuffle)
    instead of one per fact plus a join between them."""
    none = F.lit(None).cast("date")
    tx = tx_fact.select(
        "user_id",
        F.when(F.col("deposit_tx") > 0, F.col("date")).alias("dep"),
        F.when(F.col("withdrawal_tx") > 0, F.col("date")).alias("wd"),
        none.alias("login"),
    )
    login_day = F.col("date")
    if logins_only:
        login_day = F.when(F.col("login_events") > 0, login_day)
    logins = login_fact.select("user_id", none.alias("dep"), none.alias("wd"), login_day.alias("login"))
    return (
        tx.unionByName(logins)
        .groupBy("user_id")
        .agg(
            F.max("dep").alias("latest_deposit_ts"),
            F.max("wd").alias("latest_withdrawal_ts"),
            F.max("login").alias("latest_login_ts"),
        )
    )


def listed_with(latest: DataFrame, user_ids: DataFrame) -> DataFrame:
    """One row per listing of a user with their latest days.

    Listings are counted per id and task first, joined once and repeated after,
    so an id or NULL that makes up much of the list is one row per task in the join."""
    listed = user_ids.groupBy(F.col("user_id").alias("id"), F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).cast("int").alias("listings"))
    joined = listed.join(latest, listed["id"] == latest["user_id"], "left")
    repeated = joined.withColumn("listing", F.explode(F.array_repeat(F.lit(True), F.col("listings"))))
    return repeated.select("id", "latest_deposit_ts", "latest_withdrawal_ts", "latest_login_ts")


def dim_users(user_ids: DataFrame, tx_fact: DataFrame, login_fact: DataFrame, logins_only: bool = False) -> DataFrame:
    """The user dimension: one row per listed user (duplicates, variants and NULL
    kept) with their latest completed deposit, completed withdrawal and login
    days, matched on exact equality. Users found only in the facts get no row.
    """
    return listed_with(_latest_by_user(tx_fact, login_fact, logins_only), user_ids)


def latest_activity(
    deposits: DataFrame, withdrawals: DataFrame, app_events: DataFrame, logins_only: bool = False
) -> DataFrame:
    """Per user, the latest completed deposit, completed withdrawal and event
    days straight from the placed export rows.

    Equal to taking them from the two facts: a user has ``deposit_tx > 0`` on a
    day exactly when a completed deposit is placed on it, and a login-fact row
    exactly when an event is. One pre-aggregated group-by replaces the facts'
    distinct and aggregation shuffles.
    """
    none = F.lit(None).cast("date")
    day = placed_day("event_timestamp")
    complete = F.col("tx_status") == F.lit(COMPLETE)
    dep = deposits.select("user_id", F.when(complete, day).alias("dep"), none.alias("wd"), none.alias("login"))
    wd = withdrawals.select("user_id", none.alias("dep"), F.when(complete, day).alias("wd"), none.alias("login"))
    login_day = F.when(F.col("event_name").contains(LOGIN_TEXT), day) if logins_only else day
    events = app_events.select("user_id", none.alias("dep"), none.alias("wd"), login_day.alias("login"))
    return (
        dep.unionByName(wd)
        .unionByName(events)
        .groupBy("user_id")
        .agg(
            F.max("dep").alias("latest_deposit_ts"),
            F.max("wd").alias("latest_withdrawal_ts"),
            F.max("login").alias("latest_login_ts"),
        )
    )


def dim_users_from_exports(
    user_ids: DataFrame, deposits: DataFrame, withdrawals: DataFrame, app_events: DataFrame, logins_only: bool = False
) -> DataFrame:
    """:func:`dim_users` computed from the exports without building the facts:
    one aggregation shuffle plus the join of the user list."""
    return listed_with(latest_activity(deposits, withdrawals, app_events, logins_only), user_ids)


def empty_dim_users(user_ids: DataFrame) -> DataFrame:
    """The dimension before any day is merged: every listed user, no dates."""
    none = F.lit(None).cast("date")
    return user_ids.select(
        F.col("user_id").alias("id"),
        none.alias("latest_deposit_ts"),
        none.alias("latest_withdrawal_ts"),
        none.alias("latest_login_ts"),
    )


def daily_user_activity(tx_fact: DataFrame, login_fact: DataFrame) -> DataFrame:
    """One row per (date, user_id) present in either fact: the date itself in
    ``latest_deposit_ts`` when a completed deposit happened that day, likewise
    for withdrawals, and in ``latest_login_ts`` for any event. It is what a
    day contributes to the dimension, ready to merge."""
    none = F.lit(None).cast("date")
    day = F.col("date")
    tx = tx_fact.select(
        "date",
        "user_id",
        F.when(F.col("deposit_tx") > 0, day).alias("dep"),
        F.when(F.col("withdrawal_tx") > 0, day).alias("wd"),
        none.alias("login"),
    )
    logins = login_fact.select("date", "user_id", none.alias("dep"), none.alias("wd"), day.alias("login"))
    return (
        tx.unionByName(logins)
        .groupBy("date", "user_id")
        .agg(
            F.max("dep").alias("latest_deposit_ts"),
            F.max("wd").alias("latest_withdrawal_ts"),
            F.max("login").alias("latest_login_ts"),
        )
    )


DIM_DATES = ("latest_deposit_ts", "latest_withdrawal_ts", "latest_login_ts")


def merge_activity_into_dim(dim: DataFrame, activity: DataFrame) -> DataFrame:
    """The dimension with activity merged in: each date becomes the later of
    its value and the activity's. ``activity`` holds at most one row per user,
    such as one day of :func:`daily_user_activity`. Merging is idempotent and
    commutative, so days may be merged twice or in any order."""
    merged = dim.join(activity, dim["id"] == activity["user_id"], "left")
    return merged.select("id", *[F.greatest(dim[c], activity[c]).alias(c) for c in DIM_DATES])


def merge_into_dim(dim: DataFrame, tx_fact: DataFrame, login_fact: DataFrame) -> DataFrame:
    """The dimension with the given fact rows, of any days, merged in."""
    per_user = daily_user_activity(tx_fact, login_fact).groupBy("user_id").agg(
        *[F.max(c).alias(c) for c in DIM_DATES]
    )
    return merge_activity_into_dim(dim, per_user)
