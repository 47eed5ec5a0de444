"""Questions answered from the star schema, and daily analytics over it.

Each takes the built facts or dimension. Day filters apply before any
per-user work, so Catalyst pushes them below the aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.functions import placed_day

FREQUENT_DEPOSITS = 5


def _day(day: dt.date | str) -> Column:
    return F.lit(dt.date.fromisoformat(str(day)))


def active_users(tx_fact: DataFrame, day: dt.date | str) -> DataFrame:
    """One row: distinct users with a transaction of any status that day (0 if none)."""
    return tx_fact.where(F.col("date") == _day(day)).agg(
        F.count_distinct("user_id").alias("active_users")
    )


def users_without_deposit(dim: DataFrame) -> DataFrame:
    """Listed users who never made a completed deposit, one row per dimension row."""
    return dim.where(F.col("latest_deposit_ts").isNull()).select(F.col("id").alias("user_id"))


def users_without_login(dim: DataFrame) -> DataFrame:
    """Listed users with no recorded app event, one row per dimension row."""
    return dim.where(F.col("latest_login_ts").isNull()).select(F.col("id").alias("user_id"))


def running_deposits(tx_fact: DataFrame) -> DataFrame:
    """Each fact row with ``running_sum``: the user's completed deposits up to and
    including that day over every currency. A user's rows of one day are peers
    (RANGE frame) and share one value. A window partition holds one user's fact
    rows, bounded by days times currencies, however many transactions they made."""
    w = Window.partitionBy("user_id").orderBy("date")
    return tx_fact.withColumn("running_sum", F.sum("deposit_tx").over(w))


def frequent_depositors(tx_fact: DataFrame, day: dt.date | str, more_than: int = FREQUENT_DEPOSITS) -> DataFrame:
    """Users with a fact row on ``day`` whose completed deposits up to that day
    exceed ``more_than``. Equal to filtering :func:`running_deposits` on the day,
    but computed as one pre-aggregated group-by on the rows up to the day."""
    d = _day(day)
    return (
        tx_fact.where(F.col("date") <= d)
        .groupBy("user_id")
        .agg(F.sum("deposit_tx").alias("deposits"), F.max("date").alias("last_day"))
        .where((F.col("last_day") == d) & (F.col("deposits") > more_than))
        .select("user_id")
    )


def frequent_depositors_by_day(tx_fact: DataFrame, more_than: int = FREQUENT_DEPOSITS) -> DataFrame:
    """For every day, the users active that day whose running completed deposits
    exceed ``more_than``."""
    return (
        running_deposits(tx_fact)
        .where(F.col("running_sum") > more_than)
        .select("date", "user_id")
        .distinct()
    )


def last_login(dim: DataFrame, user_id: str) -> DataFrame:
    """The dimension's ``latest_login_ts`` for one id; no row for an unknown id."""
    return dim.where(F.col("id") == F.lit(user_id)).select("latest_login_ts")


def logins_between(login_fact: DataFrame, user_id: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """A user's login events between two days inclusive; no row when the user has
    no fact row in the range."""
    return (
        login_fact.where((F.col("user_id") == F.lit(user_id)) & F.col("date").between(_day(start), _day(end)))
        .groupBy("user_id")
        .agg(F.sum("login_events").alias("login_events"))
    )


def currencies_deposited(tx_fact: DataFrame, day: dt.date | str) -> DataFrame:
    """Distinct currencies, text as found, with a completed deposit that day."""
    return tx_fact.where((F.col("date") == _day(day)) & (F.col("deposit_tx") > 0)).select("currency").distinct()


def currencies_withdrawn(tx_fact: DataFrame, day: dt.date | str) -> DataFrame:
    """Distinct currencies, text as found, with a completed withdrawal that day."""
    return (
        tx_fact.where((F.col("date") == _day(day)) & (F.col("withdrawal_tx") > 0)).select("currency").distinct()
    )


def total_deposited(tx_fact: DataFrame, day: dt.date | str, currency: str) -> DataFrame:
    """One row: completed deposits in ``currency`` (exact text) that day; NULL
    when no fact row matches."""
    return tx_fact.where((F.col("date") == _day(day)) & (F.col("currency") == F.lit(currency))).agg(
        F.sum("deposit_amt").alias("deposit_amt")
    )


def active_users_by_day(tx_fact: DataFrame) -> DataFrame:
    """Distinct users with any transaction, per day."""
    return tx_fact.groupBy("date").agg(F.count_distinct("user_id").alias("active_users"))


def approx_active_users_by_day(tx_fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily active users from one sketch per day: one pre-aggregated shuffle
    instead of a distinct count. Small days come out exact."""
    return daily_user_sketches(tx_fact, lg_config_k).select("date", F.hll_sketch_estimate("users_sketch").alias("active_users"))


def daily_user_sketches(tx_fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of the active users per day (about 16
    KiB each at ``lg_config_k=14``), built with map-side partial aggregation.
    Sketches of any set of days union into that set's unique users. Ids are hashed
    first, since sketches of text ignore the empty one."""
    users = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return tx_fact.groupBy("date").agg(F.hll_sketch_agg(users, F.lit(lg_config_k)).alias("users_sketch"))


def approx_active_users_by_week(tx_fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate unique active users per week (weeks start on Monday), from
    the union of the daily sketches: the week's user rows are never regrouped,
    so the cost is one sketch per day whatever the volume. Relative error is
    about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% by default)."""
    daily = daily_user_sketches(tx_fact, lg_config_k)
    week = F.date_trunc("week", F.col("date")).cast("date")
    return daily.groupBy(week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("active_users"),
        F.count(F.lit(1)).alias("active_days"),
    )


def deposit_totals_by_day(tx_fact: DataFrame) -> DataFrame:
    """Per day and currency with a completed deposit: amount, count and depositors.
    The fact holds one row per (date, user, currency), so depositors need no
    distinct."""
    has = F.col("deposit_tx") > 0
    return (
        tx_fact.groupBy("date", "currency")
        .agg(
            F.sum("deposit_amt").alias("deposit_amt"),
            F.sum("deposit_tx").alias("deposit_tx"),
            F.count_if(has).alias("depositors"),
        )
        .where(F.col("depositors") > 0)
    )


def withdrawal_totals_by_day(tx_fact: DataFrame) -> DataFrame:
    """Per day and currency with a completed withdrawal: amount, count and withdrawers."""
    has = F.col("withdrawal_tx") > 0
    return (
        tx_fact.groupBy("date", "currency")
        .agg(
            F.sum("withdrawal_amt").alias("withdrawal_amt"),
            F.sum("withdrawal_tx").alias("withdrawal_tx"),
            F.count_if(has).alias("withdrawers"),
        )
        .where(F.col("withdrawers") > 0)
    )


def net_flow_by_day(tx_fact: DataFrame) -> DataFrame:
    """Per day and currency: completed deposits in, withdrawals out, and the net."""
    zero = F.lit(0.0)
    return (
        tx_fact.groupBy("date", "currency")
        .agg(
            F.coalesce(F.sum("deposit_amt"), zero).alias("deposited"),
            F.coalesce(F.sum("withdrawal_amt"), zero).alias("withdrawn"),
        )
        .withColumn("net", F.col("deposited") - F.col("withdrawn"))
    )


def currency_counts_by_day(tx_fact: DataFrame) -> DataFrame:
    """Per day: distinct non-NULL currencies deposited and withdrawn. Two small
    aggregations (per currency, then per day) instead of two distinct counts."""
    per_currency = tx_fact.groupBy("date", "currency").agg(
        F.max(F.col("deposit_tx") > 0).alias("deposited"),
        F.max(F.col("withdrawal_tx") > 0).alias("withdrawn"),
    )
    named = F.col("currency").isNotNull()
    return per_currency.groupBy("date").agg(
        F.count_if(named & F.col("deposited")).alias("deposit_currencies"),
        F.count_if(named & F.col("withdrawn")).alias("withdrawal_currencies"),
    )


def login_totals_by_user(login_fact: DataFrame) -> DataFrame:
    """Per user over the whole history: login events, login days, event days and
    the first and last event day."""
    return login_fact.groupBy("user_id").agg(
        F.sum("login_events").alias("login_events"),
        F.count_if(F.col("login_events") > 0).alias("login_days"),
        F.count(F.lit(1)).alias("event_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def login_users_by_day(login_fact: DataFrame) -> DataFrame:
    """Per day: users with any event, users who logged in, and login events."""
    return login_fact.groupBy("date").agg(
        F.count(F.lit(1)).alias("users_with_events"),
        F.count_if(F.col("login_events") > 0).alias("users_with_login"),
        F.sum("login_events").alias("login_events"),
    )


def user_currency_totals(tx_fact: DataFrame) -> DataFrame:
    """Lifetime completed totals and counts per user and currency."""
    return tx_fact.groupBy("user_id", "currency").agg(
        F.sum("deposit_amt").alias("deposit_amt"),
        F.sum("withdrawal_amt").alias("withdrawal_amt"),
        F.sum("deposit_tx").alias("deposit_tx"),
        F.sum("withdrawal_tx").alias("withdrawal_tx"),
        F.sum("total_tx").alias("total_tx"),
        F.count(F.lit(1)).alias("active_days"),
    )


def unlisted_users(deposits: DataFrame, withdrawals: DataFrame, app_events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Users acting in the exports but missing from the user list (exact text),
    with their first and last placed day and their placed rows. Rows are
    aggregated per user before the anti-join, so a hot user costs one row."""
    acting = (
        _placed_users(deposits, withdrawals, app_events)
        .groupBy("user_id")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("rows"))
    )
    listed = user_ids.select("user_id").where(F.col("user_id").isNotNull())
    return acting.join(listed, "user_id", "left_anti")


def _placed_users(deposits: DataFrame, withdrawals: DataFrame, app_events: DataFrame) -> DataFrame:
    """(user_id, day) of every placed row of the three exports."""

    def placed(frame: DataFrame) -> DataFrame:
        return frame.select("user_id", placed_day("event_timestamp").alias("day")).where(
            F.col("day").isNotNull()
        )

    return placed(deposits).unionByName(placed(withdrawals)).unionByName(placed(app_events))


def new_users_by_day(deposits: DataFrame, withdrawals: DataFrame, app_events: DataFrame) -> DataFrame:
    """Per day, how many users acted for the first time: their earliest placed
    deposit, withdrawal or app event (any status or name) falls on it. Each
    user's first day comes from one pre-aggregated group-by, so a hot user
    costs one row per task before the shuffle."""
    first = _placed_users(deposits, withdrawals, app_events).groupBy("user_id").agg(F.min("day").alias("date"))
    return first.groupBy("date").agg(F.count(F.lit(1)).alias("new_users"))


def user_retention_by_month(tx_fact: DataFrame) -> DataFrame:
    """Of the users whose first transaction fell in a month, how many were active
    in each month from then on.

    One shuffle gathers the months of each user (a set that the calendar bounds);
    everything after it works on counts.
    """
    months = tx_fact.groupBy("user_id").agg(F.collect_set(F.trunc("date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    joined = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", joined.alias("cohort_users"), "active_users")


def duplicate_user_ids(user_ids: DataFrame) -> DataFrame:
    """Non-NULL user ids listed more than once, with their number of listings."""
    return (
        user_ids.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("listings"))
        .where(F.col("listings") >= 2)
    )


def valued_flows_by_day(tx_fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Completed deposits and withdrawals of each day at constant ``prices`` (``currency``,
    ``price``), and how many had no price. Days are summed by currency before prices join."""
    by_currency = tx_fact.groupBy("date", "currency").agg(
        F.sum("deposit_amt").alias("deposited"), F.sum("withdrawal_amt").alias("withdrawn"), F.sum(F.col("deposit_tx") + F.col("withdrawal_tx")).alias("tx")
    )
    worth = lambda amount: F.coalesce(F.sum(F.col(amount) * F.col("price")), F.lit(0.0))
    return by_currency.join(prices, "currency", "left").groupBy("date").agg(
        worth("deposited").alias("deposited_mxn"),
        worth("withdrawn").alias("withdrawn_mxn"),
        F.sum(F.when(F.col("price").isNull(), F.col("tx")).otherwise(0)).alias("unpriced_tx"),
    )
