"""Building the warehouse: raw daily slices, both daily facts and the user
dimension, by full rebuild over a range of days or by daily merges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger.operators.warehouse import (
    dim_users,
    empty_dim_users,
    fct_logins_summary,
    daily_user_activity,
    merge_activity_into_dim,
    summarise_transactions,
    union_transactions,
    with_day,
)
from spreadledger.schemas import (
    APP_EVENTS,
    DAILY_USER_ACTIVITY,
    DEPOSITS,
    DIM_USERS,
    FCT_LOGINS_SUMMARY,
    FCT_TRANSACTIONS_SUMMARY,
    MERGED_DAYS,
    USER_IDS,
    WITHDRAWALS,
)
from spreadledger.sinks import write_daily_partitions, write_table
from spreadledger.sources import scan_partitions
from spreadledger.versions import current_version, publish, read_version

RAW_TABLES = {"deposits": DEPOSITS, "withdrawals": WITHDRAWALS, "app_events": APP_EVENTS}


@dataclass(frozen=True)
class WarehouseLayout:
    """Where each warehouse table lives under one root."""

    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    @property
    def user_ids(self) -> str:
        return f"{self.root}/raw/user_ids"

    @property
    def fct_transactions_summary(self) -> str:
        return f"{self.root}/fct_transactions_summary"

    @property
    def fct_logins_summary(self) -> str:
        return f"{self.root}/fct_logins_summary"

    @property
    def dim_users(self) -> str:
        return f"{self.root}/dim_users"

    @property
    def daily_activity(self) -> str:
        return f"{self.root}/daily_user_activity"

    @property
    def merged_days(self) -> str:
        return f"{self.root}/dim_users_merged_days"


def run_together(writes: list[Callable[[], object]]) -> None:
    """Submits independent table writes as concurrent Spark jobs, so that small
    writes do not leave executors idle; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()


def _raw_schema(name: str) -> T.StructType:
    return T.StructType(RAW_TABLES[name].fields + [T.StructField("date", T.DateType())])


def refresh_warehouse(
    spark: SparkSession,
    exports: dict[str, DataFrame],
    root: str,
    first: dt.date | str,
    last: dt.date | str,
    rebuild_dimension: bool = True,
) -> DataFrame | None:
    """Stores the raw rows and both facts of the days ``first`` to ``last``
    (inclusive) and the user list, then rebuilds the user dimension from every
    stored fact day. Days outside the range keep their stored rows; requested
    days that came out empty are cleared. Returns the stored dimension, or
    ``None`` with ``rebuild_dimension=False`` (for a dimension kept up to date
    by daily merges instead).

    The facts are built from the stored raw slices of the range, read back with
    partition pruning, so the text parsing of the exports runs once.
    """
    layout = WarehouseLayout(root.rstrip("/"))
    first, last = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))

    run_together(
        [lambda name=name: write_daily_partitions(with_day(exports[name]), layout.raw(name), first, last) for name in RAW_TABLES]
        + [lambda: write_table(exports["user_ids"].select("user_id"), layout.user_ids)]
    )

    def stored(name: str) -> DataFrame:
        return scan_partitions(spark, layout.raw(name), _raw_schema(name), start=first, end=last)

    transactions = union_transactions(stored("deposits").drop("date"), stored("withdrawals").drop("date"))
    run_together(
        [
            lambda: write_daily_partitions(summarise_transactions(transactions), layout.fct_transactions_summary, first, last),
            lambda: write_daily_partitions(
                fct_logins_summary(stored("app_events").drop("date")), layout.fct_logins_summary, first, last
            ),
        ]
    )

    if not rebuild_dimension:
        return None
    return rebuild_dim_users(spark, scan_partitions(spark, layout.user_ids, USER_IDS), root)


def rebuild_dim_users(spark: SparkSession, user_ids: DataFrame, root: str) -> DataFrame:
    """Builds the dimension of ``user_ids`` from every stored fact day, makes it current and returns it."""
    layout = WarehouseLayout(root.rstrip("/"))
    dim = dim_users(
        user_ids,
        scan_partitions(spark, layout.fct_transactions_summary, FCT_TRANSACTIONS_SUMMARY),
        scan_partitions(spark, layout.fct_logins_summary, FCT_LOGINS_SUMMARY),
    )
    publish(spark, layout.dim_users, {"dim_users": dim})
    return stored_dim_users(spark, root)


def stored_dim_users(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the stored dimension; no rows where there is none."""
    return read_version(spark, WarehouseLayout(root.rstrip("/")).dim_users, "dim_users", DIM_USERS)


def start_dim_users(spark: SparkSession, user_ids: DataFrame, root: str) -> DataFrame:
    """Stores the dimension with every listed user and no dates yet, and an
    empty record of merged days."""
    layout = WarehouseLayout(root.rstrip("/"))
    write_table(spark.createDataFrame([], MERGED_DAYS), layout.merged_days)
    publish(spark, layout.dim_users, {"dim_users": empty_dim_users(user_ids)})
    return stored_dim_users(spark, root)


def store_daily_activity(
    spark: SparkSession, root: str, tx_fact: DataFrame, login_fact: DataFrame, first: dt.date | str, last: dt.date | str
) -> DataFrame:
    """Stores what each day of the facts contributes to the dimension (one row
    per user and day, partitioned by date) for the days ``first`` to ``last``,
    so that each daily merge reads one small partition."""
    layout = WarehouseLayout(root.rstrip("/"))
    write_daily_partitions(daily_user_activity(tx_fact, login_fact), layout.daily_activity, first, last)
    return scan_partitions(spark, layout.daily_activity, DAILY_USER_ACTIVITY)


def upsert_dim_users(spark: SparkSession, root: str, day: dt.date | str, activity: DataFrame | None = None) -> DataFrame:
    """Merges one day's facts into the stored dimension and records the day.

    The day's contribution comes from ``activity`` (by default the stored
    daily activity, see :func:`store_daily_activity`); only that day's
    partition is read, never the history. The merged table is stored as a new
    version, so a stop midway leaves the dimension as it was.
    """
    layout = WarehouseLayout(root.rstrip("/"))
    day = dt.date.fromisoformat(str(day))
    if activity is None:
        activity = scan_partitions(spark, layout.daily_activity, DAILY_USER_ACTIVITY)
    of_day = activity.where(F.col("date") == F.lit(day)).drop("date")
    publish(spark, layout.dim_users, {"dim_users": merge_activity_into_dim(stored_dim_users(spark, root), of_day)})
    record = spark.range(1).select(F.lit(day).alias("date"), F.current_timestamp().alias("merged_at"))
    record.write.mode("append").parquet(layout.merged_days)
    return stored_dim_users(spark, root)


def merge_stored_day(spark: SparkSession, root: str, day: dt.date | str) -> DataFrame:
    """The daily incremental step of a warehouse whose facts are stored by
    :func:`refresh_warehouse`: starts the dimension from the stored user list
    if there is none yet, stores the day's activity from the stored facts of
    that day only, and merges it."""
    layout = WarehouseLayout(root.rstrip("/"))
    if current_version(spark, layout.dim_users) is None:
        start_dim_users(spark, scan_partitions(spark, layout.user_ids, USER_IDS), root)
    tx = scan_partitions(spark, layout.fct_transactions_summary, FCT_TRANSACTIONS_SUMMARY, start=day, end=day)
    logins = scan_partitions(spark, layout.fct_logins_summary, FCT_LOGINS_SUMMARY, start=day, end=day)
    store_daily_activity(spark, root, tx, logins, day, day)
    return upsert_dim_users(spark, root, day)


def merged_days(spark: SparkSession, root: str) -> DataFrame:
    """The days merged into the stored dimension, with when they were merged."""
    return scan_partitions(spark, WarehouseLayout(root.rstrip("/")).merged_days, MERGED_DAYS)


def publish_warehouse(spark: SparkSession, exports: dict[str, DataFrame], root: str, last: dt.date | str | None = None) -> int:
    """Builds both facts and the dimension from the days up to ``last`` (all placed days
    by default) and makes them current together, as one version; returns its number."""
    facts = {
        "fct_transactions_summary": summarise_transactions(union_transactions(exports["deposits"], exports["withdrawals"])),
        "fct_logins_summary": fct_logins_summary(exports["app_events"]),
    }
    if last is not None:
        facts = {name: fact.where(F.col("date") <= F.lit(dt.date.fromisoformat(str(last)))) for name, fact in facts.items()}
    return publish(spark, root, {**facts, "dim_users": dim_users(exports["user_ids"], *facts.values())})
