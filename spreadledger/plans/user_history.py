"""Every user's days in one table that is stored by user.

The facts are stored by date, so anything about one user reads all of them. This table
is bucketed by user: a question about one user reads one bucket, and grouping by user
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.operators.warehouse import listed_with

#: Buckets of a stored history. Choose them so that a bucket stays below about 1 GB.
BUCKETS = 64

_COUNTS = ("deposit_tx", "withdrawal_tx", "total_tx")


def store_user_history(tx_fact: DataFrame, login_fact: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Stores one row per user and day of either fact as ``table`` under ``path`` and
    returns it: the day's transactions over all currencies (0 without any) and its
    login events (NULL without any app event)."""
    spark = tx_fact.sparkSession
    none = F.lit(0).cast("long")
    transactions = tx_fact.select("user_id", "date", *_COUNTS, F.lit(None).cast("long").alias("login_events"))
    logins = login_fact.select("user_id", "date", *[none.alias(name) for name in _COUNTS], "login_events")
    # Rows meet in their bucket's task, so the aggregation needs no shuffle of its own and a bucket is one file.
    together = transactions.union(logins).repartition(buckets, "user_id")
    history = together.groupBy("user_id", "date").agg(*[F.sum(name).alias(name) for name in (*_COUNTS, "login_events")])
    history.write.bucketBy(buckets, "user_id").sortBy("user_id", "date").option("path", path).saveAsTable(table)
    return spark.table(table)


def history_of(spark: SparkSession, table: str, user_id: str) -> DataFrame:
    """One user's days, read from that user's bucket alone."""
    return spark.table(table).where(F.col("user_id") == F.lit(user_id))


def dim_users_from_history(history: DataFrame, user_ids: DataFrame) -> DataFrame:
    """The user dimension from a stored history and the user list alone."""
    last = lambda condition: F.max(F.when(condition, F.col("date")))
    latest = history.groupBy("user_id").agg(
        last(F.col("deposit_tx") > 0).alias("latest_deposit_ts"),
        last(F.col("withdrawal_tx") > 0).alias("latest_withdrawal_ts"),
        last(F.col("login_events").isNotNull()).alias("latest_login_ts"),
    )
    return listed_with(latest, user_ids)
