"""Building the warehouse from export deliveries as they arrive.

A delivery is a set of CSV exports, deposits inside zip archives. Its raw rows are kept
by day and delivery, so loading it again replaces its own rows and no others. The facts
of the days it touches are then built from all raw rows of these days, and the latest
days of its users are merged into those known before. All tables are headed CSV.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger import storage
from spreadledger.operators.warehouse import DIM_DATES, fct_logins_summary, latest_activity, listed_with, summarise_transactions, union_transactions, with_day
from spreadledger.plans.warehouse import RAW_TABLES, WarehouseLayout, run_together
from spreadledger.schemas import APP_EVENTS, DEPOSITS, DIM_USERS, FCT_LOGINS_SUMMARY, FCT_TRANSACTIONS_SUMMARY, USER_IDS, WITHDRAWALS
from spreadledger.sinks import replace_partitions
from spreadledger.sources import scan_csv, scan_partitions, scan_zipped_csv
from spreadledger.versions import publish, read_version

_LATEST = T.StructType([T.StructField("user_id", T.StringType()), *DIM_USERS.fields[1:]])
# A line with one empty field is no CSV record, so the user list has a second column.
_LISTED = T.StructType([*USER_IDS.fields, T.StructField("delivery", T.StringType())])
_TABLES = {"user_ids": _LISTED, "latest_activity": _LATEST, "dim_users": DIM_USERS}


@dataclass(frozen=True)
class Delivery:
    """One delivery: a name that no other has, and where its files lie."""

    name: str
    deposit_archives: str
    withdrawals: str
    app_events: str
    user_ids: str
    deposits_member: str = "deposits.csv"


def _raw(spark: SparkSession, root: str, name: str, days: DataFrame) -> DataFrame:
    """The raw rows of some days, from all deliveries."""
    schema = T.StructType([*RAW_TABLES[name].fields, T.StructField("date", T.DateType())])
    return scan_partitions(spark, WarehouseLayout(root).raw(name), schema, fmt="csv").join(F.broadcast(days), "date", "left_semi").drop("date")


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table that deliveries keep up to date: either fact, ``user_ids`` or ``dim_users``."""
    layout = WarehouseLayout(root.rstrip("/"))
    facts = {"fct_transactions_summary": FCT_TRANSACTIONS_SUMMARY, "fct_logins_summary": FCT_LOGINS_SUMMARY}
    if name in facts:
        return scan_partitions(spark, f"{layout.root}/{name}", facts[name], fmt="csv")
    return read_version(spark, layout.dim_users, name, _TABLES[name], fmt="csv")


def load_delivery(spark: SparkSession, root: str, delivery: Delivery) -> bool:
    """Loads a delivery into the warehouse under ``root``; False where one of its name was
    loaded before, which changes nothing.

    A file without an expected column fails the job with the column's name. Days that the
    delivery has no rows for keep their files. A run that stopped midway is completed by
    running it again. Rows that cannot be placed on a day are in no table. One delivery is
    loaded at a time.
    """
    if not re.fullmatch(r"[\w.-]+", delivery.name):
        raise ValueError(f"a delivery's name has letters, digits and _.- only, not {delivery.name!r}")
    root = root.rstrip("/")
    layout, loaded = WarehouseLayout(root), f"{root}/deliveries/{delivery.name}.loaded"
    if storage.exists(spark, loaded):
        return False

    exports = {
        "withdrawals": scan_csv(spark, delivery.withdrawals, WITHDRAWALS),
        "app_events": scan_csv(spark, delivery.app_events, APP_EVENTS),
        "deposits": scan_zipped_csv(spark, delivery.deposit_archives, delivery.deposits_member, DEPOSITS),
    }
    user_ids = scan_csv(spark, delivery.user_ids, USER_IDS)
    placed = {name: with_day(rows).where("date IS NOT NULL") for name, rows in exports.items()}
    # A day is one short row, however much the delivery holds.
    days = reduce(DataFrame.union, [rows.select("date") for rows in placed.values()]).distinct().collect()
    days = spark.createDataFrame(days, "date date")

    store = lambda rows, path, *by: replace_partitions(rows, path, by, fmt="csv")
    own = {name: rows.withColumn("delivery", F.lit(delivery.name)) for name, rows in placed.items()}
    run_together([lambda name=name: store(own[name], layout.raw(name), "date", "delivery") for name in own])
    transactions = union_transactions(_raw(spark, root, "deposits", days), _raw(spark, root, "withdrawals", days))
    run_together(
        [
            lambda: store(summarise_transactions(transactions), layout.fct_transactions_summary, "date"),
            lambda: store(fct_logins_summary(_raw(spark, root, "app_events", days)), layout.fct_logins_summary, "date"),
        ]
    )

    known = stored_table(spark, root, "latest_activity").unionByName(latest_activity(exports["deposits"], exports["withdrawals"], exports["app_events"]))
    latest = known.groupBy("user_id").agg(*[F.max(day).alias(day) for day in DIM_DATES])
    publish(spark, layout.dim_users, {"user_ids": user_ids.withColumn("delivery", F.lit(delivery.name)), "latest_activity": latest, "dim_users": listed_with(latest, user_ids)}, fmt="csv")
    storage.write_new(spark, loaded, "")
    return True
