"""Running deposit counts that are kept current as days arrive.

Next to the rows, stored by day, lies each user's total so far. A new day needs only
these totals and its own rows, however long the history is. A late day also needs the
days after it, since their counts go up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger import storage
from spreadledger.schemas import FCT_TRANSACTIONS_SUMMARY
from spreadledger.sinks import replace_partitions
from spreadledger.sources import scan_partitions
from spreadledger.versions import current_version, publish, read_version

RUNNING_DEPOSITS = T.StructType([*FCT_TRANSACTIONS_SUMMARY.fields, T.StructField("running_sum", T.LongType())])
_TOTALS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("deposit_tx", T.LongType())])


def stored_running_deposits(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows of all days, with ``running_sum`` as in ``running_deposits``."""
    return scan_partitions(spark, f"{root.rstrip('/')}/rows", RUNNING_DEPOSITS)


def _put_in_place(spark: SparkSession, root: str) -> None:
    """Stores the changed days of the last update by date, unless that is done already."""
    number = current_version(spark, f"{root}/updates")
    done = f"{root}/in_place/{number}"
    if number is not None and not storage.exists(spark, done):
        replace_partitions(read_version(spark, f"{root}/updates", "changed", RUNNING_DEPOSITS), f"{root}/rows", ["date"])
        storage.write_new(spark, done, "")


def extend_running_deposits(spark: SparkSession, root: str, tx_fact: DataFrame) -> None:
    """Adds the days of ``tx_fact`` (whole days of the transactions fact) to the stored
    rows. A day that is stored already is replaced. Days come in any order; only days
    whose rows change are written.

    Changed rows and new totals become current together, before the rows are put in
    their days. A run that stops in between is completed by the next one, so neither can
    count a day twice. One run at a time.
    """
    root = root.rstrip("/")
    _put_in_place(spark, root)
    new = tx_fact.select(*FCT_TRANSACTIONS_SUMMARY.fieldNames()).checkpoint()
    found = new.select("date").distinct().collect()  # a short row a day
    if not found:
        return
    days = F.broadcast(spark.createDataFrame(found, "date date"))
    totals = read_version(spark, f"{root}/updates", "totals", _TOTALS)
    later = scan_partitions(spark, f"{root}/rows", RUNNING_DEPOSITS, start=min(row.date for row in found), end=dt.date.max)

    def summed(*parts: DataFrame) -> DataFrame:
        counts = parts[0].select("user_id", "deposit_tx")
        for part in parts[1:]:
            counts = counts.union(part.select("user_id", "deposit_tx"))
        return counts.groupBy("user_id").agg(F.sum("deposit_tx").alias("deposit_tx"))

    taken_off = lambda rows: rows.withColumn("deposit_tx", -F.col("deposit_tx"))
    before = summed(totals, taken_off(later))
    rows = later.join(days, "date", "left_anti").withColumnRenamed("running_sum", "stored_sum")
    # The count before the first day stands in a row without date, which sorts first.
    rows = rows.unionByName(new, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    so_far = F.sum("deposit_tx").over(Window.partitionBy("user_id").orderBy("date"))
    rows = rows.withColumn("running_sum", so_far).where("date IS NOT NULL")
    if not later.isEmpty():
        rows = rows.checkpoint()
        changed = rows.where("stored_sum IS DISTINCT FROM running_sum").select("date").distinct()
        rows = rows.join(F.broadcast(changed), "date", "left_semi")
    totals = summed(totals, new, taken_off(later.join(days, "date", "left_semi")))
    publish(spark, f"{root}/updates", {"changed": rows.select(*RUNNING_DEPOSITS.fieldNames()), "totals": totals})
    _put_in_place(spark, root)
