"""The business questions in SQL, over stored tables that are registered by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spreadledger.operators.questions import FREQUENT_DEPOSITS
from spreadledger.plans.warehouse import WarehouseLayout, stored_dim_users
from spreadledger.schemas import FCT_LOGINS_SUMMARY, FCT_TRANSACTIONS_SUMMARY
from spreadledger.sources import scan_partitions

#: Question number to SQL. Parameters are named as in :func:`answer_questions`.
QUESTIONS = {
    1: "SELECT count(DISTINCT user_id) AS active_users FROM fct_transactions_summary WHERE date = :day",
    2: "SELECT id AS user_id FROM dim_users WHERE latest_deposit_ts IS NULL",
    3: """SELECT user_id FROM fct_transactions_summary WHERE date <= :day
          GROUP BY user_id HAVING max(date) = :day AND sum(deposit_tx) > :deposits""",
    4: "SELECT latest_login_ts FROM dim_users WHERE id = :user",
    5: """SELECT user_id, sum(login_events) AS login_events FROM fct_logins_summary
          WHERE user_id = :user AND date BETWEEN :first AND :last GROUP BY user_id""",
    6: "SELECT DISTINCT currency FROM fct_transactions_summary WHERE date = :day AND deposit_tx > 0",
    7: "SELECT DISTINCT currency FROM fct_transactions_summary WHERE date = :day AND withdrawal_tx > 0",
    8: "SELECT sum(deposit_amt) AS deposit_amt FROM fct_transactions_summary WHERE date = :day AND currency = :currency",
}


def register_warehouse(spark: SparkSession, root: str) -> None:
    """Makes the stored facts and the dimension under ``root`` readable in this session's SQL
    as ``fct_transactions_summary``, ``fct_logins_summary`` and ``dim_users``."""
    layout = WarehouseLayout(root.rstrip("/"))
    scan_partitions(spark, layout.fct_transactions_summary, FCT_TRANSACTIONS_SUMMARY).createOrReplaceTempView("fct_transactions_summary")
    scan_partitions(spark, layout.fct_logins_summary, FCT_LOGINS_SUMMARY).createOrReplaceTempView("fct_logins_summary")
    stored_dim_users(spark, root).createOrReplaceTempView("dim_users")


def answer_questions(
    spark: SparkSession, user: str | None, day: dt.date | str, currency: str, first: dt.date | str, last: dt.date | str
) -> DataFrame:
    """All answers as one table: ``question`` and the columns of every answer, NULL where
    an answer has no such column. The tables must be registered (:func:`register_warehouse`)."""
    date = lambda value: dt.date.fromisoformat(str(value))
    values = {"day": date(day), "first": date(first), "last": date(last), "user": user, "currency": currency, "deposits": FREQUENT_DEPOSITS}
    answers = None
    for number, sql in QUESTIONS.items():
        answer = spark.sql(f"SELECT {number} AS question, * FROM ({sql})", args=values)
        answers = answer if answers is None else answers.unionByName(answer, allowMissingColumns=True)
    return answers.select("question", "active_users", "user_id", "latest_login_ts", "login_events", "currency", "deposit_amt")
