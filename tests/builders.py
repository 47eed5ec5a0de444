"""Small hand-built inputs for the tests. All ids, books and amounts are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spreadledger.schemas import APP_EVENTS, BOOK_RESPONSES, BOOK_SNAPSHOTS, DEPOSITS, USER_IDS, WITHDRAWALS

UTC = dt.timezone.utc


def levels(book: str, *prices) -> list[dict]:
    return [{"book": book, "price": p, "amount": "1.0"} for p in prices]


def snapshot(updated_at, sequence, bids, asks, arrived_at=None, book="btc_mxn") -> dict:
    arrived_at = arrived_at or dt.datetime(2024, 6, 1, 0, 0, 0, tzinfo=UTC)
    return {
        "asks": levels(book, *asks) if asks is not None else None,
        "bids": levels(book, *bids) if bids is not None else None,
        "updated_at": updated_at,
        "sequence": sequence,
        "arrived_at": arrived_at,
    }


def snapshots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, BOOK_SNAPSHOTS)


def responses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BOOK_RESPONSES)


def deposits(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (event_timestamp, user_id, amount, currency, tx_status); ids are numbered."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], DEPOSITS)


def withdrawals(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (event_timestamp, user_id, amount, interface, currency, tx_status)."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], WITHDRAWALS)


def app_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (event_timestamp, user_id, event_name)."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], APP_EVENTS)


def user_ids(spark: SparkSession, ids: list) -> DataFrame:
    return spark.createDataFrame([(u,) for u in ids], USER_IDS)
