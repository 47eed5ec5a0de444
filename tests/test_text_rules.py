"""Texts that look almost right are not taken for times, prices, replies or
exports. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from spreadledger import catalog
from spreadledger.functions import best_bid, iso_instant, parse_reply, placed_day
from spreadledger.operators import questions as q
from spreadledger.schemas import BOOK_SNAPSHOTS, DEPOSITS
from spreadledger.sources import scan_csv, scan_zipped_csv
from tests.builders import snapshot, snapshots


def values(spark, texts, column):
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    return [row.value for row in frame.select("i", column("text").alias("value")).orderBy("i").collect()]


def test_instants_need_a_date_a_time_and_an_offset(spark):
    texts = ["2024-06-01T00:00:00+00:00", "2024-06-01T00:00:00Z", "12:30:00", "2024", "2024-06-01", "2024-06-01T00:00:00", "2024-06-01T00:00:00Z\n", None]
    assert [value is not None for value in values(spark, texts, iso_instant)] == [True, True] + [False] * 6


def test_a_line_break_at_the_end_counts(spark):
    assert values(spark, ["2023-06-01 10:00:00", "2023-06-01 10:00:00\n"], placed_day) == [dt.date(2023, 6, 1), None]
    frame = snapshots(spark, [snapshot(None, "1", ["1.5\n", "1.0"], [])])
    assert frame.select(best_bid("bids")).first()[0] == 1.0


def test_a_reply_is_exactly_one_json_value(spark):
    body = '{"payload": {"asks": [], "bids": [], "updated_at": "x", "sequence": "7"}}'
    texts = [body, f" {body}\n", body + " junk", body + body, f"{body},{body}", body[:-1], "", None]
    got = values(spark, texts, lambda text: parse_reply(text)["payload"]["sequence"])
    assert got == ["7", "7"] + [None] * 6


def test_readers_take_long_fields_and_refuse_missing_columns(spark, scratch):
    header, long = "deposit_id,event_timestamp,user_id,amount,currency,tx_status", "x" * 1_000_000
    for name, head in (("good", header), ("misspelt", header.replace("user_id", "user"))):
        os.makedirs(os.path.join(scratch, name))
        text = f"{head}\n1,2023-06-01 10:00:00,{long},1.0,mxn,complete\n"
        with open(os.path.join(scratch, name, "a.csv"), "w") as out:
            out.write(text)
        with zipfile.ZipFile(os.path.join(scratch, name, "a.zip"), "w") as archive:
            archive.writestr("deposits.csv", text)
    assert scan_zipped_csv(spark, os.path.join(scratch, "good"), "deposits.csv", DEPOSITS).first().user_id == long
    with pytest.raises(Exception, match="user_id"):
        scan_zipped_csv(spark, os.path.join(scratch, "misspelt"), "deposits.csv", DEPOSITS).collect()
    with pytest.raises(ValueError, match="user_id"):
        scan_csv(spark, os.path.join(scratch, "misspelt", "a.csv"), DEPOSITS)


def test_sketches_count_the_empty_user_id(spark):
    rows = [(dt.date(2023, 6, 1), user) for user in ("", "a", "b")] + [(dt.date(2023, 6, 2), f"u{i}") for i in range(19)]
    fact = spark.createDataFrame(rows, "date date, user_id string")
    assert [row.active_users for row in q.approx_active_users_by_day(fact).orderBy("date").collect()] == [3, 19]


def test_streams_read_tables_stored_as_folders(spark, sf_dir, scratch):
    for name in ("book_snapshots", "book_responses"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    landed = catalog.stream_land_order_books(spark, scratch)
    batch = catalog.land_order_book_responses(spark, scratch)
    assert landed.count() == batch.count() > 0
    streamed = {tuple(row)[:2] for row in catalog.stream_spread_report(spark, scratch).collect()}
    report = catalog.spread_report_slots(spark, scratch).where(F.col("orderbook_timestamp").isNotNull())
    whole = {tuple(row)[:2] for row in report.collect()}
    assert len(streamed & whole) >= 0.95 * len(whole)
    assert spark.read.schema(BOOK_SNAPSHOTS).parquet(f"{scratch}/book_snapshots.parquet").count() > 0
