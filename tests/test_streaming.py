"""Streams over input files that arrive in parts, with restarts in between."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from spreadledger.operators import order_books as ob
from spreadledger.plans.landing import land_order_book_responses
from spreadledger.plans.spread_report import refresh_spread_report
from spreadledger.schemas import BOOK_RESPONSES, BOOK_SNAPSHOTS, SPREAD_CHECK, SPREAD_REPORT_SLOTS
from spreadledger.streaming import jobs
from tests.builders import UTC, snapshot, snapshots

T0 = dt.datetime(2024, 6, 1, 0, 0, tzinfo=UTC)


def _write_part(folder: str, index: int, rows: list[dict], schema) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=_arrow(schema))
    pq.write_table(table, os.path.join(folder, f"part-{index:03d}.parquet"))


def _arrow(schema):
    level = pa.struct([("book", pa.string()), ("price", pa.string()), ("amount", pa.string())])
    types = {
        "asks": pa.list_(level), "bids": pa.list_(level), "updated_at": pa.string(), "sequence": pa.string(),
        "arrived_at": pa.timestamp("us", tz="UTC"), "response_id": pa.int64(), "requested_at": pa.timestamp("us", tz="UTC"),
        "book": pa.string(), "status": pa.int32(), "body": pa.string(),
    }
    return pa.schema([(f.name, types[f.name]) for f in schema.fields])


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _snap(minute: int, seq: str, arrive_minute: float, ask: str = "100.5"):
    t = T0 + dt.timedelta(minutes=minute)
    return snapshot(t.isoformat(), seq, ["100"], [ask], T0 + dt.timedelta(minutes=arrive_minute))


def test_report_stream_survives_restarts_without_repeats(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("in", "report", "ckpt"))
    parts = [
        [_snap(0, "1", 0.1), _snap(5, "2", 5.1), _snap(30, "3", 30.1, ask="110")],
        [_snap(30, "3", 30.2, ask="110"), _snap(31, "4", 31.1), _snap(25, "5", 32.0)],
        [_snap(31, "4", 40.0), _snap(10, "6", 41.0), _snap(45, "7", 45.1)],
    ]
    for i, rows in enumerate(parts):
        _write_part(source, i, rows, BOOK_SNAPSHOTS)
        stream = spark.readStream.schema(BOOK_SNAPSHOTS).option("maxFilesPerTrigger", 1).parquet(source)
        _run(jobs.stream_spread_report(stream, out, ckpt, available_now=True))
    got = spark.read.schema(SPREAD_REPORT_SLOTS).parquet(out).collect()
    minutes = sorted(int((r.orderbook_timestamp - T0.replace(tzinfo=None)).total_seconds() // 60) for r in got)
    # Snapshot 6 (minute 10) came after minute 31 had been seen: behind the allowance, left to the batch refresh.
    assert minutes == [0, 5, 25, 30, 31, 45]
    every = snapshots(spark, [r for p in parts for r in p])
    batch = {tuple(r) for r in ob.spread_report_slots(every).collect()}
    assert {tuple(r) for r in got} <= batch
    # The batch refresh is the repair path: it publishes the late snapshot too.
    repaired = refresh_spread_report(every, os.path.join(scratch, "repair"), "2024-06-01T00:00:00", "2024-06-01T01:00:00")
    assert {tuple(r) for r in repaired.report.collect()} == batch
    assert len(batch) == 7

    alerts_out, alerts_ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "alerts-ckpt")
    for _ in range(2):
        _run(jobs.stream_spread_alerts(jobs.read_report_stream(spark, out), alerts_out, alerts_ckpt, available_now=True))
    alerts = spark.read.schema(SPREAD_REPORT_SLOTS).parquet(alerts_out).collect()
    assert len(alerts) == 1 and alerts[0].spread > 1.0


def test_check_stream_ends_equal_to_the_batch_check(spark, scratch):
    report_root = os.path.join(scratch, "report")
    rows = [_snap(m, str(m), m + 0.1, ask=("103" if m % 3 == 0 else "100.5")) for m in range(0, 40, 2)]
    frame = snapshots(spark, rows)
    report = ob.spread_report_slots(frame)
    report.where("spread < 2").write.parquet(report_root)
    check_root, ckpt = os.path.join(scratch, "check"), os.path.join(scratch, "ckpt")
    _run(jobs.stream_spread_check(jobs.read_report_stream(spark, report_root), check_root, ckpt, available_now=True))
    assert spark.read.schema(SPREAD_CHECK).parquet(check_root).first().asDict() == {"passed": True, "rows_over_limit": 0}
    report.where("spread >= 2").write.mode("append").parquet(report_root)
    _run(jobs.stream_spread_check(jobs.read_report_stream(spark, report_root), check_root, ckpt, available_now=True))
    want = ob.spread_threshold_check(report).first().asDict()
    assert spark.read.schema(SPREAD_CHECK).parquet(check_root).first().asDict() == want
    assert want["rows_over_limit"] == 7


def test_landing_stream_equals_batch_landing_across_restarts(spark, scratch):
    def reply(i: int):
        # Made-up replies for the test; every fifth body is deliberately cut short.
        body = json.dumps({"payload": {"asks": [{"book": "btc_mxn", "price": str(i), "amount": None}], "bids": [],
                                       "updated_at": "2024-06-01T00:00:00+00:00", "sequence": str(i % 3)}})
        book = ("btc_mxn", "usd_mxn", "eth_mxn", "BTC_MXN")[i % 4]
        status = 500 if i % 7 == 0 else 200
        return {"response_id": i, "requested_at": T0 + dt.timedelta(minutes=37 * i), "book": book, "status": status,
                "body": body if i % 5 else body[:20]}

    source, land, ckpt = (os.path.join(scratch, p) for p in ("in", "land", "ckpt"))
    everything = [reply(i) for i in range(40)]
    for part in range(4):
        _write_part(source, part, everything[part * 10:(part + 1) * 10], BOOK_RESPONSES)
        stream = spark.readStream.schema(BOOK_RESPONSES).parquet(source)
        _run(jobs.stream_land_order_books(stream, land, ckpt, available_now=True))
    streamed = spark.read.schema(land_schema()).json(land)
    batch = land_order_book_responses(spark.createDataFrame(everything, BOOK_RESPONSES), os.path.join(scratch, "batch"))
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    assert streamed.count() > 0


def land_schema():
    from spreadledger.schemas import LANDED_RECORDS

    return LANDED_RECORDS


def test_state_partitions_apply_to_the_stream_only(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("in", "report", "ckpt"))
    _write_part(source, 0, [_snap(0, "1", 0.1), _snap(5, "2", 5.1)], BOOK_SNAPSHOTS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = spark.readStream.schema(BOOK_SNAPSHOTS).parquet(source)
    _run(jobs.stream_spread_report(stream, out, ckpt, available_now=True, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(os.path.join(ckpt, "offsets", "0")) as fh:
        metadata = json.loads(fh.read().split("\n")[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert spark.read.schema(SPREAD_REPORT_SLOTS).parquet(out).count() == 2


def test_replay_loses_no_row_where_a_period_fills_several_files(spark, scratch):
    from spreadledger import catalog

    start = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=20 * i) for i in range(60)]
    rows = [{"asks": [], "bids": [], "updated_at": t.isoformat(), "sequence": str(i), "arrived_at": t} for i, t in enumerate(times)]
    spark.createDataFrame(rows, BOOK_SNAPSHOTS).write.parquet(f"{scratch}/book_snapshots.parquet")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 4)
    try:
        assert catalog.stream_spread_report(spark, scratch).count() == len(times)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_lag_counts_from_the_slot_end_to_the_first_landing_of_published_snapshots(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("in", "report", "ckpt"))
    # Snapshot 3 is repeated later; snapshot 4 lands behind the allowance and is never published.
    parts = [[_snap(1, "1", 1.5), _snap(40, "2", 40.5)], [_snap(31, "3", 41), _snap(31, "3", 55), _snap(2, "4", 42), _snap(20, "5", 43)]]
    for i, rows in enumerate(parts):
        _write_part(source, i, rows, BOOK_SNAPSHOTS)
        _run(jobs.stream_spread_report(spark.readStream.schema(BOOK_SNAPSHOTS).parquet(source), out, ckpt, available_now=True))
    published = spark.read.schema("orderbook_timestamp timestamp, sequence string").parquet(out)
    lags = jobs.publishing_lag(published, snapshots(spark, parts[0] + parts[1])).collect()
    assert {row.slot: (row.lag_seconds, row.full_lag_seconds) for row in lags} == {
        "0000": (-510.0, 1920.0), "0020": (None, 780.0), "0030": (60.0, 60.0), "0040": (-570.0, -570.0),
    }


def test_price_board_never_moves_back(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("in", "board", "ckpt"))
    other = snapshot(T0.isoformat(), "7", [None], ["5"], T0, book="eth_mxn")
    parts = [[_snap(5, "9", 5), _snap(3, "50", 6), other], [_snap(5, "10", 9, ask="200"), _snap(5, "10", 8, ask="125"), _snap(5, "x", 4)], [_snap(1, "99", 60)]]
    for i, rows in enumerate(parts):
        _write_part(source, i, rows, BOOK_SNAPSHOTS)
        _run(jobs.stream_latest_books(spark.readStream.schema(BOOK_SNAPSHOTS).parquet(source), out, ckpt, available_now=True))
        board = {row.book: row for row in spark.read.parquet(out).collect()}
        assert (board["btc_mxn"].sequence, board["btc_mxn"].spread) == (("10", 20.0) if i else ("9", 0.5 / 100.5 * 100))
        assert (board["btc_mxn"].behind_seconds, board["eth_mxn"].behind_seconds, board["eth_mxn"].bid) == (0.0, 300.0, None)
