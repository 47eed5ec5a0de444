"""Order-book operators on hand-built snapshots."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from spreadledger.operators import order_books as ob
from spreadledger.plans.landing import land_order_book_responses
from spreadledger.plans.spread_report import read_report, refresh_spread_report
from tests.builders import UTC, responses, snapshot, snapshots

GOLDEN = {
    "asks": [
        {"book": "btc_mxn", "price": "5632.24", "amount": "1.34491802"},
        {"book": "btc_mxn", "price": "5633.44", "amount": "0.4259"},
        {"book": "btc_mxn", "price": "5642.14", "amount": "1.21642"},
    ],
    "bids": [
        {"book": "btc_mxn", "price": "6123.55", "amount": "1.12560000"},
        {"book": "btc_mxn", "price": "6121.55", "amount": "2.23976"},
    ],
    "updated_at": "2016-04-08T17:52:31.000+00:00",
    "sequence": "27214",
    "arrived_at": dt.datetime(2016, 4, 8, 17, 52, 32, tzinfo=UTC),
}


def test_golden_crossed_book(spark):
    row = ob.spread_report(snapshots(spark, [GOLDEN])).collect()
    assert len(row) == 1
    r = row[0]
    assert r.orderbook_timestamp == dt.datetime(2016, 4, 8, 17, 52, 31)
    assert (r.book, r.bid, r.ask) == ("btc_mxn", 6123.55, 5632.24)
    assert r.spread == pytest.approx(-8.7232, rel=1e-4)


def test_prices_compare_as_numbers_and_skip_non_numerals(spark):
    rows = [
        snapshot("2024-06-01T00:00:00+00:00", "1", ["9.5", "10.5", "NaN", ""], ["100", "99.5", "1,234.50", "-"]),
        snapshot("2024-06-01T00:00:01+00:00", "2", [None, "abc"], ["5"]),
    ]
    got = {r.sequence: r for r in ob.top_of_book(snapshots(spark, rows)).collect()}
    assert (got["1"].bid, got["1"].ask) == (10.5, 99.5)
    assert got["2"].bid is None and got["2"].ask == 5.0


def test_empty_side_and_zero_ask_give_null_spread(spark):
    rows = [
        snapshot("2024-06-01T00:00:00+00:00", "1", [], ["10"]),
        snapshot("2024-06-01T00:00:01+00:00", "2", ["1"], ["0"]),
        snapshot("2024-06-01T00:00:02+00:00", "3", ["101"], ["100"]),
    ]
    got = {r.bid: r for r in ob.spread_report(snapshots(spark, rows)).collect()}
    assert got[None].book is None and got[None].spread is None
    assert got[1.0].spread is None
    assert got[101.0].spread == pytest.approx(-1.0)


def test_level_order_does_not_matter(spark):
    a = snapshot("2024-06-01T00:00:00+00:00", "1", ["1", "3", "2"], ["9", "7", "8"])
    b = snapshot("2024-06-01T00:00:00+00:00", "2", ["3", "2", "1"], ["7", "8", "9"])
    got = ob.spread_report(snapshots(spark, [a, b])).select("bid", "ask", "spread").distinct().collect()
    assert len(got) == 1 and (got[0].bid, got[0].ask) == (3.0, 7.0)


def test_dedup_keeps_first_arrival_and_key_ignores_book(spark):
    t0 = dt.datetime(2024, 6, 1, tzinfo=UTC)
    rows = [
        snapshot("2024-06-01T00:00:00+00:00", "7", ["2"], ["3"], t0 + dt.timedelta(seconds=2), book="eth_mxn"),
        snapshot("2024-06-01T00:00:00+00:00", "7", ["1"], ["3"], t0 + dt.timedelta(seconds=1), book="btc_mxn"),
    ]
    frame = snapshots(spark, rows)
    one = ob.dedup_snapshots(frame).collect()
    assert len(one) == 1 and one[0].bids[0].book == "btc_mxn"
    assert one[0].arrived_at == dt.datetime(2024, 6, 1, 0, 0, 1)
    assert ob.dedup_snapshots(frame, keys=("book", "updated_at", "sequence"), keys_first=True).count() == 2
    report = ob.spread_report(frame).collect()
    assert len(report) == 1 and report[0].book == "btc_mxn"


def test_closed_window_keeps_edge_and_slot_is_half_open(spark):
    rows = [
        snapshot("2024-06-01T00:10:00+00:00", "1", ["1"], ["2"]),
        snapshot("2024-06-01T02:10:00+02:00", "2", ["1"], ["2"]),
        snapshot("2024-06-01T00:10:01+00:00", "3", ["1"], ["2"]),
        snapshot(None, "4", ["1"], ["2"]),
        snapshot("garbage", "5", ["1"], ["2"]),
    ]
    frame = snapshots(spark, rows)
    first = ob.filter_time_window(frame, "2024-06-01T00:00:00+00:00", "2024-06-01T00:10:00+00:00")
    second = ob.filter_time_window(frame, "2024-06-01T00:10:00+00:00", "2024-06-01T00:20:00+00:00")
    assert sorted(r.sequence for r in first.collect()) == ["1", "2"]
    assert sorted(r.sequence for r in second.collect()) == ["1", "2", "3"]
    slots = {r.orderbook_timestamp: (r.report_date, r.slot) for r in ob.spread_report_slots(frame).collect()}
    assert slots[dt.datetime(2024, 6, 1, 0, 10)] == (dt.date(2024, 6, 1), "0010")
    assert slots[None] == (None, None)


def test_threshold_check_is_strict_and_one_sided(spark):
    report = spark.createDataFrame([(1.0,), (-8.7,), (None,)], "spread double")
    assert ob.spread_threshold_check(report).first().asDict() == {"passed": True, "rows_over_limit": 0}
    report = spark.createDataFrame([(1.5,), (0.5,)], "spread double")
    assert ob.spread_threshold_check(report).first().asDict() == {"passed": False, "rows_over_limit": 1}
    empty = spark.createDataFrame([], "spread double")
    assert ob.spread_threshold_check(empty).first().asDict() == {"passed": True, "rows_over_limit": 0}


def _day_of_snapshots(spark, day: dt.date, wide_at: set[int] = frozenset()):
    rows = []
    for i in range(0, 24 * 6):
        t = dt.datetime.combine(day, dt.time(), UTC) + dt.timedelta(minutes=10 * i, seconds=30)
        ask = "103" if i in wide_at else "100.5"
        rows.append(snapshot(t.isoformat(), str(i), ["100"], [ask], t + dt.timedelta(seconds=1)))
    return snapshots(spark, rows)


def test_refresh_rejects_off_edge_bounds_and_writes_nothing(spark, scratch):
    frame = _day_of_snapshots(spark, dt.date(2024, 6, 1))
    root = os.path.join(scratch, "report")
    with pytest.raises(ValueError):
        refresh_spread_report(frame, root, "2024-06-01T00:05:00", "2024-06-01T01:00:00")
    assert not os.path.exists(root)


def test_refresh_replaces_only_requested_slots_and_clears_empty_ones(spark, scratch):
    root = os.path.join(scratch, "report")
    day = dt.date(2024, 6, 1)
    full = _day_of_snapshots(spark, day, wide_at={3})
    result = refresh_spread_report(full, root, "2024-06-01T00:00:00", "2024-06-02T00:00:00")
    first = sorted(map(tuple, result.report.collect()))
    assert len(first) == 144
    assert result.check.asDict() == {"passed": False, "rows_over_limit": 1}
    again = refresh_spread_report(full, root, "2024-06-01T00:00:00", "2024-06-02T00:00:00")
    assert sorted(map(tuple, again.report.collect())) == first
    # Rebuild 00:00-01:00 from input that lost the 00:30 snapshot: that slot is cleared, others kept.
    partial = full.where("sequence != '3'")
    refresh_spread_report(partial, root, "2024-06-01T00:00:00", "2024-06-01T01:00:00")
    stored = read_report(spark, root)
    assert stored.count() == 143
    assert stored.where("slot = '0030'").count() == 0
    assert stored.where("slot = '2350'").count() == 1
    one_slot = refresh_spread_report(full, root, "2024-06-01T00:30:00", "2024-06-01T00:40:00")
    assert one_slot.report.count() == 1 and read_report(spark, root).count() == 144


def test_unwrap_keeps_only_successful_payload_objects(spark):
    # Made-up replies for the test: a good one, a cut-short copy, errors and HTML.
    body = json.dumps({"success": True, "payload": {"asks": [], "bids": [{"book": "btc_mxn", "price": "1"}],
                                                    "updated_at": "2024-06-01T00:00:00+00:00", "sequence": 5}})
    t = dt.datetime(2024, 6, 1, 7, 30, tzinfo=UTC)
    rows = [
        (1, t, "btc_mxn", 200, body),
        (2, t, "btc_mxn", 200, body[:40]),
        (3, t, "btc_mxn", 200, None),
        (4, t, "btc_mxn", 404, '{"success":false,"error":{"code":"0301"}}'),
        (5, t, "btc_mxn", 503, "<html>503</html>"),
        (6, t, "btc_mxn", 200, '{"success":true,"payload":"nope"}'),
        (7, t, "btc_mxn", 200, '{"success":true}'),
        (8, t, "BTC_MXN", 200, body),
    ]
    frame = responses(spark, rows)
    got = {r.response_id: r for r in ob.unwrap_responses(frame).collect()}
    assert sorted(got) == [1, 8]
    assert got[1].sequence == "5" and got[1].asks == [] and got[1].bids[0].amount is None
    assert [r.response_id for r in ob.unwrap_responses(frame, ["btc_mxn"]).collect()] == [1]


def test_landing_writes_ndjson_by_capture_hour_and_appends(spark, scratch):
    body = json.dumps({"payload": {"asks": [], "bids": [], "updated_at": None, "sequence": "1"}})
    t = dt.datetime(2024, 6, 1, 7, 30, tzinfo=UTC)
    frame = responses(spark, [(i, t, "btc_mxn", 200, body) for i in range(3)])
    root = os.path.join(scratch, "landing")
    landed = land_order_book_responses(frame, root)
    assert landed.count() == 3
    hour_dir = os.path.join(root, "year=2024", "month=06", "day=01", "hour=07")
    files = [f for f in os.listdir(hour_dir) if f.endswith(".json")]
    lines = [line for f in files for line in open(os.path.join(hour_dir, f))]
    assert len(lines) == 3 and all('"updated_at":null' in line for line in lines)
    assert {tuple(r)[-4:] for r in landed.collect()} == {("2024", "06", "01", "07")}
    land_order_book_responses(frame, root)
    assert land_order_book_responses(frame.limit(0), root).count() == 6


def test_refresh_from_a_landing_tree_without_arrival_times(spark, scratch):
    from spreadledger.sources import scan_order_books

    # Made-up landed lines: one snapshot landed twice, another once.
    lines = [
        {"asks": [{"book": "btc_mxn", "price": "101", "amount": "1"}], "bids": [{"book": "btc_mxn", "price": "100", "amount": "1"}],
         "updated_at": "2024-06-01T00:05:00+00:00", "sequence": "1"},
        {"asks": [{"book": "btc_mxn", "price": "110", "amount": "1"}], "bids": [{"book": "btc_mxn", "price": "100", "amount": "1"}],
         "updated_at": "2024-06-01T00:15:00+00:00", "sequence": "2"},
    ]
    folder = os.path.join(scratch, "landing", "2024", "06", "01", "00")
    os.makedirs(folder)
    with open(os.path.join(folder, "batch-1.json"), "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines + lines[:1]) + "\n")
    landed = scan_order_books(spark, os.path.join(scratch, "landing"))
    result = refresh_spread_report(landed, os.path.join(scratch, "report"), "2024-06-01T00:00:00", "2024-06-01T00:20:00")
    rows = sorted((r.slot, r.bid, r.ask) for r in result.report.collect())
    assert rows == [("0000", 100.0, 101.0), ("0010", 100.0, 110.0)]
    assert result.check.asDict() == {"passed": False, "rows_over_limit": 1}
    assert ob.dedup_snapshots(landed).count() == 2


def test_stored_slot_checks_give_the_same_check_as_the_report(spark, scratch):
    from spreadledger.operators.order_books import spread_threshold_check
    from spreadledger.plans.spread_report import slot_checks_path, stored_check

    root = os.path.join(scratch, "report")
    day = dt.date(2024, 6, 1)
    full = _day_of_snapshots(spark, day, wide_at={3, 40, 41})
    first = refresh_spread_report(full, root, "2024-06-01T00:00:00", "2024-06-02T00:00:00", keep_slot_checks=True)
    assert first.check.asDict() == {"passed": False, "rows_over_limit": 3}
    assert spark.read.parquet(slot_checks_path(root)).count() == 144
    # Slot 06:40 loses a wide snapshot and 00:30 loses its only one: their checks are replaced.
    narrower = full.where("sequence NOT IN ('3', '40')")
    again = refresh_spread_report(narrower, root, "2024-06-01T00:00:00", "2024-06-01T07:00:00", keep_slot_checks=True)
    assert again.check.asDict() == {"passed": False, "rows_over_limit": 1}
    assert again.check == spread_threshold_check(read_report(spark, root)).first()
    assert stored_check(spark, root, 1.0, use_slot_checks=True) == stored_check(spark, root, 1.0)
    # Another threshold than the stored checks used: the report rows are counted.
    assert stored_check(spark, root, 5.0, use_slot_checks=True).asDict() == {"passed": True, "rows_over_limit": 0}
    assert read_report(spark, root).columns == ["orderbook_timestamp", "book", "bid", "ask", "spread", "report_date", "slot"]


def test_any_records_land_in_the_current_utc_hour(spark, scratch):
    from spreadledger.sinks import land_ndjson_hourly

    root = os.path.join(scratch, "landing")
    before = dt.datetime.now(dt.timezone.utc)
    land_ndjson_hourly(spark.createDataFrame([(1,), (2,), (3,)], "message bigint"), root)
    after = dt.datetime.now(dt.timezone.utc)
    lines, hours = [], set()
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".json"):
                hours.add(os.path.relpath(folder, root))
                lines += [json.loads(x) for x in open(os.path.join(folder, name)) if x.strip()]
    assert sorted(x["message"] for x in lines) == [1, 2, 3]
    allowed = {t.strftime("year=%Y/month=%m/day=%d/hour=%H") for t in (before, after)}
    assert hours <= allowed and len(hours) == 1
