"""Wide-spread episodes, market depth, retention and landing windows, against plain
Python over the tables and over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from itertools import groupby

import pytest

from spreadledger import catalog
from spreadledger.__main__ import main
from spreadledger.operators import order_books as ob
from spreadledger.plans.landing import missed_by_lateness, read_landing_window
from spreadledger.sinks import land_ndjson_hourly, write_daily_partitions
from tests.builders import UTC, snapshot, snapshots


def _episodes(report, threshold=1.0):
    books = defaultdict(lambda: defaultdict(list))
    for row in report:
        if None not in (row.book, row.orderbook_timestamp, row.spread):
            books[row.book][row.orderbook_timestamp].append(row.spread)
    found = set()
    for book, moments in books.items():
        times = sorted(moments)
        for wide, run in groupby(range(len(times)), lambda i: max(moments[times[i]]) > threshold):
            run = list(run)
            if wide:
                spreads = [s for i in run for s in moments[times[i]]]
                after = times[run[-1] + 1] if run[-1] + 1 < len(times) else None
                found.add((book, times[run[0]], after, sum(s > threshold for s in spreads), max(spreads)))
    return found


@pytest.mark.parametrize("threshold", [1.0, 0.1, -1e9])
def test_episodes_match_a_walk_along_each_book(spark, sf_dir, threshold):
    report = catalog.spread_report(spark, sf_dir).collect()
    got = [tuple(row) for row in catalog.wide_spread_episodes(spark, sf_dir, threshold).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == _episodes(report, threshold)


def test_episodes_go_on_over_hours_and_gaps(spark):
    start = dt.datetime(2024, 6, 1, tzinfo=UTC)
    rows = []
    for i, (minute, wide) in enumerate([(10, 0), (50, 1), (59, 1), (61, 1), (70, 1), (190, 1), (191, 0), (192, 1), (193, 0), (194, 1), (300, 1)]):
        rows.append((start + dt.timedelta(minutes=minute), "btc_mxn", 1.0, 1.0, 2.0 + i if wide else 0.5))
    report = spark.createDataFrame([*rows, (rows[1][0], "btc_mxn", 1.0, 1.0, 0.2), (None, "btc_mxn", 1.0, 1.0, 9.0), (start, None, 1.0, 1.0, 9.0)],
                                   "orderbook_timestamp timestamp, book string, bid double, ask double, spread double")
    got = {tuple(row) for row in ob.wide_spread_episodes(report).collect()}
    assert got == _episodes(report.collect())
    assert sorted(row[3] for row in got) == [1, 2, 5]


NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _depth(levels, bids):
    counting = [(float(x.price), float(x.amount)) for x in levels or [] if all(v is not None and NUMBER.fullmatch(v) for v in (x.price, x.amount))]
    if not counting:
        return 0.0
    best = (max if bids else min)(p for p, _ in counting)
    return sum(p * a for p, a in counting if (p >= 0.99 * best if bids else p <= 1.01 * best))


def test_depth_counts_levels_near_the_best_price(spark):
    made = snapshot("2024-06-01T00:01:00+00:00", "1", ["100", "99", "98.9", "x"], ["101", "102.01", "102.02", "101"])
    made["bids"][1]["amount"] = "2.5"
    made["asks"].append({"book": "btc_mxn", "price": "50", "amount": "n/a"})
    copy = {**snapshot("2024-06-01T00:01:00+00:00", "1", ["500"], ["501"]), "arrived_at": made["arrived_at"] + dt.timedelta(seconds=5)}
    one_sided = snapshot("2024-06-01T00:02:00+00:00", "2", ["10"], None)
    row = ob.market_depth_by_slot(snapshots(spark, [made, copy, one_sided])).first()
    assert (row.book, row.report_date, row.slot, row.snapshots) == ("btc_mxn", dt.date(2024, 6, 1), "0000", 2)
    assert row.avg_bid_depth == pytest.approx((100 + 99 * 2.5 + 10) / 2)
    assert row.avg_ask_depth == pytest.approx((101 + 102.01 + 101 + 0) / 2)


def test_depth_covers_every_reported_slot(spark, sf_dir):
    got = {(r.book, r.report_date, r.slot): r for r in catalog.market_depth_by_slot(spark, sf_dir).collect()}
    stats = {(r.book, r.report_date, r.slot): r.snapshots for r in catalog.spread_slot_stats(spark, sf_dir).collect()}
    assert {key: r.snapshots for key, r in got.items()} == stats
    most = defaultdict(float)
    for r in spark.read.parquet(f"{sf_dir}/book_snapshots.parquet").collect():
        most[r.bids[0].book if r.bids else None] = max(most[r.bids[0].book if r.bids else None], _depth(r.bids, True))
    assert all(0 <= r.avg_bid_depth <= most[book] * (1 + 1e-9) for (book, _, _), r in got.items())


def test_retention_matches_sets_of_users(spark, sf_dir):
    months = defaultdict(set)
    for row in catalog.fct_transactions_summary(spark, sf_dir).select("user_id", "date").collect():
        months[row.user_id].add((row.date.year, row.date.month))
    want, cohorts = defaultdict(int), defaultdict(int)
    for active in months.values():
        year, month = min(active)
        cohorts[dt.date(year, month, 1)] += 1
        for y, m in active:
            want[dt.date(year, month, 1), (y - year) * 12 + m - month] += 1
    got = {tuple(row) for row in catalog.user_retention_by_month(spark, sf_dir).collect()}
    assert got == {(cohort, later, cohorts[cohort], n) for (cohort, later), n in want.items()}


def _landed(spark, root):
    rows = [
        snapshot(f"2024-06-01T0{hour}:30:00+00:00", str(hour), ["1"], ["2"], dt.datetime(2024, 6, 1, hour + late, 40, tzinfo=UTC))
        for hour, late in ((0, 0), (1, 0), (1, 3), (2, 0), (3, 0))
    ]
    land_ndjson_hourly(snapshots(spark, rows), root, "arrived_at", keep_arrival=False)
    return root


def test_landing_window_reads_only_hours_within_the_lateness(spark, scratch):
    root = _landed(spark, scratch + "/landing")
    window = ("2024-06-01T01:00", "2024-06-01T02:00")
    near = read_landing_window(spark, root, *window, dt.timedelta(hours=1))
    assert [(r.sequence, r.hour) for r in near.collect()] == [("1", "01")]
    assert "PartitionFilters: [" in (plan := near._jdf.queryExecution().toString()) and "PartitionFilters: []" not in plan
    assert missed_by_lateness(spark, root, *window, dt.timedelta(hours=1)) == 1
    assert missed_by_lateness(spark, root, *window, dt.timedelta(hours=2)) == 0


def test_refresh_from_a_landing_zone(spark, scratch):
    root = _landed(spark, scratch + "/landing")
    summary = main(["refresh-spread-report", "--snapshots", root, "--snapshots-format", "landing", "--lateness-hours", "3",
                    "--report", scratch + "/report", "--start", "2024-06-01T01:00", "--end", "2024-06-01T03:00"], spark)
    assert summary["rows"] == 2


def test_an_emptied_day_is_cleared_once(spark, scratch):
    schema, root = "user_id string, date date", scratch + "/fact"
    days = [dt.date(2023, 6, day) for day in (1, 2, 3)]
    write_daily_partitions(spark.createDataFrame([("a", day) for day in days], schema), root, days[0], days[-1])
    left = spark.createDataFrame([("b", days[0])], schema)
    assert write_daily_partitions(left, root, days[0], days[1]) == [("2023-06-02",)]
    assert write_daily_partitions(left, root, days[0], days[1]) == []
    assert sorted(tuple(r) for r in spark.read.parquet(root).collect()) == [("a", days[2]), ("b", days[0])]
    assert not [name for name in os.listdir(f"{root}/date=2023-06-02") if name.startswith("part-")]
