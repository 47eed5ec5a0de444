"""Queries without reference SQL, checked against brute force or their stated
error bounds over the sf0.01 tables, and laws between queries."""

from __future__ import annotations

import math
from collections import defaultdict

from spreadledger import catalog
from spreadledger.operators import ingestion, order_books as ob
from tests.builders import snapshot, snapshots


def test_snapshot_gaps_match_a_brute_force_scan(spark, sf_dir):
    report = catalog.spread_report(spark, sf_dir).collect()
    per_book = defaultdict(set)
    for r in report:
        if r.book is not None and r.orderbook_timestamp is not None:
            per_book[r.book].add(r.orderbook_timestamp)
    want = set()
    for book, stamps in per_book.items():
        ordered = sorted(stamps)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).total_seconds() > 300:
                want.add((book, a, b, int((b - a).total_seconds())))
    got = {tuple(r) for r in catalog.snapshot_gaps(spark, sf_dir).collect()}
    assert got == want and len(got) > 0


def test_gaps_across_hour_buckets_are_found(spark):
    rows = [snapshot(t, str(i), ["1"], ["2"]) for i, t in enumerate([
        "2024-06-01T00:58:00+00:00", "2024-06-01T01:04:00+00:00", "2024-06-01T01:05:00+00:00", "2024-06-01T03:30:00+00:00",
    ])]
    got = sorted((r.gap_seconds for r in ingestion.snapshot_gaps(ob.spread_report(snapshots(spark, rows))).collect()))
    assert got == [360, 8700]


def test_approx_spread_quantiles_stay_within_rank_tolerance(spark, sf_dir):
    slots = catalog.spread_report_slots(spark, sf_dir).collect()
    groups = defaultdict(list)
    for r in slots:
        if r.spread is not None and r.book is not None and r.report_date is not None:
            groups[(r.book, r.report_date)].append(r.spread)
    got = {(r.book, r.report_date): r for r in catalog.approx_spread_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row.priced == len(values)
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (key, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values), (key, q)


def test_approx_active_users_within_five_percent_and_exact_when_small(spark, sf_dir):
    exact = {r.date: r.active_users for r in catalog.active_users_by_day(spark, sf_dir).collect()}
    approx = {r.date: r.active_users for r in catalog.approx_active_users_by_day(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n < 20:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n
        assert approx[day] > 0


def test_laws_between_order_book_queries(spark, sf_dir):
    check = catalog.spread_threshold_check(spark, sf_dir).first()
    assert catalog.wide_spreads(spark, sf_dir).count() == check.rows_over_limit
    by_slot = catalog.spread_check_by_slot(spark, sf_dir).groupBy().sum("rows_over_limit").first()[0]
    null_slot_wide = catalog.wide_spreads(spark, sf_dir).where("slot IS NULL").count()
    assert by_slot == check.rows_over_limit - null_slot_wide
    assert catalog.dedup_snapshots_by_book(spark, sf_dir).count() >= catalog.dedup_snapshots(spark, sf_dir).count()
    summary = catalog.response_error_summary(spark, sf_dir).groupBy().sum("responses", "unusable").first()
    assert summary[0] - summary[1] == catalog.unwrap_responses(spark, sf_dir).count()


def test_laws_between_warehouse_queries(spark, sf_dir):
    from pyspark.sql import functions as F

    placed = catalog.union_transactions_all(spark, sf_dir)
    rejected = catalog.rejected_transactions(spark, sf_dir)
    tables = spark.read.parquet(f"{sf_dir}/deposits.parquet").count() + spark.read.parquet(f"{sf_dir}/withdrawals.parquet").count()
    assert placed.count() + rejected.count() == tables
    assert {tuple(r) for r in placed.distinct().collect()} == {tuple(r) for r in catalog.union_transactions(spark, sf_dir).collect()}
    fact = catalog.fct_transactions_summary(spark, sf_dir)
    assert fact.where(F.col("deposit_tx") + F.col("withdrawal_tx") > F.col("total_tx")).count() == 0
    latest = {r.user_id: r.latest_login_ts for r in catalog.latest_logins(spark, sf_dir).collect()}
    for r in catalog.latest_true_logins(spark, sf_dir).collect():
        assert r.latest_login_ts is None or r.latest_login_ts <= latest[r.user_id]
    by_day = {(r.date, r.user_id) for r in catalog.frequent_depositors_by_day(spark, sf_dir).collect()}
    day = catalog.DAY
    import datetime as dt
    on_day = {u for d, u in by_day if d == dt.date.fromisoformat(day)}
    assert on_day == {r.user_id for r in catalog.frequent_depositors(spark, sf_dir).collect()}


def test_dedup_and_report_do_not_depend_on_row_order(spark, sf_dir):
    from pyspark.sql import functions as F

    table = spark.read.parquet(f"{sf_dir}/book_snapshots.parquet")
    shuffled = table.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for op in (ob.dedup_snapshots, ob.spread_report):
        a = sorted(map(repr, op(table).collect()))
        b = sorted(map(repr, op(shuffled).collect()))
        assert a == b


def test_weekly_sketch_uniques_match_exact_weekly_counts(spark, sf_dir):
    import datetime as dt

    fact = catalog.fct_transactions_summary_all(spark, sf_dir).collect()
    weeks = defaultdict(set)
    days = defaultdict(set)
    for r in fact:
        monday = r.date - dt.timedelta(days=r.date.weekday())
        weeks[monday].add(r.user_id)
        days[monday].add(r.date)
    got = {r.week_start: r for r in catalog.approx_active_users_by_week(spark, sf_dir).collect()}
    assert set(got) == set(weeks)
    for monday, users in weeks.items():
        assert got[monday].active_days == len(days[monday])
        assert abs(got[monday].active_users - len(users)) <= max(1, 0.05 * len(users))
