"""Running counts kept by day, histories kept by user, spreads over time. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from spreadledger import storage
from spreadledger.operators.order_books import spread_report, time_weighted_spread, unit_prices, spread_report_slots
from spreadledger.operators.questions import running_deposits, valued_flows_by_day
from spreadledger.operators.warehouse import dim_users, fct_logins_summary, fct_transactions_summary
from spreadledger.plans import running_totals, user_history
from tests import builders
from tests.builders import UTC, snapshot, snapshots
from tests.compare import spark_rows

T0 = dt.datetime(2024, 6, 1, tzinfo=UTC)


@pytest.fixture
def fact(spark):
    rows = [(f"2023-01-0{day} 10:00:0{n}", user, float(n), currency, status)
            for day, user, n, currency, status in [
                (1, "a", 1, "mxn", "complete"), (1, "a", 2, "btc", "complete"), (2, "a", 1, "mxn", "complete"), (2, "b", 1, "mxn", "failed"),
                (3, None, 1, "mxn", "complete"), (3, "b", 3, None, "complete"), (4, "a", 1, "mxn", "complete"), (4, None, 2, "mxn", "complete"),
            ]]
    return fct_transactions_summary(builders.deposits(spark, rows), builders.withdrawals(spark, [("2023-01-02 10:00:00", "c", 1.0, "app", "mxn", "complete")]))


def _days(fact, *days):
    return fact.where(F.dayofmonth("date").isin(*days))


@pytest.mark.parametrize("runs", [[(1, 2), (3, 4)], [(1, 3), (4,), (2,)], [(4,), (2, 3), (1,), (2,)]])
def test_running_counts_do_not_depend_on_the_order_of_days(spark, scratch, fact, runs):
    for seen, run in zip(itertools.accumulate(runs), runs):
        running_totals.extend_running_deposits(spark, scratch, _days(fact, *run))
        assert spark_rows(running_totals.stored_running_deposits(spark, scratch)) == spark_rows(running_deposits(_days(fact, *seen)))


def test_a_replaced_day_corrects_later_days_and_leaves_the_others_alone(spark, scratch, fact):
    running_totals.extend_running_deposits(spark, scratch, fact)
    files = lambda: {day: storage.names(spark, f"{scratch}/rows/date=2023-01-0{day}") for day in (1, 2, 3, 4)}
    before = files()
    only_a = _days(fact, 2).where("user_id = 'a'").withColumn("deposit_tx", F.lit(5).cast("long"))
    running_totals.extend_running_deposits(spark, scratch, only_a)
    assert spark_rows(running_totals.stored_running_deposits(spark, scratch)) == spark_rows(running_deposits(_days(fact, 1, 3, 4).unionByName(only_a)))
    assert [day for day in before if files()[day] != before[day]] == [2, 4]


def test_a_stop_before_rows_are_in_place_is_made_good_by_the_next_run(spark, scratch, fact, monkeypatch):
    running_totals.extend_running_deposits(spark, scratch, _days(fact, 1))
    replace = running_totals.replace_partitions
    monkeypatch.setattr(running_totals, "replace_partitions", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        running_totals.extend_running_deposits(spark, scratch, _days(fact, 2, 3))
    monkeypatch.setattr(running_totals, "replace_partitions", replace)
    running_totals.extend_running_deposits(spark, scratch, _days(fact, 3, 4))
    running_totals.extend_running_deposits(spark, scratch, _days(fact, 7))
    assert spark_rows(running_totals.stored_running_deposits(spark, scratch)) == spark_rows(running_deposits(fact))


def test_one_users_history_reads_one_bucket(spark, scratch, fact):
    logins = fct_logins_summary(builders.app_events(spark, [("2023-01-01 10:00:00", "a", "login"), ("2023-01-05 10:00:00", "a", "logout"), ("2023-01-02 10:00:00", "d", "login")]))
    history = user_history.store_user_history(fact, logins, "tested_user_history", scratch + "/history", buckets=8)
    rows = {tuple(row)[1:] for row in user_history.history_of(spark, "tested_user_history", "a").collect()}
    day = lambda n: dt.date(2023, 1, n)
    assert rows == {(day(1), 2, 0, 2, 1), (day(2), 1, 0, 1, None), (day(4), 1, 0, 1, None), (day(5), 0, 0, 0, 0)}
    plan = lambda frame: frame._jdf.queryExecution()
    scan = plan(user_history.history_of(spark, "tested_user_history", "a")).sparkPlan().collectLeaves().head()
    assert scan.optionalBucketSet().get().cardinality() == 1
    assert "Exchange" not in plan(history.groupBy("user_id").agg(F.max("date"))).executedPlan().toString()
    listed = builders.user_ids(spark, ["a", "b", "a", "e", None])
    assert spark_rows(user_history.dim_users_from_history(history, listed)) == spark_rows(dim_users(listed, fact, logins))
    spark.sql("DROP TABLE tested_user_history")


def test_spreads_are_weighted_by_the_time_they_hold(spark):
    at = lambda seconds, sequence, bid: snapshot((T0 + dt.timedelta(seconds=seconds)).isoformat(), sequence, [bid], ["100"], T0)
    rows = [at(0, "1", "98"), at(0, "2", "99.5"), at(100, "3", "99.5"), at(150, "4", "-"), at(500, "5", "101"), at(3599, "6", "90"), at(3601, "7", "99")]
    got = {row.slot: (row.covered_seconds, round(row.avg_spread, 9), row.wide_seconds) for row in time_weighted_spread(spread_report(snapshots(spark, rows))).collect()}
    assert got == {
        "0000": (250.0, round((2 * 100 + 0.5 * 50 - 1 * 100) / 250, 9), 100.0), "0010": (200.0, -1.0, 0.0),
        "0050": (1.0, 10.0, 1.0), "0100": (301.0, round((10 + 300) / 301, 9), 1.0),
    }


def test_flows_are_valued_at_exactly_named_prices(spark):
    books = snapshots(spark, [snapshot(T0.isoformat(), "1", ["10"], ["20"], T0, book="btc_mxn"), snapshot(T0.isoformat(), "2", ["1"], ["2"], T0, book="btc_usd")])
    tx = [("2023-01-01 10:00:00", "a", amount, currency, "complete") for amount, currency in ((2.0, "btc"), (7.0, "mxn"), (None, "mxn"), (1.0, "MXN"), (1.0, None))]
    flows = valued_flows_by_day(fct_transactions_summary(builders.deposits(spark, tx), builders.withdrawals(spark, [])), unit_prices(spread_report_slots(books), "2024-06-01"))
    assert [tuple(row) for row in flows.collect()] == [(dt.date(2023, 1, 1), 37.0, 0.0, 2)]
