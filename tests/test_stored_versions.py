"""Versions, deliveries, report repair and questions over stored tables. All rows are made up."""

from __future__ import annotations

import os
import csv
import datetime as dt
import zipfile

import pytest

from spreadledger import storage, versions
from spreadledger.operators.order_books import spread_report_slots
from spreadledger.operators.warehouse import dim_users, fct_logins_summary, fct_transactions_summary
from spreadledger.plans import deliveries, warehouse as wplan
from spreadledger.plans.repair import repair_spread_report
from spreadledger.plans.spread_report import read_report
from spreadledger.schemas import APP_EVENTS, DEPOSITS, DIM_USERS, USER_IDS, WITHDRAWALS
from spreadledger.sinks import replace_partitions
from tests import builders
from tests.builders import UTC, snapshot, snapshots
from tests.compare import spark_rows

DEPOSIT_ROWS = [
    (1, "2023-01-01 10:00:00", "a", 5.0, "mxn", "complete"),
    (2, "2023-01-01 11:00:00", "a", 5.0, "mxn", "complete"),
    (3, "2023-01-02 10:00:00", 'b,"\n', None, None, "failed"),
    (4, "2023-01-03 10:00:00", "a", 0.1, "NA", "complete"),
    (5, "N/A", "a", 7.0, "mxn", "complete"),
]
WITHDRAWAL_ROWS = [(1, "2023-01-02T10:00:00Z", "b", 1e-7, "app", "btc", "complete"), (2, "2023-01-01 10:00:00", "a", 2.0, None, "mxn", "complete")]
EVENT_ROWS = [(1, "2023-01-01 10:00:00", "a", "login"), (1, "2023-01-01 10:00:00", "a", "login"), (2, "2023-01-04 10:00:00", "c", None)]
USERS = ["a", "b", "a", None, "c"]


def _csv(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL)
        writer.writerow([*schema.fieldNames(), "note"])
        writer.writerows([*row, "x"] for row in rows)
    return str(path)


def _delivery(folder, name, part):
    """Every second row of each export, from ``part`` on."""
    member = _csv(folder / name / "deposits.csv", DEPOSITS, DEPOSIT_ROWS[part::2])
    (folder / name / "zips").mkdir()
    with zipfile.ZipFile(folder / name / "zips" / "a.zip", "w") as archive:
        archive.write(member, "deposits.csv")
    return deliveries.Delivery(
        name,
        str(folder / name / "zips"),
        _csv(folder / name / "w.csv", WITHDRAWALS, WITHDRAWAL_ROWS[part::2]),
        _csv(folder / name / "e.csv", APP_EVENTS, EVENT_ROWS[part::2]),
        _csv(folder / name / "u.csv", USER_IDS, [[user] for user in USERS]),
    )


def test_deliveries_in_any_order_give_the_whole_warehouse(spark, tmp_path):
    first, second = _delivery(tmp_path, "first", 0), _delivery(tmp_path, "second", 1)
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((DEPOSIT_ROWS, DEPOSITS), (WITHDRAWAL_ROWS, WITHDRAWALS), (EVENT_ROWS, APP_EVENTS))]
    facts = fct_transactions_summary(*frames[:2]), fct_logins_summary(frames[2])
    expected = {"fct_transactions_summary": facts[0], "fct_logins_summary": facts[1], "dim_users": dim_users(builders.user_ids(spark, USERS), *facts)}
    for name, order in (("there", (first, second, first)), ("back", (second, first))):
        root = str(tmp_path / name)
        assert [deliveries.load_delivery(spark, root, delivery) for delivery in order] == [True, True, False][: len(order)]
        for table, rows in expected.items():
            assert spark_rows(deliveries.stored_table(spark, root, table)) == spark_rows(rows), table
        assert spark_rows(deliveries.stored_table(spark, root, "user_ids").select("user_id")) == spark_rows(builders.user_ids(spark, USERS))


def test_a_delivery_that_stopped_midway_is_completed_by_loading_it_again(spark, tmp_path, monkeypatch):
    delivery, root = _delivery(tmp_path, "first", 0), str(tmp_path / "warehouse")
    publish = deliveries.publish
    monkeypatch.setattr(deliveries, "publish", lambda *args, **kwargs: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deliveries.load_delivery(spark, root, delivery)
    monkeypatch.setattr(deliveries, "publish", publish)
    assert deliveries.load_delivery(spark, root, delivery)
    logins = {(row.user_id, row.login_events) for row in deliveries.stored_table(spark, root, "fct_logins_summary").collect()}
    assert logins == {("a", 1), ("c", 0)}


def test_a_missing_column_is_named(spark, tmp_path):
    delivery = _delivery(tmp_path, "first", 0)
    (tmp_path / "first" / "w.csv").write_text("withdrawal_id,user_id\n1,a\n")
    with pytest.raises(ValueError, match="interface"):
        deliveries.load_delivery(spark, str(tmp_path / "warehouse"), delivery)


def test_a_stop_before_the_marker_leaves_the_previous_version(spark, scratch, monkeypatch):
    table = lambda *ids: {"dim_users": spark.createDataFrame([(i, None, None, None) for i in ids], DIM_USERS)}
    ids = lambda version=None: sorted(row.id for row in versions.read_version(spark, scratch, "dim_users", DIM_USERS, version).collect())
    assert ids() == [] and versions.current_version(spark, scratch) is None
    assert versions.publish(spark, scratch, table("a")) == 1
    reader = versions.read_version(spark, scratch, "dim_users", DIM_USERS)
    write = storage.write_new
    monkeypatch.setattr(storage, "write_new", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        versions.publish(spark, scratch, table("lost"))
    monkeypatch.setattr(storage, "write_new", write)
    assert ids() == ["a"]
    number = versions.publish(spark, scratch, table("a", "b"))
    assert ids() == ["a", "b"] and ids(1) == ["a"] and reader.count() == 1
    versions.restore(spark, scratch, 1)
    assert ids() == ["a"] and ids(number) == ["a", "b"]
    with pytest.raises(ValueError, match="no version"):
        ids(2)


def test_a_daily_merge_that_stops_leaves_the_dimension(spark, scratch, monkeypatch):
    wplan.start_dim_users(spark, builders.user_ids(spark, ["a"]), scratch)
    tx = fct_transactions_summary(builders.deposits(spark, [("2023-01-01 10:00:00", "a", 1.0, "mxn", "complete")]), builders.withdrawals(spark, []))
    activity = wplan.store_daily_activity(spark, scratch, tx, fct_logins_summary(builders.app_events(spark, [])), "2023-01-01", "2023-01-01")
    write = storage.write_new
    monkeypatch.setattr(storage, "write_new", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        wplan.upsert_dim_users(spark, scratch, "2023-01-01", activity)
    monkeypatch.setattr(storage, "write_new", write)
    assert [row.latest_deposit_ts for row in wplan.stored_dim_users(spark, scratch).collect()] == [None]
    assert [row.latest_deposit_ts for row in wplan.upsert_dim_users(spark, scratch, "2023-01-01", activity).collect()] == [dt.date(2023, 1, 1)]


def test_repair_rebuilds_only_slots_that_missed_a_snapshot(spark, scratch):
    at = lambda minute: dt.datetime(2024, 6, 1, 0, minute, tzinfo=UTC)
    taken = lambda minute, sequence, bid, landed: snapshot(f"2024-06-01T00:{minute:02}:00+00:00", sequence, [bid], ["100"], at(landed))
    in_time = [taken(1, "1", "99.5", 1), taken(12, "2", "99.5", 12)]
    late = [taken(2, "3", "90", 40), taken(12, "2", "50", 45), taken(25, "4", "99.5", 50)]
    replace_partitions(spread_report_slots(snapshots(spark, in_time)), scratch, ["report_date", "slot"])
    landed = snapshots(spark, in_time + late)
    rows = sorted(tuple(row)[1:] for row in repair_spread_report(landed, scratch).collect())
    assert rows == [("0000", 1, 2, 0, 1), ("0020", 0, 1, 0, 0)]
    assert spark_rows(read_report(spark, scratch)) == spark_rows(spread_report_slots(landed))
    assert repair_spread_report(landed, scratch).count() == 0


def test_names_of_a_folder_come_without_a_call_for_each(spark, scratch, monkeypatch):
    from py4j.java_gateway import JavaMember

    folder = f"{scratch}/a{{b,c}} [1]*,x"
    expected = sorted([f"{i:08}.current" for i in range(60)] + ["a,b", "c d", ".hidden", "{e}"])
    os.makedirs(folder)
    for name in expected:
        open(f"{folder}/{name}", "w").close()
    calls, call = [], JavaMember.__call__
    monkeypatch.setattr(JavaMember, "__call__", lambda self, *args: calls.append(self.name) or call(self, *args))
    assert storage.names(spark, folder) == expected and len(calls) < 30
    assert storage.names(spark, f"{scratch}/missing") == []
