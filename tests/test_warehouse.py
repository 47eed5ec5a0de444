"""Warehouse operators and jobs on hand-built exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from spreadledger.functions import placed_day
from spreadledger.operators import questions as q
from spreadledger.operators import warehouse as wh
from spreadledger.plans import warehouse as wplan
from spreadledger.schemas import FCT_TRANSACTIONS_SUMMARY
from spreadledger.sinks import write_daily_partitions
from spreadledger.sources import scan_partitions
from tests.builders import app_events, deposits, user_ids, withdrawals

D1 = dt.date(2023, 6, 1)
D2 = dt.date(2023, 6, 2)


def _fact(spark, deps, wds=(), distinct=True):
    return wh.fct_transactions_summary(deposits(spark, list(deps)), withdrawals(spark, list(wds)), distinct)


def test_placed_day_reads_the_written_date_only(spark):
    texts = [
        ("2020-01-02 23:30:00-06:00", dt.date(2020, 1, 2)),
        ("2023-04-05T13:02:11Z", dt.date(2023, 4, 5)),
        ("2023-04-05 13:02:11.402", dt.date(2023, 4, 5)),
        ("2023-04-05 13:02:11+00", dt.date(2023, 4, 5)),
        ("2023-02-29 10:15:00", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2023 23:59", None),
        ("2023-04-05 24:00:00", None),
        ("2023-04-05", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    frame = spark.createDataFrame([(t,) for t, _ in texts], "event_timestamp string")
    got = [r.d for r in frame.select(placed_day("event_timestamp").alias("d")).collect()]
    assert got == [d for _, d in texts]


def test_equal_deposits_on_one_day_count_once_unless_all_rows_kept(spark):
    deps = [("2023-06-01 08:00:00", "u1", 10.0, "mxn", "complete"), ("2023-06-01 18:00:00", "u1", 10.0, "mxn", "complete")]
    assert _fact(spark, deps).first().deposit_tx == 1
    assert _fact(spark, deps, distinct=False).first().deposit_tx == 2


def test_withdrawals_differing_in_interface_both_count(spark):
    wds = [("2023-06-01 08:00:00", "u1", 5.0, "app", "mxn", "complete"), ("2023-06-01 09:00:00", "u1", 5.0, "web", "mxn", "complete")]
    row = _fact(spark, [], wds).first()
    assert (row.withdrawal_tx, row.withdrawal_amt, row.total_tx, row.deposit_amt) == (2, 10.0, 2, 0.0)


def test_only_exact_complete_counts_and_null_amount_is_skipped(spark):
    deps = [
        ("2023-06-01 08:00:00", "u1", None, "mxn", "complete"),
        ("2023-06-01 09:00:00", "u2", 7.0, "mxn", "Complete"),
        ("2023-06-01 09:00:00", "u2", 3.0, "mxn", "complete"),
    ]
    got = {r.user_id: r for r in _fact(spark, deps).collect()}
    assert got["u1"].deposit_amt is None and got["u1"].withdrawal_amt == 0.0 and got["u1"].deposit_tx == 1
    assert (got["u2"].deposit_amt, got["u2"].deposit_tx, got["u2"].total_tx) == (3.0, 1, 2)


def test_login_fact_and_latest_login_semantics(spark):
    events = app_events(spark, [
        ("2023-06-01 10:00:00", "u1", "sso_login"),
        ("2023-06-01 11:00:00", "u1", "LOGIN"),
        ("2023-06-02 10:00:00", "u1", "mfa_setup"),
        ("2023-06-02 10:00:00", "u2", None),
        ("junk", "u3", "login"),
    ])
    fact = wh.fct_logins_summary(events)
    got = {(r.date, r.user_id): r.login_events for r in fact.collect()}
    assert got == {(D1, "u1"): 1, (D2, "u1"): 0, (D2, "u2"): 0}
    assert {r.user_id: r.latest_login_ts for r in wh.latest_logins(fact).collect()} == {"u1": D2, "u2": D2}
    true = {r.user_id: r.latest_login_ts for r in wh.latest_logins(fact, logins_only=True).collect()}
    assert true == {"u1": D1, "u2": None}


def test_dimension_keeps_listed_rows_and_matches_exactly(spark):
    deps = [
        ("2023-06-01 08:00:00", "u1", 1.0, "mxn", "complete"),
        ("2023-06-02 08:00:00", "u2", 1.0, "mxn", "failed"),
        ("2023-06-02 08:00:00", "ghost", 1.0, "mxn", "complete"),
    ]
    tx = _fact(spark, deps)
    logins = wh.fct_logins_summary(app_events(spark, [("2023-06-02 10:00:00", "u1", "login")]))
    users = user_ids(spark, ["u1", "u1", "U1", "u2", None])
    dim = sorted(wh.dim_users(users, tx, logins).collect(), key=lambda r: (r.id is None, r.id or ""))
    assert [tuple(r) for r in dim] == [
        ("U1", None, None, None),
        ("u1", D1, None, D2),
        ("u1", D1, None, D2),
        ("u2", None, None, None),
        (None, None, None, None),
    ]
    assert sorted(r.user_id or "-" for r in q.users_without_deposit(wh.dim_users(users, tx, logins)).collect()) == ["-", "U1", "u2"]
    assert q.active_users(tx, D2).first().active_users == 2


def test_running_sum_shares_a_day_and_frequent_needs_a_row_that_day(spark):
    deps = [("2023-06-01 08:00:00", "u1", float(n), c, "complete") for c in ("mxn", "btc") for n in range(1, 4)]
    deps += [(f"2023-05-0{i + 1} 08:00:00", "u2", 1.0, "mxn", "complete") for i in range(6)]
    tx = _fact(spark, deps)
    running = {(r.user_id, r.currency): r.running_sum for r in q.running_deposits(tx).where(F.col("date") == D1).collect()}
    assert running == {("u1", "mxn"): 6, ("u1", "btc"): 6}
    assert [r.user_id for r in q.frequent_depositors(tx, D1).collect()] == ["u1"]
    by_day = {(r.date, r.user_id) for r in q.frequent_depositors_by_day(tx).collect()}
    assert by_day == {(D1, "u1"), (dt.date(2023, 5, 6), "u2")}


def test_questions_on_a_day(spark):
    deps = [
        ("2023-06-01 08:00:00", "u1", 2.0, "mxn", "complete"),
        ("2023-06-01 09:00:00", "u2", 3.0, "MXN", "complete"),
        ("2023-06-01 09:00:00", "u3", 4.0, "btc", "failed"),
    ]
    tx = _fact(spark, deps)
    assert sorted(r.currency for r in q.currencies_deposited(tx, D1).collect()) == ["MXN", "mxn"]
    assert q.total_deposited(tx, D1, "mxn").first().deposit_amt == 2.0
    assert q.total_deposited(tx, D2, "mxn").first().deposit_amt is None
    assert q.currencies_withdrawn(tx, D1).count() == 0
    assert q.active_users(tx, D1).first().active_users == 3
    assert q.active_users(tx, D2).first().active_users == 0


def test_missing_stored_table_reads_empty_and_emptied_day_is_cleared(spark, scratch):
    root = os.path.join(scratch, "fact")
    missing = scan_partitions(spark, root, FCT_TRANSACTIONS_SUMMARY, start=D1, end=D2)
    assert missing.count() == 0 and missing.schema == FCT_TRANSACTIONS_SUMMARY
    deps = [("2023-06-01 08:00:00", "u1", 1.0, "mxn", "complete"), ("2023-06-02 08:00:00", "u1", 1.0, "mxn", "complete")]
    write_daily_partitions(_fact(spark, deps), root, D1, D2)
    assert scan_partitions(spark, root, FCT_TRANSACTIONS_SUMMARY).count() == 2
    # Day 2 is rebuilt from exports that no longer hold it: its old rows go, day 1 stays.
    cleared = write_daily_partitions(_fact(spark, deps[:1]), root, D2, D2)
    assert cleared == [("2023-06-02",)]
    stored = scan_partitions(spark, root, FCT_TRANSACTIONS_SUMMARY).collect()
    assert [(r.date, r.user_id) for r in stored] == [(D1, "u1")]


def _exports(spark):
    return {
        "deposits": deposits(spark, [
            ("2023-06-01 08:00:00", "u1", 1.0, "mxn", "complete"),
            ("2023-06-02 08:00:00", "u2", 2.0, "btc", "complete"),
            ("2023-06-03 08:00:00", "u1", 3.0, "mxn", "failed"),
            ("bad", "u1", 3.0, "mxn", "complete"),
        ]),
        "withdrawals": withdrawals(spark, [("2023-06-02 23:30:00-06:00", "u1", 1.0, "app", "mxn", "complete")]),
        "app_events": app_events(spark, [("2023-06-03 10:00:00", "u2", "login"), ("2023-06-01 10:00:00", "u1", "view")]),
        "user_ids": user_ids(spark, ["u1", "u2", "u2", None]),
    }


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_refresh_warehouse_reruns_and_day_by_day_agree(spark, scratch):
    exports = _exports(spark)
    expected = _rows(wh.dim_users(exports["user_ids"], wh.fct_transactions_summary(exports["deposits"], exports["withdrawals"]),
                                  wh.fct_logins_summary(exports["app_events"])))
    whole = os.path.join(scratch, "whole")
    assert _rows(wplan.refresh_warehouse(spark, exports, whole, D1, "2023-06-03")) == expected
    assert _rows(wplan.refresh_warehouse(spark, exports, whole, D1, "2023-06-03")) == expected
    daily = os.path.join(scratch, "daily")
    for day in ("2023-06-01", "2023-06-02", "2023-06-03"):
        result = wplan.refresh_warehouse(spark, exports, daily, day, day)
    assert _rows(result) == expected
    layout_w, layout_d = wplan.WarehouseLayout(whole), wplan.WarehouseLayout(daily)
    for path in ("fct_transactions_summary", "fct_logins_summary"):
        a = spark.read.parquet(getattr(layout_w, path))
        b = spark.read.parquet(getattr(layout_d, path))
        assert _rows(a) == _rows(b.select(*a.columns))


def test_daily_merges_in_any_order_and_twice_equal_the_rebuild(spark, scratch):
    exports = _exports(spark)
    tx = wh.fct_transactions_summary(exports["deposits"], exports["withdrawals"])
    logins = wh.fct_logins_summary(exports["app_events"])
    expected = _rows(wh.dim_users(exports["user_ids"], tx, logins))
    root = os.path.join(scratch, "dim")
    wplan.start_dim_users(spark, exports["user_ids"], root)
    wplan.store_daily_activity(spark, root, tx, logins, D1, "2023-06-03")
    for day in ("2023-06-03", "2023-06-01", "2023-06-03", "2023-06-02"):
        dim = wplan.upsert_dim_users(spark, root, day)
    assert _rows(dim) == expected
    merged = sorted(r.date for r in wplan.merged_days(spark, root).collect())
    assert merged == [D1, D2, dt.date(2023, 6, 3), dt.date(2023, 6, 3)]
    several_days = wh.merge_into_dim(wh.empty_dim_users(exports["user_ids"]), tx, logins)
    assert _rows(several_days) == expected


def test_dimension_from_exports_equals_dimension_from_facts(spark, sf_dir):
    t = {n: spark.read.parquet(f"{sf_dir}/{n}.parquet") for n in ("user_ids", "deposits", "withdrawals", "app_events")}
    tx = wh.fct_transactions_summary(t["deposits"], t["withdrawals"])
    logins = wh.fct_logins_summary(t["app_events"])
    for only in (False, True):
        a = wh.dim_users(t["user_ids"], tx, logins, logins_only=only)
        b = wh.dim_users_from_exports(t["user_ids"], t["deposits"], t["withdrawals"], t["app_events"], logins_only=only)
        assert _rows(a) == _rows(b)


def test_latest_days_from_exports_equal_those_from_facts(spark, sf_dir):
    t = {n: spark.read.parquet(f"{sf_dir}/{n}.parquet") for n in ("deposits", "withdrawals", "app_events")}
    tx = wh.fct_transactions_summary(t["deposits"], t["withdrawals"])
    logins = wh.fct_logins_summary(t["app_events"])
    assert _rows(wh.latest_transactions(tx)) == _rows(wh.latest_transactions_from_exports(t["deposits"], t["withdrawals"]))
    for only in (False, True):
        assert _rows(wh.latest_logins(logins, only)) == _rows(wh.latest_logins_from_exports(t["app_events"], only))


def test_filter_event_day_keeps_repeats_of_the_days_asked(spark):
    frame = deposits(spark, [
        ("2023-06-01 23:30:00-06:00", "u1", 1.0, "mxn", "complete"),
        ("2023-06-01 23:30:00-06:00", "u1", 1.0, "mxn", "complete"),
        ("2023-06-02T00:00:00Z", "u2", 1.0, "mxn", "complete"),
        ("2023-06-03 00:00:00", "u3", 1.0, "mxn", "complete"),
        (None, "u4", 1.0, "mxn", "complete"),
    ])
    one = wh.filter_event_day(frame, "2023-06-01")
    assert [r.user_id for r in one.collect()] == ["u1", "u1"] and one.columns[-1] == "date"
    assert sorted(r.user_id for r in wh.filter_event_day(frame, D1, D2).collect()) == ["u1", "u1", "u2"]
