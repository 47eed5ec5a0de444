"""The user dimension and the questions built on it, against plain Python over the
raw export rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from spreadledger import catalog

WHOLE = re.compile(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)?", re.ASCII)


def written_day(text: str | None) -> dt.date | None:
    found = WHOLE.fullmatch(text or "")
    try:
        return dt.datetime.fromisoformat(f"{found[1]} {found[2]}").date() if found else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def history(spark, sf_dir):
    """Per user: days with completed deposits, completed withdrawals, events and logins."""
    days = {kind: defaultdict(list) for kind in ("deposits", "withdrawals", "events", "logins")}
    for kind in ("deposits", "withdrawals"):
        for row in spark.read.parquet(f"{sf_dir}/{kind}.parquet").collect():
            if (day := written_day(row.event_timestamp)) and row.tx_status == "complete":
                days[kind][row.user_id].append(day)
    for row in spark.read.parquet(f"{sf_dir}/app_events.parquet").collect():
        if day := written_day(row.event_timestamp):
            days["events"][row.user_id].append(day)
            if "login" in (row.event_name or ""):
                days["logins"][row.user_id].append(day)
    return days


@pytest.fixture(scope="module")
def listed(spark, sf_dir):
    return [row.user_id for row in spark.read.parquet(f"{sf_dir}/user_ids.parquet").collect()]


def dimension(history, listed, login_kind: str) -> Counter:
    last = lambda kind, user: max(history[kind].get(user, []), default=None)
    return Counter((user, last("deposits", user), last("withdrawals", user), last(login_kind, user)) for user in listed)


@pytest.mark.parametrize(("query", "login_kind"), [("dim_users", "events"), ("dim_users_true_logins", "logins"), ("refresh_warehouse", "events")])
def test_dimension_has_each_listing_with_its_latest_days(spark, sf_dir, history, listed, query, login_kind):
    assert Counter(map(tuple, getattr(catalog, query)(spark, sf_dir).collect())) == dimension(history, listed, login_kind)


def test_users_without_deposit_or_event(spark, sf_dir, history, listed):
    for query, kind in ((catalog.users_without_deposit, "deposits"), (catalog.users_without_login, "events")):
        assert Counter(row.user_id for row in query(spark, sf_dir).collect()) == Counter(user for user in listed if user not in history[kind])


def test_last_login_of_one_user(spark, sf_dir, history, listed):
    user = next(user for user in listed if user in history["events"])
    rows = catalog.last_login(spark, sf_dir, user).collect()
    assert {row.latest_login_ts for row in rows} == {max(history["events"][user])} and len(rows) == listed.count(user)


def test_latest_transaction_days(spark, sf_dir, history):
    for row in catalog.latest_transactions(spark, sf_dir).collect():
        want = tuple(max(history[kind].get(row.user_id, []), default=None) for kind in ("deposits", "withdrawals"))
        assert (row.latest_deposit_ts, row.latest_withdrawal_ts) == want


def test_frequent_depositors_of_every_day(spark, sf_dir):
    fact = catalog.fct_transactions_summary_all(spark, sf_dir).select("date", "user_id").distinct().collect()
    deposits: dict = defaultdict(list)
    for row in catalog.union_transactions(spark, sf_dir).where("transaction_type = 'deposit' AND tx_status = 'complete'").collect():
        deposits[row.user_id].append(row.date)
    want = {(row.date, row.user_id) for row in fact if sum(day <= row.date for day in deposits[row.user_id]) > 5}
    assert {tuple(row) for row in catalog.frequent_depositors_by_day(spark, sf_dir).collect()} == want
    day = max(want)[0]
    assert {row.user_id for row in catalog.frequent_depositors(spark, sf_dir, day).collect()} == {user for own, user in want if own == day}


def test_a_user_listed_very_often_keeps_every_listing(spark):
    from spreadledger.operators import warehouse as wh
    from tests.builders import app_events, deposits, user_ids, withdrawals

    tables = deposits(spark, [("2023-06-01 08:00:00", "hot", 1.0, "mxn", "complete")]), withdrawals(spark, []), app_events(spark, [])
    got = wh.dim_users_from_exports(user_ids(spark, ["hot"] * 500 + [None] * 700 + ["u"]), *tables)
    counts = {row.id: row["count"] for row in got.groupBy("id", "latest_deposit_ts").count().collect()}
    assert counts == {"hot": 500, None: 700, "u": 1}
