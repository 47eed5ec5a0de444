"""File readers on hand-written files."""

from __future__ import annotations

import json
import os
import zipfile

import pytest

from spreadledger.schemas import DEPOSITS, WITHDRAWALS
from spreadledger.sources import scan_csv, scan_order_books, scan_zipped_csv

# Made-up export rows for the tests: quotes, commas, a line break, 'NA',
# an empty quoted text and an unquoted empty field (NULL).
CSV_TEXT = (
    'currency,extra,withdrawal_id,event_timestamp,user_id,amount,interface,tx_status\n'
    'mxn,x,1,"2023-06-01 10:00:00","u1",1.5,app,complete\n'
    '" mxn",y,2,"",u2,,"web, ""beta""",NA\n'
    'MXN,z,3,,"u,3",-0.1,"multi\nline",null\n'
)


def test_scan_csv_picks_columns_by_header_and_keeps_text(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for i in range(2):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(CSV_TEXT)
    rows = sorted(scan_csv(spark, folder, WITHDRAWALS).collect(), key=lambda r: r.withdrawal_id)
    assert len(rows) == 6
    assert tuple(rows[0]) == (1, "2023-06-01 10:00:00", "u1", 1.5, "app", "mxn", "complete")
    assert tuple(rows[2]) == (2, "", "u2", None, 'web, "beta"', " mxn", "NA")
    assert tuple(rows[4]) == (3, None, "u,3", -0.1, "multi\nline", "MXN", "null")


def test_scan_csv_rejects_files_with_another_column_order(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("withdrawal_id,user_id\n1,u1\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("user_id,withdrawal_id\nu2,2\n")
    with pytest.raises(Exception):
        scan_csv(spark, folder, WITHDRAWALS).collect()


def test_scan_zipped_csv_reads_the_named_member_of_every_archive(spark, scratch):
    folder = os.path.join(scratch, "zips", "nested")
    os.makedirs(folder)
    member = (
        'tx_status,currency,amount,user_id,event_timestamp,deposit_id\n'
        '"complete","mxn","2.25","u1","2023-06-01 10:00:00","1"\n'
        '"NA",,"","a ""b""\nc",,"2"\n'
    )
    for i in range(3):
        with zipfile.ZipFile(os.path.join(folder, f"d{i}.zip"), "w") as archive:
            archive.writestr("other.csv", "deposit_id\n999\n")
            archive.writestr("deposits.csv", member)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an archive")
    rows = sorted(tuple(r) for r in scan_zipped_csv(spark, os.path.join(scratch, "zips"), "deposits.csv", DEPOSITS).collect())
    assert rows == [(1, "2023-06-01 10:00:00", "u1", 2.25, "mxn", "complete")] * 3 + [(2, None, 'a "b"\nc', None, None, "NA")] * 3


def test_scan_order_books_reads_json_at_any_depth_only(spark, scratch):
    record = {"asks": [{"book": "b", "price": "1", "amount": None}], "bids": [], "updated_at": None, "sequence": "1"}
    for depth, path in enumerate(["a", "a/b", "year=2024/month=06", "x/y/z/w"]):
        folder = os.path.join(scratch, "land", path)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"batch-{depth}.json"), "w") as fh:
            fh.write(json.dumps(record) + "\n" + json.dumps({"sequence": "2"}) + "\n")
        with open(os.path.join(folder, "junk.txt"), "w") as fh:
            fh.write(json.dumps(record) + "\n")
    frame = scan_order_books(spark, os.path.join(scratch, "land"))
    assert frame.columns == ["asks", "bids", "updated_at", "sequence"]
    rows = frame.collect()
    assert len(rows) == 8
    assert sorted(r.sequence for r in rows) == ["1"] * 4 + ["2"] * 4
    assert all(r.asks is None for r in rows if r.sequence == "2")


def test_partitioned_tables_round_trip_in_csv_and_parquet(spark, scratch):
    from spreadledger.schemas import FCT_TRANSACTIONS_SUMMARY
    from spreadledger.sinks import write_daily_partitions
    from spreadledger.sources import scan_partitions
    import datetime as dt

    # Made-up fact rows with text that needs quoting, an empty text and NULLs.
    rows = [
        (dt.date(2023, 6, 1), "u1", "mxn", 1.25, 0.0, 1, 0, 1),
        (dt.date(2023, 6, 1), 'u"2', " mxn, x", None, 2.5, 0, 1, 3),
        (dt.date(2023, 6, 2), "", None, 0.0, -1e-7, 0, 0, 2),
    ]
    frame = spark.createDataFrame(rows, FCT_TRANSACTIONS_SUMMARY)
    for fmt in ("parquet", "csv"):
        root = os.path.join(scratch, fmt)
        write_daily_partitions(frame, root, "2023-06-01", "2023-06-02", fmt=fmt)
        back = scan_partitions(spark, root, FCT_TRANSACTIONS_SUMMARY, fmt=fmt)
        assert back.schema == FCT_TRANSACTIONS_SUMMARY
        assert sorted(map(repr, back.collect())) == sorted(map(repr, frame.collect()))


def test_landing_reads_prune_capture_hours(spark, scratch):
    import datetime as dt

    from spreadledger.plans.landing import land_order_book_responses
    from spreadledger.sources import scan_landing
    from tests.builders import UTC, responses

    # Made-up replies captured at 05:10, 06:10, 07:10 and 08:10 UTC.
    body = json.dumps({"payload": {"asks": [], "bids": [], "updated_at": None, "sequence": "1"}})
    t0 = dt.datetime(2024, 6, 1, 5, 10, tzinfo=UTC)
    frame = responses(spark, [(i, t0 + dt.timedelta(hours=i), "btc_mxn", 200, body) for i in range(4)])
    root = os.path.join(scratch, "landing")
    land_order_book_responses(frame, root)
    window = scan_landing(spark, root, dt.datetime(2024, 6, 1, 6), dt.datetime(2024, 6, 1, 7, 59))
    assert sorted(r.hour for r in window.collect()) == ["06", "07"]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "hour" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_zipped_csv_byte_fallback_reads_the_same_rows(spark, scratch, monkeypatch):
    import spreadledger.sources.files as files

    folder = os.path.join(scratch, "zips")
    os.makedirs(folder)
    member = 'deposit_id,user_id,amount,event_timestamp,currency,tx_status\n"1","u1","2.5",,,\n"2",,,,,\n'
    for i in range(2):
        with zipfile.ZipFile(os.path.join(folder, f"d{i}.zip"), "w") as archive:
            archive.writestr("deposits.csv", member)
    direct = sorted(map(tuple, scan_zipped_csv(spark, folder, "deposits.csv", DEPOSITS).collect()))
    monkeypatch.setattr(files, "_storage_readable", lambda path: False)
    fallback = sorted(map(tuple, files.scan_zipped_csv(spark, folder, "deposits.csv", DEPOSITS).collect()))
    assert direct == fallback
    assert direct[0][:4] == (1, None, "u1", 2.5) and direct[-1][:4] == (2, None, None, None)
