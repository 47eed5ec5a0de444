"""Merging small landing files; all snapshots are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from spreadledger import storage
from spreadledger.plans import compaction
from spreadledger.schemas import PAYLOAD
from spreadledger.sinks import land_ndjson_hourly
from spreadledger.sources import scan_landing
from tests.builders import UTC, snapshot, snapshots
from tests.compare import spark_rows

NOON = dt.datetime(2024, 6, 1, 12)


def _land(spark, root, hour, *sequences):
    rows = [snapshot(f"2024-06-01T{hour:02}:00:00+00:00", s, ["1", None, '1,"5\r'], [], dt.datetime(2024, 6, 1, hour, 5, tzinfo=UTC)) for s in sequences]
    land_ndjson_hourly(snapshots(spark, rows).select(*PAYLOAD.fieldNames(), "arrived_at").coalesce(1), root, "arrived_at", keep_arrival=False)


@pytest.fixture
def landing(spark, scratch):
    for sequences in (("1", "1"), ("2",), ("1",)):
        for hour in (9, 10, 12):
            _land(spark, scratch, hour, *sequences)
    return scratch


def _files(spark, root):
    return {hour[3]: len(own.sizes) for hour, own in compaction.landing_hours(spark, root).items()}


def test_closed_hours_get_one_file_and_keep_every_record(spark, landing):
    before = spark_rows(scan_landing(spark, landing))
    assert [hour[3] for hour in compaction.compact_landing_zone(spark, landing, NOON)] == ["09", "10"]
    assert _files(spark, landing) == {"09": 1, "10": 1, "12": 3}
    assert spark_rows(compaction.read_landing(spark, landing)) == before == spark_rows(scan_landing(spark, landing))
    assert compaction.compact_landing_zone(spark, landing, NOON) == []
    assert len(compaction.replaced_files(spark, landing)) == 6


def test_files_that_land_later_are_read_and_merged_next_time(spark, landing):
    compaction.compact_landing_zone(spark, landing, NOON)
    _land(spark, landing, 9, "3")
    expected = spark_rows(scan_landing(spark, landing))
    assert spark_rows(compaction.read_landing(spark, landing)) == expected
    assert [hour[3] for hour in compaction.compact_landing_zone(spark, landing, NOON)] == ["09"]
    assert _files(spark, landing)["09"] == 1
    assert spark_rows(compaction.read_landing(spark, landing)) == expected


def test_a_stop_midway_loses_and_repeats_nothing(spark, landing, monkeypatch):
    before, write, calls = spark_rows(scan_landing(spark, landing)), storage.write_new, []

    def stops_at_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(*args)

    reader = compaction.read_landing(spark, landing)
    monkeypatch.setattr(storage, "write_new", stops_at_the_second)
    with pytest.raises(RuntimeError):
        compaction.compact_landing_zone(spark, landing, NOON)
    assert spark_rows(reader) == before
    assert spark_rows(compaction.read_landing(spark, landing)) == before
    monkeypatch.setattr(storage, "write_new", write)
    assert [hour[3] for hour in compaction.compact_landing_zone(spark, landing, NOON)] == ["10"]
    assert spark_rows(compaction.read_landing(spark, landing)) == before


def test_a_file_landing_during_the_copy_is_not_taken_twice(spark, landing, monkeypatch):
    listed = compaction.landing_hours

    def then_lands(*args):
        hours = listed(*args)
        monkeypatch.setattr(compaction, "landing_hours", listed)
        _land(spark, landing, 9, "late")
        return hours

    monkeypatch.setattr(compaction, "landing_hours", then_lands)
    compaction.compact_landing_zone(spark, landing, NOON)
    assert spark_rows(compaction.read_landing(spark, landing)) == spark_rows(scan_landing(spark, landing))


def test_size_sets_the_number_of_files_and_bounds_leave_out_hours(spark, landing):
    size = sum(compaction.landing_hours(spark, landing)["2024", "06", "01", "09"].sizes)
    compaction.compact_landing_zone(spark, landing, NOON, target_bytes=size // 2 + 1)
    assert _files(spark, landing)["09"] <= 2
    hour = compaction.read_landing(spark, landing, dt.datetime(2024, 6, 1, 10), dt.datetime(2024, 6, 1, 11))
    assert {row.hour for row in hour.select("hour").collect()} == {"10"}
    assert compaction.read_landing(spark, landing + "/none").count() == 0
