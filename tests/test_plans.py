"""Physical plans: no Python evaluation, filters and partition pruning reach the
scans, and shuffles stay where the design puts them."""

from __future__ import annotations

import pytest

from spreadledger import catalog
from spreadledger.schemas import FCT_TRANSACTIONS_SUMMARY
from spreadledger.sinks import write_daily_partitions
from spreadledger.sources import scan_partitions

PURE = [
    "unwrap_responses", "response_error_summary", "top_of_book", "dedup_snapshots", "spread_report",
    "spread_report_slots", "spread_slot_stats", "approx_spread_quantiles", "snapshot_duplicates_by_hour",
    "snapshot_gaps", "late_snapshots", "union_transactions", "fct_transactions_summary_all", "dim_users_true_logins",
    "running_deposits", "frequent_depositors", "frequent_depositors_by_day", "active_users_by_day",
    "approx_active_users_by_day", "currency_counts_by_day", "unlisted_users", "last_login", "daily_spread_summary",
    "new_users_by_day", "approx_active_users_by_week",
]


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_the_plan(spark, sf_dir, name):
    plan = _plan(getattr(catalog, name)(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_spread_report_shuffles_once_and_only_narrow_columns(spark, sf_dir):
    plan = _plan(catalog.spread_report(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    exchange_input = plan.split("Exchange hashpartitioning", 1)[1]
    assert "partial_min" in exchange_input


def test_fact_is_one_aggregate_over_the_distinct_rows(spark, sf_dir):
    plan = _plan(catalog.fct_transactions_summary_all(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan


def test_day_range_reads_prune_partitions(spark, sf_dir, scratch):
    fact = catalog._tx_fact(spark, sf_dir).where("date between date'2023-06-01' and date'2023-06-03'")
    write_daily_partitions(fact, scratch, "2023-06-01", "2023-06-03")
    frame = scan_partitions(spark, scratch, FCT_TRANSACTIONS_SUMMARY, start="2023-06-02", end="2023-06-02")
    plan = _plan(frame)
    assert "PartitionFilters: [isnotnull(date" in plan and "2023-06-02" in plan
    assert frame.columns == FCT_TRANSACTIONS_SUMMARY.fieldNames()
    assert {r.date.isoformat() for r in frame.collect()} == {"2023-06-02"}


def test_scans_read_only_the_level_fields_they_use(spark, sf_dir):
    report = _plan(catalog.spread_report(spark, sf_dir))
    schema = report.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "amount" not in schema and "price" in schema
    late = _plan(catalog.late_snapshots(spark, sf_dir))
    late_schema = late.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "asks" not in late_schema and "bids" not in late_schema


def test_gap_scan_reads_no_prices(spark, sf_dir):
    schema = _plan(catalog.snapshot_gaps(spark, sf_dir)).split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "price" not in schema and "asks" not in schema
