"""The command-line jobs, run in-process on the sf0.01 tables."""

from __future__ import annotations

import os

from spreadledger.__main__ import main
from spreadledger.operators.order_books import unwrap_responses
from spreadledger.plans.warehouse import stored_dim_users


def test_refresh_spread_report_command(spark, sf_dir, scratch):
    summary = main(
        ["refresh-spread-report", "--snapshots", f"{sf_dir}/book_snapshots.parquet", "--report", os.path.join(scratch, "r"),
         "--start", "2024-06-01T00:00:00", "--end", "2024-06-01T02:00:00"],
        spark,
    )
    assert summary["rows"] > 0 and set(summary["check"]) == {"passed", "rows_over_limit"}


def test_warehouse_and_merge_commands_agree(spark, sf_dir, scratch):
    house = os.path.join(scratch, "w")
    main(["refresh-warehouse", "--exports", sf_dir, "--warehouse", house, "--first", "2023-06-01", "--last", "2023-06-03"], spark)
    merged = os.path.join(scratch, "m")
    for day in ("2023-06-02", "2023-06-01", "2023-06-03"):
        stored = main(["refresh-warehouse", "--exports", sf_dir, "--warehouse", merged, "--first", day, "--last", day,
                       "--skip-dimension"], spark)
        assert stored["dim_users"] is None
        main(["merge-day", "--warehouse", merged, "--day", day], spark)
    a = stored_dim_users(spark, house)
    b = stored_dim_users(spark, merged)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert a.where("latest_deposit_ts IS NOT NULL").count() > 0


def test_land_replies_command(spark, sf_dir, scratch):
    summary = main(["land-replies", "--replies", f"{sf_dir}/book_responses.parquet", "--landing", os.path.join(scratch, "l")], spark)
    replies = spark.read.parquet(f"{sf_dir}/book_responses.parquet")
    assert summary["landed_total"] == unwrap_responses(replies, ["btc_mxn", "usd_mxn"]).count()


def test_land_replies_for_chosen_books(spark, sf_dir, scratch):
    summary = main(
        ["land-replies", "--replies", f"{sf_dir}/book_responses.parquet", "--landing", os.path.join(scratch, "l"),
         "--book", "eth_mxn", "--book", "xrp_mxn"],
        spark,
    )
    replies = spark.read.parquet(f"{sf_dir}/book_responses.parquet")
    assert summary["landed_total"] == unwrap_responses(replies, ["eth_mxn", "xrp_mxn"]).count()


def test_compact_and_repair_commands(spark, sf_dir, scratch):
    landing, report, snapshots = os.path.join(scratch, "l"), os.path.join(scratch, "r"), f"{sf_dir}/book_snapshots.parquet"
    for book in ("btc_mxn", "btc_mxn"):
        main(["land-replies", "--replies", f"{sf_dir}/book_responses.parquet", "--landing", landing, "--book", book], spark)
    assert main(["compact-landing", "--landing", landing], spark)["merged_hours"] > 0
    assert main(["compact-landing", "--landing", landing], spark)["merged_hours"] == 0
    main(["refresh-spread-report", "--snapshots", snapshots, "--report", report, "--start", "2024-06-01T00:00", "--end", "2024-06-02T00:00"], spark)
    assert main(["repair-spread-report", "--snapshots", snapshots, "--report", report], spark)["repaired_slots"] > 0
    assert main(["repair-spread-report", "--snapshots", snapshots, "--report", report], spark)["repaired_slots"] == 0
