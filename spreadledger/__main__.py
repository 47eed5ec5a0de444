"""Command-line entry point for the batch jobs, for ``spark-submit`` or
``python -m spreadledger``.

    python -m spreadledger refresh-spread-report --snapshots PATH --report ROOT --start 2024-06-01T00:00 --end 2024-06-01T00:10
    python -m spreadledger refresh-warehouse --exports DIR --warehouse ROOT --first 2023-06-01 --last 2023-06-30
    python -m spreadledger refresh-warehouse --exports DIR --warehouse ROOT --first D --last D --skip-dimension
    python -m spreadledger merge-day --warehouse ROOT --day D
    python -m spreadledger load-delivery --warehouse ROOT --name NAME --deposits ZIPS --withdrawals CSV --app-events CSV --user-ids CSV
    python -m spreadledger compact-landing --landing ROOT
    python -m spreadledger repair-spread-report --snapshots PATH --report ROOT
    python -m spreadledger land-replies --replies PATH --landing ROOT [--book btc_mxn --book usd_mxn]

Inputs are Parquet unless noted: ``--snapshots`` may also be a landing tree of
JSON lines (``--snapshots-format json``); ``--exports`` is a folder holding
``deposits``, ``withdrawals``, ``app_events`` and ``user_ids`` as
``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from spreadledger.plans import deliveries, landing
from spreadledger.plans import spread_report as sr
from spreadledger.plans import warehouse as wplan
from spreadledger.plans.compaction import compact_landing_zone
from spreadledger.plans.repair import repair_spread_report
from spreadledger.sources import read_table, scan_order_books

EXPORT_NAMES = ("deposits", "withdrawals", "app_events", "user_ids")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spreadledger", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    report = jobs.add_parser("refresh-spread-report", help="rebuild report slots and run the spread check")
    report.add_argument("--snapshots", required=True)
    report.add_argument("--snapshots-format", choices=("parquet", "json", "landing"), default="parquet",
                        help="landing: JSON lines under capture hours, of which only those that can matter are read")
    report.add_argument("--lateness-hours", type=float, default=24, help="how late a snapshot may land (format landing)")
    report.add_argument("--report", required=True)
    report.add_argument("--start", required=True)
    report.add_argument("--end", required=True)
    report.add_argument("--threshold", type=float, default=1.0)

    house = jobs.add_parser("refresh-warehouse", help="store raw slices and facts of a day range, rebuild the dimension")
    house.add_argument("--exports", required=True)
    house.add_argument("--warehouse", required=True)
    house.add_argument("--first", required=True)
    house.add_argument("--last", required=True)
    house.add_argument("--skip-dimension", action="store_true", help="leave the dimension to daily merges")

    merge = jobs.add_parser("merge-day", help="merge one stored day's facts into the stored dimension")
    merge.add_argument("--warehouse", required=True)
    merge.add_argument("--day", required=True)

    load = jobs.add_parser("load-delivery", help="load one delivery of CSV exports, deposits inside zip archives")
    for option in ("warehouse", "name", "deposits", "withdrawals", "app-events", "user-ids"):
        load.add_argument(f"--{option}", required=True)

    compact = jobs.add_parser("compact-landing", help="merge the small files of landing hours that have ended")
    compact.add_argument("--landing", required=True)
    compact.add_argument("--target-mb", type=int, default=128)

    repair = jobs.add_parser("repair-spread-report", help="rebuild stored slots that lack landed snapshots")
    repair.add_argument("--snapshots", required=True)
    repair.add_argument("--report", required=True)
    repair.add_argument("--threshold", type=float, default=1.0)

    land = jobs.add_parser("land-replies", help="land successful order-book replies as NDJSON by capture hour")
    land.add_argument("--replies", required=True)
    land.add_argument("--landing", required=True)
    land.add_argument("--book", action="append", dest="books")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Runs one job and returns (and prints) a one-line JSON summary."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"spreadledger {args.job}").getOrCreate()
    if args.job == "refresh-spread-report":
        if args.snapshots_format == "json":
            snapshots = scan_order_books(spark, args.snapshots)
        elif args.snapshots_format == "landing":
            lateness = dt.timedelta(hours=args.lateness_hours)
            snapshots = landing.read_landing_window(spark, args.snapshots, args.start, args.end, lateness)
        else:
            snapshots = spark.read.parquet(args.snapshots)
        result = sr.refresh_spread_report(snapshots, args.report, args.start, args.end, args.threshold)
        summary = {
            "job": args.job,
            "rows": result.report.count(),
            "check": None if result.check is None else result.check.asDict(),
            "emptied_slots": len(result.emptied_slots),
        }
    elif args.job == "refresh-warehouse":
        exports = {name: read_table(spark, args.exports, name) for name in EXPORT_NAMES}
        dim = wplan.refresh_warehouse(
            spark, exports, args.warehouse, args.first, args.last, rebuild_dimension=not args.skip_dimension
        )
        summary = {"job": args.job, "dim_users": None if dim is None else dim.count()}
    elif args.job == "merge-day":
        dim = wplan.merge_stored_day(spark, args.warehouse, args.day)
        summary = {"job": args.job, "day": args.day, "dim_users": dim.count()}
    elif args.job == "load-delivery":
        delivery = deliveries.Delivery(args.name, args.deposits, args.withdrawals, args.app_events, args.user_ids)
        summary = {"job": args.job, "delivery": args.name, "loaded": deliveries.load_delivery(spark, args.warehouse, delivery)}
    elif args.job == "compact-landing":
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        summary = {"job": args.job, "merged_hours": len(compact_landing_zone(spark, args.landing, now, args.target_mb << 20))}
    elif args.job == "repair-spread-report":
        repaired = repair_spread_report(spark.read.parquet(args.snapshots), args.report, args.threshold)
        summary = {"job": args.job, "repaired_slots": repaired.count()}
    else:
        replies = spark.read.parquet(args.replies)
        books = tuple(args.books) if args.books else landing.DEFAULT_BOOKS
        landed = landing.land_order_book_responses(replies, args.landing, books)
        summary = {"job": args.job, "landed_total": landed.count()}
    print(json.dumps(summary, default=str))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
