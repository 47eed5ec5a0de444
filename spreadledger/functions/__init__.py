"""Column expressions shared by the operators. All are Spark built-ins evaluated
in the JVM, with no Python; the higher-order array functions used for prices
are interpreted there rather than compiled, and everything else joins
whole-stage code generation."""

from spreadledger.functions.prices import best_ask, best_bid, depth_near_best, first_bid_book, level_prices, spread_pct
from spreadledger.functions.replies import parse_reply, reply_payload
from spreadledger.functions.timestamps import (
    iso_instant,
    placed_day,
    utc_date,
    utc_hour_start,
    utc_parts,
    utc_slot,
    utc_slot_start,
    utc_time,
)

__all__ = [
    "best_ask",
    "best_bid",
    "depth_near_best",
    "first_bid_book",
    "iso_instant",
    "level_prices",
    "parse_reply",
    "placed_day",
    "reply_payload",
    "spread_pct",
    "utc_date",
    "utc_hour_start",
    "utc_parts",
    "utc_slot",
    "utc_slot_start",
    "utc_time",
]
