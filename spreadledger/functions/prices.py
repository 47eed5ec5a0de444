"""Order-book price expressions.

Level prices are decimal text. Only plain numerals count (optional leading
minus, digits, optional fraction); anything else ('', 'NaN', '1,234.50', '-',
NULL) is skipped. Prices are compared as doubles, never as text, and level
order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_prices(levels: Column | str) -> Column:
    """The plain-numeral prices of an array of levels, as doubles. The price
    field is taken from the array first, so the scan reads only the prices of
    the levels (nested schema pruning), never their amounts."""
    prices = _col(levels)["price"]
    usable = F.filter(prices, lambda price: price.rlike(PLAIN_DECIMAL))
    return F.transform(usable, lambda price: price.cast("double"))


def best_bid(bids: Column | str = "bids") -> Column:
    """Highest usable bid price; NULL when none counts."""
    return F.array_max(level_prices(bids))


def best_ask(asks: Column | str = "asks") -> Column:
    """Lowest usable ask price; NULL when none counts."""
    return F.array_min(level_prices(asks))


def first_bid_book(bids: Column | str = "bids") -> Column:
    """Book name of the first bid level as stored; NULL for an empty side."""
    return F.get(_col(bids), 0)["book"]


def spread_pct(bid: Column | str = "bid", ask: Column | str = "ask") -> Column:
    """``((ask - bid) * 100) / ask`` in doubles; NULL for a missing side or a zero ask.
    Negative for a crossed book."""
    b, a = _col(bid), _col(ask)
    return F.when(a != 0, F.try_divide((a - b) * 100, a))


def depth_near_best(levels: Column | str, within: float, lowest: bool = False) -> Column:
    """Sum of price times amount over the levels priced within a share ``within``
    of the best price: the highest, or the ``lowest``. A level counts when both
    its numbers are plain numerals; 0 when none does."""
    plain = F.filter(_col(levels), lambda level: level["price"].rlike(PLAIN_DECIMAL) & level["amount"].rlike(PLAIN_DECIMAL))
    numbers = F.transform(plain, lambda level: F.struct(level["price"].cast("double").alias("price"), level["amount"].cast("double").alias("amount")))
    best = F.array_min(numbers["price"]) if lowest else F.array_max(numbers["price"])

    def depth(limit: Column) -> Column:
        near = F.filter(numbers, lambda level: level["price"] <= limit if lowest else level["price"] >= limit)
        return F.aggregate(near, F.lit(0.0), lambda total, level: total + level["price"] * level["amount"])

    # The limit is bound as the element of an array, so it is computed once, not for every level.
    limits = F.array(best * F.lit(1 + within if lowest else 1 - within))
    return F.coalesce(F.get(F.transform(limits, depth), 0), F.lit(0.0))
