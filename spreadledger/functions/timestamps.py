"""Time expressions.

Export timestamps arrive as text in several shapes; a row belongs to the day
written at the start of its text when the whole text is a valid date and time.
Instants are placed in UTC dates, hours and slots with epoch arithmetic, so the
results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', space or 'T', 'hh:mm:ss', optional fraction, optional zone
# ('Z', '+hh' or '+hh:mm', either sign).
PLACEABLE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?\z"

# A full date, time and offset. Anything shorter would be read as today's time or as a first of January.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2}|[+-][0-9]{2})\z"

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def placed_day(text: Column | str) -> Column:
    """The date written at the start of ``text``; NULL unless the whole text is a
    valid date and time (year 0001 or later). The zone is ignored:
    ``2020-01-02 23:30:00-06:00`` is 2020-01-02."""
    t = _col(text)
    wall_clock = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    parsed = F.try_to_timestamp(wall_clock, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(t.rlike(PLACEABLE_TEXT) & (F.substring(t, 1, 4) != "0000"), parsed.cast("date"))


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with its offset as an instant; NULL when NULL, unreadable
    or without a full date, time and offset."""
    t = _col(text)
    return F.when(t.rlike(INSTANT_TEXT), t.try_cast("timestamp"))


def _epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    secs = _epoch_seconds(ts)
    days = (secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    secs = _epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def utc_slot_start(ts: Column | str, minutes: int = 10) -> Column:
    """Start of the half-open ``minutes``-long slot holding the instant."""
    secs = _epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(60 * minutes)))


def utc_slot(ts: Column | str, minutes: int = 10) -> Column:
    """The slot as 'HHmm' text: '0000' to '2350' for 10-minute slots."""
    secs = _epoch_seconds(ts)
    minute_of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY)).cast("long") / 60
    slot_minute = (F.floor(minute_of_day / minutes) * minutes).cast("int")
    text = F.format_string("%02d%02d", (slot_minute / 60).cast("int"), F.pmod(slot_minute, F.lit(60)))
    return F.when(secs.isNotNull(), text)


def utc_parts(ts: Column | str) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour of an instant, as text."""
    day = utc_date(ts)
    hour = (F.pmod(_epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
    return {
        "year": F.date_format(day, "yyyy"),
        "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd"),
        "hour": F.when(hour.isNotNull(), F.format_string("%02d", hour)),
    }


def utc_time(value: dt.datetime | str) -> dt.datetime:
    """A parameter given as ISO text or a time, as UTC time without zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value
