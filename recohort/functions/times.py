"""Column expressions for dates and timestamps.

All timestamps are UTC wall-clock values stored as ``timestamp_ntz``. Nothing here converts to a
time-zone-aware timestamp, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Strict yyyy-MM-dd HH:mm:ss; a plain cast also accepts padding, time zones and partial timestamps.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def min_timestamp() -> Column:
    """Return a sentinel timestamp earlier than any record, for periods with no lower bound."""
    return F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")


def parse_time(text: Column | str) -> Column:
    """Parse a feed timestamp, returning null unless it is a valid ``yyyy-MM-dd HH:mm:ss``."""
    text = _to_column(text).cast("string")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def day_of(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(time).cast("date")


def day_start(time: Column | str, offset_days: int = 0) -> Column:
    """Truncate a date or timestamp to midnight, optionally shifted by ``offset_days``."""
    day = F.date_add(day_of(time), offset_days) if offset_days else day_of(time)
    return day.cast("timestamp_ntz")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day_of(time), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return signed calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return F.datediff(day_of(end), day_of(start)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def next_instant(time: Column | str) -> Column:
    """Add one microsecond, converting an inclusive upper bound to an exclusive one."""
    return _to_column(time) + F.expr("INTERVAL 1 MICROSECOND")


def second_number(time: Column | str) -> Column:
    """Return whole seconds since the Unix epoch."""
    return F.floor(seconds_between(_epoch(), time))


def hour_number(time: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return F.floor(second_number(time) / 3600)


def run_time(run_date: date | None = None) -> Column:
    """Return midnight of the run date, which defaults to today."""
    return day_start(F.current_date() if run_date is None else F.lit(run_date))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow."""
    return _epoch() + F.try_multiply(F.expr("INTERVAL 1 SECOND"), _to_column(seconds))


def millis_to_seconds(millis: Column | str) -> Column:
    """Truncate milliseconds to whole seconds, using 64 bits to avoid the year 2038 overflow."""
    return F.call_function("div", _to_column(millis), F.lit(1000))


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncated to whole seconds."""
    return from_epoch_seconds(millis_to_seconds(millis))


def epoch_to_day(seconds: Column | str) -> Column:
    """Convert epoch seconds, which may be fractional, to a date."""
    return F.date_from_unix_date(
        F.floor(_to_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def day_to_epoch(day: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight, the key of that day's activity snapshot."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def month_key(day: Column | str) -> Column:
    """Format a date's month as ``yyyy-MM-01``."""
    return month_start(day).cast("string")


def day_key(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return day_of(day).cast("string")
