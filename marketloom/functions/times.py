"""Time conversions between dates, epoch seconds, epoch milliseconds and text.

All conversions are UTC.  Day arithmetic uses ``unix_date`` and
``date_from_unix_date`` so it does not depend on the session time zone; text
parsing relies on the session being pinned to UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Format of sentiment point times and request windows.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounding towards minus infinity (``x // n``)."""
    n_lit = F.lit(n).cast("long")
    return ((x - F.pmod(x, n_lit)) / n_lit).cast("long")


def day_start_epoch(d: Column) -> Column:
    """Epoch seconds of a date's 00:00 UTC."""
    return F.unix_date(d).cast("long") * F.lit(SECONDS_PER_DAY)


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def date_text(d: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def millis_to_seconds(ms: Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounding down."""
    return floor_div(ms, 1000)


def millis_to_minute(ms: Column) -> Column:
    """Epoch seconds of the minute holding an epoch-millisecond instant."""
    return floor_div(ms, 60000) * F.lit(60)


def timestamp_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounding down."""
    return floor_div(F.unix_micros(ts), 1000)


def text_time(s: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as a UTC timestamp; NULL if unreadable."""
    return F.try_to_timestamp(s, F.lit(TEXT_TIME_FORMAT))


def text_time_minute_epoch(s: Column) -> Column:
    """Epoch seconds of a text time with its seconds dropped."""
    secs = F.unix_seconds(text_time(s))
    return secs - F.pmod(secs, F.lit(60).cast("long"))


def window_from_text(ds: Column) -> Column:
    """Start of a sentiment request window: the day before ``ds`` at 00:00:00."""
    return F.concat(date_text(F.date_sub(ds, 1)), F.lit(" 00:00:00"))


def window_to_text(ds: Column) -> Column:
    """End of a sentiment request window: the day before ``ds`` at 23:00:00."""
    return F.concat(date_text(F.date_sub(ds, 1)), F.lit(" 23:00:00"))


def iso_week_monday(d: Column) -> Column:
    """Monday of the ISO week holding a date."""
    return F.trunc(d, "week")


def weekdays_between(d1: Column, d2: Column) -> Column:
    """Number of Monday-to-Friday days strictly between two dates (d1 < d2).

    Uses day numbers counted from Monday 1970-01-05 so whole weeks contribute
    five days and the remainder is counted from the weekday of ``d1``.
    """
    monday0 = 4  # 1970-01-05 is unix day 4 and a Monday
    a = F.unix_date(d1) - F.lit(monday0) + F.lit(1)  # first day strictly after d1
    b = F.unix_date(d2) - F.lit(monday0)  # one past the last day strictly before d2
    return _weekdays_before(b) - _weekdays_before(a)


def _weekdays_before(n: Column) -> Column:
    """Weekdays among day numbers [0, n) where day 0 is a Monday (n may be < 0)."""
    weeks = F.floor(n / 7)
    rem = n - weeks * 7
    return (weeks * 5 + F.least(rem, F.lit(5))).cast("int")
