"""Session dates from loosely formatted text, and the trading calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of a session time: a date alone, a date plus a space, a
# clock time and a zone offset, and (for the vendor feed) a date plus 'T' and
# a clock time.  The wall-clock date is the session; the offset is ignored.
DATE_ONLY = r"\d{4}-\d{2}-\d{2}"
WITH_OFFSET = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}"
ISO_LOCAL = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"

# The market trades Sunday to Thursday: Friday and Saturday are closed.
# Spark's weekday() numbers Monday 0 ... Sunday 6.
CLOSED_WEEKDAYS = (4, 5)


def session_date(text: Column, allow_iso_local: bool = True) -> Column:
    """The leading ``yyyy-MM-dd`` of a session time, or null if malformed.

    Impossible calendar dates (``2024-02-30``) give null as well.
    """
    shapes = [DATE_ONLY, WITH_OFFSET] + ([ISO_LOCAL] if allow_iso_local else [])
    pattern = "^(" + "|".join(shapes) + r")\z"
    ok = text.rlike(pattern)
    return F.when(ok, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def is_trading_day(day: Column) -> Column:
    """False on Friday and Saturday; holidays are not known."""
    return ~F.weekday(day).isin(*CLOSED_WEEKDAYS)


def day_name(day: Column) -> Column:
    """English weekday name, capitalised (``Sunday``)."""
    return F.date_format(day, "EEEE")


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp's wall clock.

    Built from calendar fields, which are read without any time zone for
    ``timestamp_ntz`` values, so ordering by it never depends on the session
    zone or its daylight-saving gaps.
    """
    t = ts.cast("timestamp_ntz")
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))
