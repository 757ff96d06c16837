"""Calendar expressions over local payment times (TIMESTAMP_NTZ).

Two weekday numberings are in use.  The count tables number days Sunday=0 to
Saturday=6 (``dayofweek``); the weekday reports number them Monday=0 to
Sunday=6 (``weekday``).  Convert with ``weekday = (dayofweek + 6) % 7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as the weekday reports label them.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Origin of the elapsed-seconds chart axis.
SERIES_ORIGIN = "2011-01-01 00:00:00"


def day_of_week(t: Column) -> Column:
    """Weekday with Sunday=0 ... Saturday=6."""
    return F.dayofweek(t) - 1


def weekday(t: Column) -> Column:
    """Weekday with Monday=0 ... Sunday=6."""
    return F.weekday(t)


def weekday_from_dayofweek(dow: Column) -> Column:
    """Convert a Sunday=0 weekday number to the Monday=0 numbering."""
    return (dow + 6) % 7


def weekday_label(wd: Column) -> Column:
    """Name of a Monday=0 weekday number; anything outside 0-5 is Sunday."""
    label = F.when(wd == 0, WEEKDAY_NAMES[0])
    for number, name in enumerate(WEEKDAY_NAMES[1:6], start=1):
        label = label.when(wd == number, name)
    return label.otherwise(WEEKDAY_NAMES[6])


def seconds_since_midnight(t: Column) -> Column:
    """Seconds of the wall-clock time of day, 0 to 86399."""
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("bigint")


def seconds_since_origin(t: Column, origin: str = SERIES_ORIGIN) -> Column:
    """Whole seconds from ``origin`` to ``t`` on a plain calendar (no zone)."""
    return F.timestamp_diff("SECOND", F.lit(origin).cast("timestamp_ntz"), t).cast("bigint")


def weekday_days_in_year(year: Column, wd: Column) -> Column:
    """How many dates of ``year`` fall on Monday=0 weekday ``wd`` (52 or 53).

    A year has 52 full weeks plus one or two extra days, which are the
    weekdays of 1 January onward.
    """
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    extra = F.datediff(F.make_date(year, F.lit(12), F.lit(31)), jan1) + 1 - 364
    return F.when(((wd - F.weekday(jan1) + 7) % 7) < extra, 53).otherwise(52)
