"""Column expressions shared by the batch and streaming jobs."""

from paytally.functions.calendar import (
    WEEKDAY_NAMES,
    day_of_week,
    seconds_since_midnight,
    seconds_since_origin,
    weekday,
    weekday_days_in_year,
    weekday_from_dayofweek,
    weekday_label,
)
from paytally.functions.records import coerce_id, local_time, parse_record, time_text

__all__ = [
    "WEEKDAY_NAMES",
    "coerce_id",
    "day_of_week",
    "local_time",
    "parse_record",
    "seconds_since_midnight",
    "seconds_since_origin",
    "time_text",
    "weekday",
    "weekday_days_in_year",
    "weekday_from_dayofweek",
    "weekday_label",
]
