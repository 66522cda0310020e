"""Column expressions shared by the operators: UTC calendar and timestamp cleaning."""

from slo_rollup.functions.time import (
    add_hours,
    five_minute_floor,
    hour_floor,
    hour_of_day,
    hours_between,
    iso_weekday,
    seconds_between,
    utc_date,
    year_month,
)

__all__ = [
    "add_hours",
    "five_minute_floor",
    "hour_floor",
    "hour_of_day",
    "hours_between",
    "iso_weekday",
    "seconds_between",
    "utc_date",
    "year_month",
]
