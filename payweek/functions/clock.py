"""Check-in time parsing and week arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from payweek.functions.text import trim_all

# The two layouts time clocks export: 24-hour ISO-like and US 12-hour.
ISO_LAYOUT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_LAYOUT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}) (AM|PM)$"


def _part(text: Column, start: int, width: int) -> Column:
    return F.substring(text, start, width).try_cast("int")


def parse_check_time(raw: Column) -> Column:
    """Timestamp (no zone) of check-in text, or null when the text is not a
    valid time in one of the two layouts.

    Valid text, once trimmed, is exactly ``YYYY-MM-DD HH:MM:SS`` (24-hour) or
    ``MM/DD/YYYY HH:MM AM|PM`` (12-hour, hour 01-12) and names a real date
    and time; impossible dates such as 2024-02-30 are rejected."""
    text = trim_all(raw)
    # Both layouts have their parts at fixed places, so each text is matched once and cut.
    iso = F.try_make_timestamp_ntz(
        _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
        _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2))
    hour12 = _part(text, 12, 2)
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(F.substring(text, 18, 2) == "PM", 12).otherwise(0)
    us = F.try_make_timestamp_ntz(
        _part(text, 7, 4), _part(text, 1, 2), _part(text, 4, 2), hour24, _part(text, 15, 2), F.lit(0))
    return (F.when(text.rlike(ISO_LAYOUT) & (_part(text, 18, 2) < 60), iso)
            .when(text.rlike(US_LAYOUT) & hour12.between(1, 12), us))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def day_of_period(day: Column, period: Column) -> Column:
    """0 for the period's Monday up to 6 for its Sunday."""
    return F.date_diff(day, period)
