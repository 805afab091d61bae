"""Epoch conversion and UTC calendar parts (the session must run in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Milliseconds of the first and last moment in years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms_to_timestamp(c) -> Column:
    """Exact millisecond conversion; NULL, or a time outside years 1 to 9999, gives NULL."""
    ms = _col(c)
    return F.timestamp_millis(F.when(ms.between(FIRST_MS, LAST_MS), ms))


def weekday_monday_zero(c) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(c))


def calendar_parts(c) -> dict[str, Column]:
    """hour, day of month, ISO-8601 week, month, calendar year and weekday.

    The year is the calendar year, not the ISO week-year, so 2027-01-01 is in
    week 53 of year 2027.
    """
    t = _col(c)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_monday_zero(t),
    }
