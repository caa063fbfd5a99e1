"""Date bounds for point-in-time windows and calendar months.

Windows are half-open on the left: ``(anchor − n days, anchor]``. Anchors are
plain ``datetime.date`` values, so the bounds fold to literals and reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def days_before(anchor: dt.date, days: int) -> dt.date:
    """The date ``days`` calendar days before ``anchor``."""
    return anchor - dt.timedelta(days=days)


def in_trailing_window(col: Column, anchor: dt.date, days: int, shift: int = 0) -> Column:
    """``anchor − shift − days < col ≤ anchor − shift``: a trailing day window."""
    upper = days_before(anchor, shift)
    lower = days_before(upper, days)
    return (col > F.lit(lower)) & (col <= F.lit(upper))


def month_start(day: dt.date) -> dt.date:
    """First day of the calendar month of ``day``."""
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after (or before, if negative) ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def trailing_months(anchor: dt.date, count: int) -> list[dt.date]:
    """First days of the ``count`` calendar months ending with ``anchor``'s month, oldest first."""
    return [add_months(anchor, -k) for k in range(count - 1, -1, -1)]


def month_label(day: dt.date) -> str:
    """``YYYY-MM`` label of a month."""
    return f"{day.year:04d}-{day.month:02d}"


def month_key(col: Column) -> Column:
    """``YYYY-MM`` label of a date column's calendar month."""
    return F.date_format(col, "yyyy-MM")
