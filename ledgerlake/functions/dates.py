"""Calendar rules for report periods and inactivity.

Timestamps are ``timestamp_ntz``. Literals are built as NTZ values so that a range on a stored column stays a
plain comparison that Parquet can use to skip row groups, and so that no session time zone enters the result.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_ts(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Accepts ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM[:SS]``, a date or a datetime; returns a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    text = parse_ts(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def period_bounds(
    start: str | dt.date | None,
    end: str | dt.date | None,
    today: str | dt.date | None = None,
) -> tuple[dt.datetime, dt.datetime]:
    """Whole-day report period as a half-open range ``[start, end + 1 day)``.

    A missing start is 1 January of the current year and a missing end is today, where ``today`` defaults to
    the machine's date. A start after the end is an error.
    """
    now = parse_ts(today) if today is not None else dt.datetime.now()
    first = parse_ts(start) if start is not None else dt.datetime(now.year, 1, 1)
    last = parse_ts(end) if end is not None else now
    first = dt.datetime(first.year, first.month, first.day)
    last = dt.datetime(last.year, last.month, last.day)
    if first > last:
        raise ValueError(f"period start {first.date()} is after its end {last.date()}")
    return first, last + dt.timedelta(days=1)


def within(col: Column, lower: dt.datetime | None, upper: dt.datetime | None) -> Column:
    """``lower <= col < upper``; either bound may be open."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (col >= ts_lit(lower))
    if upper is not None:
        cond = cond & (col < ts_lit(upper))
    return cond


def months_before(moment: str | dt.datetime, months: int) -> dt.datetime:
    """``moment`` minus whole calendar months, keeping the time of day and clamping to the month's last day."""
    base = parse_ts(moment)
    index = base.year * 12 + (base.month - 1) - months
    year, month = divmod(index, 12)
    day = min(base.day, calendar.monthrange(year, month + 1)[1])
    return base.replace(year=year, month=month + 1, day=day)


def month_boundaries(earlier: Column, later: Column) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later``: 31 January to 1 February is 1."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def month_name(col: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(col, "MMMM")
