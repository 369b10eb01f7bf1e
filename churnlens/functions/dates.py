"""Month arithmetic, reference-date calendars and typed literals.

Month shifts keep the day of the month and let days past the end of the
target month spill into the next one: 2023-08-31 minus six months is
2023-03-03 and plus three months is 2023-12-01. This is the rule the churn
windows use everywhere, on columns and on parameters alike.
"""

from __future__ import annotations

import calendar as _calendar
from datetime import date, datetime, timedelta
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(value) -> date:
    """Accept a date, a datetime or an ISO 'YYYY-MM-DD' string."""
    if value is None:
        raise ValueError("a date is required")
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if isinstance(value, str):
        try:
            return datetime.strptime(value.strip(), "%Y-%m-%d").date()
        except ValueError as exc:
            raise ValueError(f"not an ISO date: {value!r}") from exc
    raise ValueError(f"not a date: {value!r}")


def shift_months_value(d, months: int) -> date:
    """Shift a date by whole months: first of the target month plus (day - 1) days."""
    d = parse_date(d)
    index = d.year * 12 + (d.month - 1) + months
    first = date(index // 12, index % 12 + 1, 1)
    return first + timedelta(days=d.day - 1)


def shift_months(col, months) -> Column:
    """Column form of shift_months_value; `months` may be an int or a Column."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.to_date(c)
    return F.date_add(F.add_months(F.trunc(d, "month"), months), F.dayofmonth(d) - 1)


def month_index(col) -> Column:
    """Months since year 0 (year * 12 + month - 1), an integer bucket per calendar month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def month_index_value(d) -> int:
    d = parse_date(d)
    return d.year * 12 + d.month - 1


def monthly_calendar(start, end) -> list[date]:
    """Reference dates from start to end, one calendar month apart, end included.

    Each step is taken from the previous date, so a day cut to a short month
    never grows back: 01-31, 02-28, 03-28, 04-28. The day of step k is the
    smaller of the start day and the shortest month length met so far.
    """
    start, end = parse_date(start), parse_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    dates = []
    day = start.day
    index = month_index_value(start)
    while True:
        year, month = divmod(index, 12)
        month += 1
        day = min(day, _calendar.monthrange(year, month)[1])
        current = date(year, month, day)
        if current > end:
            break
        dates.append(current)
        index += 1
    return dates


def distinct_dates(dates: Iterable) -> list[date]:
    """Parse, drop repeats and sort a list of reference dates."""
    parsed = sorted({parse_date(d) for d in dates})
    if not parsed:
        raise ValueError("at least one reference date is required")
    return parsed


def date_literal(d) -> Column:
    """A DATE literal that Catalyst folds and pushes to the scan."""
    return F.lit(parse_date(d))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal; a date means its midnight."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = parse_date(value).strftime("%Y-%m-%d 00:00:00")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def parse_timestamp(value) -> datetime:
    """Accept a datetime, a date (its midnight) or an ISO timestamp string."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        return datetime.fromisoformat(value.strip())
    raise ValueError(f"not a timestamp: {value!r}")
