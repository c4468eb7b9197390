"""Date and time column expressions used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month", "quarter", "year")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_c(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts`` (a date)."""
    return F.trunc(F.to_date(_c(ts)), "month")


def period_start(ts: Column | str, period: str) -> Column:
    """First day of the ``period`` (day, week, month, quarter, year) holding ``ts``.

    Weeks start on Monday.  Unknown units raise instead of yielding NULL.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    d = F.to_date(_c(ts))
    if period == "day":
        return d
    return F.to_date(F.date_trunc(period, d.cast("timestamp_ntz")))


def period_step(period: str) -> Column:
    """The interval between consecutive period starts."""
    steps = {
        "day": "INTERVAL 1 DAY",
        "week": "INTERVAL 7 DAYS",
        "month": "INTERVAL 1 MONTH",
        "quarter": "INTERVAL 3 MONTHS",
        "year": "INTERVAL 1 YEAR",
    }
    if period not in steps:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return F.expr(steps[period])


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``, truncated toward zero (negative when end is earlier)."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double, fractions kept."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return micros.cast("double") / F.lit(1_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Exact minutes from ``start`` to ``end`` as a double, fractions kept."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def _forward_age(start: Column, end: Column) -> tuple[Column, Column, Column]:
    borrow = (F.dayofmonth(end) < F.dayofmonth(start)).cast("int")
    total_months = (
        (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start)) - borrow
    )
    days = F.dayofmonth(end) - F.dayofmonth(start) + borrow * F.dayofmonth(F.last_day(start))
    return F.floor(total_months / 12).cast("int"), F.pmod(total_months, F.lit(12)).cast("int"), days.cast("int")


def calendar_age(start: Column | str, end: Column | str) -> Column:
    """Calendar difference from date ``start`` to date ``end`` as ``struct<years,months,days>``.

    Fields are subtracted one by one: when the day difference is negative the
    length of the start month is added and a month is borrowed; when the month
    difference is negative twelve months are added and a year is borrowed
    (2023-01-15 to 2023-03-01 is 0 years, 1 month, 17 days).  When ``end``
    precedes ``start`` each part is the negative of the reversed difference.
    """
    s, e = F.to_date(_c(start)), F.to_date(_c(end))
    fy, fm, fd = _forward_age(s, e)
    ry, rm, rd = _forward_age(e, s)
    backwards = e < s
    return F.struct(
        F.when(backwards, -ry).otherwise(fy).alias("years"),
        F.when(backwards, -rm).otherwise(fm).alias("months"),
        F.when(backwards, -rd).otherwise(fd).alias("days"),
    )
