"""Dates, ISO weeks and quarters.

Delivered timestamps are text such as ``2020-01-06T00:00:00-05:00``. The day is the local date
as written, so it is sliced from the text instead of going through a time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(text: Column | str) -> Column:
    """Local date written in the first 10 characters of a timestamp text."""
    return F.substring(_col(text), 1, 10).cast("date")


def iso_year_week(day: Column | str) -> Column:
    """``YYYY-WW`` label of the ISO week of a date; 2021-01-03 is ``2020-53``."""
    day = _col(day)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), day).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(day).cast("string"), 2, "0"),
    )


def calendar_year_week(day: Column | str) -> Column:
    """Calendar year with the ISO week number, as the panel summaries label weeks.

    2019-12-30 lies in ISO week 1 of 2020 but in calendar year 2019, so it reads ``2019-01``.
    """
    day = _col(day)
    return F.concat(
        F.year(day).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(day).cast("string"), 2, "0"),
    )


def is_weekend(day: Column | str) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(day)) >= 5


def quarter_label(day: Column | str) -> Column:
    """``YYYYQn`` label of the calendar quarter of a date."""
    day = _col(day)
    return F.concat(F.year(day).cast("string"), F.lit("Q"), F.quarter(day).cast("string"))


# ---- Python-side quarter arithmetic for job parameters ----

def quarter_of(d: date) -> str:
    return f"{d.year}Q{(d.month - 1) // 3 + 1}"


def quarter_bounds(label: str) -> tuple[date, date]:
    """First and last day of a ``YYYYQn`` quarter."""
    year, q = int(label[:4]), int(label[-1])
    first = date(year, 3 * (q - 1) + 1, 1)
    nxt = date(year + 1, 1, 1) if q == 4 else date(year, 3 * q + 1, 1)
    return first, nxt - timedelta(days=1)


def quarters_between(first: str, last: str) -> list[str]:
    """All quarter labels from ``first`` to ``last`` inclusive."""
    out = []
    year, q = int(first[:4]), int(first[-1])
    while f"{year}Q{q}" <= last:
        out.append(f"{year}Q{q}")
        year, q = (year + 1, 1) if q == 4 else (year, q + 1)
    return out


def quarter_to_date(today: date) -> tuple[str, date, date]:
    """The quarter containing ``today``, its first day and ``today``."""
    label = quarter_of(today)
    return label, quarter_bounds(label)[0], today


# Quarters that the historical backfill recomputes.
BACKFILL_QUARTERS = quarters_between("2019Q1", "2020Q3")
