"""Report periods of a scheduled run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_periods(run_date: str | Column, previous_run_date: str | Column) -> tuple[Column, Column]:
    """First day of the run's month and of the previous run's month, as date columns."""

    def first_day(d):
        c = F.lit(d) if isinstance(d, str) else d
        return F.trunc(F.to_date(c), "month")

    return first_day(run_date), first_day(previous_run_date)


def run_month(run_date: dt.date) -> str:
    """The 'yyyy-MM' label a monthly run reports on: the month of its run date."""
    return f"{run_date.year:04d}-{run_date.month:02d}"


def month_before(month: str) -> str:
    """The calendar month before a 'yyyy-MM' label."""
    y, m = int(month[:4]), int(month[5:7])
    y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    return f"{y:04d}-{m:02d}"
