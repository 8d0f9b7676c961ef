"""Column expressions shared by every job: the cleaning rules and the period labels."""

from meterline.functions.cleaning import (
    DEFAULT_TIME,
    MISSING_TEXT,
    as_double,
    as_int,
    as_wallclock,
    calendar_date,
    file_month,
    integer_key,
    is_missing,
    month_label,
    present,
    round_half_even_int,
)
from meterline.functions.periods import month_before, report_periods, run_month

__all__ = [
    "DEFAULT_TIME",
    "MISSING_TEXT",
    "as_double",
    "as_int",
    "as_wallclock",
    "calendar_date",
    "file_month",
    "integer_key",
    "is_missing",
    "month_before",
    "month_label",
    "present",
    "report_periods",
    "round_half_even_int",
    "run_month",
]
