"""Cleaning rules for landed text, written as built-in Spark column expressions.

Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lower-case text that landed trip files use for a missing value.
MISSING_TEXT = "nan"

# The wall-clock time that stands for a missing pickup or drop-off time in the fact.
DEFAULT_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)

# Landing file names carry their month right after this prefix, e.g. yellow_tripdata_2023-06_0000.
FILE_MONTH_PREFIX = "yellow_tripdata_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the text is NULL or exactly the sentinel ``nan`` (case matters)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TEXT))


def present(c: str | Column) -> Column:
    """The text with the ``nan`` sentinel turned into NULL."""
    return F.nullif(_col(c), F.lit(MISSING_TEXT))


def as_double(c: str | Column) -> Column:
    """Text to double; missing or unreadable text gives NULL."""
    return present(c).try_cast("double")


def as_int(c: str | Column) -> Column:
    """Integer text to int; missing or unreadable text gives NULL."""
    return present(c).try_cast("int")


def integer_key(c: str | Column) -> Column:
    """A lookup key: surrounding white space removed, base-10 integer text only, else NULL."""
    t = F.btrim(_col(c), F.lit(" \t\n\r\f\v"))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def as_wallclock(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a zone-less timestamp; missing or unreadable gives NULL."""
    return present(c).try_cast("timestamp_ntz")


def round_half_even_int(c: str | Column) -> Column:
    """A double rounded half to even, as an int; NULL stays NULL."""
    return F.bround(_col(c), 0).cast("int")


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a zone-less timestamp, independent of the session time zone."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 7)


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(ts).cast("timestamp_ntz").cast("date")


def file_month(source_file: str | Column) -> Column:
    """The seven characters after ``yellow_tripdata_`` in a landing key; NULL when absent."""
    return F.nullif(F.regexp_extract(_col(source_file), FILE_MONTH_PREFIX + r"(.{7})", 1), F.lit(""))
