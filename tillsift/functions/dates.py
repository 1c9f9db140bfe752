"""Dates held as text, calendar names and arrival days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Each accepted format: the text shape it must have and the Spark pattern that reads it.
DATE_FORMATS = {
    "M/d/yyyy": (MDY_PATTERN, "M/d/yyyy"),
    "yyyy-MM-dd": (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """A real calendar day written M/d/yyyy, else NULL (2/30/2023 is NULL)."""
    return parse_date_formats(c, ["M/d/yyyy"])


def parse_date_formats(c: str | Column, formats: Sequence[str]) -> Column:
    """The first format whose shape matches and that reads a real day wins."""
    v = _col(c)
    tries = []
    for name in formats:
        shape, pattern = DATE_FORMATS[name]
        tries.append(F.when(v.rlike(shape), F.try_to_date(v, pattern)))
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def month_name(c: str | Column) -> Column:
    """Full English month name, 'January' to 'December'."""
    return F.date_format(_col(c), "MMMM")


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(c), "EEEE")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant read in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
