"""Date expressions: ISO and report date parsing and the Saturday-to-Friday week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelstar.functions.text import strip_ws

ISO_DATE_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Calendar bounds of the date dimension that fact rows must fall inside.
CALENDAR_START = "1997-01-04"
CALENDAR_END = "2028-12-31"


def parse_iso_date(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; month and day have one or two digits. Invalid dates give null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def week_end_friday(day: Column) -> Column:
    """The Friday on or after ``day``: the end of its Saturday-to-Friday week."""
    return F.next_day(F.date_sub(day, 1), "Fri")


def saturday_week_start(day: Column) -> Column:
    """The Saturday on or before ``day``: the start of its Saturday-to-Friday week."""
    return F.date_sub(day, F.pmod(F.dayofweek(day), F.lit(7)))


def report_date_text(line: Column) -> Column:
    """The date part of a ``LAST DATE ...`` line: its last 12 characters, trimmed, inner space runs collapsed."""
    return F.regexp_replace(strip_ws(F.right(line, F.lit(12))), " {2,}", " ")


def parse_report_date(line: Column) -> Column:
    """Read an English ``MMM d, yyyy`` date from a ``LAST DATE`` line (any letter case)."""
    text = report_date_text(line)
    # Month abbreviations are matched case-insensitively by title-casing them first.
    titled = F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 2)), F.substring(text, 4, 100))
    return F.try_to_date(titled, "MMM d, yyyy")


def week_of_year(day: Column) -> Column:
    """Week of the year counted from January 1 in blocks of seven days, 1 to 53."""
    return (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")


def in_calendar(day: Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    return day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
