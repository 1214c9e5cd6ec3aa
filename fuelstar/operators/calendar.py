"""The date dimension: one row per day with Saturday-to-Friday weeks numbered from the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.functions.dates import saturday_week_start


def dim_date(span: DataFrame) -> DataFrame:
    """Expand a one-row ``(first date, last date)`` span into the day-grain calendar.

    ``week_number`` counts Saturday-to-Friday weeks from 1 and never resets. On a
    gapless calendar it is arithmetic on the week start, so no single-partition
    ranking window is needed.
    """
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"), F.col("first").alias("_first"))
    week_start = saturday_week_start(F.col("date"))
    first_week = saturday_week_start(F.col("_first"))
    return days.select(
        "date",
        (F.floor(F.datediff(week_start, first_week) / 7) + 1).cast("int").alias("week_number"),
        F.month("date").alias("month_number"),
        F.quarter("date").alias("quarter_number"),
        F.year("date").alias("year"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        week_start.alias("start_of_week"),
        F.trunc("date", "month").alias("start_of_month"),
        F.trunc("date", "quarter").alias("start_of_quarter"),
        F.trunc("date", "year").alias("start_of_year"),
    )
