import datetime as dt

from pyspark.sql import functions as F

from fuelstar.operators.calendar import dim_date


def test_calendar_fixture(spark):
    span = spark.range(1).select(
        F.lit("1997-01-10").cast("date").alias("first"), F.add_months(F.lit("2026-07-30").cast("date"), 24).alias("last")
    )
    cal = {r.date: r for r in dim_date(span).collect()}
    assert len(cal) == 11525
    expected = {
        dt.date(1997, 1, 10): ("Friday", dt.date(1997, 1, 4), 1),
        dt.date(1997, 1, 11): ("Saturday", dt.date(1997, 1, 11), 2),
        dt.date(1997, 12, 31): ("Wednesday", dt.date(1997, 12, 27), 52),
        dt.date(1998, 1, 1): ("Thursday", dt.date(1997, 12, 27), 52),
        dt.date(2000, 2, 29): ("Tuesday", dt.date(2000, 2, 26), 165),
        dt.date(2024, 1, 5): ("Friday", dt.date(2023, 12, 30), 1409),
        dt.date(2028, 7, 30): ("Sunday", dt.date(2028, 7, 29), 1648),
    }
    for day, (name, start, week) in expected.items():
        row = cal[day]
        assert (row.day_name, row.start_of_week, row.week_number) == (name, start, week)
    feb = cal[dt.date(2000, 2, 29)]
    assert (feb.month_name, feb.quarter_number, feb.start_of_quarter, feb.start_of_year) == (
        "February", 1, dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    # No gaps: consecutive days, and weeks never reset at a new year.
    days = sorted(cal)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert max(r.week_number for r in cal.values()) == 1648
