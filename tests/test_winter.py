import datetime as dt
from decimal import Decimal
from fuelstar.plans.winter import coldest_since, since_as_cold
from tests.conftest import data_dir


def weeks(spark, values):
    rows = [("M", dt.date(2024, 1, 5) + dt.timedelta(7 * i), None if v is None else Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "member string, week_end date, value decimal(6,2)").repartition(3)


def steps_back(spark, values):
    """Per week, how many weeks ago it was last as cold."""
    rows = sorted(since_as_cold(weeks(spark, values)).collect(), key=lambda r: r.week_end)
    assert [r.earlier_weeks for r in rows] == list(range(len(values)))
    return [r.since and (r.week_end - r.since).days // 7 for r in rows]


def test_since_as_cold(spark):
    assert steps_back(spark, [5, 3, 4, 4, 9, None, 1, 9, 10]) == [None, 1, 2, 1, None, None, 2, 3, None]
    assert steps_back(spark, [-95, -97, -96, -96, -91]) == [None, 1, 2, 1, None]
    assert steps_back(spark, [None, None]) == [None, None]
    assert since_as_cold(weeks(spark, [1]).limit(0)).count() == 0
