"""Regional storage totals and re-fetch ranges, checked against plain Python over whole test tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fuelstar.plans import api, refetch, series
from tests import brute
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_hold_exactly_the_days_to_fetch(spark, scale):
    folder = data_dir(scale)
    catalog = {
        r.series_id: r for r in spark.read.parquet(f"{folder}/series_catalog.parquet").collect() if r.source in ("price", "storage")
    }
    days = defaultdict(lambda: defaultdict(set))

    def add(sid, start, end, reason):
        while sid in catalog and start is not None and end is not None and start <= end:
            days[sid][start].add(reason)
            start += DAY

    for g in series.series_gap_detection(spark, folder).collect():
        add(g.series_id, g.gap_after + DAY, g.gap_before - DAY, "gap")
    for s in series.series_freshness(spark, folder).where("stale").collect():
        if s.series_id in catalog:
            start = s.last_stored + DAY if s.last_stored else catalog[s.series_id].first_period
            add(s.series_id, start, dt.date(2026, 12, 31), "stale")
    pages = {r.request_id: r for r in spark.read.parquet(f"{folder}/api_pages.parquet").drop("body").collect()}
    for f in api.failed_api_requests(spark, folder).collect():
        page = pages[f.request_id]
        add(f.series_id, brute.parse_iso(page.start_period), brute.parse_iso(page.end_period), "failed")

    expected = set()
    for sid, marked in days.items():
        for start in (d for d in marked if d - DAY not in marked):
            end, reasons = start, set(marked[start])
            while end + DAY in marked:
                end += DAY
                reasons |= marked[end]
            expected.add((sid, start, end, (end - start).days + 1, ",".join(sorted(reasons))))
    got = [tuple(r) for r in refetch.plan_refetch(spark, folder).collect()]
    assert len(got) == len(expected) > 0
    assert set(got) == expected


def test_adjoining_ranges_become_one(spark):
    rows = [
        ("a", "2024-01-01", "2024-01-31", "gap"),
        ("a", "2024-01-05", "2024-01-06", "stale"),
        ("a", "2024-02-01", "2024-02-02", "failed"),
        ("a", "2024-02-04", "2024-02-04", "gap"),
        ("b", "2024-02-03", "2024-02-01", "gap"),
        ("b", None, "2024-02-01", "gap"),
    ]
    ranges = spark.createDataFrame(rows, "series_id string, start string, end string, reason string").select(
        "series_id", F.col("start").cast("date").alias("start"), F.col("end").cast("date").alias("end"), "reason"
    )
    got = sorted(tuple(r) for r in refetch.merge_ranges(ranges).collect())
    assert got == [
        ("a", dt.date(2024, 1, 1), dt.date(2024, 2, 2), 33, "failed,gap,stale"),
        ("a", dt.date(2024, 2, 4), dt.date(2024, 2, 4), 1, "gap"),
    ]
