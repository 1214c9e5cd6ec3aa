"""The load of API responses against plain Python, and forecasts that must not see the future."""

import datetime as dt
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fuelstar.plans import api, forecast
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_api_load_returns_what_changed_once(spark, scale):
    folder = data_dir(scale)

    def rows(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").collect()

    asked = {}
    for page in rows("api_pages"):
        asked[page.request_id] = max(asked.get(page.request_id, dt.datetime.min), page.requested_at)
    files = {}
    for e in api.assemble_backfill_extracts(spark, folder).collect():
        files[e.name] = max(files.get(e.name, (dt.datetime.min, 0, "", "")), (asked[e.request_id], e.request_id, e.series_id, e.records))
    regions = {r.region_code: r.region_key for r in rows("region_seed")}
    catalog = {r.series_id: regions.get(r.region_code) for r in rows("series_catalog") if r.source in ("price", "storage")}
    newest = {}
    for name, (modified, _, sid, body) in files.items():
        reason, records = brute.judge_extract(body)
        inside = all(dt.date(1997, 1, 4) <= day <= dt.date(2028, 12, 31) for day, _ in records)
        if reason is None and inside and catalog.get(sid) is not None:
            for day, value in records:
                newest[sid, day] = max(newest.get((sid, day), (dt.datetime.min, "", 0)), (modified, name, value))
    stored = {(o.series_id, o.period): o for o in rows("observations")}
    expected = {}
    for key, (_, _, value) in newest.items():
        old = stored.get(key)
        if old is None:
            expected[key] = (catalog[key[0]], "insert", None, value)
        elif old.value is None or Fraction(old.value) != value:
            expected[key] = (old.region_key, "update", old.value, value)
    got = api.load_api_responses(spark, folder).collect()
    assert {(r.series_id, r.period): (r.region_key, r.change, r.old_value, Fraction(r.new_value)) for r in got} == expected
    assert len(got) == len(expected) > 0
    assert api.load_api_responses(spark, folder).count() == 0


def test_forecasts_do_not_see_the_future(spark, scratch):
    folder, end = data_dir("sf0.1"), dt.date(2025, 12, 26)
    os.symlink(f"{folder}/series_catalog.parquet", f"{scratch}/series_catalog.parquet")
    spark.read.parquet(f"{folder}/observations.parquet").where(F.col("period") <= F.lit(end)).write.parquet(
        f"{scratch}/observations.parquet"
    )
    whole = {(r.origin, r.horizon): r for r in forecast.price_forecast_backtest(spark, folder).collect()}
    cut = forecast.price_forecast_backtest(spark, scratch).collect()
    assert len(cut) > 200
    for r in cut:
        assert r.forecast == pytest.approx(whole[r.origin, r.horizon].forecast, rel=1e-9)
    assert any(r.forecast != r.no_change for r in cut)
    for (origin, horizon), r in whole.items():
        later = whole.get((origin + dt.timedelta(days=7 * horizon), 1))
        assert later is None or later.no_change == r.actual
