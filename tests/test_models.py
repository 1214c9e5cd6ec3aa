"""Statistics and models checked against NumPy, exact ranks and algebraic identities."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelstar.plans import analytics, forecast
from tests.conftest import data_dir

FOLDER = data_dir("sf0.1")


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.fixture(scope="module")
def pairs(spark):
    panel = analytics.weekly_energy_panel(spark, FOLDER).collect()
    by_key = {(r.series_id, r.week_end): r for r in panel}
    out = defaultdict(list)
    for r in panel:
        if r.change is None:
            continue
        prior = by_key.get((r.series_id, r.week_end - __import__("datetime").timedelta(days=7)))
        out[r.series_id].append((float(r.hdd), float(r.change), None if prior is None else r.price - prior.price))
    return out


def _corr(x, y):
    x, y = np.asarray(x), np.asarray(y)
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_hdd_draw_price_correlation(spark, pairs):
    got = {r.series_id: r for r in analytics.hdd_draw_price_correlation(spark, FOLDER).collect()}
    expected = {s: p for s, p in pairs.items() if len(p) >= 10}
    assert set(got) == set(expected)
    for s, p in expected.items():
        hdd, chg = [a for a, _, _ in p], [b for _, b, _ in p]
        priced = [(a, c) for a, _, c in p if c is not None]
        r = got[s]
        assert r.n == len(p) and r.n_price == len(priced)
        assert _close(r.corr_hdd_change, _corr(hdd, chg), 1e-6)
        assert _close(r.slope_change_on_hdd, float(np.polyfit(hdd, chg, 1)[0]), 1e-6)
        want = _corr([a for a, _ in priced], [c for _, c in priced]) if len(priced) >= 10 else None
        assert _close(r.corr_hdd_price, want, 1e-6)


def test_storage_draw_regression(spark, pairs):
    got = {r.series_id: r for r in analytics.storage_draw_regression(spark, FOLDER).collect()}
    for s, p in pairs.items():
        rows = [(a, b, c) for a, b, c in p if c is not None]
        if len(rows) < 20:
            assert s not in got
            continue
        x = np.array([[1.0, a, c] for a, _, c in rows])
        y = np.array([b for _, b, _ in rows])
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        r = got[s]
        assert r.n == len(rows)
        for have, want in zip((r.intercept, r.b_hdd, r.b_price, r.r2), (*beta, r2)):
            assert _close(have, float(want), 1e-6)


def test_draw_price_lag_correlation(spark):
    changes = {
        r.week_end: r.change for r in analytics.price_weekly_change(spark, FOLDER).collect()
        if r.series_id == "HUBPX-D-0001" and r.change is not None
    }
    heating = {r.series_id: r.region_code for r in spark.read.parquet(f"{FOLDER}/series_catalog.parquet").collect() if r.source == "heating"}
    values = defaultdict(list)
    for o in spark.read.parquet(f"{FOLDER}/observations.parquet").collect():
        if o.series_id in heating and o.value is not None:
            values[heating[o.series_id]].append((o.period, float(o.value)))
    import datetime as dt

    got = {(r.region_code, r.lag_weeks): r for r in analytics.draw_price_lag_correlation(spark, FOLDER).collect()}
    assert len(got) == len(set(heating.values())) * 5
    for region in set(heating.values()):
        for lag in range(5):
            ps = [(v, changes[p + dt.timedelta(days=7 * lag)]) for p, v in values[region] if p + dt.timedelta(days=7 * lag) in changes]
            r = got[(region, lag)]
            assert r.n == len(ps)
            want = _corr([a for a, _ in ps], [b for _, b in ps]) if len(ps) >= 10 else None
            assert _close(r.corr, want, 1e-6)


def test_approx_quantiles_rank_error(spark):
    got = analytics.approx_price_quantiles(spark, FOLDER).collect()
    price = {r.series_id for r in spark.read.parquet(f"{FOLDER}/series_catalog.parquet").collect() if r.source == "price"}
    groups = defaultdict(list)
    for o in spark.read.parquet(f"{FOLDER}/observations.parquet").collect():
        if o.series_id in price and o.value is not None:
            groups[(o.series_id, o.period.year)].append(o.value)
    assert {(r.series_id, r.year) for r in got} == set(groups)
    for r in got:
        values = groups[(r.series_id, r.year)]
        assert r.n == len(values)
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # With ties a value covers a range of ranks; that range must reach q within 1% of n.
            below = sum(1 for x in values if x < v) / n
            upto = sum(1 for x in values if x <= v) / n
            assert v in values
            assert below - 1 / n <= q + 0.01 and upto >= q - 0.01


def test_seasonal_decomposition_adds_up(spark):
    rows = forecast.seasonal_decomposition(spark, FOLDER).collect()
    obs = spark.read.parquet(f"{FOLDER}/observations.parquet").where(F.col("value").isNotNull()).count()
    assert len(rows) == obs
    for r in rows[:2000]:
        assert math.isclose(float(r.value), r.trend + r.seasonal + r.residual, rel_tol=1e-9, abs_tol=1e-9)


def test_seasonal_decomposition_recovers_a_pure_season(spark, scratch):
    import datetime as dt

    # A made-up weekly series: a constant level plus a yearly sine wave.
    start = dt.date(2000, 1, 7)
    rows = []
    for i in range(52 * 12):
        day = start + dt.timedelta(days=7 * i)
        rows.append(("S", 1, day, 100 + 10 * math.sin(2 * math.pi * day.timetuple().tm_yday / 365.25), dt.datetime(2020, 1, 1)))
    spark.createDataFrame(rows, "series_id string, region_key int, period date, value double, loaded_at timestamp").select(
        "series_id", "region_key", "period", F.col("value").cast("decimal(18,6)").alias("value"), "loaded_at"
    ).write.parquet(f"{scratch}/observations.parquet")
    out = forecast.seasonal_decomposition(spark, scratch).collect()
    middle = [r for r in out if dt.date(2002, 1, 1) <= r.period <= dt.date(2009, 12, 31)]
    assert max(abs(r.trend - 100) for r in middle) < 1.0
    assert max(abs(r.residual) for r in middle) < 1.5


def test_price_forecast_shape(spark):
    out = forecast.price_forecast(spark, FOLDER).collect()
    assert [r.horizon for r in out] == [1, 2, 3, 4]
    for r in out:
        assert (r.target_week - r.origin_week).days == 7 * r.horizon
        assert r.forecast is not None and r.n > 4
