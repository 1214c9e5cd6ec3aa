import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from fuelstar.plans.store import FactStore
from fuelstar.sources.tables import Tables
from tests.conftest import data_dir

CATALOG = "series_id string, source string, frequency string, region_code string"
REGIONS = "region_key int, region_name string, region_code string"
EXTRACTS = "extract_id long, path string, source string, series_id string, modified timestamp, body string"
STORE = "series_id string, region_key int, period date, value decimal(18,6)"


def _fixture(spark):
    catalog = spark.createDataFrame([("P", "price", "daily", "N"), ("Q", "price", "daily", "X")], CATALOG)
    regions = spark.createDataFrame([(1, "East", "E"), (2, "National", "N")], REGIONS)
    store = spark.createDataFrame([("P", 2, dt.date(2024, 1, 2), Decimal("2.5")), ("Z", 1, dt.date(2024, 1, 2), Decimal("9"))], STORE)
    t0 = dt.datetime(2024, 1, 10)
    extracts = spark.createDataFrame(
        [
            (1, "a", "price", "P", t0, '[{"period": "2024-01-02", "value": "2.6"}, {"period": "2024-01-03", "value": "2.7"}]'),
            (2, "b", "price", "P", t0 + dt.timedelta(days=1), '[{"period": "2024-01-03", "value": "2.8"}]'),
            (3, "c", "price", "P", t0 + dt.timedelta(days=2), '[{"period": "1990-01-03", "value": "1"}]'),
            (4, "d", "price", "Q", t0, '[{"period": "2024-01-03", "value": "1"}]'),
            (5, "e", "price", "P", t0, '[{"period": "2024-01-04", "value": "x"}]'),
            (6, "f", "price", "P", t0 + dt.timedelta(days=5), '[{"period": "2024-01-03", "value": "7"}]'),
            (7, "g", "storage", "P", t0, '[{"period": "2024-01-05", "value": "1"}]'),
        ],
        EXTRACTS,
    )
    ledger = spark.createDataFrame([("price", "f"), ("price", "./a")], "source string, path string")
    return catalog, regions, store, extracts, ledger


def test_a_change_writes_only_its_year(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = FactStore(spark, t, f"{scratch}/store")
    before = {(r.series_id, r.period): r for r in store.current_facts().collect()}
    old = min((r for r in before.values() if r.value is not None), key=lambda r: (r.period, r.series_id))
    change = lambda value: spark.createDataFrame([(old.series_id, old.period, value, 99)], "series_id string, period date, value decimal(18,6), region_key int")

    assert not store.merge(change(old.value)) and store.facts.latest_version() is None
    assert store.merge(change(old.value + 1)) and store.merge(change(None))
    assert list(store.facts.folders(1)) == list(store.facts.folders()) == [old.period.year]
    for version, value in ((0, old.value), (1, old.value + 1), (2, None)):
        rows = {(r.series_id, r.period): r for r in store.current_facts(version).collect()}
        assert rows.pop((old.series_id, old.period)) == (old.series_id, old.region_key, old.period, value)
        assert rows == {key: row for key, row in before.items() if key != (old.series_id, old.period)}


def test_a_year_can_become_empty(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    store = FactStore(spark, t, f"{scratch}/store")
    year = t.observations.selectExpr("max(year(period))").first()[0]
    store.replace_years(store.current_facts(years=[year]).limit(0), [year])
    left = store.current_facts()
    assert left.where(f"year(period) = {year}").isEmpty()
    assert left.count() == t.observations.where(f"year(period) <> {year}").count() > 0


def _plain_series_load(spark, folder, source):
    from fractions import Fraction

    from tests import brute

    t = Tables(spark, folder)
    ledger = {(r.source, r.path) for r in t.file_ledger.collect()}
    catalog = {r.series_id: r.region_code for r in t.series_catalog.collect()}
    seeded = {}
    for r in t.region_seed.collect():
        seeded[r.region_code] = min(seeded.get(r.region_code, r.region_key), r.region_key)
    lo, hi = dt.date(1997, 1, 4), dt.date(2028, 12, 31)
    winners = {}
    for r in t.landed_extracts.where(F.col("source") == source).collect():
        if (r.source, r.path) in ledger:
            continue
        reason, records = brute.judge_extract(r.body)
        if reason or any(not lo <= p <= hi for p, _ in records):
            continue
        if r.series_id not in catalog or catalog[r.series_id] not in seeded:
            continue
        for period, value in records:
            key = (r.series_id, period)
            rank = (r.modified, r.path)
            if key not in winners or rank > winners[key][0]:
                winners[key] = (rank, value, seeded[catalog[r.series_id]])
    store = {(r.series_id, r.period): (r.region_key, r.value) for r in t.observations.collect()}
    for key, (_, value, region) in winners.items():
        old = store.get(key)
        store[key] = (old[0] if old else region, Decimal(value.numerator) / Decimal(value.denominator))
    return {k: (v[0], None if v[1] is None else Fraction(str(v[1]))) for k, v in store.items()}
