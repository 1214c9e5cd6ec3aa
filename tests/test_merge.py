import datetime as dt
from decimal import Decimal

from fuelstar.operators.merge import classify_changes, latest_per_key, upsert

SCHEMA = "series_id string, region_key int, period date, value decimal(18,6)"


def d(day):
    return dt.date(2024, 1, day)


def test_upsert_fixture(spark):
    store = spark.createDataFrame(
        [("S", 2, d(2), Decimal("2.50")), ("S", 2, d(3), Decimal("2.60")), ("S", 2, d(4), Decimal("2.70")),
         ("S", 2, d(8), None), ("S", 2, d(9), Decimal("3.00"))],
        SCHEMA,
    )
    batch = spark.createDataFrame(
        [("S", 9, d(3), Decimal("2.600")), ("S", 9, d(4), Decimal("2.84")), ("S", 9, d(5), Decimal("2.75")),
         ("S", 9, d(8), Decimal("2.90")), ("S", 9, d(9), None)],
        SCHEMA,
    )
    merged = {(r.period.day): (r.value, r.region_key) for r in upsert(store, batch).collect()}
    assert merged == {
        2: (Decimal("2.5"), 2), 3: (Decimal("2.6"), 2), 4: (Decimal("2.84"), 2), 5: (Decimal("2.75"), 9),
        8: (Decimal("2.9"), 2), 9: (None, 2),
    }
    actions = {r.period.day: r.action for r in classify_changes(store, batch).collect()}
    assert actions == {3: "unchanged", 4: "update", 5: "insert", 8: "update", 9: "update"}


def test_upsert_is_idempotent(spark):
    store = spark.createDataFrame([("S", 1, d(1), Decimal("1")), ("S", 1, d(2), Decimal("2"))], SCHEMA)
    batch = spark.createDataFrame([("S", 1, d(2), Decimal("5")), ("T", 3, d(2), Decimal("7"))], SCHEMA)
    once = upsert(store, batch)
    twice = upsert(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_latest_per_key_orders_by_all_columns(spark):
    rows = spark.createDataFrame(
        [("k", dt.datetime(2024, 1, 1), "b", 1), ("k", dt.datetime(2024, 1, 2), "a", 2), ("k", dt.datetime(2024, 1, 2), "c", 3)],
        "key string, modified timestamp, path string, value int",
    )
    assert latest_per_key(rows, ["key"], ["modified", "path"], ["value"]).first().value == 3
