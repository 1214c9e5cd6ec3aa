from decimal import Decimal

import pytest
from fuelstar.sources.extracts import judge_extracts
from tests import brute
from tests.conftest import data_dir

GOOD = """[
    {"period": "2024-01-05", "value": "2.75"},
    {"period": "2024-01-04", "value": 2.84},
    {"period": "2024-01-03", "value": null},
    {"period": "2024-01-02", "value": "0"},
    {"period": "2023-12-29", "value": 0},
    {"period": "2023-12-28", "value": ""},
    {"period": "", "value": "2.60"}
]"""

CASES = [
    ("good", GOOD, None),
    ("empty", "[]", None),
    ("truncated", '[{"period": "2024-01-05", "value": "1"', "invalid_json"),
    ("not_array", '{"period": "2024-01-05"}', "invalid_json"),
    ("scalars", "[1, 2]", "invalid_json"),
    ("no_value_key", '[{"period": "2024-01-05"}]', "missing_key"),
    ("no_period_key", '[{"value": "1"}]', "missing_key"),
    ("blank_period_no_value", '[{"period": ""}, {"period": null}]', None),
    ("na", '[{"period": "2024-01-05", "value": "n/a"}]', "bad_value"),
    ("space", '[{"period": "2024-01-05", "value": " "}]', "bad_value"),
    ("nan", '[{"period": "2024-01-05", "value": "NaN"}]', "bad_value"),
    ("underscore", '[{"period": "2024-01-05", "value": "1_000"}]', "bad_value"),
    ("huge", '[{"period": "2024-01-05", "value": "1000000000000"}]', "bad_value"),
    ("feb30", '[{"period": "2024-02-30", "value": "1"}]', "bad_date"),
    ("unpadded", '[{"period": "2024-1-8", "value": "1.2345675"}]', None),
    ("twice", '[{"period": "2024-01-08", "value": "1"}, {"period": "2024-1-8", "value": "2"}]', "duplicate_period"),
    ("date_before_value", '[{"period": "2024-13-01", "value": "x"}]', "bad_date"),
]


@pytest.fixture(scope="module")
def judged(spark):
    df = spark.createDataFrame(
        [(i, name, "price", "S1", body) for i, (name, body, _) in enumerate(CASES)],
        "extract_id long, path string, source string, series_id string, body string",
    )
    return {r.path: r for r in judge_extracts(df).collect()}


@pytest.mark.parametrize("name,body,reason", CASES, ids=[c[0] for c in CASES])
def test_reasons(judged, name, body, reason):
    assert judged[name].reason == reason


def test_kept_records(judged):
    good = [(r.period.isoformat(), r.value) for r in judged["good"].records]
    assert good == [("2024-01-05", Decimal("2.75")), ("2024-01-04", Decimal("2.84")), ("2024-01-02", Decimal("0"))]
    assert [(r.period.isoformat(), r.value) for r in judged["unpadded"].records] == [("2024-01-08", Decimal("1.234568"))]
    assert judged["empty"].records == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_judge_matches_plain_python(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/landed_extracts.parquet").select("path", "body").collect()
    expected = {r.path: brute.judge_extract(r.body) for r in rows}
    got = {
        r.path: (r.reason, [(x.period, x.value) for x in r.records])
        for r in judge_extracts(spark.read.parquet(f"{data_dir(scale)}/landed_extracts.parquet")).collect()
    }
    assert got.keys() == expected.keys()
    for path, (reason, records) in expected.items():
        assert got[path][0] == reason, path
        assert [(d, Decimal(v.numerator) / Decimal(v.denominator)) for d, v in records] == got[path][1], path


def test_primary_key_violations_counts_repeats(spark):
    df = spark.createDataFrame(
        [(1, "a", '[{"period": "2024-01-08", "value": "1"}, {"period": "2024-1-8", "value": "2"}, '
                 '{"period": "bad", "value": "3"}, {"period": "2024-01-09", "value": "4"}]')],
        "extract_id long, path string, body string",
    )
    from fuelstar.sources.extracts import candidate_periods

    counted = candidate_periods(df).groupBy("path", "period").count()
    rows = {(r.period.isoformat() if r.period else None): r["count"] for r in counted.collect()}
    assert rows == {"2024-01-08": 2, None: 1, "2024-01-09": 1}
