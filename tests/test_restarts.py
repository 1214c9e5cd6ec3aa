"""Streams stopped half-way, inputs that only look valid, and values that must stay as written; all made up."""

import json

import pytest
from pyspark.sql import functions as F

from fuelstar.functions.dates import parse_iso_date
from fuelstar.plans.api import assemble_extracts, distinct_pages
from fuelstar.plans.source import whole_series
from fuelstar.sources.extracts import judge_extracts
from fuelstar.sources.paged_api import SCHEMA
from tests.conftest import data_dir
from tests.test_api import PAGES


def test_numbers_stay_as_written(spark):
    body = r'{"response": {"data": [{"period": "2024-01-01", "value": 7.20, "note": "a \"value\": 5.50, b"}, {"period": "2024-01-02", "value": -1e3}]}}'
    end = '{"response": {"data": []}}'
    rows = [(1, "backfill", "S", "a", "b", n, 5, None, 200, text) for n, text in ((0, body), (5, end))]
    pages = spark.createDataFrame(rows, PAGES)
    assert distinct_pages(pages).where(F.size("data") > 0).count() == 1
    records = assemble_extracts(pages).first().records
    assert '"value":7.20' in records and '"value":-1e3' in records
    assert json.loads(records)[0]["note"] == 'a "value": 5.50, b'


def test_only_a_whole_json_array_is_an_extract(spark):
    good = '[{"period": "2024-1-8", "value": "1.5"}]'
    bodies = [good, f" {good}\n", good + " oops", good + good, good + "]", good.replace('"', "'"), good + ', "b": 1', "{}", None]
    table = spark.createDataFrame(list(enumerate(bodies)), "extract_id long, body string")
    reasons = {row.extract_id: row.reason for row in judge_extracts(table).collect()}
    assert [reasons[i] for i in range(len(bodies))] == [None, None, *["invalid_json"] * 7]


def test_dates_have_short_months_and_days(spark):
    texts = ["2024-1-8", "2024-01-08", "2024-001-005", "2024-02-30", None]
    days = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(parse_iso_date(F.col("t")).alias("d"))
    assert [str(row.d) for row in days.collect()] == ["2024-01-08", "2024-01-08", "None", "None", "None"]


def test_a_failed_slice_drops_the_whole_series(spark):
    rows = [("A", "1", "2", 0, 0, "p", "1"), ("A", "2", "3", None, None, None, None), ("B", "1", "2", 0, 0, "p", "1")]
    assert [row.series_id for row in whole_series(spark.createDataFrame(rows, SCHEMA)).collect()] == ["B"]
