import datetime as dt
import json

from pyspark.sql import functions as F

from fuelstar.plans.api import assemble_extracts, judge_requests
from fuelstar.plans.source import paged_series_source
from tests.conftest import data_dir

PAGES = "request_id long, mode string, series_id string, start_period string, end_period string, page_offset int, " \
        "page_length int, requested_at timestamp, status int, body string"


def envelope(records):
    return json.dumps({"response": {"total": str(len(records)), "data": records}, "apiVersion": "2"})


def records(n, first=0):
    return [{"period": f"2024-01-{i + 1:02d}", "value": f"{i}.5"} for i in range(first, first + n)]


def test_paging_twelve_records_by_five(spark):
    t = dt.datetime(2024, 2, 1)
    all_records = records(12)
    rows = [(1, "backfill", "S", "2024-01-01", "2024-01-12", off, 5, t, 200, envelope(all_records[off:off + 5]))
            for off in (0, 5, 10, 15)]
    rows += [(2, "backfill", "S", "a", "b", 0, 5, t, 200, envelope(records(5))),
             (2, "backfill", "S", "a", "b", 5, 5, t, 500, None),
             (3, "backfill", "S", "a", "b", 0, 5, t, 200, envelope(records(5))),
             (4, "window", "S", "a", "b", 0, 21, t, 200, envelope(records(3))),
             (4, "window", "S", "a", "b", 0, 21, t, 200, envelope(records(3))),
             (5, "backfill", "S", "a", "b", 0, 5, t, 200, "<html>oops</html>"),
             (5, "backfill", "S", "a", "b", 5, 5, t, 200, envelope([]))]
    df = spark.createDataFrame(rows, PAGES)
    judged = {r.request_id: r for r in judge_requests(df).collect()}
    assert judged[1].reason is None and len(judged[1].records) == 12
    assert (judged[2].reason, judged[2].first_bad_status) == ("http_error", 500)
    assert judged[3].reason == "incomplete"
    assert judged[4].reason is None and judged[4].pages == 1
    assert judged[5].reason == "bad_body"
    out = {r.request_id: r for r in assemble_extracts(df).collect()}
    assert out[1].name == "S_backfill_2024-01-01_to_2024-01-12.txt" and out[1].n_records == 12
    assert [x["period"] for x in json.loads(out[1].records)] == [f"2024-01-{i:02d}" for i in range(1, 13)]
    assert out[4].name == "S_a_to_b.txt"


def test_paged_source_matches_assembled_backfills(spark):
    folder = data_dir("sf0.1")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet")
    assembled = assemble_extracts(pages.where(F.col("mode") == "backfill"))
    expected = sorted(
        (r.series_id, len(json.loads(r.records))) for r in assembled.collect()
    )
    read = paged_series_source(spark, folder).groupBy("series_id", "start_period", "end_period").count().collect()
    assert sorted((r.series_id, r["count"]) for r in read) == expected
